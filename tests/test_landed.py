"""Landed payloads: quarantine reasons, flattening of odd bodies, scopes."""

from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans.coverage import refetch_list
from touchline.sources import landed as L
from touchline.sources.tables import read_table

# Made-up responses for the test; bodies imitate the feed's JSON shapes.
BODIES = [
    (1, "teams", 200, '{"data": [{"id": 3.0, "name": "Ost\\u00e9l", "stadium": null}, 7, '
                      '{"id": "4", "name": "B", "stadium": {"name": "S", "city": "C", "capacity": 100.0, "country": "E"}}, {"id": 5}]}'),
    (2, "teams", 200, '{"data": []}'),
    (3, "teams", 200, "{}"),
    (4, "teams", 500, "<html><body>Internal Server Error</body></html>"),
    (5, "teams", 200, '{"data": [{"id": 6'),
    (6, "teams", 200, '[{"data": []}]'),
    (7, "squad", 200, '{"team": {"name": "Ost\\u00e9l"}, "players": [{"id": 10, "loan": true, "dates": {"birth": ""}}, '
                      '{"id": "11", "loan": 0, "name": null}, {"id": "12", "loan": "false"}, {"id": "13", "loan": 1}, {"id": "14"}]}'),
    (8, "squad", 429, '{"error": "rate limited"}'),
    (9, "matches", 200, '{"data": [{"matchId": 77, "matchWeek": 3, "period": "SecondHalf", '
                        '"homeTeam": {"id": 3, "score": 1, "halfTimeScore": 1}, "awayTeam": null}, '
                        '{"matchId": "78", "period": "FullTime", "homeTeam": {"id": "4", "score": 2}, "awayTeam": {"id": 5, "score": 0}}]}'),
    (10, "squad", 200, None),
]


def landed(spark):
    rows = [
        (rid, feed, 8, 2025, "3" if feed == "squad" else None, 3 if feed == "matches" else None, status, body, None)
        for rid, feed, status, body in BODIES
    ]
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def test_quarantine_reasons_and_law(spark):
    df = landed(spark)
    rejected = {r["response_id"]: r["reason"] for r in L.payload_quarantine(df).collect()}
    assert rejected == {4: "http_status", 5: "unparseable", 6: "unparseable", 8: "http_status", 10: "unparseable"}
    usable = {r["response_id"] for r in L.usable(df).collect()}
    assert usable.isdisjoint(rejected) and usable | set(rejected) == {b[0] for b in BODIES}


def test_flatten_teams_keeps_rows_with_missing_stadium(spark):
    rows = {r["team_id"]: r for r in L.flatten_teams(landed(spark)).collect()}
    assert set(rows) == {"3", "4", "5"}
    assert rows["3"]["team_name"] == "Ostél" and rows["3"]["stadium_name"] is None and rows["3"]["capacity"] is None
    assert rows["4"]["capacity"] == 100.0 and rows["4"]["season_id"] == 2025


def test_texts_that_look_like_objects_give_no_rows(spark):
    # Made-up bodies: elements are texts, numbers, lists, and one real object whose name looks like an object.
    body = r'{"data": ["{oops", "{\"id\": 7}", "\u007b}", [{"id": 8}], 9, null, {"id": 10, "name": "{x}"}]}'
    rows = [(1, "teams", 8, 2025, None, None, 200, body, None), (2, "teams", 9, 2025, None, None, 200, '{"data": ["{oops"]}', None)]
    df = spark.createDataFrame(rows, schemas.LANDED_RESPONSES)
    assert [(r["team_id"], r["team_name"]) for r in L.flatten_teams(df).collect()] == [("10", "{x}")]
    owed = refetch_list(df).where("feed = 'teams'").collect()
    assert [(r["competition_id"], r["reason"]) for r in owed] == [(9, "empty")]


def test_flatten_squads_normalises_loan_and_keeps_empty_dates(spark):
    rows = {r["player_id"]: r for r in L.flatten_squads(landed(spark)).collect()}
    assert {k: v["is_loan"] for k, v in rows.items()} == {"10": 1, "11": 0, "12": 0, "13": 1, "14": None}
    assert rows["10"]["birth_date"] == "" and rows["11"]["display_name"] is None
    assert rows["10"]["team_name"] == "Ostél" and rows["10"]["team_id"] == "3"


def test_flatten_matches_masks_unfinished_scores(spark):
    rows = {r["match_id"]: r for r in L.flatten_matches(landed(spark)).collect()}
    assert rows["77"]["home_score"] is None and rows["77"]["home_score_ht"] == 1.0
    assert rows["77"]["away_team_id"] is None and rows["77"]["matchweek"] == 3
    assert rows["78"]["home_score"] == 2.0 and rows["78"]["away_team_id"] == "5"


def test_scopes(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "landed_responses")
    keys = L.distinct_team_keys(df)
    assert keys.count() == keys.distinct().count()
    squads = L.squad_scope(df)
    assert squads.join(keys, ["season_id", "team_id"], "left_anti").count() == 0
    scoped = L.extract_scope(df, 8, 2025, 2025, 38)
    assert scoped.where((F.col("feed") != "matches") | (F.col("matchweek") > 38)).count() == 0
