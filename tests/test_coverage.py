"""Requests to send again and fixtures that are missing or doubled, on a hand-made league."""

from datetime import datetime

from touchline import schemas
from touchline.plans import coverage

EARLY, LATE = datetime(2026, 1, 6), datetime(2026, 1, 7)

# Made-up responses for the test: feed, team, matchweek, status, body, time.
RESPONSES = [
    ("teams", None, None, 200, '{"data": [{"id": 1}, {"id": "2"}, {"id": 3.0}, {"name": "no id"}]}', EARLY),
    ("teams", None, None, 200, '{"data": [{"id": 1}]}', LATE),
    ("squad", "1", None, 200, '{"players": [{"id": 7}]}', EARLY),
    ("squad", "2", None, 429, "slow down", EARLY),
    ("squad", "2", None, 200, '{"players": []}', LATE),
    ("squad", "9", None, 500, None, LATE),
    ("matches", None, 1, 500, "<html>", EARLY),
    ("matches", None, 1, 200, '{"data": [{"matchId": 1}]}', LATE),
    ("matches", None, 3, 200, '{"data": [null, 5]}', EARLY),
]


def landed(spark, responses=RESPONSES):
    rows = [(i, feed, 8, 2025, team, week, status, body, at) for i, (feed, team, week, status, body, at) in enumerate(responses)]
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def test_only_requests_that_brought_no_rows_are_sent_again(spark):
    found = {(r["feed"], r["team_id"], r["matchweek"]): (r["reason"], r["attempts"], r["last_fetched_at"]) for r in coverage.refetch_list(landed(spark)).collect()}
    assert found == {
        ("squad", "2", None): ("empty", 2, LATE),
        ("squad", "3", None): ("missing", 0, None),
        ("squad", "9", None): ("failed", 1, LATE),
        ("matches", None, 2): ("missing", 0, None),
        ("matches", None, 3): ("empty", 1, EARLY),
    }


def test_a_league_without_any_teams_response_still_owes_it(spark):
    found = coverage.refetch_list(landed(spark, RESPONSES[7:8])).collect()
    assert [(r["feed"], r["reason"]) for r in found] == [("teams", "missing")]
    assert coverage.refetch_list(landed(spark, [])).count() == 0


def test_fixtures_missing_or_doubled(spark):
    played = [("a", "1", "2"), ("a", "1", "2"), ("b", "2", "1"), ("c", "2", "1"), ("d", "1", "3"), ("e", "3", "1"), ("f", "2", "3"), (None, "3", "2")]
    blank = dict.fromkeys(schemas.RAW_MATCHES.fieldNames())
    rows = [tuple((blank | {"match_id": m, "season_id": 2025, "home_team_id": h, "away_team_id": a, "loaded_at": EARLY}).values()) for m, h, a in played]
    found = coverage.fixture_check(landed(spark), spark.createDataFrame(rows, schemas.RAW_MATCHES)).collect()
    assert {(r["home_team_id"], r["away_team_id"]): (r["matches"], r["match_ids"]) for r in found} == {("2", "1"): (2, ["b", "c"]), ("3", "2"): (0, [])}
