"""Hand-worked leagues, broken payloads and late loads. Teams, matches and bodies are made up for the tests."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.sketches import heavy_hitters
from touchline.plans import match_reports, predictor, quality, ratings, staging, standings
from touchline.session import run_dir
from touchline.sources import landed as L
from touchline.sources import tables

LOADS = [datetime(2026, 1, day) for day in range(1, 6)]


def match(mid, home, away, hs, as_, load=LOADS[0], season=2025, status="FullTime", week=1, kickoff=None, home_name=None, away_name=None):
    start = datetime(2025, 8, 1, 15) + timedelta(days=7 * week)
    text = lambda team: None if team is None else str(team)
    return (
        str(mid), season, week, kickoff or start.isoformat() + "+01:00", status, "NormalResult", "Ground",
        home_name or f"Team {home}", text(home), "T", None, hs, None, away_name or f"Team {away}", text(away), "T", None, as_, None, 30000.0, load,
    )


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_MATCHES)


def outcomes(spark, rows):
    return standings.match_outcomes(staging.stg_matches(raw(spark, rows)))


def test_table_with_spellings_one_sided_teams_null_scores_and_null_ids(spark):
    rows = [
        match(1, 1, 2, 2.0, 1.0),
        match(2, 2, 1, 0.0, 0.0, away_name="TEAM 1"),
        match(3, 3, 1, 1.0, 4.0),  # team 3 plays only at home
        match(4, 1, 4, None, 0.0),  # a missing score is a home loss; team 4 plays only away
        match(5, None, 2, 1.0, 0.0, home_name="Nameless"),
        match(6, 2, None, 3.0, 0.0, away_name="Nameless"),
        match(7, 1, 2, 9.0, 0.0, status="SecondHalf"),
    ]
    columns = ["season_id", "team_id", "team_name", "total_games", "total_home_points", "total_away_points", "total_points", "goal_scored", "goal_against", "total_lose"]
    found = Counter(tuple(r) for r in standings.fact_standings(raw(spark, rows)).select(*columns).collect())
    assert found == Counter([
        ("2025", "1", "Team 1", 3, 3, 1, 4, 2, 1, 1),
        ("2025", "1", "Team 1", 3, 3, 3, 6, 6, 2, 1),
        ("2025", "2", "Team 2", 4, 4, 0, 4, 4, 3, 2),
        ("2025", "3", "Team 3", None, 0, None, None, None, None, None),
        (None, None, None, None, None, 3, None, None, None, None),
        ("2025", None, "Nameless", None, 3, None, None, None, None, None),
        (None, None, None, None, None, 0, None, None, None, None),
    ])


def _league(seed=5, teams=9, weeks=12):
    draw, rows = random.Random(seed), []
    for week in range(1, weeks + 1):
        order = draw.sample(range(1, teams + 1), teams)
        for home, away in zip(order[::2], order[1::2]):
            rows.append(match(f"{week}-{home}", home, away, float(draw.randrange(4)), float(draw.randrange(4)), week=week))
    return rows


def _results(rows):
    """(team, week, match, own goals, other goals, opponent) in playing order."""
    out = []
    for r in rows:
        out += [(r[8], r[2], r[0], r[11], r[17], r[14]), (r[14], r[2], r[0], r[17], r[11], r[8])]
    return sorted(out, key=lambda x: (x[0], x[1], x[2]))


def _letter(own, other):
    return "W" if own > other else "D" if own == other else "L"


def test_running_table_positions_runs_and_home_advantage(spark):
    rows = _league()
    games = outcomes(spark, rows)
    results = _results(rows)
    points = {"W": 3, "D": 1, "L": 0}
    weekly = {(r.team_id, r.matchweek): (r.games, r.wins, r.draws, r.losses, r.points, r.goals_for, r.goals_against) for r in standings.standings_by_matchweek(games).collect()}
    for (team, week), got in weekly.items():
        own = [(_letter(a, b), a, b) for t, w, _, a, b, _ in results if t == team and w <= week]
        letters = Counter(x[0] for x in own)
        assert got == (len(own), letters["W"], letters["D"], letters["L"], sum(points[x[0]] for x in own), sum(x[1] for x in own), sum(x[2] for x in own))
    table = standings.fact_standings(raw(spark, rows))
    teams = sorted(table.collect(), key=lambda r: (-r.total_points, -r.goal_difference, -r.goal_scored, r.team_id))
    assert {r.team_id: r.position for r in standings.standings_positions(table).collect()} == {r.team_id: i + 1 for i, r in enumerate(teams)}

    home = sum(points[_letter(r[11], r[17])] for r in rows)
    away = sum(points[_letter(r[17], r[11])] for r in rows)
    assert [tuple(r) for r in standings.home_advantage(games).collect()] == [("2025", len(rows), home, away, home / (home + away))]

    expected = {}
    for team in {r[0] for r in results}:
        own = [(m, _letter(a, b)) for t, _, m, a, b, _ in results if t == team]
        for run, letters in (("winning", "W"), ("unbeaten", "WD"), ("winless", "DL"), ("losing", "L")):
            best = (0,)
            for i in range(len(own)):
                j = i
                while j < len(own) and own[j][1] in letters:
                    j += 1
                if j - i > best[0]:
                    best = (j - i, own[i][0], own[j - 1][0])
            if best[0]:
                expected[team, run] = best
    assert {(r.team_id, r.run): (r.length, r.first_match_id, r.last_match_id) for r in standings.longest_runs(games).collect()} == expected


def test_form_and_head_to_head(spark):
    rows = _league(seed=8, teams=4)
    results = _results(rows)
    form = {r.team_id: r.form for r in match_reports.team_form(outcomes(spark, rows)).collect()}
    assert form == {team: "".join(_letter(a, b) for t, _, _, a, b, _ in results if t == team)[::-1][:5] for team in form} and len(form) == 4
    met = Counter(tuple(sorted((r[8], r[14]))) for r in rows)
    pairs = match_reports.head_to_head(outcomes(spark, rows))
    assert {tuple(r)[1:3]: r.games for r in pairs.collect()} == dict(met)


def test_movement_has_one_row_per_team_and_name(spark):
    rows = [match(1, 1, 2, 2.0, 0.0), match(2, 2, 1, 0.0, 1.0), match(3, 3, 1, 0.0, 1.0, away_name="TEAM 1"), match(4, 2, 3, 1.0, 0.0), match(5, 1, 3, 0.0, 0.0)]
    positions = standings.standings_positions(standings.fact_standings(raw(spark, rows)))
    assert positions.where("team_id = '1'").count() == 2
    moved = standings.standings_movement(positions, positions.where("team_id != '3'"))
    assert {(r.team_id, r.team_name): r.moved for r in moved.collect()} == {("1", "Team 1"): 0, ("2", "Team 2"): 0, ("3", "Team 3"): None}


def test_elo_follows_a_chain_of_sixty_teams(spark):
    games = outcomes(spark, [match(i, i, i + 1, 1.0, 0.0) for i in range(100, 160)])
    assert ratings.team_components(games).select("component").distinct().collect() == [("100",)]


def test_every_key_above_a_small_share_is_found(spark):
    rows = spark.range(300_000).select(F.when(F.col("id") < 40, F.col("id") % 10).otherwise(F.col("id")).alias("k"))
    assert {(r.k, r.rows_approx) for r in heavy_hitters(rows, ["k"], 1e-5).collect()} == {(k, 4) for k in range(10)}


def test_append_refuses_a_column_that_the_table_lacks(spark):
    layer = f"cases_{run_dir(spark, 'x')[-12:]}"
    tables.ensure_layer(spark, layer, run_dir(spark, "cases"))
    tables.load_table(spark.range(3), f"{layer}.t")
    with pytest.raises(ValueError):
        tables.load_table(spark.range(3).withColumn("more", F.lit(1)), f"{layer}.t")
    assert spark.table(f"{layer}.t").count() == 3


GOOD = '{"data": [{"id": %s}]}'


@pytest.mark.parametrize("body, usable", [
    (GOOD % 1, True), ("  {}  ", True), ('{"data": []} trailing', False), ("{} {}", False), ("{},{}", False), ("{'data': []}", False),
    ('{"data": NaN}', False), ('{"data": [', False), ("[]", False), ('"text"', False), ("", False), (None, False), ("{}]", False),
])
def test_only_one_whole_object_is_usable(spark, body, usable):
    landed = spark.createDataFrame([(1, "teams", 8, 2025, None, None, 200, body, LOADS[0])], schemas.LANDED_RESPONSES)
    assert L.usable(landed, "teams").count() == usable
    assert L.payload_quarantine(landed).count() == 1 - usable


def test_ids_given_as_numbers_or_text(spark):
    ids = {"7": "7", "3.0": "3", "2000000008.0": "2000000008", '"7.0"': "7.0", '"007"': "007", "12345678901234567": "12345678901234567", "null": None}
    body = '{"data": [%s]}' % ",".join('{"id": %s, "matchId": %s, "homeTeam": {"id": %s}, "awayTeam": {"id": "x"}}' % (i, i, i) for i in ids)
    assert json.loads(body)
    landed = spark.createDataFrame([(1, feed, 8, 2025, None, 1, 200, body, LOADS[0]) for feed in ("teams", "matches")], schemas.LANDED_RESPONSES)
    assert Counter(r.team_id for r in L.flatten_teams(landed).collect()) == Counter(ids.values())
    found = L.flatten_matches(landed).select("match_id", "home_team_id", "away_team_id").collect()
    assert Counter(map(tuple, found)) == Counter((i, i, "x") for i in ids.values())


@pytest.mark.parametrize("kickoff, good", [("2025", False), ("2025-08-15", False), ("2025-08-15T20:00:00+01:00", True), ("2025-08-15 20:00", True), ("2025-13-15T20:00:00", False)])
def test_kickoffs_need_a_date_and_a_time(spark, kickoff, good):
    rows = raw(spark, [match(1, 1, 2, 1.0, 0.0, kickoff=kickoff)])
    assert quality.cast_violations({"raw_matches": rows}).count() == 1 - good
    if good:
        assert staging.stg_matches(rows).first().kickoff_at == datetime(2025, 8, 15, 20)
    else:
        with pytest.raises(Exception):
            staging.stg_matches(rows).collect()


@pytest.mark.parametrize("born, good", [("2000", False), ("2000-01-05 xx", False), ("2000-01-05", True), ("2000-02-30", False), (None, True)])
def test_birth_dates_are_whole(spark, born, good):
    row = ("1", 2025, "Team 1", "1", "Name", "First", "Last", "Forward", 7.0, born, "2020-07-01", "England", 180.0, 75.0, "Right", 0, LOADS[0])
    rows = spark.createDataFrame([row], schemas.RAW_PLAYERS)
    assert quality.cast_violations({"raw_players": rows}).count() == 1 - good
    if good:
        assert str(staging.stg_team_squad(rows).first().birth_date) == str(born)
    else:
        with pytest.raises(Exception):
            staging.stg_team_squad(rows).collect()


def test_predictor_learns_strength_from_earlier_results_only(spark):
    """In this league the team with the lower number mostly wins."""
    draw, rows = random.Random(2), []
    for season in (2023, 2024):
        for week in range(1, 31):
            order = draw.sample(range(1, 21), 20)
            for home, away in zip(order[::2], order[1::2]):
                better = (home < away) != (draw.random() < 0.1)
                rows.append(match(f"{season}-{week}-{home}", home, away, float(better) * 2, float(not better), season=season, week=week))
    games = outcomes(spark, rows)
    assembler, model = predictor.fit(games.where("season_id = '2023'"))
    scored = predictor.score(assembler, model, predictor.training_frame(games.where("season_id = '2024'"))).collect()
    right = sum({0.0: "H", 1.0: "D", 2.0: "A"}[r.label] == r.predicted for r in scored) / len(scored)
    assert right > 0.7
    upcoming = spark.createDataFrame([("2024", "new", datetime(2024, 1, 1), "1", "2")], "season_id string, match_id string, kickoff_at timestamp_ntz, home_team_id string, away_team_id string")
    form = predictor._form_before(games, upcoming).where("match_id = 'new'").collect()
    assert [r.games for r in form] == [0, 0]  # all of the season's results come later
