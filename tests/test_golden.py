"""Hand-worked cases: a small golden season and the semantics that are easy
to get wrong (dedup rules, NULL ordering, the outer join, casts, keys)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import quality, squad_reports, staging, standings

T1, T2 = datetime(2026, 1, 1), datetime(2026, 1, 2)


# Teams, grounds and players below are made up for the tests.
def match(mid, home, away, status, hs, as_, load, season=2025, home_name=None, kickoff="2025-08-15T20:00:00+01:00"):
    return (
        mid, season, 1, kickoff, status, "NormalResult", "Ground",
        home_name or f"Team {home}", str(home), "T", None, hs, None,
        f"Team {away}", str(away), "T", None, as_, None, 30000.0, load,
    )


@pytest.fixture()
def golden(spark):
    rows = [
        match("101", 1, 2, "FullTime", 2.0, 0.0, T1),
        match("101", 1, 2, "FullTime", 2.0, 1.0, T2),
        match("102", 3, 4, "FullTime", 1.0, 1.0, T1),
        match("103", 2, 3, "PreMatch", None, None, T1),
        match("103", 2, 3, "FullTime", 0.0, 3.0, T2),
        match("104", 4, 1, "FullTime", 2.0, 2.0, T2),
        match("105", 1, 3, "FullTime", 5.0, 0.0, T1),
        match("105", 1, 3, "PreMatch", None, None, T2),
    ]
    return spark.createDataFrame(rows, schemas.RAW_MATCHES)


def test_golden_season(golden):
    stg = staging.stg_matches(golden)
    assert stg.count() == 5
    assert stg.where("status = 'FullTime'").count() == 4
    key = stg.where("match_id = '101'").select("match_season_id").first()[0]
    assert key == "01ab19b1ec51035ca70c585f4cbd535a"
    table = standings.fact_standings(golden)
    got = {
        r["team_id"]: (r["total_games"], r["total_win"], r["total_draw"], r["total_lose"], r["goal_scored"],
                       r["goal_against"], r["goal_difference"], r["total_home_points"], r["total_away_points"],
                       r["total_points"], r["loaded_at"])
        for r in table.collect()
    }
    assert got == {
        "3": (2, 1, 1, 0, 4, 1, 3, 1, 3, 4, T1),
        "1": (2, 1, 1, 0, 4, 3, 1, 3, 1, 4, T2),
        "4": (2, 0, 2, 0, 3, 3, 0, 1, 1, 2, T2),
        "2": (2, 0, 0, 2, 1, 5, -4, 0, 0, 0, T2),
    }


def test_home_only_and_away_only_rows(spark):
    raw = spark.createDataFrame([match("1", 1, 2, "FullTime", 2.0, 0.0, T1)], schemas.RAW_MATCHES)
    rows = standings.standings_order(standings.fact_standings(raw)).collect()
    assert len(rows) == 2
    home = [r for r in rows if r["team_id"] == "1"][0]
    away = [r for r in rows if r["team_id"] is None][0]
    assert home["total_home_points"] == 3 and home["total_points"] is None
    assert away["season_id"] is None and away["team_name"] is None and away["away_lose"] == 1
    filled = {r["team_id"]: r["total_points"] for r in standings.fact_standings(raw, fill_missing_side=True).collect()}
    assert filled == {"1": 3, "2": 0}


def test_null_score_is_an_away_win(spark):
    raw = spark.createDataFrame([match("1", 1, 2, "FullTime", 2.0, None, T1)], schemas.RAW_MATCHES)
    row = standings.match_outcomes(staging.stg_matches(raw)).first()
    assert (row["home_team_status"], row["home_team_points"], row["away_team_status"], row["away_team_points"]) == ("L", 0, "W", 3)


def test_two_home_spellings_give_two_rows(spark):
    rows = [
        match("1", 1, 2, "FullTime", 1.0, 0.0, T1, home_name="Team 1"),
        match("2", 1, 3, "FullTime", 1.0, 0.0, T1, home_name="TEAM 1"),
        match("3", 2, 1, "FullTime", 0.0, 0.0, T1),
    ]
    table = standings.fact_standings(spark.createDataFrame(rows, schemas.RAW_MATCHES)).where("team_id = '1'")
    assert sorted(r["team_name"] for r in table.collect()) == ["TEAM 1", "Team 1"]
    assert {r["total_away_games"] for r in table.collect()} == {1}


def test_null_stamp_wins_and_duplicates_in_latest_load_resolve_the_same(spark):
    rows = [
        match("1", 1, 2, "FullTime", 1.0, 0.0, T2),
        match("1", 1, 2, "FullTime", 3.0, 0.0, None),
        match("2", 1, 2, "FullTime", 2.0, 1.0, T2),
        match("2", 1, 2, "FullTime", 1.0, 1.0, T2),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_MATCHES)
    first = {r["match_id"]: r["home_score_final"] for r in staging.stg_matches(raw).collect()}
    again = {r["match_id"]: r["home_score_final"] for r in staging.stg_matches(raw.orderBy(F.rand(7))).collect()}
    assert first == again == {"1": 3, "2": 1}


def player(pid, team, load, shirt=7.0, birth="2000-01-01", season=2025):
    return (str(team), season, f"Team {team}", pid, "Name", "First", "Last", "Forward", shirt, birth,
            "2020-07-01", "England", 180.0, 75.0, "Right", 0, load)


def test_latest_snapshot_keeps_every_row(spark):
    rows = [player("1", 1, T1), player("2", 1, T1), player("3", 1, T1), player("1", 1, T2), player("4", 1, T2),
            player("4", 1, T2), player("5", 2, T1)]
    squad = staging.stg_team_squad(spark.createDataFrame(rows, schemas.RAW_PLAYERS))
    assert sorted(r["player_id"] for r in squad.collect()) == ["1", "4", "4", "5"]
    dup = quality.check_unique(squad, "player_season_team_id").collect()
    assert [r["count"] for r in dup] == [2]


def test_surrogate_keys_collide_without_separator(spark):
    rows = [player("1", 20253, T1), player("12025", 3, T1), player("11", 1, T1), player(None, 1, T1)]
    squad = staging.stg_team_squad(spark.createDataFrame(rows, schemas.RAW_PLAYERS))
    keys = {r["player_id"]: r["player_season_team_id"] for r in squad.collect()}
    assert keys["1"] == keys["12025"] == "e8eb74547ef02290e30459e06af55b8e"
    assert keys["11"] == "f280e15fedc78d327332c6525d6d5572"
    assert keys[None] is None
    assert quality.check_not_null(squad, "player_season_team_id").count() == 1


def test_casts_round_half_to_even_and_ignore_offsets(spark):
    teams = [(str(i), 2025, "N", "S", "A", "G", "C", cap, "E", T1) for i, cap in enumerate([2.5, 3.5, 2.7])]
    caps = sorted(r["capacity"] for r in staging.stg_teams(spark.createDataFrame(teams, schemas.RAW_TEAMS)).collect())
    assert caps == [2, 3, 4]
    raw = spark.createDataFrame([match("1", 1, 2, "FullTime", 1.0, 0.0, T1)], schemas.RAW_MATCHES)
    assert staging.stg_matches(raw).first()["kickoff_at"] == datetime(2025, 8, 15, 20, 0)


def test_empty_birth_date_fails_the_build(spark):
    raw = spark.createDataFrame([player("1", 1, T1, birth="")], schemas.RAW_PLAYERS)
    with pytest.raises(Exception):
        staging.stg_team_squad(raw).collect()


def test_match_id_reused_across_seasons_fails_unique(spark):
    rows = [match("9", 1, 2, "FullTime", 1.0, 0.0, T1, season=2024), match("9", 1, 2, "FullTime", 1.0, 0.0, T1)]
    stg = staging.stg_matches(spark.createDataFrame(rows, schemas.RAW_MATCHES))
    assert stg.count() == 2
    assert quality.check_unique(stg, "match_id").count() == 1


def test_age_counts_whole_years_to_first_of_august(spark):
    rows = [player("1", 1, T1, birth="2000-08-01"), player("2", 1, T1, birth="2000-08-02")]
    squad = staging.stg_team_squad(spark.createDataFrame(rows, schemas.RAW_PLAYERS))
    row = squad_reports.player_age_profile(squad).first()
    assert (row["min_age"], row["max_age"]) == (24, 25)
