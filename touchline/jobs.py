"""Runnable jobs: each takes a session and the folder holding the tables
(one Parquet file per table) and returns the job's result as a DataFrame.

Jobs that write (stored tables, views, CSV, database, streams, merges) put
their output under a new run folder of the shared checkpoint directory and
return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import DEFAULT_AS_OF, DEFAULT_LOADED_AT
from touchline.operators import merge, sketches
from touchline.plans import (
    calendar,
    coverage,
    forecast,
    goal_model,
    history,
    incremental,
    leagues,
    match_reports,
    pipeline,
    predictor,
    preview,
    quality,
    ratings,
    rollback,
    squad_reports,
    staging,
    standings,
)
from touchline.session import apply_required_conf, run_dir, shared_dir
from touchline.sources import landed as L
from touchline.sources import tables
from touchline.streaming import ingest as stream_ingest
from touchline.streaming import live, silence

RAW_TABLES = ("raw_teams", "raw_players", "raw_matches")


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.read_table(spark, source_dir, name)


def _raws(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: _read(spark, source_dir, t) for t in RAW_TABLES}


def _stg_matches(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.stg_matches(_read(spark, source_dir, "raw_matches"), as_of)


def _stg_teams(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.stg_teams(_read(spark, source_dir, "raw_teams"), as_of)


def _stg_squad(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.stg_team_squad(_read(spark, source_dir, "raw_players"), as_of)


def _outcomes(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return standings.match_outcomes(_stg_matches(spark, source_dir, as_of))


def _view_over_files(spark: SparkSession, source_dir: str, model: str, table: str, layer: str = "staging") -> str:
    """Publish a staging model as a persistent view over the raw table's files.

    The layer's folder is placed under the shared checkpoint directory when
    the layer does not exist yet, so no warehouse folder appears elsewhere.
    """
    tables.ensure_layer(spark, layer, f"{shared_dir(spark)}/{layer}.db")
    source = f"parquet.`{source_dir.rstrip('/')}/{table}.parquet`"
    return tables.publish_view(spark, layer, model, staging.view_sql(model, source))


# ---- staging models --------------------------------------------------------

def stg_matches(spark: SparkSession, source_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current state of each match per season; also published as a staging view."""
    _view_over_files(spark, source_dir, "stg_matches", "raw_matches")
    return _stg_matches(spark, source_dir, as_of)


def stg_teams(spark: SparkSession, source_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current team and stadium row per team and season; also published as a view."""
    _view_over_files(spark, source_dir, "stg_teams", "raw_teams")
    return _stg_teams(spark, source_dir, as_of)


def stg_team_squad(spark: SparkSession, source_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current squad per team and season; also published as a view."""
    _view_over_files(spark, source_dir, "stg_team_squad", "raw_players")
    return _stg_squad(spark, source_dir, as_of)


# ---- standings -------------------------------------------------------------

def fact_standings(spark: SparkSession, source_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """League table per season; the marts table is overwritten and read back in order."""
    table = standings.fact_standings(_read(spark, source_dir, "raw_matches"), as_of)
    layers = pipeline.lasting_layers(spark, source_dir)
    name = tables.publish_table(table, layers["marts"], "fact_standings")
    return standings.standings_order(spark.table(name))


def match_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and W/D/L for both sides of each finished current match."""
    return _outcomes(spark, source_dir).select(
        "season_id", "match_id", "home_team_id", "home_team", "home_score_final", "away_score_final",
        "away_team_id", "away_team", "home_team_points", "home_team_status", "away_team_points",
        "away_team_status", "loaded_at",
    )


def _record(spark, source_dir, side: str) -> DataFrame:
    rec = standings.side_record(_outcomes(spark, source_dir), side)
    return rec.select(
        "season_id", "team_id", "team_name", f"total_{side}_games", f"{side}_win", f"{side}_draw",
        f"{side}_lose", f"total_{side}_points", "goals_for", "goals_against", "loaded_at",
    )


def home_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's home record per season."""
    return _record(spark, source_dir, "home")


def away_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's away record per season."""
    return _record(spark, source_dir, "away")


def standings_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """League table with home-only and away-only teams completed."""
    return standings.fact_standings(_read(spark, source_dir, "raw_matches"), fill_missing_side=True)


def standings_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """League position of each team per season."""
    return standings.standings_positions(standings.fact_standings(_read(spark, source_dir, "raw_matches")))


def standings_by_matchweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running league table after each matchweek."""
    return standings.standings_by_matchweek(_outcomes(spark, source_dir))


def standings_as_of(spark: SparkSession, source_dir: str, as_at: str = "2025-12-01 00:00:00") -> DataFrame:
    """League table as it stood at a past moment."""
    return standings.standings_as_of(_read(spark, source_dir, "raw_matches"), as_at)


def standings_movement(
    spark: SparkSession, source_dir: str, from_at: str = "2025-11-01 00:00:00", to_at: str = "2026-01-05 00:00:00"
) -> DataFrame:
    """Change in league position between two moments."""
    raw = _read(spark, source_dir, "raw_matches")
    before = standings.standings_positions(standings.standings_as_of(raw, from_at))
    after = standings.standings_positions(standings.standings_as_of(raw, to_at))
    return standings.standings_movement(before, after)


def standings_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arithmetic laws of the standings, checked per season."""
    return standings.standings_invariants(standings.fact_standings(_read(spark, source_dir, "raw_matches")))


def standings_incremental(spark: SparkSession, source_dir: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Stored table as of ``since``, refreshed only for seasons with newer loads."""
    path = f"{run_dir(spark, 'standings')}/fact_standings"
    return incremental.standings_incremental(spark, _read(spark, source_dir, "raw_matches"), path, since)


def home_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of points won at home per season."""
    return standings.home_advantage(_outcomes(spark, source_dir))


def longest_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest winning, unbeaten, winless and losing run per team and season."""
    return standings.longest_runs(_outcomes(spark, source_dir))


def team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last five results per team and season as a form string."""
    return match_reports.team_form(_outcomes(spark, source_dir))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record between each pair of teams per season."""
    return match_reports.head_to_head(_outcomes(spark, source_dir))


def elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elo ratings per team and season."""
    return ratings.elo_ratings(_outcomes(spark, source_dir))


def rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elo rating of each team after every matchweek it played."""
    return ratings.rating_trend(_outcomes(spark, source_dir))


def attendance_by_kickoff_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance per season, weekday and kickoff hour."""
    return match_reports.attendance_by_kickoff_slot(_stg_matches(spark, source_dir))


def age_and_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current-squad age against points per game per team-season."""
    ages = squad_reports.player_age_profile(_stg_squad(spark, source_dir))
    return squad_reports.age_and_points(ages, standings.team_side_rows(_outcomes(spark, source_dir)))


def result_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win/draw/loss probabilities for the current matches not yet finished."""
    shared_dir(spark)
    # Training and scoring both start from the current matches; checkpoint
    # them once in the shared folder instead of deduplicating raw repeatedly.
    stg = _stg_matches(spark, source_dir).checkpoint()
    return predictor.predict_upcoming(stg, standings.match_outcomes(stg))


# ---- match reports ---------------------------------------------------------

def season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-season totals over finished current matches."""
    return match_reports.season_summary(_stg_matches(spark, source_dir))


def scoreline_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each final scoreline occurs per season."""
    return match_reports.scoreline_counts(_stg_matches(spark, source_dir))


def halftime_fulltime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-time against full-time result combinations per season."""
    return match_reports.halftime_fulltime(_stg_matches(spark, source_dir))


def top_attendance(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k best attended finished matches of each season."""
    return match_reports.top_attendance(_stg_matches(spark, source_dir), k)


def postponed_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current matches postponed and not yet played."""
    return match_reports.postponed_fixtures(_stg_matches(spark, source_dir))


def stale_unfinished(spark: SparkSession, source_dir: str, grace_hours: float = 3) -> DataFrame:
    """Current matches still unfinished well after kickoff."""
    return match_reports.stale_unfinished(_stg_matches(spark, source_dir), grace_hours)


def discipline_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red cards per team and season."""
    return match_reports.discipline_table(_stg_matches(spark, source_dir))


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams spelt more than one way within a season."""
    return match_reports.name_variants(_stg_matches(spark, source_dir))


def orphan_match_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team ids in current matches without a current team row."""
    return match_reports.orphan_match_teams(_stg_matches(spark, source_dir), _stg_teams(spark, source_dir))


def stadium_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average share of stadium capacity filled per home team and season."""
    return match_reports.stadium_utilisation(_stg_matches(spark, source_dir), _stg_teams(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """First n current matches by kickoff."""
    return match_reports.preview_rows(_stg_matches(spark, source_dir), n)


# ---- squad reports ---------------------------------------------------------

def squad_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current squad size per team and season."""
    return squad_reports.squad_size(_stg_squad(spark, source_dir))


def player_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age profile of each current squad at the start of its season."""
    return squad_reports.player_age_profile(_stg_squad(spark, source_dir))


def player_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose squad team changes between consecutive seasons."""
    return squad_reports.player_movements(_stg_squad(spark, source_dir))


def loan_players(spark: SparkSession, source_dir: str, team_id: str = "3") -> DataFrame:
    """One team's players on loan in the current squads."""
    return squad_reports.loan_players(_stg_squad(spark, source_dir), team_id)


def duplicate_shirt_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shirt numbers worn by more than one player of a current squad."""
    return squad_reports.duplicate_shirt_numbers(_stg_squad(spark, source_dir))


def squad_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current squads without a current team row."""
    return squad_reports.squad_orphans(_stg_squad(spark, source_dir), _stg_teams(spark, source_dir))


def team_season_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings, stadium and squad size per team-season."""
    table = standings.fact_standings(_read(spark, source_dir, "raw_matches"))
    sizes = squad_reports.squad_size(_stg_squad(spark, source_dir))
    return squad_reports.team_season_profile(table, _stg_teams(spark, source_dir), sizes)


def squad_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players joining and leaving between consecutive squad snapshots."""
    return history.squad_turnover(_read(spark, source_dir, "raw_players"))


# ---- history and quality ---------------------------------------------------

def match_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of status or score between consecutive loads of a match."""
    return history.match_corrections(_read(spark, source_dir, "raw_matches"))


def withdrawn_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches once FullTime whose current row is not."""
    return history.withdrawn_results(_read(spark, source_dir, "raw_matches"))


def team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned history of each team-season's attributes."""
    return history.team_history(_read(spark, source_dir, "raw_teams"))


def key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six declared key checks on the staging models."""
    return quality.key_checks({
        "stg_matches": _stg_matches(spark, source_dir),
        "stg_teams": _stg_teams(spark, source_dir),
        "stg_team_squad": _stg_squad(spark, source_dir),
    })


def cast_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and freshly flattened values the staging casts would reject."""
    landed = _read(spark, source_dir, "landed_responses")
    reports = [quality.cast_violations(_raws(spark, source_dir))] + [
        quality.cast_violations({"landed_responses": flat})
        for flat in (L.flatten_teams(landed), L.flatten_squads(landed), L.flatten_matches(landed))
    ]
    combined = reports[0]
    for report in reports[1:]:
        combined = combined.unionByName(report)
    return combined.groupBy("source", "column_name", "value").agg(F.sum("rows").cast("bigint").alias("rows"))


def key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys shared by different natural keys."""
    return quality.key_collisions(_raws(spark, source_dir))


def raw_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in each raw table."""
    return quality.raw_duplicates(_raws(spark, source_dir))


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per load in each raw table."""
    return quality.load_row_counts(_raws(spark, source_dir))


def load_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load and load counts per raw table and season."""
    return quality.load_freshness(_raws(spark, source_dir))


def duplicate_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed responses repeating an earlier identical response."""
    return quality.duplicate_payloads(_read(spark, source_dir, "landed_responses"))


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct players per season across all squad loads."""
    return sketches.approx_distinct(_read(spark, source_dir, "raw_players"), ["season_id"], "player_id").select(
        "season_id", F.col("player_id_approx").alias("players_approx"), "rows"
    )


def approx_attendance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate attendance quartiles per season."""
    rows = staging.finished(_stg_matches(spark, source_dir))
    q = sketches.approx_quantiles(rows, ["season_id"], "attendance", [0.25, 0.5, 0.75])
    return q.select("season_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
                    F.col("n").alias("matches"))


def approx_hot_keys(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Match keys holding an outsized share of raw match rows."""
    return sketches.heavy_hitters(_read(spark, source_dir, "raw_matches"), ["match_id", "season_id"], share)


def raw_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy raw_matches into the raw layer, then replace it with its distinct rows."""
    layers = pipeline.create_layers(spark, run_dir(spark, "compaction"))
    name = f"{layers['raw']}.raw_matches"
    tables.load_table(tables.align(_read(spark, source_dir, "raw_matches"), schemas.RAW_MATCHES), name, "fail")
    staged = f"{layers['raw']}.raw_matches_compacted"
    tables.load_table(history.distinct_rows(spark.table(name)), staged, "fail")
    tables.load_table(spark.table(staged), name, "replace")
    spark.sql(f"DROP TABLE {staged}")
    return spark.table(name)


# ---- landed payloads -------------------------------------------------------

def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected landed responses with a reason."""
    return L.payload_quarantine(_read(spark, source_dir, "landed_responses"))


def flatten_teams(spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Raw team rows from usable teams payloads."""
    return L.flatten_teams(_read(spark, source_dir, "landed_responses"), loaded_at)


def flatten_squads(spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Raw player rows from usable squad payloads."""
    return L.flatten_squads(_read(spark, source_dir, "landed_responses"), loaded_at)


def flatten_matches(spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Raw match rows from usable matches payloads."""
    return L.flatten_matches(_read(spark, source_dir, "landed_responses"), loaded_at)


def extract_scope(
    spark: SparkSession, source_dir: str, competition_id: int = 8, season_start: int = 2025,
    season_end: int = 2025, matchweeks: int = 38,
) -> DataFrame:
    """Landed matches payloads of one competition, season range and matchweeks."""
    return L.extract_scope(_read(spark, source_dir, "landed_responses"), competition_id, season_start, season_end, matchweeks)


def squad_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Squad payloads of teams listed by their season's teams payloads."""
    return L.squad_scope(_read(spark, source_dir, "landed_responses"))


def distinct_team_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct team ids per season from usable teams payloads."""
    return L.distinct_team_keys(_read(spark, source_dir, "landed_responses"))


def season_range_teams(
    spark: SparkSession, source_dir: str, competition_id: int = 8, season_start: int = 2021, season_end: int = 2025
) -> DataFrame:
    """Teams of a season range, stacked and sorted by name then season."""
    return L.season_range_teams(_read(spark, source_dir, "landed_responses"), competition_id, season_start, season_end)


# ---- sinks and pipeline ----------------------------------------------------

def table_load(spark: SparkSession, source_dir: str, mode: str = "append") -> DataFrame:
    """raw_matches written twice to a new table in ``mode``; the table afterwards."""
    layers = pipeline.create_layers(spark, run_dir(spark, "table-load"))
    name = f"{layers['raw']}.raw_matches_copy"
    frame = _read(spark, source_dir, "raw_matches")
    tables.load_table(frame, name, mode)
    tables.load_table(frame, name, mode)
    return spark.table(name)


def publish_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persistent stg_matches view over a raw table that is appended to afterwards."""
    layers = pipeline.create_layers(spark, run_dir(spark, "publish-view"))
    raw = f"{layers['raw']}.raw_matches"
    tables.load_table(tables.align(_read(spark, source_dir, "raw_matches"), schemas.RAW_MATCHES), raw, "fail",
                      pipeline.RAW_PARTITIONING)
    tables.ensure_layer(spark, "staging", f"{shared_dir(spark)}/staging.db")
    view = tables.publish_view(spark, "staging", "stg_matches", staging.view_sql("stg_matches", raw))
    tables.load_table(spark.table(raw).where(F.col("season_id") == 2025), raw, "append")
    return spark.table(view)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_matches written as a CSV folder with a header, read back as text."""
    path = f"{run_dir(spark, 'csv')}/stg_matches"
    stg = _stg_matches(spark, source_dir)
    tables.export_csv(stg, path)
    return tables.read_csv_text(spark, path, stg.columns)


def jdbc_roundtrip(spark: SparkSession, source_dir: str, url: str | None = None, batch_size: int = 1000) -> DataFrame:
    """stg_teams inserted into a database table in batches, then read back.

    Without ``url`` the database is an in-memory embedded Derby database that
    only this process can see. That needs every task in the driver's JVM, so
    it is only allowed in local mode; on a cluster pass the URL of a database
    the executors can reach.
    """
    if url is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("jdbc_roundtrip needs a database url on a cluster")
    url = url or f"jdbc:derby:memory:teams_{uuid.uuid4().hex[:8]};create=true"
    stg = _stg_teams(spark, source_dir)
    tables.write_jdbc(stg, url, "STG_TEAMS", batch_size)
    seasons = [row.season_id for row in stg.select("season_id").distinct().collect()]
    # Some databases store text as CLOB, which can't be compared before a cast.
    column = 'CAST("season_id" AS VARCHAR(20))'
    back = tables.read_jdbc(spark, url, "STG_TEAMS", [f"{column} IS NULL" if season is None else f"{column} = '{season}'" for season in seasons])
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in stg.dtypes])


def ingest_run(spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Append flattened usable payloads to the lasting raw tables; rows per table."""
    layers = pipeline.lasting_layers(spark, source_dir)
    pipeline.seed_raw(spark, layers["raw"], _raws(spark, source_dir))
    return pipeline.ingest_run(spark, _read(spark, source_dir, "landed_responses"), layers["raw"], layers["quarantine"], loaded_at)


def ingest_pipeline(
    spark: SparkSession, source_dir: str, competition_id: int = 8, season_start: int = 2025, season_end: int = 2025,
    matchweeks: int = 38, loaded_at: str = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Ingest run over one competition, season range and matchweeks; rows per table."""
    layers = pipeline.lasting_layers(spark, source_dir)
    pipeline.seed_raw(spark, layers["raw"], _raws(spark, source_dir))
    scoped = L.run_scope(_read(spark, source_dir, "landed_responses"), competition_id, season_start, season_end, matchweeks)
    return pipeline.ingest_run(spark, scoped, layers["raw"], layers["quarantine"], loaded_at)


def elt_refresh(
    spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """End-to-end refresh; returns the rebuilt standings."""
    layers = pipeline.lasting_layers(spark, source_dir)
    pipeline.seed_raw(spark, layers["raw"], _raws(spark, source_dir))
    return pipeline.elt_refresh(spark, _read(spark, source_dir, "landed_responses"), layers, loaded_at, as_of)


def scheduled_refresh(
    spark: SparkSession, source_dir: str, competition_id: int | None = None, season_start: int = 2025, season_end: int = 2025,
    matchweeks: int = 38, stamps: tuple[str, ...] = ("2026-01-10 00:00:00", "2026-01-17 00:00:00"),
) -> DataFrame:
    """Repeated refreshes of tables that begin with the given history; their sizes before and after each run."""
    layers = pipeline.create_layers(spark, run_dir(spark, "schedule"))
    pipeline.seed_raw(spark, layers["raw"], _raws(spark, source_dir))
    scoped = L.run_scope(_read(spark, source_dir, "landed_responses"), competition_id, season_start, season_end, matchweeks)
    return pipeline.scheduled_refresh(spark, scoped, layers, stamps)


def load_rollback(spark: SparkSession, source_dir: str, bad_from: str = "2025-12-01 00:00:00", bad_until: str = "2026-01-01 00:00:00") -> DataFrame:
    """Faulty loads taken out of tables that begin with the given history; the keys whose current data changed."""
    layers = pipeline.create_layers(spark, run_dir(spark, "rollback"))
    pipeline.seed_raw(spark, layers["raw"], _raws(spark, source_dir))
    return rollback.load_rollback(spark, layers, bad_from, bad_until)


def refetch_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests to send again, because no response to them brought any rows."""
    return coverage.refetch_list(_read(spark, source_dir, "landed_responses"))


def fixture_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixtures that are missing or doubled in the current matches."""
    return coverage.fixture_check(_read(spark, source_dir, "landed_responses"), _read(spark, source_dir, "raw_matches"))


def goal_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attack and defence strength of every team per season, fitted to all scorelines."""
    return goal_model.goal_ratings(_outcomes(spark, source_dir))


def season_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team's expected points and its chances of finishing its league first or last."""
    return forecast.season_forecast(_stg_matches(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good forecasts of every past matchweek would have been, beside plain result frequencies."""
    return forecast.forecast_backtest(_outcomes(spark, source_dir))


def match_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """League and competition of every current match, which the stored matches don't name."""
    return leagues.match_competitions(_read(spark, source_dir, "landed_responses"), _stg_matches(spark, source_dir))


def title_decided(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each league's title was out of every other team's reach, and whose it was."""
    return leagues.title_decided(_stg_matches(spark, source_dir))


def payload_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and JSON types that the feeds really send, to notice when they change."""
    return preview.payload_paths(_read(spark, source_dir, "landed_responses"))


def load_preview(spark: SparkSession, source_dir: str, loaded_at: str | datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Matches that the next load would add or change; nothing is written."""
    return preview.load_preview(_read(spark, source_dir, "landed_responses"), _read(spark, source_dir, "raw_matches"), loaded_at)


def fixture_congestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's matches in the week before every match, and its hours of rest."""
    return calendar.fixture_congestion(_stg_matches(spark, source_dir))


def squad_at_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """The squad that each side had when its match kicked off."""
    return calendar.squad_at_kickoff(_stg_matches(spark, source_dir), _read(spark, source_dir, "raw_players"))


def matches_current_merge(spark: SparkSession, source_dir: str, batches: int = 3) -> DataFrame:
    """Current-state matches table kept by merging loads into a stored table."""
    store = merge.VersionedStore(spark, f"{run_dir(spark, 'matches-merge')}/current_matches", schemas.RAW_MATCHES)
    raw = _read(spark, source_dir, "raw_matches")
    return merge.apply_loads(spark, raw, store, merge.upsert_by_key(staging.MATCH_KEYS), batches)


def squad_current_merge(spark: SparkSession, source_dir: str, batches: int = 3) -> DataFrame:
    """Current squads kept by replacing each team-season's squad per load."""
    store = merge.VersionedStore(spark, f"{run_dir(spark, 'squad-merge')}/current_squads", schemas.RAW_PLAYERS)
    raw = _read(spark, source_dir, "raw_players")
    return merge.apply_loads(spark, raw, store, merge.replace_groups(staging.TEAM_KEYS), batches)


def ingest_resume(spark: SparkSession, source_dir: str, restarts: int = 2) -> DataFrame:
    """Streamed ingest of landed matches payloads, run and restarted; rows appended."""
    apply_required_conf(spark)
    root = run_dir(spark, "ingest-stream")
    for _ in range(restarts):
        stream_ingest.run_ingest(spark, source_dir, root)
    return stream_ingest.appended_rows(spark, root)


def live_match_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest state of each match maintained from raw rows read as a stream."""
    apply_required_conf(spark)
    root = run_dir(spark, "live-state")
    live.run_match_state(spark, source_dir, root)
    return live.match_state(spark, root)


def live_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """League table kept up to date from raw match rows read as a stream."""
    apply_required_conf(spark)
    root = run_dir(spark, "live-standings")
    live.run_live_standings(spark, source_dir, root)
    return live.live_standings(spark, root)


def silent_matches(spark: SparkSession, source_dir: str, silence_minutes: int = 30) -> DataFrame:
    """Matches under way that stopped sending updates, found while raw rows arrive as a stream."""
    apply_required_conf(spark)
    root = run_dir(spark, "silences")
    silence.run_silence_alerts(spark, source_dir, root, silence_minutes)
    return silence.silent_matches(spark, root)


# ---- building blocks, each runnable on its own ------------------------------

def json_payload_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed response with its parsed top level: whether the body is a
    usable JSON object, the reason if not, and the record array as text."""
    parsed = L.parse_envelope(_read(spark, source_dir, "landed_responses"))
    return parsed.select(
        "response_id", "feed", "season_id", "http_status",
        F.col("reason").isNull().alias("usable"), "reason",
        F.coalesce(F.col("envelope.data"), F.col("envelope.players")).alias("records"),
    )


def table_scan(spark: SparkSession, source_dir: str, name: str = "raw_matches") -> DataFrame:
    """A whole raw table, read with its declared schema."""
    return _read(spark, source_dir, name)


def publish_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_matches rebuilt as a stored table beside the standings, read back."""
    layers = pipeline.lasting_layers(spark, source_dir)
    return spark.table(tables.publish_table(_stg_matches(spark, source_dir), layers["marts"], "stg_matches"))


def batch_stamp(spark: SparkSession, source_dir: str, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Rows of the three flattened extracts per stamp: one run, one stamp."""
    landed = _read(spark, source_dir, "landed_responses")
    extracts = {
        "raw_teams": L.flatten_teams(landed, loaded_at),
        "raw_players": L.flatten_squads(L.squad_scope(landed), loaded_at),
        "raw_matches": L.flatten_matches(landed, loaded_at),
    }
    counted = [df.groupBy("loaded_at").count().select(F.lit(t).alias("table_name"), "loaded_at", F.col("count").alias("rows"))
               for t, df in extracts.items()]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def mask_unfinished_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened match rows with final scores only where the period is FullTime."""
    return L.flatten_matches(_read(spark, source_dir, "landed_responses")).select(
        "match_id", "season_id", "status", "home_score_ht", "home_score", "away_score_ht", "away_score"
    )


def finished_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current matches whose status is exactly FullTime."""
    return staging.finished(_stg_matches(spark, source_dir))


def standings_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away records added into totals and goal differences."""
    return standings.fact_standings(_read(spark, source_dir, "raw_matches"))


def home_away_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away records side by side, matched on team id and season."""
    table = standings.fact_standings(_read(spark, source_dir, "raw_matches"))
    return table.select(
        "season_id", "team_id", "team_name", "total_home_games", "total_home_points", "total_away_games",
        "total_away_points", "loaded_at",
    )


def latest_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest raw row per (match_id, season_id), raw layout."""
    return staging.current_matches(_read(spark, source_dir, "raw_matches"))


def latest_snapshot_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the newest squad load per (team_id, season_id), raw layout."""
    return staging.current_squads(_read(spark, source_dir, "raw_players"))


def standings_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The league table in its published order."""
    return standings.standings_order(standings.fact_standings(_read(spark, source_dir, "raw_matches")))


def teams_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current teams sorted by name, then season, NULLs last."""
    return _stg_teams(spark, source_dir).orderBy(F.col("team_name").asc_nulls_last(), F.col("season_id").asc_nulls_last())


def union_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored team history and a new teams extract stacked by column name,
    duplicates kept; the extract has no stamp until it is loaded."""
    history_rows = _read(spark, source_dir, "raw_teams")
    extract = L.flatten_teams(_read(spark, source_dir, "landed_responses"), None)
    return history_rows.unionByName(extract, allowMissingColumns=True)


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate key of every distinct (match_id, season_id) in raw_matches."""
    from touchline.functions.columns import surrogate_key as key

    raw = _read(spark, source_dir, "raw_matches").select("match_id", "season_id").distinct()
    return raw.select("match_id", "season_id", key("match_id", "season_id").alias("match_season_id"))


def scalar_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging's text and integer casts of the current matches."""
    return _stg_matches(spark, source_dir).select(
        "match_id", "season_id", "matchweek", "home_score_halftime", "home_score_final", "home_redcards",
        "away_score_halftime", "away_score_final", "away_redcards", "attendance",
    )


def temporal_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging's date casts of the current squads: birth and joining dates."""
    return _stg_squad(spark, source_dir).select("season_id", "team_id", "player_id", "birth_date", "joined_club")


def audit_timestamp(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current teams with their load stamp and build stamp."""
    return _stg_teams(spark, source_dir, as_of).select("team_season_id", "loaded_at", "created_at")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tested key values seen more than once in each staging model, with counts."""
    from touchline.plans.quality import check_unique as unique

    checks = [
        unique(_stg_matches(spark, source_dir), "match_id").select(F.lit("stg_matches").alias("model"), F.col("match_id").alias("value"), "count"),
        unique(_stg_teams(spark, source_dir), "team_season_id").select(F.lit("stg_teams").alias("model"), F.col("team_season_id").alias("value"), "count"),
        unique(_stg_squad(spark, source_dir), "player_season_team_id").select(
            F.lit("stg_team_squad").alias("model"), F.col("player_season_team_id").alias("value"), "count"),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current squad rows whose surrogate key is NULL because a part is NULL."""
    from touchline.plans.quality import check_not_null as not_null

    return not_null(_stg_squad(spark, source_dir), "player_season_team_id")
