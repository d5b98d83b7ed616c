"""Staging models: the current, typed and keyed state of each raw table.

Each projection is kept as SQL expression text so that the same definition
serves ``selectExpr`` on a DataFrame and a persistent view in the catalog.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import DATE_FORM, DEFAULT_AS_OF, KICKOFF_FORM, as_of_timestamp, round_int_sql, strict_cast_sql, surrogate_key_sql
from touchline.operators.dedup import (
    latest_row_per_key,
    latest_row_per_key_sql,
    latest_snapshot_per_group,
    latest_snapshot_per_group_sql,
)

MATCH_KEYS = ("match_id", "season_id")
TEAM_KEYS = ("team_id", "season_id")

MATCHES_PROJECTION = [
    f"{surrogate_key_sql('match_id', 'season_id')} AS match_season_id",
    "match_id",
    "cast(season_id as string) AS season_id",
    "cast(matchweek as int) AS matchweek",
    f"{strict_cast_sql('kickoff', KICKOFF_FORM, 'timestamp_ntz')} AS kickoff_at",
    "status",
    "result_type",
    "ground",
    "home_team",
    "home_team_id",
    f"{round_int_sql('home_score_ht')} AS home_score_halftime",
    f"{round_int_sql('home_score')} AS home_score_final",
    f"{round_int_sql('home_redcard')} AS home_redcards",
    "away_team",
    "away_team_id",
    f"{round_int_sql('away_score_ht')} AS away_score_halftime",
    f"{round_int_sql('away_score')} AS away_score_final",
    f"{round_int_sql('away_redcard')} AS away_redcards",
    f"{round_int_sql('attendance')} AS attendance",
    "loaded_at",
]

TEAMS_PROJECTION = [
    f"{surrogate_key_sql('team_id', 'season_id')} AS team_season_id",
    "team_id",
    "cast(season_id as string) AS season_id",
    "team_name",
    "short_name",
    "abbreviation",
    "stadium_name",
    "city",
    f"{round_int_sql('capacity')} AS capacity",
    "country",
    "loaded_at",
]

SQUAD_PROJECTION = [
    f"{surrogate_key_sql('player_id', 'season_id', 'team_id')} AS player_season_team_id",
    "cast(season_id as string) AS season_id",
    "team_id",
    "player_id",
    "display_name",
    "first_name",
    "last_name",
    "position",
    f"{round_int_sql('shirt_num')} AS shirt_num",
    f"{strict_cast_sql('birth_date', DATE_FORM, 'date')} AS birth_date",
    f"{strict_cast_sql('joined_club', DATE_FORM, 'date')} AS joined_club",
    "nationality",
    "cast(height_cm as double) AS height_cm",
    "cast(weight_kg as double) AS weight_kg",
    "preferred_foot",
    "cast(is_loan as int) AS is_loan",
    "loaded_at",
]


def current_matches(raw_matches: DataFrame) -> DataFrame:
    """Current raw row per (match_id, season_id), in raw column layout."""
    return latest_row_per_key(raw_matches, MATCH_KEYS)


def current_teams(raw_teams: DataFrame) -> DataFrame:
    return latest_row_per_key(raw_teams, TEAM_KEYS)


def current_squads(raw_players: DataFrame) -> DataFrame:
    """Every row of the newest squad load per (team_id, season_id), raw layout."""
    return latest_snapshot_per_group(raw_players, TEAM_KEYS)


def _typed(df: DataFrame, projection: list[str], as_of: str | datetime) -> DataFrame:
    return df.selectExpr(*projection).withColumn("created_at", as_of_timestamp(as_of))


def stg_matches(raw_matches: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current state of each match per season, renamed, typed and keyed."""
    return typed_matches(current_matches(raw_matches), as_of)


def typed_matches(current: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """``stg_matches`` from rows that ``current_matches`` has found already."""
    return _typed(current, MATCHES_PROJECTION, as_of)


def stg_teams(raw_teams: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current team and stadium row per team and season, typed and keyed."""
    return _typed(current_teams(raw_teams), TEAMS_PROJECTION, as_of)


def stg_team_squad(raw_players: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current squad per team and season, typed and keyed; team_name dropped."""
    return _typed(current_squads(raw_players), SQUAD_PROJECTION, as_of)


def view_sql(model: str, source: str) -> str:
    """SQL text of a staging model over the catalog table ``source``.

    ``created_at`` is the time the view is read, as a view is evaluated anew
    on every read.
    """
    if model == "stg_matches":
        inner = latest_row_per_key_sql(schemas.RAW_MATCHES.fieldNames(), MATCH_KEYS, source)
        projection = MATCHES_PROJECTION
    elif model == "stg_teams":
        inner = latest_row_per_key_sql(schemas.RAW_TEAMS.fieldNames(), TEAM_KEYS, source)
        projection = TEAMS_PROJECTION
    elif model == "stg_team_squad":
        inner = latest_snapshot_per_group_sql(schemas.RAW_PLAYERS.fieldNames(), TEAM_KEYS, source)
        projection = SQUAD_PROJECTION
    else:
        raise ValueError(f"unknown staging model {model!r}")
    return f"SELECT {', '.join(projection)}, current_timestamp() AS created_at FROM ({inner}) AS current_rows"


def finished(stg: DataFrame) -> DataFrame:
    """Matches whose status is exactly FullTime; result_type is ignored.

    Always applied after dedup: filtering raw rows first would revive a
    superseded result.
    """
    return stg.where(F.col("status") == "FullTime")
