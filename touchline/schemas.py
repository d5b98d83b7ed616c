"""Declared schemas of landed responses and raw tables; no layer infers its schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

LANDED_RESPONSES = _struct(
    ("response_id", L),
    ("feed", S),
    ("competition_id", I),
    ("season_id", L),
    ("team_id", S),
    ("matchweek", I),
    ("http_status", I),
    ("body", S),
    ("fetched_at", TS),
)

RAW_TEAMS = _struct(
    ("team_id", S),
    ("season_id", L),
    ("team_name", S),
    ("short_name", S),
    ("abbreviation", S),
    ("stadium_name", S),
    ("city", S),
    ("capacity", D),
    ("country", S),
    ("loaded_at", TS),
)

RAW_PLAYERS = _struct(
    ("team_id", S),
    ("season_id", L),
    ("team_name", S),
    ("player_id", S),
    ("display_name", S),
    ("first_name", S),
    ("last_name", S),
    ("position", S),
    ("shirt_num", D),
    ("birth_date", S),
    ("joined_club", S),
    ("nationality", S),
    ("height_cm", D),
    ("weight_kg", D),
    ("preferred_foot", S),
    ("is_loan", I),
    ("loaded_at", TS),
)

RAW_MATCHES = _struct(
    ("match_id", S),
    ("season_id", L),
    ("matchweek", L),
    ("kickoff", S),
    ("status", S),
    ("result_type", S),
    ("ground", S),
    ("home_team", S),
    ("home_team_id", S),
    ("home_abbr", S),
    ("home_score_ht", D),
    ("home_score", D),
    ("home_redcard", D),
    ("away_team", S),
    ("away_team_id", S),
    ("away_abbr", S),
    ("away_score_ht", D),
    ("away_score", D),
    ("away_redcard", D),
    ("attendance", D),
    ("loaded_at", TS),
)

RAW_SCHEMAS = {"raw_teams": RAW_TEAMS, "raw_players": RAW_PLAYERS, "raw_matches": RAW_MATCHES}

QUARANTINE = _struct(("response_id", L), ("feed", S), ("http_status", I), ("reason", S))
