"""Column expressions shared by the models: keys, casts and match outcomes."""

from touchline.functions.columns import (
    as_of_timestamp,
    away_outcome,
    home_outcome,
    points_of,
    round_int,
    run_stamp,
    surrogate_key,
)

__all__ = [
    "as_of_timestamp",
    "away_outcome",
    "home_outcome",
    "points_of",
    "round_int",
    "run_stamp",
    "surrogate_key",
]
