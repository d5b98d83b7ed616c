"""Scalar column expressions, all built-in and JVM-side.

Each function exists both as a Column builder and as SQL text where a
persistent view needs the same expression.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-10 00:00:00"
DEFAULT_LOADED_AT = "2026-01-10 00:00:00"


def surrogate_key(*cols: str) -> Column:
    """Lowercase MD5 hex of the parts' texts joined with no separator.

    A NULL part gives a NULL key (``concat`` propagates NULL). Parts are cast
    to text first, so a BIGINT season renders as decimal digits.
    """
    return F.md5(F.concat(*[F.col(c).cast("string") for c in cols]))


def surrogate_key_sql(*cols: str) -> str:
    return "md5(" + " || ".join(f"cast({c} as string)" for c in cols) + ")"


def round_int(col: str | Column) -> Column:
    """Round half to even, then cast to int; NaN or out of range raises under ANSI."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("int")


def round_int_sql(col: str) -> str:
    return f"cast(bround({col}, 0) as int)"


# Whole dates, and dates with a time of day; casts alone also accept a bare year.
# The end of the text is written as "no character follows", since "$" also matches before a last line break.
DATE_FORM = "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![^-]|-)"
KICKOFF_FORM = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def strict_cast_sql(col: str, form: str, kind: str) -> str:
    """Cast text to a date or timestamp; text of another form raises under ANSI like any invalid value."""
    return f"cast(if({col} rlike '{form}', {col}, concat('not complete: ', {col})) as {kind})"


def _literal_text(value: str | datetime) -> str:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return value


def as_of_timestamp(as_of: str | datetime = DEFAULT_AS_OF) -> Column:
    """The audit stamp ``created_at``: a constant instant, read as UTC when
    given without a zone, so every row of a build carries the same value."""
    moment = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment).cast("timestamp")


def run_stamp(loaded_at: str | datetime = DEFAULT_LOADED_AT) -> Column:
    """The zone-less stamp every row of one ingest run carries."""
    return F.lit(_literal_text(loaded_at)).cast("timestamp_ntz")


def home_outcome(home: Column, away: Column) -> Column:
    """W, D or L for the home side; anything but a win or a draw, NULL scores
    included, is a home loss."""
    return F.when(home > away, "W").when(home == away, "D").otherwise("L")


def away_outcome(home: Column, away: Column) -> Column:
    """W, D or L for the away side, the mirror of ``home_outcome``: a NULL score
    is an away win."""
    return F.when(home > away, "L").when(home == away, "D").otherwise("W")


def points_of(outcome: Column) -> Column:
    return F.when(outcome == "W", 3).when(outcome == "D", 1).otherwise(0)
