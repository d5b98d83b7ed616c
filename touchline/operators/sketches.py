"""Approximate aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of non-NULL ``column`` per group, with exact row counts.

    The sketch merges map-side, so only one small buffer per group and task
    is shuffled however many rows a group holds.
    """
    return df.groupBy(*group).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(f"{column}_approx"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(df: DataFrame, group: Sequence[str], column: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each returned value occurs in the data
    and its rank is within ``n / accuracy`` of the exact rank."""
    return df.where(F.col(column).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(column, list(quantiles), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    Every key is counted. Counts are combined before the shuffle, so a hot key
    crosses it as one row per task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_approx"))
    return counts.where(F.col("rows_approx") > F.lit(share * df.count()))
