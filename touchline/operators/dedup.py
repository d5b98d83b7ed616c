"""Reducing append-only history to current state.

Two rules are used and must not be confused:

* ``latest_row_per_key`` keeps exactly one row per key, from the newest load,
  breaking ties by the other columns so reruns agree.
* ``latest_snapshot_per_group`` keeps every row of the newest load of a group,
  so a group whose latest load is older than other groups' keeps its rows and
  repeated rows within a load stay repeated.

In both, a NULL stamp counts as the newest. Both are a window with a
``rank-like == 1`` filter, which Spark plans as a WindowGroupLimit on each map
task before the shuffle and again after it: a key that holds a large share of
the rows is cut down to its top row per task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_break(df: DataFrame, keys: Sequence[str], order_col: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in keys and c != order_col]


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per key: greatest ``order_col`` (NULL greatest), then the first
    row with the remaining columns ascending, NULLs first."""
    window = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_first(), *_tie_break(df, keys, order_col))
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def latest_row_per_key_sql(columns: Sequence[str], keys: Sequence[str], source: str, order_col: str = "loaded_at") -> str:
    """SQL text of ``latest_row_per_key`` over the table or view ``source``."""
    order = [f"`{order_col}` DESC NULLS FIRST"] + [
        f"`{c}` ASC NULLS FIRST" for c in columns if c not in keys and c != order_col
    ]
    cols = ", ".join(f"`{c}`" for c in columns)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY "
        + ", ".join(f"`{k}`" for k in keys)
        + f" ORDER BY {', '.join(order)}) AS _rn FROM {source}) WHERE _rn = 1"
    )


def latest_snapshot_per_group(df: DataFrame, group_keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """Every row whose ``order_col`` equals its group's greatest (NULL greatest)."""
    window = Window.partitionBy(*group_keys).orderBy(F.col(order_col).desc_nulls_first())
    return df.withColumn("_rk", F.rank().over(window)).where(F.col("_rk") == 1).drop("_rk")


def latest_snapshot_per_group_sql(
    columns: Sequence[str], group_keys: Sequence[str], source: str, order_col: str = "loaded_at"
) -> str:
    cols = ", ".join(f"`{c}`" for c in columns)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, rank() OVER (PARTITION BY "
        + ", ".join(f"`{k}`" for k in group_keys)
        + f" ORDER BY `{order_col}` DESC NULLS FIRST) AS _rk FROM {source}) WHERE _rk = 1"
    )


def first_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the first with the other columns ascending, NULLs first."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns if c not in keys])
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")
