"""Comparing each row with the previous row of its key, in time order.

A plain ``lag`` window puts every row of a key into one task. A key that was
polled live can hold a large share of all rows, so the history is cut into
time buckets: ``lag`` runs within each (key, bucket), and the first row of a
bucket takes the last row of the key's previous non-empty bucket, found over a
small frame of one row per (key, bucket). Buckets are hours of the stamp, so
the result is exact and a hot key spreads over as many tasks as it has hours
with loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carried: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` for every column ``c`` in ``carried`` (``order_col``
    included): the values of the row before, within the same key, ordered by
    ``order_col`` ascending with NULL last. Rows must be unique per
    (keys, order_col). ``has_previous`` is false for the first row of a key,
    whose ``previous_`` columns are NULL.
    """
    keys = list(keys)
    bucket = bucket if bucket is not None else F.date_trunc("hour", F.col(order_col))
    cols = [order_col] + [c for c in carried if c != order_col]
    staged = df.withColumn("_bucket", bucket)
    order = F.col(order_col).asc_nulls_last()
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    prev_struct = F.struct(*[F.col(c) for c in cols])
    staged = staged.withColumn("_prev", F.lag(prev_struct).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    # Last row of each (key, bucket), then the previous bucket's last row.
    tails = staged.groupBy(*keys, "_bucket").agg(
        F.max_by(prev_struct, F.struct(F.col(order_col).isNull(), F.col(order_col))).alias("_tail")
    )
    by_bucket = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_last())
    carry = tails.select(*keys, "_bucket", F.lag("_tail").over(by_bucket).alias("_carry"))
    joined = staged.join(carry, [*[staged[k].eqNullSafe(carry[k]) for k in keys], staged["_bucket"].eqNullSafe(carry["_bucket"])], "left")
    joined = joined.select(staged["*"], carry["_carry"])
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", previous).withColumn("has_previous", F.col("_p").isNotNull())
    for c in cols:
        out = out.withColumn(f"previous_{c}", F.col("_p")[c])
    return out.drop("_bucket", "_prev", "_first", "_carry", "_p")
