"""Positions in an order that no task has to hold as a whole.

A group's rows are spread over slots by a hash, so that the order within a group
is the order of the slots and, within a slot, that of the hash. Slots are summed
before anything is shuffled, and there are at most ``SLOTS`` of them in a group;
so neither a group with a third of all rows nor the table itself meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import packed, unpacked

SLOTS = 4096


def with_position(df: DataFrame, group: Sequence[str], order: Column, size: Column, into: str = "position") -> DataFrame:
    """Add how much ``size`` stands before each row of its group.

    ``order`` is a 64-bit hash that fixes a row's place; equal hashes may follow
    each other in any order, so they should belong to equal rows. Groups match
    null with null.
    """
    own = [f"group{i}" for i in range(len(group))]
    slotted = packed(df, *[F.col(c).alias(name) for c, name in zip(group, own)], order.alias("order"), size.cast("long").alias("size"))
    slotted = slotted.withColumn("slot", F.pmod(F.shiftright("order", 16), F.lit(SLOTS)))
    by_slot = slotted.groupBy(*own, "slot").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy(*own).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slot.select(*[F.col(c).alias(f"of_{c}") for c in (*own, "slot")], F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in own] + [F.col("slot") == F.col("of_slot")]
    within = Window.partitionBy(*own, "slot").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = slotted.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, same, "left")
    return unpacked(placed, **{into: F.col("start") + F.col("within")})
