"""Sharding along a Hilbert curve.

Several metadata columns are quantised into a grid, the grid's cells are numbered
along a Hilbert curve, and the rows in curve order are cut into runs of equal
count. Neighbours on the curve are neighbours in every dimension, so each shard
covers a small box of the metadata space, and a filter on any of the columns can
skip most shards by their minimum and maximum.

Null has a level of its own after all others. Rows of one cell are ordered by a
hash of their id and text, which spreads groups of copies evenly.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import packed, unpacked
from touchline.llm.running import with_position


def curve_place(levels: Sequence[int], bits: int) -> int:
    """Place on the Hilbert curve of the grid cell with these levels, each below 2 ** bits.

    From the highest bit down, the exchanges and inversions that make up the curve
    are undone; what remains is a Gray code.
    """
    axes = list(levels)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, level in enumerate(axes):
            if level >> bit & 1:
                axes[0] ^= low
            else:
                swapped = (axes[0] ^ level) & low
                axes[0] ^= swapped
                axes[i] ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = 0
    for bit in range(bits - 1, 0, -1):
        if axes[-1] >> bit & 1:
            turn ^= (1 << bit) - 1
    place = 0
    for bit in range(bits - 1, -1, -1):
        for level in axes:
            place = place << 1 | (level ^ turn) >> bit & 1
    return place


def curve(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """(cell, place) for every cell of the grid; ``cell`` packs the levels, the first one highest.

    The table has 2 ** (dimensions * bits) rows, whatever the data's size.
    """
    places = [curve_place(levels, bits) for levels in product(range(1 << bits), repeat=dimensions)]
    return spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(places)), "array<long>")).alias("cell", "place"))


def levels_by_count(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Each value of a column with a level, in the values' order, so that levels hold about equally many rows.

    One row per distinct value is ordered at once: meant for columns such as a
    language or a source, not for ids.
    """
    counts = df.groupBy(column).count()
    before = F.sum("count").over(Window.orderBy(F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1))
    share = F.coalesce(before, F.lit(0)) / F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(column).alias("value"), F.floor(share * (1 << bits)).alias("level"))


def level_by_magnitude(value: Column, bits: int) -> Column:
    """A level for a non-negative number by its power of two; the last level is open-ended and also takes null."""
    power = F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))
    return F.coalesce(F.least(power, F.lit((1 << bits) - 1)), F.lit((1 << bits) - 1)).cast("long")


def with_curve_place(df: DataFrame, values: Sequence[str], magnitudes: Sequence[str], bits: int = 4, into: str = "curve_place") -> DataFrame:
    """Add each row's place on the curve through ``values`` (levels by count) and ``magnitudes`` (by power of two)."""
    held = packed(df, *[F.col(c).alias(f"value{i}") for i, c in enumerate(values)], *[level_by_magnitude(F.col(c), bits).alias(f"magnitude{i}") for i, c in enumerate(magnitudes)])
    for i, column in enumerate(values):
        table = levels_by_count(df, column, bits).withColumnsRenamed({"value": f"of_value{i}", "level": f"level{i}"})
        held = held.join(table, F.col(f"value{i}").eqNullSafe(F.col(f"of_value{i}")), "left")
    levels = [f"level{i}" for i in range(len(values))] + [f"magnitude{i}" for i in range(len(magnitudes))]
    cell = F.lit(0).cast("long")
    for level in levels:
        cell = cell * (1 << bits) + F.col(level)
    places = curve(df.sparkSession, len(levels), bits)
    return unpacked(held.withColumn("cell", cell).join(F.broadcast(places), "cell"), **{into: "place"})


def with_shards(df: DataFrame, order: Column, shards: int = 8, place: str = "curve_place") -> DataFrame:
    """Cut the rows, in curve order, into ``shards`` runs whose counts differ by one at most.

    Adds ``shard`` and ``slot``, the row's number within its shard, both from 0.
    ``order`` is a hash that orders the rows of one cell.
    """
    held = packed(df, F.col(place).alias("place"), order.alias("order"))
    by_place = df.groupBy(place).agg(F.count("*").alias("_rows"))  # a bounded number of places
    earlier = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    starts = by_place.select(F.col(place).alias("of_place"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("before"), F.sum("_rows").over(Window.partitionBy()).alias("total"))
    numbered = with_position(held, ["place"], F.col("order"), F.lit(1)).join(F.broadcast(starts), F.col("place") == F.col("of_place"))
    ranked = numbered.withColumn("rank", F.col("before") + F.col("position"))
    ranked = ranked.withColumn("shard", F.expr(f"rank * {shards} div total").cast("int"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return unpacked(ranked, shard="shard", slot=F.col("rank") - first)
