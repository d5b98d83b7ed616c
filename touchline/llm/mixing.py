"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target size from its weight. The mix is then dealt out in
equal blocks of words: the next block goes to the source with the highest
quotient target / (2 * blocks so far + 1), which turns real-valued targets into
whole quotas without favouring large or small sources. A source's documents lie
on a line in seeded order, the line is cut into blocks, and a seeded rule picks
as many blocks as the quota says, every block once before any is taken twice.

Sizes are counted in words; null or empty texts have none and are never taken.
Documents without a source form a source of their own. Repeated rows are
separate documents. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import packed, unpacked
from touchline.llm.running import with_position

#: Words in a block, and shards of the mix that all get the same quotas.
BLOCK_WORDS, MIX_SHARDS = 16, 4

# Multipliers that visit every block of a source once, in scattered order; one of them is coprime to any realistic count.
_STEPS = (1_000_003, 999_983)


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    Together the targets make ``share`` times the total size. No target exceeds
    ``most`` times its source; the excess goes to the others by weight, until none
    is above. Sources are ordered by how soon they fill up, which gives the level
    at which filling ends without repeating the division.
    """
    cap = F.col("source_size") * F.lit(most)
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    filled = sources.withColumns({"_place": F.row_number().over(by_fill), "_level": left / weight_left, "_cap": cap})
    first_open = F.min(F.when(F.col("_cap") / F.col("weight") > F.col("_level"), F.struct("_place", "_level"))).over(everything)
    filled = filled.withColumn("_final", first_open["_level"])
    return filled.select(*sources.columns, F.coalesce(F.least("_cap", F.col("_final") * F.col("weight")), "_cap").alias("target"))


def quotas(wanted: DataFrame, block_words: int = BLOCK_WORDS, shards: int = MIX_SHARDS) -> DataFrame:
    """Add ``quota``, the blocks of each source in one shard of the mix, to a table with ``source`` and ``target``.

    Rounded shares are right but for at most half a seat per source, so only the
    quotients around the cut are compared.
    """
    everything = Window.partitionBy()
    share = F.coalesce(F.try_divide("target", F.sum("target").over(everything)), F.lit(0.0))
    seats = wanted.withColumn("_share", share).withColumn("_seats", F.round(F.sum("target").over(everything) / (block_words * shards)).cast("long"))
    # Below the rounded share by as many seats as could still move; those are then dealt out one by one.
    slack = F.ceil(F.col("_share") * F.count("*").over(everything)) + 2
    seats = seats.withColumn("_slack", slack).withColumn("_sure", F.greatest(F.floor(F.col("_share") * F.col("_seats")) - F.col("_slack"), F.lit(0)))
    open_seats = seats.withColumn("_open", F.col("_seats") - F.sum("_sure").over(everything))
    bids = open_seats.where(F.col("target") > 0).select("source", "target", "_open", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 3 * F.col("_slack") + 3)).alias("_held"))
    order = Window.orderBy((F.col("target") / (2 * F.col("_held") + 1)).desc(), F.col("source").asc_nulls_last(), "_held")
    won = bids.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.col("_open")).groupBy(F.col("source").alias("_source")).count()
    joined = seats.join(won, F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(*wanted.columns, (F.col("_sure") + F.coalesce("count", F.lit(0))).cast("long").alias("quota"))


def _taken(block_words: int) -> Column:
    """Words of a document that lie in picked blocks, each block as often as it is picked."""
    first, last = F.expr(f"position div {block_words}"), F.expr(f"(position + size - 1) div {block_words}")
    step = F.when(F.col("_blocks") % _STEPS[0] != 0, F.lit(_STEPS[0])).otherwise(F.lit(_STEPS[1]))

    def words(block: Column) -> Column:
        inside = F.least((block + 1) * block_words, F.col("position") + F.col("size")) - F.greatest(block * block_words, F.col("position"))
        picked = (block * step + F.col("_shift")) % F.col("_blocks") < F.col("_picked") % F.col("_blocks")
        return inside * (F.floor(F.col("_picked") / F.col("_blocks")) + picked.cast("long"))

    total = F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), lambda seen, block: seen + words(block))
    return F.when(F.col("size") > 0, total).otherwise(F.lit(0)).cast("long")


def mix(sized: DataFrame, weights: DataFrame, order: Column, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``sized`` (with ``source`` and ``size``).

    ``weights`` has (source, weight) for every source; ``order`` is a seeded hash
    that places a document on its source's line. ``taken`` counts the words the mix
    takes of a document, repeats included, and is at most ``most`` times its size.
    """
    sizes = sized.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights, F.col("_source").eqNullSafe(F.col("source"))).select("source", "source_size", "weight")
    dealt = quotas(targets(sources, share, most)).withColumn("_blocks", F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)))
    picked = F.least(F.col("quota") * MIX_SHARDS, F.floor(F.col("_blocks") * most))
    dealt = dealt.withColumn("_picked", picked).withColumn("_shift", F.pmod(F.xxhash64(F.lit(seed), "source"), F.col("_blocks")))
    held = packed(sized, "source", "size", order.alias("order"))
    placed = with_position(held, ["source"], F.col("order"), F.col("size")).withColumnRenamed("source", "_own")
    joined = placed.join(dealt, F.col("_own").eqNullSafe(F.col("source")))
    return unpacked(joined, source_size="source_size", target="target", taken=_taken(BLOCK_WORDS))
