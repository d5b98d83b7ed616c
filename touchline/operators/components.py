"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import shared_dir


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until all components are stars. That takes
    about log2(longest path) rounds and stops only when nothing changes. Null ends
    and self-links join nothing.
    """
    shared_dir(links.sparkSession)  # checkpoints need a folder
    a, b = F.col("a"), F.col("b")
    current = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    nodes = current.select("a").union(current.select("b")).distinct().withColumnRenamed("a", "node")
    current, seen = current.where(a != b), None
    while True:
        both = current.union(current.select("b", "a"))
        large = both.join(_lowest(both), "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).where(a != b).distinct()
        small = large.join(_lowest(large), "a")
        star = small.select(b.alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b"))).where(a != b).distinct()
        current = star.checkpoint()
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("b", "a"), 24))).first()
        if state == seen:
            return nodes.join(current.select(a.alias("node"), b.alias("component")), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        seen = state
