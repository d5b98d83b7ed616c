"""Merkle manifest of a table, and proofs that rows belong to it.

Rows are leaves, each with a digest of its content. Every group of rows is a tree
of its own, whose leaves stand in a given order; the trees' roots, in the order of
their groups, are the leaves of one more tree, whose root stands for the table. A
node's digest is that of its children's digests, ``FANOUT`` at most, one after the
other. A tree of one leaf is that leaf.

The manifest is a content-addressed graph: one record per node gives the children
that its digest stands for. A proof is read off by descending from the root: a
leaf's place in its tree, written in base ``FANOUT``, says which child to follow at
each level, and the children left aside are the proof. All requested leaves descend
together, each node once, so the root is no hot spot; paths are turned round at the
end, because a proof is folded from the leaf upwards.

Null values and groups are values of their own, before all others. Repeated rows are
separate leaves. An empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import packed, stored

#: Children of a node, a power of two.
FANOUT, _DIGIT_BITS = 16, 4
_TOP = -1  # the tree of the trees' roots


@dataclass(frozen=True)
class Manifest:
    """``leaves``: (tree, rank, leaf, row) for every row; ``records``: (digest, children) for every
    inner node; ``trees``: (tree, size, subroot) for every group; ``root``: digest of the table."""

    leaves: DataFrame
    records: DataFrame
    trees: DataFrame
    root: str | None


def digest_of(*columns: Column) -> Column:
    """SHA-256 of several values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, a row's place in its tree from 0 on, and ``size``, the tree's number of rows.

    Tasks hold ranges of the order, so one tree may spread over all of them.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id())
    dealt = stored(dealt.withColumn("part", F.shiftright("at", 33)), "ordered-leaves")
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(starts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _folded(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Roots (tree, digest) of the trees over ``nodes`` (tree, size, rank, digest), and the records of every level."""
    roots, records = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        if largest == 1:
            return reduce(DataFrame.union, roots), records
        above = nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.shiftright("rank", _DIGIT_BITS).alias("rank"))
        children = above.agg(F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("place"), "digest"))), lambda child: child["digest"]).alias("children"))
        nodes = stored(children.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-nodes")
        records.append(nodes.select("digest", "children"))
        largest = -(-largest // FANOUT)


def build(rows: DataFrame, leaf: Column, group: str, *order: str) -> Manifest:
    """Manifest of all rows: a tree per value of ``group``, leaves by ``order`` and, among equals, by digest."""
    leaves = stored(packed(rows, F.col(group).alias("group"), leaf.alias("leaf"), *[F.col(name).alias(f"order{i}") for i, name in enumerate(order)]), "leaves")
    groups = _ranked(leaves.select(F.lit(_TOP).cast("long").alias("tree"), "group").distinct(), "group")
    groups = stored(groups.select(F.col("group").alias("of"), F.col("rank").alias("number")), "groups")
    in_trees = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).withColumn("tree", F.col("number")).drop("group", "of", "number")
    ranked = stored(_ranked(in_trees, *[f"order{i}" for i in range(len(order))], "leaf").select("tree", "size", "rank", "leaf", "row"), "ranked-leaves")
    subroots, records = _folded(ranked.select("tree", "size", "rank", F.col("leaf").alias("digest")))
    sizes = ranked.groupBy("tree").agg(F.first("size").alias("size"))
    trees = stored(subroots.withColumnRenamed("digest", "subroot").join(sizes, "tree"), "subroots")
    top = trees.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), F.col("tree").alias("rank"), F.col("subroot").alias("digest"))
    roots, more = _folded(top)
    root = roots.first()
    every = [*records, *more] or [ranked.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)]
    return Manifest(ranked, stored(reduce(DataFrame.union, every).dropDuplicates(["digest"]), "manifest"), trees, root and root["digest"])


def _height(size: Column) -> Column:
    """Levels above the leaves: how many digits their places have."""
    return F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0)


def _sides(children: Column, digit: Column) -> Column:
    """The children before and after the one that is followed."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def _descend(starts: DataFrame, wanted: DataFrame, records: DataFrame) -> DataFrame:
    """(tree, prefix, children, path) for the lowest inner node above each wanted leaf.

    ``starts`` has (tree, size, digest, path) for the trees' roots, ``wanted`` (tree, rank).
    A tree of one leaf gives that leaf's digest and no children.
    """
    level = wanted.select("tree", F.lit(0).alias("height"), F.col("rank").alias("prefix"))
    asked, tallest = [], starts.agg(F.max(_height(F.col("size")))).first()[0] or 0
    for height in range(1, tallest):
        level = stored(level.select("tree", F.lit(height).alias("height"), F.shiftright("prefix", _DIGIT_BITS).alias("prefix")).distinct(), "requests")
        asked.append(level)
    at = starts.select("tree", _height(F.col("size")).alias("height"), F.lit(0).cast("long").alias("prefix"), "digest", "path")
    lowest = []
    for height in range(tallest, 0, -1):
        known = at.join(records, "digest", "left")
        lowest.append(known.where("height < 2").select("tree", "prefix", F.when(F.col("height") == 1, F.col("children")).alias("children"), "path"))
        if height > 1:
            followed = known.where("height > 1").select("tree", "height", "prefix", "children", "path", F.posexplode("children").alias("digit", "digest"))
            below = followed.select(
                "tree", (F.col("height") - 1).alias("height"), (F.shiftleft("prefix", _DIGIT_BITS) + F.col("digit")).alias("prefix"), "digest",
                F.concat("path", F.array(_sides(F.col("children"), F.col("digit")))).alias("path"),
            )
            at = stored(below.join(reduce(DataFrame.union, asked), ["tree", "height", "prefix"], "left_semi").select(*at.columns), "descent")
    return reduce(DataFrame.union, lowest) if lowest else at.select("tree", "prefix", F.lit(None).cast("array<string>").alias("children"), "path")


def _with_path(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``path`` to (tree, rank, ...): what was left aside on the way from the root, top level first."""
    nodes = nodes.select(F.col("tree").alias("of"), "prefix", "children", "path")
    joined = requests.join(nodes, (F.col("tree") == F.col("of")) & (F.shiftright("rank", _DIGIT_BITS) == F.col("prefix")))
    digit = F.col("rank").bitwiseAND(FANOUT - 1).cast("int")
    last = F.when(F.col("children").isNull(), F.array().cast("array<struct<before:string,after:string>>")).otherwise(F.array(_sides(F.col("children"), digit)))
    return joined.withColumn("path", F.concat("path", last)).drop("of", "prefix", "children")


def with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to requested leaves, which are rows of ``manifest.leaves``.

    ``proof`` lists, from the leaf's level upwards, the digests ``before`` and ``after`` the
    leaf's own line, each as one text.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    trees = manifest.trees.join(requests.select("tree").distinct(), "tree", "left_semi")
    top = manifest.trees.agg(F.lit(_TOP).cast("long").alias("tree"), F.count("*").alias("size"), F.lit(manifest.root).alias("digest"), none.alias("path"))
    wanted = trees.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("rank"), "size", "subroot")
    starts = _with_path(wanted, _descend(top, wanted.select("tree", "rank"), manifest.records))
    starts = stored(starts.select(F.col("rank").alias("tree"), "size", F.col("subroot").alias("digest"), "path"), "subroot-paths")
    nodes = stored(_descend(starts, requests.select("tree", "rank"), manifest.records), "lowest-nodes")
    found = _with_path(requests, nodes).withColumn("proof", F.reverse("path")).drop("path")
    return found.join(manifest.trees.select("tree", "subroot"), "tree")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)
