"""From raw documents to a sharded training corpus.

Each stage takes the documents that the one before kept and decides over all of
them; ``run`` writes every stage's result to the shared checkpoint folder, so a
lost executor repeats a stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import decontaminate, hilbert, quality
from touchline.llm.common import packed, row_key, stored, unpacked
from touchline.llm.jobs import mixed
from touchline.llm.near_duplicates import without_near_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted vote of the quality rules calls good."""
    # Stored, because every rule would otherwise compute the signals it reads anew.
    signals = stored(quality.with_signals(packed(docs, "text")).drop("text"), "quality-signals")
    return unpacked(quality.with_verdict(signals, quality.fit(signals)).where("good"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    hits = decontaminate.phrase_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = stored(hits.select(F.col("key").alias("_key")).distinct(), "contaminated")
    return unpacked(packed(docs, row_key(docs).alias("_key")).join(found, "_key", "left_anti"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them.

    A document of which the mix takes a part is kept or left whole, with the part's
    share as its chance, seeded by its key.
    """
    # Rows with the same id and text share a key, but each has a share of its own in the mix.
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_order"))
    dealt = stored(mixed(docs).select("_key", "size", "taken", (-F.col("taken")).alias("_order")).where("size > 0"), "mix").withColumn("_nth", nth)
    chance = F.pmod(F.xxhash64(F.lit(11), "_key", "_nth"), F.lit(1_000_000)) / 1_000_000
    dealt = dealt.select("_key", "_nth", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("_times")).where("_times > 0")
    held = packed(docs, row_key(docs).alias("_key")).withColumn("_order", F.xxhash64("row"))
    joined = held.select("row", "_key", nth.alias("_nth")).join(dealt, ["_key", "_nth"])
    return unpacked(joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))))


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their place in it, along a curve through source, language and size."""
    # Rows get a number first, so that only narrow rows are ordered and the documents are shuffled once, to join their
    # places. Those grow with the documents, so they are never broadcast.
    numbered = stored(packed(docs, F.xxhash64(*docs.columns).alias("_order"), F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    size = F.octet_length(F.coalesce("row.text", F.lit(""))).alias("size")
    narrow = stored(numbered.select("_row", "_order", "row.source", "row.lang", size), "document-places")
    sharded = hilbert.with_shards(hilbert.with_curve_place(narrow, ["source", "lang"], ["size"]), F.col("_order"))
    places = stored(sharded.select("_row", "curve_place", "shard", "slot"), "places")
    return unpacked(numbered.select("row", "_row").join(places.hint("merge"), "_row"), curve_place="curve_place", shard="shard", slot="slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
