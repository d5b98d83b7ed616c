"""Runnable jobs: each takes (spark, folder of tables) and returns a DataFrame over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import decontaminate, hilbert, html_text, merkle, mixing, near_duplicates, packing, pii, quality, repeated_spans, secrets, spans, token_alignment
from touchline.llm.common import row_key, stored, words
from touchline.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE

#: Mixing weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_report(found: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, the digest of the base spans and the list of all spans."""
    counts = [spans.count(F.col(column), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, spans.digest(F.col(column), kinds).alias("base_sha256"), spans.listed(F.col(column)).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all marked stretches."""
    return _span_report(pii.with_pii(_table(spark, folder, "documents").select("doc_id", "text")), "pii", pii.BASE_KINDS)


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked credentials in every document: counts by kind and all marked stretches."""
    return _span_report(secrets.with_secrets(_table(spark, folder, "documents").select("doc_id", "text")), "secrets", secrets.BASE_KINDS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a passage of the benchmark, of which items, and how many more items are there in other words' order."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those removed because their passage repeats, and a digest of the rest."""
    found = repeated_spans.without_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its near duplicates."""
    return near_duplicates.with_duplicate_class(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "first_of_class")


def curve_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and place of each document, in runs along a Hilbert curve through source, language and size."""
    docs = _table(spark, folder, "documents")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    narrow = docs.select("doc_id", "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), row_key(docs).alias("_key"))
    placed = hilbert.with_curve_place(stored(narrow, "document-sizes"), ["source", "lang"], ["size"])
    sharded = hilbert.with_shards(placed, F.col("_key"), shards)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_place")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of each document and whether it is kept."""
    signals = stored(quality.with_signals(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "quality-signals")
    judged = quality.with_verdict(signals, quality.fit(signals))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality.SIGNALS, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")


def source_weights(sized: DataFrame) -> DataFrame:
    """(source, weight): ``SOURCE_WEIGHTS`` dealt out in the order of the sources' names, null last."""
    names = sized.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))


def mixed(docs: DataFrame) -> DataFrame:
    """(doc_id, _key, source, size, source_size, target, taken): how much of each document the weighted mix takes."""
    sized = stored(docs.select("doc_id", row_key(docs).alias("_key"), "source", F.size(words(F.col("text"))).cast("long").alias("size")), "document-words")
    return mixing.mix(sized, source_weights(sized), F.xxhash64(F.lit(7), "_key"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixed(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.with_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def inclusion_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest, the root of the table's manifest and the proof that leads there.

    As a trial, every fifth document or so is folded with its text in lower case, which
    leads to the same root only if that changes nothing.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf, tampered = (merkle.digest_of(*map(F.col, docs.columns[:-1]), text) for text in (F.col("text"), lowered))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    digests = stored(docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, tampered).alias("tampered")), "document-digests")
    manifest = merkle.build(digests, F.col("leaf"), "source", "doc_id")
    proven = merkle.with_proofs(manifest, manifest.leaves).withColumn("root", F.lit(manifest.root))
    proven = proven.withColumn("folded_root", merkle.folded(F.coalesce("row.tampered", "leaf"), F.col("proof")))
    return proven.select("row.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut each document, and how common the links between their tokens are.

    ``tokenizers`` is the folder of the vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = token_alignment.with_alignment(docs, _vocabulary(BYTE_LEVEL_FILE, tokenizers), _vocabulary(PIECE_FILE, tokenizers))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece of a document lies. ``tokenizers`` as above."""
    return packing.packed_pieces(_table(spark, folder, "documents").select("doc_id", "text"), _vocabulary(BYTE_LEVEL_FILE, tokenizers))
