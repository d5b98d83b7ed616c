"""Near-duplicate texts by consistent weighted sampling.

A text is a weighted set of word shingles, a shingle weighing its count times its
inverse document frequency. Improved consistent weighted sampling draws from such
sets so that two texts draw the same sample with a probability equal to their
weighted Jaccard similarity. Samples are joined into bands; texts that share a
band are candidates, and a candidate counts only after its similarity has been
computed from the two whole texts.

Exact copies (the same words in the same order) are set aside first and rejoin
their text at the end. The others are compared with one text of each band that they
share: the one that shares bands with the most others, such as the original of many
copies. So comparisons grow with the texts and not with the square of a group. Where
a band still holds texts of several classes, its texts draw afresh in longer bands
and more of them, which part what is only somewhat alike and bring together what is
similar, and are compared with the leading text of those.

Null texts and texts without words are like no other text. A text shorter than a
shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import wordhash as wh
from touchline.llm.common import packed, row_key, stored, unpacked
from touchline.operators.components import connected_components

SHINGLE_WORDS, SIMILARITY = 5, 0.8

#: Samples in a band and number of bands, round by round. Of two texts at the threshold, 99 % share a band in each.
ROUNDS = ((3, 12), (6, 16), (9, 32))

#: Shingles in less than this share of all texts weigh the same. Otherwise the many copies of a
#: text would make what they share count for less than the few words in which each differs.
COMMON = 0.1

#: Document frequencies are counted in so many cells of shingles.
FREQUENCY_BITS = 18
_ID_BITS = 44
_TABLE = 1 << 16


def weighted_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: rows, 44-bit shingle ids and counts, by row and id; and a hash of each row's words (0: none)."""
    starts, ends, first = wh.word_spans(data, offsets)
    stretches = wh.Stretches(wh.word_hashes(data, starts, ends))
    rows, lengths = wh.rows_of(first), np.diff(first)
    shingles = stretches.windows(SHINGLE_WORDS)
    whole = rows[: len(shingles)] == rows[len(rows) - len(shingles) :]
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    ids = np.concatenate([shingles[whole], stretches.between(first[short], first[short + 1])])
    owner = np.concatenate([rows[: len(shingles)][whole], short]).astype(np.uint64)
    packed = np.sort(owner << np.uint64(_ID_BITS) | ids >> np.uint64(64 - _ID_BITS))
    at = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]]) if len(packed) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[at, len(packed)])
    copies = np.where(lengths > 0, stretches.between(first[:-1], first[1:]), np.uint64(0))
    return (packed[at] >> np.uint64(_ID_BITS)).astype(np.int64), packed[at] & np.uint64((1 << _ID_BITS) - 1), counts, copies


def _bucket(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(_ID_BITS - FREQUENCY_BITS)).astype(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, n): a task's texts with a shingle in each cell; cell -1 has its texts."""
    counts, texts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64), 0
    for batch in batches:
        for _, _, data, offsets in wh.chunks(batch.column(0)):
            _, ids, _, copies = weighted_sets(data, offsets)
            counts += np.bincount(_bucket(ids), minlength=len(counts))
            texts += int((copies != 0).sum())
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, seen].astype(np.int32)), pa.array(np.r_[texts, counts[seen]])], names=["cell", "n"])


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log(1 + texts / texts with the shingle) for each cell of shingles, over all texts.

    Rare shingles fill all cells alike. What a typical cell holds is therefore taken off
    each, so that frequent shingles stand out in a corpus of any size. The least frequency
    told apart is ``COMMON``, or what chance adds to a cell, its square root, if that is more.
    """
    counted = docs.select(text_col).mapInArrow(_count_batches, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counted = stored(counted, "shingle-frequencies").toArrow()
    cells, n = counted["cell"].to_numpy(), counted["n"].to_numpy()
    counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    counts[cells[cells >= 0]] = n[cells >= 0]
    usual = np.median(counts)
    texts = max(int(n[cells < 0].sum()), 1)
    return np.log1p(texts / np.maximum(counts - usual, max(np.sqrt(usual), COMMON * texts, 1))).astype(np.float32)


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeded draws of the sampling variables: r and log c from Gamma(2, 1), beta uniform."""
    seeded = np.random.default_rng(20)
    gamma = seeded.gamma(2.0, size=(2, _TABLE))
    return gamma[0].astype(np.float32), np.log(gamma[1]).astype(np.float32), seeded.random(_TABLE, dtype=np.float32)


def samples(rows: np.ndarray, ids: np.ndarray, weights: np.ndarray, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have a shingle, and their ``count`` samples each, numbered from ``first`` on.

    The variables of a shingle come from tables of 65,536 draws, looked up by
    independent bits of its hash, which is much faster than drawing them anew.
    """
    r_table, c_table, beta_table = _draws()
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[starts, len(rows)])
    drawn = np.empty((len(starts), count), dtype=np.uint64)
    log_weight, spread = np.log(weights).astype(np.float32), wh.mix(ids)
    low = np.uint64(_TABLE - 1)
    for k in range(count if len(starts) else 0):
        bits = spread * np.uint64((2 * (first + k) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        r = r_table[bits >> np.uint64(48)]
        beta = beta_table[bits >> np.uint64(32) & low]
        t = np.floor(log_weight / r + beta)
        rank = c_table[bits >> np.uint64(16) & low] - r * (t - beta + 1)
        least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        hits = np.flatnonzero(rank == least)
        hits = hits[np.searchsorted(hits, starts)]  # the first of equals
        drawn[:, k] = wh.mix(ids[hits] * np.uint64(31) + t[hits].astype(np.int64).astype(np.uint64))
    return rows[starts], drawn


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sign_batches(idf: np.ndarray, number: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bands in round ``number``, and a hash of its words."""
    length, count = ROUNDS[number]
    first = sum(n * m for n, m in ROUNDS[:number])
    for batch in batches:
        for begin, _, data, offsets in wh.chunks(batch.column(1)):
            rows, ids, counts, copies = weighted_sets(data, offsets)
            own, drawn = samples(rows, ids, counts * idf[_bucket(ids)], first, length * count)
            bands = np.zeros((len(own), count), dtype=np.uint64) + np.arange(count, dtype=np.uint64)
            for i in range(length):
                bands = wh.mix(bands * np.uint64(31) + drawn[:, i::length])
            cuts = pa.array(np.arange(len(own) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(own + begin)), _signed(copies[own]), pa.ListArray.from_arrays(cuts, _signed(bands.ravel()))], names=["key", "copy", "bands"]
            )


def _similarities(idf: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the two texts of each row."""

    def sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for begin, end, data, offsets in wh.chunks(texts):
            rows, ids, counts, _ = weighted_sets(data, offsets)
            cuts = np.searchsorted(rows, np.arange(end - begin + 1))
            weights = counts * idf[_bucket(ids)]
            yield from ((ids[a:b], weights[a:b]) for a, b in zip(cuts[:-1], cuts[1:]))

    for batch in batches:
        similar = []
        for (ids, weights), (other, other_weights) in zip(sets(batch.column(2)), sets(batch.column(3))):
            _, mine, theirs = np.intersect1d(ids, other, assume_unique=True, return_indices=True)
            shared = float(np.minimum(weights[mine], other_weights[theirs]).sum())
            total = float(weights.sum()) + float(other_weights.sum()) - shared
            similar.append(shared / total if total else 0.0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.float64())], names=["a", "b", "similarity"])


def _members(texts: DataFrame) -> DataFrame:
    """(bucket, text, lead) for each band that a text shares with others.

    The lead is the one that shares bands with the most texts. So many copies meet their
    original, which they are more like than each other.
    """
    placed = texts.select("text", F.explode("bands").alias("bucket"))
    sizes = stored(placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    shared = stored(placed.join(sizes, "bucket"), "shared-buckets")
    met = shared.groupBy("text").agg(F.sum("size").alias("met"))
    ranked = stored(shared.join(met, "text"), "bucket-members")
    leads = stored(ranked.groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "text"))["text"].alias("lead")), "bucket-leads")
    return stored(ranked.join(leads, "bucket").select("bucket", "text", "lead"), "led-members")


def _undecided(members: DataFrame, links: DataFrame) -> DataFrame:
    """(key) of the texts in buckets that hold several classes and texts not yet compared with each other."""
    classes = stored(connected_components(links.select("a", "b")).select(F.col("node").alias("text"), "component"), "classes")
    classed = members.join(classes, "text", "left").select("bucket", "text", F.coalesce("component", "text").alias("class"))
    several = classed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n")).where("low < high AND n > 2")
    return members.join(stored(several.select("bucket"), "open-buckets"), "bucket", "left_semi").select(F.col("text").alias("key")).distinct()


def near_duplicate_links(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(key, text) for every row that has words, where ``text`` is the key of the first exact copy;
    and links (a, b, similarity) between different texts, enough to join all that belong together."""
    keyed = docs.select(row_key(docs, id_col, text_col).alias("key"), F.col(text_col).alias("body"))
    idf = inverse_frequencies(keyed, "body")

    def signed(bodies: DataFrame, number: int) -> DataFrame:
        return stored(bodies.select("key", "body").mapInArrow(partial(_sign_batches, idf, number), "key long, copy long, bands array<long>"), "signatures")

    copies = signed(keyed, 0)
    firsts = copies.groupBy("copy").agg(F.min(F.struct("key", "bands")).alias("first"))
    firsts = stored(firsts.select("copy", F.col("first.key").alias("text"), F.col("first.bands").alias("bands")), "distinct-texts")
    texts, bodies, compared = firsts, keyed, None
    for number in range(len(ROUNDS)):
        if number:
            asked = stored(_undecided(members, links), "undecided-texts")
            if asked.isEmpty():
                break
            texts = signed(bodies.join(asked, "key", "left_semi"), number).select(F.col("key").alias("text"), "bands")
        members = _members(texts)
        pairs = members.where("text != lead").select(F.least("text", "lead").alias("a"), F.greatest("text", "lead").alias("b")).distinct()
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti") if compared else pairs, "candidates")
        if not number:
            # The candidates grow with the corpus, so texts and pairs meet in a shuffle at every size and are never broadcast.
            met = members.select(F.col("text").alias("key")).distinct()
            bodies = stored(keyed.join(met.hint("merge"), "key", "left_semi").dropDuplicates(["key"]), "candidate-texts").hint("merge")
        both = pairs.join(bodies.select(F.col("key").alias("a"), F.col("body").alias("body_a")), "a").join(bodies.select(F.col("key").alias("b"), F.col("body").alias("body_b")), "b")
        found = stored(both.select("a", "b", "body_a", "body_b").mapInArrow(partial(_similarities, idf), "a long, b long, similarity double"), "similarities")
        compared = compared.union(found) if compared else found
        links = compared.where(F.col("similarity") >= similarity)
    return copies.select("key", "copy").join(firsts.select("copy", "text"), "copy").select("key", "text"), links


def with_duplicate_class(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``class_id``, the smallest id among a row's near duplicates (its own if it has none), and
    ``first_of_class``, true for the row with that id (and for a repeat of the very same row)."""
    copies, links = near_duplicate_links(docs, similarity, id_col, text_col)
    classes = connected_components(links.select("a", "b")).select(F.col("node").alias("text"), "component")
    member = copies.distinct().join(classes, "text", "left").select(F.col("key").alias("_key"), F.coalesce("component", "text").alias("_class"))
    # Rows without words stand alone, under their own keys.
    labelled = packed(docs, F.col(id_col).alias("id"), row_key(docs, id_col, text_col).alias("_key")).join(member, "_key", "left").withColumn("_class", F.coalesce("_class", "_key"))
    labelled = labelled.withColumn("own", F.struct("id", "_key"))
    # Stored before the join, so that Spark can split it where one class holds many rows.
    firsts = stored(labelled.groupBy(F.col("_class").alias("_of")).agg(F.min("own").alias("first")), "class-firsts")
    joined = labelled.join(firsts, F.col("_class") == F.col("_of"))
    return unpacked(joined, class_id="first.id", first_of_class=F.col("own") == F.col("first"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest id."""
    # The key is made before the classes are, so that no text has to travel to its class.
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(docs, id_col, text_col).alias("own_key"))
    classes = with_duplicate_class(narrow, similarity, "id", "text")
    kept = stored(classes.where("first_of_class").select(F.col("own_key").alias("_key")).distinct(), "kept-texts")
    keyed = packed(docs, row_key(docs, id_col, text_col).alias("_key")).join(kept, "_key", "left_semi")
    # A row that repeats id and text is a copy too.
    repeat = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64("row")))
    return unpacked(keyed.withColumn("repeat", repeat).where("repeat = 1"))
