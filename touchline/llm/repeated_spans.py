"""Long passages that repeat anywhere in a corpus, found on its De Bruijn graph.

In the graph, every window of ``WINDOW`` words is an edge, and a repeated passage
is a path of edges that occur more than once. Shipping every edge of a corpus
would cost many times its size, so paths are compacted first. Each window is
represented by its smallest inner run of ``SEED`` words; neighbouring windows
mostly share it and form one path. Two equal windows always have equal seeds, so

* a path whose seed occurs only once holds no repeated window;
* a path that occurs again as a whole, which is the inside of every repeated
  passage, holds only repeated windows;
* the few other paths, where texts begin or cease to agree, branch. Their windows
  are compared one by one, at their own places in the texts.

Words are runs of characters other than space and the ASCII controls tab to
carriage return, unchanged. Null texts have none; texts shorter than a window
repeat nothing. A repeated row is another document. Paths and windows count as equal
when two independent 64-bit hashes of the words at their places agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import wordhash as wh
from touchline.llm.common import row_key, stored

WINDOW, SEED = 35, 12
_SEEDS = WINDOW - SEED + 1  # in a window

PATHS = "key long, seed long, path long, proof long, first int, last int"

_PROOF = np.uint64(0xC2B2AE3D27D4EB4F)


def _smallest_seed(seeds: np.ndarray, count: int) -> np.ndarray:
    """Place of the smallest of the ``_SEEDS`` seeds from each of the first ``count`` places on.

    The first of equals counts, so that a window which recurs a few words on has
    another seed there. Minima over 2, 4, 8 and 16 seeds combine to one over all.
    """

    def least(step: int, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        later = seeds[step:] < seeds[:-step]
        return np.where(later, seeds[step:], seeds[:-step]), np.where(later, places[step:], places[:-step])

    places, width = np.arange(len(seeds)), 1
    while 2 * width <= _SEEDS:
        seeds, places = least(width, seeds, places)
        width *= 2
    return least(_SEEDS - width, seeds, places)[1][:count]


def _stretches(words: np.ndarray) -> tuple[wh.Stretches, wh.Stretches]:
    """Hashes of stretches of words, and second ones that are independent of them."""
    return wh.Stretches(words), wh.Stretches(wh.mix(words ^ _PROOF))


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[tuple[wh.Stretches, wh.Stretches], np.ndarray, np.ndarray, np.ndarray]:
    """Word stretches, first words, rows, and the words at which a whole window starts."""
    starts, ends, first = wh.word_spans(data, offsets)
    rows = wh.rows_of(first)
    count = max(len(rows) - WINDOW + 1, 0)
    return _stretches(wh.word_hashes(data, starts, ends)), first, rows, np.flatnonzero(rows[:count] == rows[len(rows) - count :])


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, _, data, offsets in wh.chunks(batch.column(1)):
            (stretches, proofs), first, rows, at = _windows(data, offsets)
            if not len(at):
                continue
            seeds = stretches.windows(SEED)
            own = _smallest_seed(seeds, len(rows) - WINDOW + 1)[at]
            new = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (rows[at][1:] != rows[at][:-1])])
            heads, lasts = at[new], at[np.r_[new[1:], len(at)] - 1]
            row = rows[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + begin)),
                    pa.array(seeds[own[new]].view(np.int64)),
                    pa.array(stretches.between(heads, lasts + WINDOW).view(np.int64)),
                    pa.array(proofs.between(heads, lasts + WINDOW).view(np.int64)),
                    pa.array((heads - first[row]).astype(np.int32)),
                    pa.array((lasts - first[row]).astype(np.int32)),
                ],
                names=["key", "seed", "path", "proof", "first", "last"],
            )


def _numbers(lists: pa.Array) -> Iterator[np.ndarray]:
    """The packed numbers of each row."""
    for one in lists:
        yield np.asarray(one.values) if one.is_valid else np.zeros(0, dtype=np.int64)


def _spread(ranges: np.ndarray) -> np.ndarray:
    """All places in ranges packed as first << 32 | last."""
    first, last = ranges >> 32, ranges & 0xFFFFFFFF
    lengths = last - first + 1
    return np.repeat(first - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum()) if len(ranges) else ranges


def _branch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows that start in the given ranges of each text."""
    for batch in batches:
        ranges = _numbers(batch.column(2))
        for begin, end, data, offsets in wh.chunks(batch.column(1)):
            starts, ends, first = wh.word_spans(data, offsets)
            hashes = _stretches(wh.word_hashes(data, starts, ends))
            places = [_spread(next(ranges)) for _ in range(begin, end)]
            row = np.repeat(np.arange(end - begin), [len(p) for p in places])
            place = np.concatenate(places).astype(np.int64)
            at = first[row] + place
            window, proof = (pa.array(stretches.between(at, at + WINDOW).view(np.int64)) for stretches in hashes)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + begin)), window, proof, pa.array(place.astype(np.int32))], names=["key", "window", "proof", "place"])


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the windows starting in the given ranges cover."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, ranges in zip(batch.column(0), _numbers(batch.column(1))):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            if len(ranges):
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, ranges >> 32, 1)
                np.add.at(edges, (ranges & 0xFFFFFFFF) + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        rest = [batch.column(i) for i in range(2, batch.num_columns)]
        own = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(rest + own, names=batch.schema.names[2:] + ["n_words", "n_removed", "kept"])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, ranges): for each row with repeated windows, the ranges of words at which they start.

    A range packs its first and last word, from 0, as ``first << 32 | last``.
    """
    keyed = docs.select(row_key(docs, id_col, text_col).alias("key"), F.col(text_col).alias("body"))
    paths = keyed.mapInArrow(_path_batches, PATHS)
    # Counts are stored before they are joined, so that Spark can split a join whose one seed or path holds many rows.
    seeds = stored(paths.groupBy("seed").count().where("count > 1").select("seed"), "repeated-seeds")
    shared = stored(paths.join(seeds, "seed"), "shared-paths")
    path, window = ["path", "proof"], ["window", "proof"]
    whole = stored(shared.groupBy(*path).count().where("count > 1").select(*path, F.lit(True).alias("whole")), "repeated-paths")
    packed = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long"))
    known = shared.join(whole, path, "left").select("key", "seed", *path, packed.alias("range"), F.coalesce("whole", F.lit(False)).alias("whole"))
    known = stored(known, "known-paths")
    branching = known.where(~F.col("whole"))
    # A branching path may repeat a part of a path that is whole elsewhere; one copy of that is enough to compare with.
    # A path has one seed, so its copies are reduced to one before seeds meet.
    copies = known.where("whole").groupBy(*path).agg(F.min(F.struct("key", "range")).alias("one"), F.min("seed").alias("seed"))
    beside = copies.join(branching.select("seed").distinct(), "seed", "left_semi")
    compared = branching.select("key", "range").union(beside.select("one.key", "one.range")).groupBy("key").agg(F.collect_set("range").alias("ranges"))
    windows = stored(keyed.join(compared, "key").mapInArrow(_branch_batches, "key long, window long, proof long, place int"), "branching-windows")
    twice = stored(windows.groupBy(*window).count().where("count > 1").select(*window), "repeated-windows")
    place = F.col("place").cast("long")
    single = windows.join(twice, window, "left_semi").select("key", F.shiftleft(place, 32).bitwiseOR(place).alias("range"))
    return known.where("whole").select("key", "range").union(single).groupBy("key").agg(F.collect_set("range").alias("ranges"))


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words of windows that also start elsewhere.

    Kept words are joined by single spaces.
    """
    found = repeated_windows(docs, id_col, text_col).withColumnRenamed("key", "_key")
    keyed = docs.select(F.col(text_col).alias("body"), F.col(id_col), row_key(docs, id_col, text_col).alias("_key"))
    joined = keyed.join(found, "_key", "left").select("body", "ranges", F.col(id_col))
    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(_kept_batches, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")
