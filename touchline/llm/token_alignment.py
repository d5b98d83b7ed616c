"""Two tokenizers compared over a corpus: which tokens cover the same bytes.

Both split a text into tokens of some bytes each. Places where tokens of both end cut
a text into groups. Within a group every two tokens that overlap are linked, and a
pair of ids weighs as much as there are documents in which it is linked.

Most groups hold one token of either side, with the same bytes. For these an array
made from the vocabularies says which id of the second stands for an id of the first,
so their documents are counted in arrays as long as the vocabulary. Only pairs from
irregular groups are counted as rows. Documents then look up what their pairs weigh:
regular ones in the array, irregular ones first among the ``HEAD`` heaviest pairs,
which every task holds, and the rest in a join. So no frequent pair is a key of that
join, and nothing that a task holds grows with the corpus.

Texts that are null or empty, or that one tokenizer doesn't give back byte by byte, have
no tokens. Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored
from touchline.llm.vocabularies import byte_level, pieces

#: Irregular pairs that every task knows, of 13 bytes each.
HEAD = 1 << 18

_LISTS = ("regular", "regular_links", "irregular", "irregular_links")


@dataclass(frozen=True)
class Pairing:
    """Both encoders, the second's id for each of the first's (-1: none), and how ids are written in a group."""

    encoders: tuple
    vocabularies: tuple
    same: np.ndarray
    written: list[bytes]

    @property
    def width(self) -> int:
        """A pair's number is its first id times this, plus its second."""
        return len(self.vocabularies[1].tokens)


@lru_cache(maxsize=2)
def pairing(first: str, second: str) -> Pairing:
    (encode_a, a), (encode_b, b) = byte_level(first), pieces(second)
    known = {token: i for i, token in reversed(list(enumerate(b.tokens)))}
    same = np.array([known.get(token, -1) for token in a.tokens], dtype=np.int64)
    # Every id with the sign that follows it: within its side, or at the end of it.
    written = [b"%d%s" % (i, sign) for tokens, end in ((a.tokens, b"|"), (b.tokens, b";")) for i in range(len(tokens)) for sign in (b",", end)]
    return Pairing((encode_a, encode_b), (a, b), same, written)


def _written_groups(pair: Pairing, ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray], common: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group."""
    order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    for side, (own, own_ends, others) in enumerate(((ids[0], ends[0], ends[1]), (ids[1], ends[1], ends[0]))):
        group = np.searchsorted(common, own_ends)
        # Before a token stand those of its side, and the other side's up to its group or, for the second side, with it.
        before = np.searchsorted(others, np.r_[0, common], "right")[group + side]
        order[np.arange(len(own)) + before] = 2 * (own + side * len(pair.same)) + (common[group] == own_ends)
    return b"".join(map(pair.written.__getitem__, order.tolist()))[:-1]


def align(pair: Pairing, text: str | None) -> tuple[int, int, int, np.ndarray, bytes]:
    """Tokens of either side, groups, the number of each linked pair of tokens, and the groups in writing."""
    nothing = 0, 0, 0, np.zeros(0, dtype=np.int64), b""
    if not text:
        return nothing
    encoded = pair.encoders[0](" " + text), pair.encoders[1](text)
    whole = b" " + text.encode()
    if any(b"".join(map(vocabulary.tokens.__getitem__, ids)) != whole for vocabulary, ids in zip(pair.vocabularies, encoded)):
        return nothing
    ids = tuple(np.array(own, dtype=np.int64) for own in encoded)
    ends = tuple(np.cumsum(vocabulary.lengths[own]) for vocabulary, own in zip(pair.vocabularies, ids))
    # Every stretch between two ends lies in one token of either side, which makes a link.
    both = np.sort(np.concatenate(ends))
    twice = both[1:] == both[:-1]
    stretches, common = both[np.r_[True, ~twice]], both[1:][twice]
    links = ids[0][np.searchsorted(ends[0], stretches)] * pair.width + ids[1][np.searchsorted(ends[1], stretches)]
    return len(ids[0]), len(ids[1]), len(common), links, _written_groups(pair, ids, ends, common)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts).astype(np.int32)))


def _align_batches(files: tuple[str, str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pairing(*files)
    for batch in batches:
        numbers, digests, lists = [], [], ([], [], [], [])
        for text in batch.column(1):
            n_a, n_b, n_groups, links, groups = align(pair, text.as_py())
            numbers.append((n_a, n_b, n_groups, len(links)))
            digests.append(sha256(groups).hexdigest() if n_a else "")
            own, times = np.unique(links, return_counts=True)
            regular = pair.same[own // pair.width] == own % pair.width
            for target, part in zip(lists, (own[regular] // pair.width, times[regular], own[~regular], times[~regular])):
                target.append(part)
        columns = np.array(numbers, dtype=np.int64).reshape(-1, 4).T
        if numbers:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(digests), *map(_lists, lists)], names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *_LISTS]
            )


def _counted(pairs: np.ndarray, n: np.ndarray, regular: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(np.full(len(pairs), regular)), pa.array(n)], names=["pair", "regular", "n"])


def _count_batches(files: tuple[str, str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): documents per pair, regular ones once a task, irregular ones once a batch."""
    pair = pairing(*files)
    regular = np.zeros(len(pair.same), dtype=np.int64)
    for batch in batches:
        regular += np.bincount(np.asarray(batch.column(0).flatten()), minlength=len(regular))
        own, n = np.unique(np.asarray(batch.column(1).flatten()), return_counts=True)
        yield _counted(own, n, False)
    seen = np.flatnonzero(regular)
    yield _counted(seen * pair.width + pair.same[seen], regular[seen], True)


def _sums(values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Sums of the values within each list."""
    ends = np.r_[0, np.cumsum(values)][np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    return np.diff(ends)


def _weigh_batches(regular: tuple[np.ndarray, np.ndarray], head: tuple[np.ndarray, np.ndarray, np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links with the best count of their first id, and the sum of all counts, as far as known; and the pairs that are not."""
    pairs, counts, best = head
    for batch in batches:
        own, times, others, other_times = batch.columns[-4:]
        ids, n = np.asarray(own.flatten()), np.asarray(times.flatten())
        codes, m = np.asarray(others.flatten()), np.asarray(other_times.flatten())
        place = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
        known = pairs[place] == codes if len(pairs) else np.zeros(len(codes), dtype=bool)
        found = place[known]
        weight, good = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
        weight[known], good[known] = counts[found] * m[known], best[found] * m[known]
        left = pa.array(np.r_[0, np.cumsum(_sums(~known, others))].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-4],
                pa.array(_sums(regular[1][ids] * n, own) + _sums(good, others)),
                pa.array(_sums(regular[0][ids] * n, own) + _sums(weight, others)),
                pa.ListArray.from_arrays(left, pa.array(codes[~known])),
                pa.ListArray.from_arrays(left, pa.array(m[~known])),
            ],
            names=[*batch.schema.names[:-4], "n_best", "count_sum", "rest", "rest_links"],
        )


def pair_counts(aligned: DataFrame, files: tuple[str, str]) -> DataFrame:
    """(pair, regular, n, best): documents in which each pair of ids is linked, and whether none with that first id has more.

    A pair is its first id times the size of the second vocabulary, plus its second id.
    """
    counted = aligned.select("regular", "irregular").mapInArrow(partial(_count_batches, files), "pair int, regular boolean, n long")
    counts = stored(counted.groupBy("pair", "regular").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.expr(f"pair div {pairing(*files).width}")
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))  # a row per id of the first vocabulary
    return counts.withColumn("first", first).join(F.broadcast(highest), "first").select("pair", "regular", "n", (F.col("n") == F.col("highest")).alias("best"))


def _columns(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pair``, ``n`` and ``best`` of a bounded number of rows, by pair."""
    table = rows.select("pair", "n", "best").toArrow().sort_by("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy().astype(np.int64)


def with_alignment(docs: DataFrame, first: str, second: str, head: int = HEAD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``n_best`` and ``count_sum``.

    ``first`` is the path of a byte-level ``tokenizers`` file, ``second`` that of a
    sentence-piece model, on every machine. ``n_best`` counts the links whose pair is
    linked in as many documents as any with the same first id; ``count_sum`` adds up
    the links' counts.
    """
    files = first, second
    own = f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    lists = ", ".join(f"{name} array<int>" for name in _LISTS)
    aligned = stored(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(partial(_align_batches, files), f"{own}, {lists}"), "aligned-tokens")
    counts = stored(pair_counts(aligned, files), "pair-weights")

    pairs, n, best = _columns(counts.where("regular"))
    regular = np.zeros((2, len(pairing(*files).same)), dtype=np.int64)
    regular[:, pairs // pairing(*files).width] = n, best
    irregular = counts.where("NOT regular")
    heaviest = _columns(irregular.orderBy(F.col("n").desc(), "pair").limit(head))

    weighed = aligned.mapInArrow(partial(_weigh_batches, regular, heaviest), f"{own}, n_best long, count_sum long, rest array<int>, rest_links array<int>")
    weighed = stored(weighed.withColumn("row", F.monotonically_increasing_id()), "weighed-links")
    rare = weighed.select("row", F.explode(F.arrays_zip("rest", "rest_links")).alias("link")).select("row", F.col("link.rest").alias("pair"), F.col("link.rest_links").alias("times"))
    rest = rare.join(irregular, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    none = F.lit(0).cast("long")
    return weighed.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        (F.col("n_best") + F.coalesce("more_best", none)).alias("n_best"), (F.col("count_sum") + F.coalesce("more", none)).alias("count_sum"),
    )
