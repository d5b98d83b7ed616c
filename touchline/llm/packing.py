"""Documents packed into token sequences of fixed length with little padding.

A document is its tokens and one that ends it. Whole windows are cut off first and
fill a sequence each; what remains is shorter than a window. Remainders are packed
by minimum bin slack: the longest that is left opens a sequence, and a subset-sum
over the others' lengths finds those that fill it closest to the brim. Only lengths
matter for that, so the plan is made from how many remainders of each length there
are, at most ``capacity`` numbers for a corpus of any size, and a filling that is
found once is used as often as its lengths last. The documents then take the places
that the plan has for their lengths.

A null or empty text is the ending token alone. Repeated rows are separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.common import stored
from touchline.llm.running import with_position
from touchline.llm.vocabularies import byte_level

CAPACITY, END_ID = 1024, 0


def fill(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as possible.

    Bit ``n`` of a set says that pieces seen so far can make ``n``. Lengths come in
    portions of 1, 2, 4, ... pieces, longest first, and the search ends at a full room.
    """
    reached, portions = [1], []
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, portion = min(counts[length], room // length), 1
        while left and not reached[-1] >> room:
            taken = min(portion, left)
            portions.append((length, taken))
            reached.append(reached[-1] | reached[-1] << length * taken & mask)
            left, portion = left - taken, 2 * portion
    total, chosen = reached[-1].bit_length() - 1, {}
    for (length, taken), before in zip(reversed(portions), reversed(reached[:-1])):
        if not before >> total & 1:
            total -= length * taken
            chosen[length] = chosen.get(length, 0) + taken
    return chosen


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Fillings (times, {length: pieces}) that use up all pieces."""
    left, fillings = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fill({length: n for length, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        fillings.append((times, chosen))
        left = {length: rest for length, n in left.items() if (rest := n - times * chosen.get(length, 0))}
    return fillings


def _piece_batches(path: str, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, _ = byte_level(path)
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column(1)):
            ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                rows.append(row)
                found.append((start, len(piece), zlib.crc32(piece), len(ids)))
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names=[batch.schema.names[0], "start", "length", "ids_crc32", "doc_tokens"])


_PLACE = T.StructType().add("sequence_id", T.LongType()).add("offset", T.LongType())


def _places(fillings: list[tuple[int, dict[int, int]]]):
    """A function that gives the n-th piece of a length its sequence and its place there."""
    stretches, used, sequence = [], {}, 0
    for times, chosen in fillings:
        starts = accumulate((length * n for length, n in chosen.items()), initial=0)
        for (length, n), start in zip(chosen.items(), starts):
            stretches.append((length, used.get(length, 0), n, sequence, start))
            used[length] = used.get(length, 0) + times * n
        sequence += times
    table = np.array(sorted(stretches), dtype=np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.arrow_udf(_PLACE)
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = np.asarray(lengths), np.asarray(numbers)
        _, first, each, sequence, start = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
        own = number - first
        return pa.StructArray.from_arrays([pa.array(sequence + own // each), pa.array(start + own % each * length)], names=["sequence_id", "offset"])

    return place


def packed_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``start`` and ``length`` in tokens, ``ids_crc32`` of the
    piece, ``doc_tokens`` of the whole document, and the ``sequence_id`` and ``offset`` where it lies.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file on every machine.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(partial(_piece_batches, vocabulary, capacity), schema)
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row per length
    numbered = with_position(pieces, ["length"], F.xxhash64(*pieces.columns), F.lit(1))
    placed = numbered.withColumn("place", _places(plan(counts, capacity))("length", "position"))
    return placed.select(F.col("id").alias(id_col), *pieces.columns[1:], "place.sequence_id", "place.offset")
