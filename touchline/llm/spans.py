"""Marked stretches of a text, as the detectors return them, and their digests."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def to_arrow(found: Sequence[Sequence[tuple[str, int, int]]]) -> pa.Array:
    """A column of span lists from one list of (kind, start, end) per row."""
    offsets, flat = [0], []
    for spans in found:
        flat.extend(spans)
        offsets.append(len(flat))
    kinds, starts, ends = zip(*flat) if flat else ((), (), ())
    fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    items = pa.StructArray.from_arrays(fields, fields=list(ARROW_SPANS.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items, type=ARROW_SPANS)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column, kinds: Sequence[str]) -> Column:
    """SHA-256 of the listed spans of the given kinds."""
    return F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)
