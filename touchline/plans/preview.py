"""What the next load would bring, found without writing anything."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import DEFAULT_LOADED_AT
from touchline.plans import staging
from touchline.sources import landed as L

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
_PATHS = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("n", pa.int64())]))
_STAMPS = ("loaded_at", "created_at")


def json_paths(body: str) -> dict[tuple[str, str], int]:
    """How often each (path, kind) occurs below the top level of a JSON object.

    A path joins keys by dots; ``[]`` stands for any element of an array. Of a key
    that an object repeats, the last value counts.
    """
    found: dict[tuple[str, str], int] = {}
    left = [("", json.loads(body, strict=False))]
    while left:
        path, value = left.pop()
        inner = [(f"{path}.{key}" if path else key, own) for key, own in value.items()] if isinstance(value, dict) else [(f"{path}[]", own) for own in value]
        for own in inner:
            name = own[0], _KINDS[type(own[1])]
            found[name] = found.get(name, 0) + 1
            if isinstance(own[1], (dict, list)):
                left.append(own)
    return found


@F.arrow_udf(T.ArrayType(T.StructType().add("path", T.StringType()).add("kind", T.StringType()).add("n", T.LongType())))
def _paths(bodies: pa.Array) -> pa.Array:
    # A key may hold half of a surrogate pair, which no text column can.
    clean = lambda path: path.encode("utf-8", "replace").decode()
    return pa.array([[{"path": clean(path), "kind": kind, "n": n} for (path, kind), n in json_paths(body.as_py()).items()] for body in bodies], _PATHS)


def payload_paths(landed: DataFrame) -> DataFrame:
    """Every field and JSON type that usable responses hold, at any depth.

    Responses are read where they are; only their few paths are counted across tasks.
    """
    found = L.usable(landed).select("feed", "fetched_at", F.explode(_paths("body")).alias("field"))
    return found.groupBy("feed", "field.path", "field.kind").agg(
        F.count("*").alias("responses"), F.sum("field.n").alias("occurrences"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")
    )


def load_preview(landed: DataFrame, raw_matches: DataFrame, loaded_at: str | datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Current matches that loading the landed responses would add or change.

    Only matches that a response mentions can change. Their history is cut down to its current
    rows before it is joined, since one match may hold a large share of all rows.
    """
    keys = staging.MATCH_KEYS
    incoming = L.flatten_matches(landed, loaded_at).select(*raw_matches.columns)
    named = incoming.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    held = staging.current_matches(raw_matches).join(named, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left_semi")
    before, after = staging.stg_matches(held), staging.stg_matches(held.unionByName(incoming))
    compared = sorted(set(after.columns) - {*_STAMPS, *keys})
    old = before.select(*[F.col(key).alias(f"_{key}") for key in keys], F.struct(*compared).alias("old"))
    both = after.join(old, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left")
    is_new = F.col("old").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), F.lit(name)) for name in compared]))
    listed = both.withColumn("changed_columns", F.when(is_new, F.array().cast("array<string>")).otherwise(differing)).where(is_new | (F.size("changed_columns") > 0))
    change = F.when(is_new, "new").otherwise("changed")
    return listed.select(*keys, change.alias("change"), "changed_columns", F.col("old.status").alias("status_before"), F.col("status").alias("status_after"))
