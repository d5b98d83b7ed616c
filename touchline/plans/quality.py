"""Data-quality reports: key checks, cast violations, key collisions,
duplicates, load bookkeeping and duplicate payloads.

Every check returns its violations as rows instead of raising, so one bad
value does not stop a build and the report shows what to fix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import DATE_FORM, KICKOFF_FORM, surrogate_key

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# (model, raw key parts) of each staging model's surrogate key.
SURROGATE_KEYS = {
    "stg_matches": ("raw_matches", ("match_id", "season_id")),
    "stg_teams": ("raw_teams", ("team_id", "season_id")),
    "stg_team_squad": ("raw_players", ("player_id", "season_id", "team_id")),
}

NATURAL_KEYS = {
    "raw_teams": ("team_id", "season_id"),
    "raw_players": ("player_id", "season_id", "team_id"),
    "raw_matches": ("match_id", "season_id"),
}

# Raw columns that staging casts to int, date or timestamp, per raw table.
CAST_COLUMNS = {
    "raw_teams": {"capacity": "int"},
    "raw_players": {"shirt_num": "int", "birth_date": "date", "joined_club": "date"},
    "raw_matches": {
        "matchweek": "int", "kickoff": "timestamp",
        "home_score_ht": "int", "home_score": "int", "home_redcard": "int",
        "away_score_ht": "int", "away_score": "int", "away_redcard": "int",
        "attendance": "int",
    },
}


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def key_checks(models: dict[str, DataFrame]) -> DataFrame:
    """The six declared checks: unique and not_null on each model's tested key.

    ``models`` maps stg_matches, stg_teams and stg_team_squad to their frames.
    Both checks of a model come from one pass: rows are counted per key
    value, then the per-value counts give the NULL rows and the values seen
    more than once. Failures are counted, not raised.
    """
    tested = {"stg_matches": "match_id", "stg_teams": "team_season_id", "stg_team_squad": "player_season_team_id"}
    frames = []
    for model, column in tested.items():
        per_value = models[model].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        totals = per_value.agg(
            F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
        )
        frames.append(totals.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.explode(F.array(
                F.struct(F.lit("unique").alias("check_name"), F.col("unique").cast("bigint").alias("failures")),
                F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").cast("bigint").alias("failures")),
            )).alias("c"),
        ).select("model", "column_name", "c.check_name", "c.failures"))
    out = reduce(DataFrame.unionByName, frames)
    return out.select("model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def _number_text(c: Column) -> Column:
    """Decimal text of a double: no exponent, no trailing zeros; NaN and
    infinities by name."""
    plain = F.regexp_replace(
        F.regexp_replace(F.format_string("%.6f", c), r"0+$", ""), r"\.$", ""
    )
    return (
        F.when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(plain)
    )


def _violation(c: Column, target: str, dtype) -> tuple[Column, Column]:
    """(is_violation, value_text) for one raw column value."""
    if target == "int":
        if dtype == "bigint":
            bad = (c < INT_MIN) | (c > INT_MAX)
            return c.isNotNull() & bad, c.cast("string")
        rounded = F.bround(c, 0)
        bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf")) | (rounded < INT_MIN) | (rounded > INT_MAX)
        return c.isNotNull() & bad, _number_text(c)
    form, kind = (DATE_FORM, "date") if target == "date" else (KICKOFF_FORM, "timestamp_ntz")
    return c.isNotNull() & ~(c.rlike(form) & c.try_cast(kind).isNotNull()), c


def cast_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values the staging casts would reject, grouped by (source, column, value).

    ``tables`` maps a source name to a frame in one raw table's layout; the
    layout is recognised by its columns.
    """
    frames = []
    for source, df in tables.items():
        layout = next(name for name, s in schemas.RAW_SCHEMAS.items() if s.fieldNames() == df.columns)
        types = dict(df.dtypes)
        checked = []
        for column, target in CAST_COLUMNS[layout].items():
            bad, text = _violation(F.col(column), target, types[column])
            checked.append(F.struct(F.lit(column).alias("column_name"), text.alias("value"), bad.alias("bad")))
        found = F.explode(F.filter(F.array(*checked), lambda v: v["bad"]))  # all columns in one pass
        frames.append(df.select(found.alias("v")).select(F.lit(source).alias("source"), "v.column_name", "v.value"))
    return reduce(DataFrame.unionByName, frames).groupBy("source", "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def key_collisions(raws: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys reached from more than one distinct tuple of key parts."""
    frames = []
    for model, (table, parts) in SURROGATE_KEYS.items():
        df = raws[table]
        for p in parts:
            df = df.where(F.col(p).isNotNull())
        tuples = df.select(
            surrogate_key(*parts).alias("surrogate_key"),
            F.concat_ws("|", *[F.col(p).cast("string") for p in parts]).alias("tuple"),
        ).distinct()
        grouped = tuples.groupBy("surrogate_key").agg(
            F.count(F.lit(1)).alias("natural_keys"), F.array_sort(F.collect_list("tuple")).alias("examples")
        )
        frames.append(grouped.where(F.col("natural_keys") > 1).select(F.lit(model).alias("model"), "*"))
    return reduce(DataFrame.unionByName, frames)


def raw_duplicates(raws: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows occurring more than once in each raw table, with copies."""
    frames = []
    for table, parts in NATURAL_KEYS.items():
        df = raws[table]
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        key_text = F.concat_ws("|", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts])
        frames.append(counted.select(F.lit(table).alias("table_name"), key_text.alias("key_text"), "loaded_at", "copies"))
    return reduce(DataFrame.unionByName, frames)


def load_row_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per load stamp in each raw table."""
    frames = [
        raws[t].groupBy("loaded_at").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "loaded_at", "rows")
        for t in ("raw_teams", "raw_players", "raw_matches")
    ]
    return reduce(DataFrame.unionByName, frames)


def load_freshness(raws: dict[str, DataFrame]) -> DataFrame:
    """Latest load, distinct loads, NULL stamps and rows per raw table and season."""
    frames = [
        raws[t].groupBy("season_id").agg(
            F.max("loaded_at").alias("latest_loaded_at"),
            F.count_distinct("loaded_at").alias("loads"),
            F.count(F.when(F.col("loaded_at").isNull(), 1)).alias("null_stamps"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(t).alias("table_name"), "*")
        for t in ("raw_teams", "raw_players", "raw_matches")
    ]
    return reduce(DataFrame.unionByName, frames)


REQUEST = ["feed", "competition_id", "season_id", "team_id", "matchweek"]


def duplicate_payloads(landed: DataFrame) -> DataFrame:
    """Responses repeating an earlier response to the same request byte for byte.

    Bodies are compared by SHA-256 digest, so only ids, stamps and digests
    cross a shuffle, never the bodies. The first response of each group
    (earliest fetch, then lowest id) is an aggregate, combined map-side, so a
    request landed very many times does not gather its copies in one task;
    the copies then meet their group's first row in a join that adaptive
    execution splits when one group is large.
    """
    keyed = landed.select(
        "response_id", *REQUEST, "fetched_at",
        F.sha2(F.encode(F.col("body"), "UTF-8"), 256).alias("digest"),
    )
    group = [*REQUEST, "digest"]
    order = F.struct(F.col("fetched_at").isNotNull().alias("_stamped"), "fetched_at", "response_id")
    firsts = keyed.groupBy(*group).agg(F.min(order)["response_id"].alias("first_response_id"))
    firsts = firsts.select(*[F.col(c).alias(f"_g_{c}") for c in group], "first_response_id")
    joined = keyed.join(firsts, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group])
    return joined.where(F.col("response_id") != F.col("first_response_id")).select(
        "response_id", "first_response_id", "feed", "season_id", "fetched_at"
    )
