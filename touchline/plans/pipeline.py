"""The ELT run: ingest landed payloads into raw, publish staging, rebuild the
standings, run the key checks. Also table maintenance jobs that keep stored
tables current without recomputing them from all history.

Stored tables live in catalog layers (raw, staging, marts, quarantine) whose
folders sit under a run folder of the shared checkpoint directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import DEFAULT_AS_OF, DEFAULT_LOADED_AT
from touchline.plans import quality, staging, standings
from touchline.session import run_dir
from touchline.sources import landed as L
from touchline.sources.tables import align, ensure_layer, load_table, publish_table, publish_view, table_exists

LAYERS = ("raw", "staging", "marts", "quarantine")

# Raw tables are laid out by season: every dedup key and every season filter
# includes it, so refreshes of a few seasons read only their folders.
RAW_PARTITIONING = ["season_id"]


def create_layers(spark: SparkSession, root: str, owner: str | None = None) -> dict[str, str]:
    """Create the catalog layers of ``owner`` with folders under ``root``; returns their names.

    Layers that exist already stay as and where they are. Without an owner they
    are named after ``root``, so that separate runs never share tables.
    """
    names = {layer: f"{layer}_{owner or root.rstrip('/').rsplit('-', 1)[-1]}" for layer in LAYERS}
    for layer, name in names.items():
        ensure_layer(spark, name, f"{root}/{layer}.db")
    return names


def lasting_layers(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """The layers kept for one source folder, the same ones on every run.

    They last as long as the session's catalog does.
    """
    owner = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return create_layers(spark, run_dir(spark, "league"), owner)


def aside(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a folder of their own, so that the tables they come from can change meanwhile."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seed_raw(spark: SparkSession, layer: str, raws: dict[str, DataFrame]) -> None:
    """Bring the layer's raw tables up to date with existing history.

    The first time they are copied whole. What each load held is recorded, so later runs add
    only the rows of loads that are new or have grown, compared with the table's own rows of
    these loads; a run that was cut short is thus made good by the next.
    """
    record = f"{layer}.copied_loads"
    for table, df in raws.items():
        name, history = f"{layer}.{table}", align(df, schemas.RAW_SCHEMAS[table])
        contents = [F.count("*").alias("n_rows"), F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)")).alias("digest")]
        loads = history.groupBy("loaded_at").agg(*contents).select(F.lit(table).alias("table_name"), "loaded_at", "n_rows", "digest")
        if table_exists(spark, record):
            copied = spark.table(record)
            loads = loads.join(copied, reduce(and_, [loads[c].eqNullSafe(copied[c]) for c in copied.columns]), "left_anti")
        loads = aside(loads, "later-loads")
        if not table_exists(spark, name):
            load_table(history, name, "fail", RAW_PARTITIONING)
        elif not loads.isEmpty():
            fresh, held = (rows.join(loads.select(F.col("loaded_at").alias("_load")), F.col("loaded_at").eqNullSafe(F.col("_load")), "left_semi") for rows in (history, spark.table(name).select(*history.columns)))
            load_table(aside(fresh.exceptAll(held), "later-history"), name, "append", RAW_PARTITIONING)
        if not loads.isEmpty():
            load_table(loads, record, "append")


def ingest_run(
    spark: SparkSession, landed: DataFrame, raw_layer: str, quarantine_layer: str,
    loaded_at: str | datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Flatten every usable payload under one stamp and append to the raw tables.

    Squad payloads count only for teams listed by their season's usable teams
    payloads. Rejected payloads are appended to the quarantine with a reason.
    Returns (table_name, payloads_used, rows_appended); a failed write raises.
    """
    # Counts, scope, the three feeds and the quarantine all start from the parsed bodies.
    landed = aside(L.parse_envelope(landed).drop("body"), "parsed-responses")
    squads_in_scope = L.squad_scope(landed)
    feeds = {
        "raw_teams": ("teams", landed, L.flatten_teams),
        "raw_players": ("squad", squads_in_scope, L.flatten_squads),
        "raw_matches": ("matches", landed, L.flatten_matches),
    }
    # Usable payloads per feed in one pass over the envelopes; squads count
    # only when their team-season is in scope.
    in_scope = L.usable(landed).join(
        squads_in_scope.select("response_id").withColumn("_scoped", F.lit(True)), "response_id", "left"
    )
    used = {
        r["feed"]: r["n"]
        for r in in_scope.where((F.col("feed") != "squad") | F.col("_scoped"))
        .groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    report = []
    for table, (feed, source, flatten) in feeds.items():
        rows = align(flatten(source, loaded_at), schemas.RAW_SCHEMAS[table])
        appended = load_table(rows, f"{raw_layer}.{table}", "append", RAW_PARTITIONING)
        report.append((table, used.get(feed, 0), appended))
    load_table(L.payload_quarantine(landed), f"{quarantine_layer}.rejected_payloads", "append")
    return spark.createDataFrame(report, "table_name string, payloads_used bigint, rows_appended bigint")


def publish_staging(spark: SparkSession, raw_layer: str, staging_layer: str) -> dict[str, str]:
    """Replace the three staging views over the raw layer's tables."""
    sources = {"stg_teams": "raw_teams", "stg_team_squad": "raw_players", "stg_matches": "raw_matches"}
    return {
        model: publish_view(spark, staging_layer, model, staging.view_sql(model, f"`{raw_layer}`.`{table}`"))
        for model, table in sources.items()
    }


def elt_refresh(
    spark: SparkSession, landed: DataFrame, layers: dict[str, str],
    loaded_at: str | datetime = DEFAULT_LOADED_AT, as_of: str | datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest, publish staging, rebuild the standings table and record the checks.

    Returns the standings read back from the marts layer. A second run with the
    same stamp doubles the appended rows but leaves the standings unchanged.
    """
    ingest_run(spark, landed, layers["raw"], layers["quarantine"], loaded_at)
    publish_staging(spark, layers["raw"], layers["staging"])

    def raw(table: str) -> DataFrame:
        return spark.table(f"{layers['raw']}.{table}")

    # Finding the current matches shuffles all history, so the standings and the checks share them.
    current = aside(staging.current_matches(raw("raw_matches")), "current-matches")
    models = {
        "stg_matches": staging.typed_matches(current, as_of),
        "stg_teams": staging.stg_teams(raw("raw_teams"), as_of),
        "stg_team_squad": staging.stg_team_squad(raw("raw_players"), as_of),
    }
    table = standings.standings_from_outcomes(standings.match_outcomes(models["stg_matches"]))
    name = publish_table(table, layers["marts"], "fact_standings")
    load_table(quality.key_checks(models).withColumn("checked_at", F.current_timestamp()),
               f"{layers['quarantine']}.key_check_results", "append")
    return spark.table(name)


def scheduled_refresh(spark: SparkSession, landed: DataFrame, layers: dict[str, str], stamps: Sequence[str]) -> DataFrame:
    """One refresh per stamp on the same tables; each table's rows before and after every run."""
    stored = {table: f"{layers['raw']}.{table}" for table in schemas.RAW_SCHEMAS} | {"fact_standings": f"{layers['marts']}.fact_standings"}

    def sizes() -> dict[str, int]:
        return {table: spark.table(name).count() if table_exists(spark, name) else 0 for table, name in stored.items()}

    report, before = [], sizes()
    for stamp in stamps:
        elt_refresh(spark, landed, layers, stamp)
        after = sizes()
        report += [(datetime.fromisoformat(stamp), table, before[table], after[table]) for table in stored]
        before = after
    return spark.createDataFrame(report, "loaded_at timestamp_ntz, table_name string, rows_before bigint, rows_after bigint")
