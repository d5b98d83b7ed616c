"""Taking faulty loads back out of the stored raw tables.

The newest load always wins, so a load with wrong values hides the right ones until
it is gone. Its rows move to a quarantine, and staging and standings are built again
from what remains, as if the load had never run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import standings
from touchline.plans.pipeline import aside, publish_staging
from touchline.sources.tables import load_table, publish_table

#: The key of each raw table's current data.
KEYS = {"raw_teams": "team_id", "raw_players": "team_id", "raw_matches": "match_id"}

_OVERWRITE_CONF = "spark.sql.sources.partitionOverwriteMode"


def _faulty(bad_from: str | datetime, bad_until: str | datetime) -> Column:
    """Rows loaded from ``bad_from`` up to, but not including, ``bad_until``; rows without a stamp are none."""
    begin, end = (F.lit(str(stamp)).cast("timestamp_ntz") for stamp in (bad_from, bad_until))
    return F.coalesce((F.col("loaded_at") >= begin) & (F.col("loaded_at") < end), F.lit(False))


def affected_keys(raws: dict[str, DataFrame], bad_from: str | datetime, bad_until: str | datetime) -> DataFrame:
    """One row per key whose current data comes from a faulty load, with the load that takes its place."""
    parts = []
    for table, key in KEYS.items():
        marked = raws[table].select(F.lit(table).alias("table_name"), "season_id", F.col(key).alias("id"), "loaded_at", _faulty(bad_from, bad_until).alias("faulty"))
        by_key = marked.groupBy("table_name", "season_id", "id").agg(
            F.max(F.when(F.col("faulty"), F.col("loaded_at"))).alias("removed_loaded_at"),
            F.count_if("faulty").alias("removed_rows"),
            F.max(F.when(~F.col("faulty"), F.col("loaded_at"))).alias("current_loaded_at"),
            F.bool_or(F.col("loaded_at").isNull()).alias("unstamped"),
        )
        # A row without a stamp counts as the newest, so it was current before and still is.
        parts.append(by_key.where("removed_rows > 0 AND NOT unstamped AND (current_loaded_at IS NULL OR current_loaded_at < removed_loaded_at)").drop("unstamped"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` for which there are rows, and no others."""
    conf = rows.sparkSession.conf
    before = conf.get(_OVERWRITE_CONF)
    conf.set(_OVERWRITE_CONF, "dynamic")  # tables take this from the session alone
    try:
        rows.write.mode("overwrite").insertInto(name)
    finally:
        conf.set(_OVERWRITE_CONF, before)


def remove_loads(spark: SparkSession, raw_layer: str, quarantine_layer: str, bad_from: str | datetime, bad_until: str | datetime) -> None:
    """Move the faulty rows of each raw table to ``removed_<table>`` in the quarantine.

    Only seasons that hold such rows are written again. Rows reach the quarantine before they
    leave their table, so a run that was cut short may leave rows in both, but never loses one;
    ``removed_at`` tells the runs apart.
    """
    for table in KEYS:
        name = f"{raw_layer}.{table}"
        stored, faulty = spark.table(name), _faulty(bad_from, bad_until)
        if not load_table(stored.where(faulty).withColumn("removed_at", F.current_timestamp()), f"{quarantine_layer}.removed_{table}", "append"):
            continue
        seasons = stored.groupBy("season_id").agg(F.bool_or(faulty).alias("touched"), F.bool_and(faulty).alias("emptied")).where("touched")
        seasons = aside(seasons, "rolled-back-seasons")
        kept = aside(stored.where(~faulty).join(F.broadcast(seasons.select("season_id")), "season_id", "left_semi").select(*stored.columns), "kept-rows")
        _overwrite_partitions(kept, name)
        # An overwrite leaves seasons alone for which it has no rows.
        for season in seasons.where("emptied").collect():
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (season_id = {season['season_id']})")
        spark.catalog.refreshTable(name)


def load_rollback(spark: SparkSession, layers: dict[str, str], bad_from: str | datetime, bad_until: str | datetime) -> DataFrame:
    """Remove the faulty loads, publish staging and standings anew, and return the keys whose current data changed."""
    raws = {table: spark.table(f"{layers['raw']}.{table}") for table in KEYS}
    report = aside(affected_keys(raws, bad_from, bad_until), "rolled-back-keys")
    remove_loads(spark, layers["raw"], layers["quarantine"], bad_from, bad_until)
    publish_staging(spark, layers["raw"], layers["staging"])
    publish_table(standings.fact_standings(spark.table(f"{layers['raw']}.raw_matches")), layers["marts"], "fact_standings")
    return report
