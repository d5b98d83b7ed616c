"""Rolling back loads leaves the tables as if those loads had never run."""

from collections import Counter

from pyspark.sql import functions as F

from touchline.plans import pipeline, rollback, staging, standings
from touchline.session import apply_required_conf, run_dir
from touchline.sources.tables import read_table

FROM, UNTIL = "2025-12-01 00:00:00", "2026-01-01 00:00:00"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_without_the_faulty_loads(spark, data_dir):
    apply_required_conf(spark)
    raws = {table: read_table(spark, f"{data_dir}/odd", table) for table in rollback.KEYS}
    # A season that only the faulty loads hold must vanish as a whole.
    only = raws["raw_matches"].where(F.col("loaded_at") == raws["raw_matches"].where(f"loaded_at >= '{FROM}' AND loaded_at < '{UNTIL}'").agg(F.max("loaded_at")).first()[0])
    raws["raw_matches"] = raws["raw_matches"].unionByName(only.withColumn("season_id", F.lit(1999).cast("long")))
    layers = pipeline.create_layers(spark, run_dir(spark, "rollback-test"))
    pipeline.seed_raw(spark, layers["raw"], raws)
    report = rollback.load_rollback(spark, layers, FROM, UNTIL)

    faulty = f"coalesce(loaded_at >= timestamp_ntz'{FROM}' AND loaded_at < timestamp_ntz'{UNTIL}', false)"
    for table, history in raws.items():
        assert rows(spark.table(f"{layers['raw']}.{table}").select(*history.columns)) == rows(history.where(f"NOT {faulty}"))
        removed = rows(spark.table(f"{layers['quarantine']}.removed_{table}").select(*history.columns))
        assert removed and removed == rows(history.where(faulty))
    left = raws["raw_matches"].where(f"NOT {faulty}")
    table = spark.table(f"{layers['marts']}.fact_standings")
    assert rows(table) == rows(standings.fact_standings(left).select(*table.columns))
    view = spark.table(f"{layers['staging']}.stg_matches").drop("created_at")
    assert rows(view) == rows(staging.stg_matches(left).select(*view.columns))
    gone = report.where("season_id = 1999")
    assert gone.count() > 0 and gone.where("current_loaded_at IS NOT NULL").isEmpty()

    # A second run finds nothing more to remove.
    assert rollback.load_rollback(spark, layers, FROM, UNTIL).isEmpty()
    assert rows(spark.table(f"{layers['raw']}.raw_matches").select(*left.columns)) == rows(left)
