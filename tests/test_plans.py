"""How large tables are read, joined and shuffled, told from the plans of small ones."""

import re
from collections import Counter

import pytest

from touchline import jobs
from touchline.plans import history, preview, staging
from touchline.session import INITIAL_PARTITIONS_CONF, apply_required_conf
from touchline.sources.tables import read_table


@pytest.fixture()
def large(spark):
    """Tables count as too large to be sent to all tasks unless a plan asks for it."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_read_small_parts_of_many_files(spark, tmp_path):
    path = f"{tmp_path}/many"
    spark.range(200).repartition(200).write.parquet(path)
    apply_required_conf(spark)
    files = len(list((tmp_path / "many").glob("*.parquet")))
    assert spark.read.parquet(path).rdd.getNumPartitions() >= files / 4


@pytest.mark.parametrize("chosen, at_least", [("2", 48), ("300", 300)])
def test_shuffles_start_with_many_partitions_however_few_are_set(spark, data_dir, chosen, at_least):
    names = ("spark.sql.shuffle.partitions", INITIAL_PARTITIONS_CONF)
    before = {name: spark.conf.get(name, None) for name in names}
    spark.conf.unset(INITIAL_PARTITIONS_CONF)
    spark.conf.set("spark.sql.shuffle.partitions", chosen)
    try:
        apply_required_conf(spark)
        shuffled = plan(staging.current_matches(read_table(spark, f"{data_dir}/odd", "raw_matches")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
    counts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", shuffled)]
    assert counts and min(counts) >= at_least


@pytest.mark.parametrize("job", [
    "csv_export",
    "fixture_check",
    "fixture_congestion",
    "latest_row_per_key",
    "match_competitions",
    "match_outcomes",
    "postponed_fixtures",
    "preview_rows",
    "publish_table",
    "rating_trend",
    "result_predictor",
])
def test_jobs_find_current_matches_in_small_tasks(spark, data_dir, monkeypatch, job):
    read_bytes, partitions = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name, None) for name in (read_bytes, partitions, INITIAL_PARTITIONS_CONF)}
    spark.conf.unset(INITIAL_PARTITIONS_CONF)
    spark.conf.set(read_bytes, "128m")
    spark.conf.set(partitions, "2")
    current, seen = staging.current_matches, []

    def observed(raw):
        found = current(raw)
        counts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan(found))]
        seen.append((spark.conf.get(read_bytes), min(counts)))
        return found

    monkeypatch.setattr(staging, "current_matches", observed)
    try:
        getattr(jobs, job)(spark, f"{data_dir}/sf0.001")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
    assert seen and all(size == "16m" and count >= 48 for size, count in seen)


def test_preview_joins_current_rows_only(spark, data_dir, large):
    landed, raw = (read_table(spark, f"{data_dir}/odd", name) for name in ("landed_responses", "raw_matches"))
    lines = plan(preview.load_preview(landed, raw)).splitlines()
    semi = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    # A join's left side follows it in the plan.
    below = [next(line for line in lines[i + 1 :] if "WindowGroupLimit" in line or "FileScan" in line) for i in semi]
    assert semi and all("WindowGroupLimit" in line for line in below)


def test_distinct_rows_compares_only_rows_with_equal_hashes(spark):
    told = [("1", 2025, 1.0), ("1", 2025, 1.0), ("1", 2025, None), ("1", 2025, None), (None, 2025, 0.0), (None, 2025, -0.0), ("2", 2025, 1.0), ("2", 2024, 1.0)]
    df = spark.createDataFrame(told, "match_id string, season_id long, attendance double")
    found = history.distinct_rows(df)
    assert Counter(tuple(r) for r in found.collect()) == Counter(tuple(r) for r in df.distinct().collect())
    assert "LeftAnti, BuildRight" in plan(found)
