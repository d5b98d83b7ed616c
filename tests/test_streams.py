"""Streams over input that arrives in parts, with a restart after each part."""

import tempfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from touchline import reference_sql, schemas
from touchline.session import run_dir
from touchline.sources.tables import read_table
from touchline.streaming import silence


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def arrive_in_parts(data_dir: str, parts: int):
    """Yield a folder that receives raw_matches in ``parts`` shuffled pieces."""
    table = pq.read_table(f"{data_dir}/odd/raw_matches.parquet")
    order = table.to_pandas().sample(frac=1.0, random_state=11).index.to_list()
    shuffled = table.take(order)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    size = -(-shuffled.num_rows // parts)
    for i in range(parts):
        pq.write_table(shuffled.slice(i * size, size), f"{folder}/raw_matches_{i}.parquet")
        yield folder


def test_streamed_ingest_over_parts_appends_each_payload_once(spark, data_dir):
    from touchline.sources import landed as L
    from touchline.streaming import ingest

    table = pq.read_table(f"{data_dir}/odd/landed_responses.parquet")
    folder = tempfile.mkdtemp(prefix="landed-arrivals-")
    root = run_dir(spark, "ingest-test")
    size = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * size, size), f"{folder}/landed_responses_{i}.parquet")
        ingest.run_ingest(spark, folder, root, max_files_per_trigger=1)
        ingest.run_ingest(spark, folder, root)
    landed = read_table(spark, f"{data_dir}/odd", "landed_responses")
    got = ingest.appended_rows(spark, root).drop("loaded_at")
    assert rows(got) == rows(L.flatten_matches(landed).drop("loaded_at"))
    assert rows(ingest.rejected(spark, root)) == rows(L.payload_quarantine(landed))


def test_tables_stored_as_folders_are_streamed_whole(spark, data_dir):
    """Spark stores a table as a folder of part files, whose own names don't tell the table."""
    from touchline import jobs

    folder = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("raw_matches", "landed_responses"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.ingest_resume, jobs.live_match_state, jobs.live_standings, jobs.silent_matches):
        got, want = (job(spark, where) for where in (folder, f"{data_dir}/odd"))
        stamps = ["loaded_at"] if job is jobs.ingest_resume else []
        assert want.count() and rows(got.drop(*stamps)) == rows(want.drop(*stamps)), job.__name__


def test_silences_do_not_depend_on_the_order_of_arrival(spark, data_dir):
    root = run_dir(spark, "silence-test")
    for folder in arrive_in_parts(data_dir, 3):
        silence.run_silence_alerts(spark, folder, root, max_files_per_trigger=1)
    _, want = compare.rows_of_duck(compare.duck(f"{data_dir}/odd"), reference_sql.statement("silent_matches"))
    assert want and Counter(compare.rows_of_spark(silence.silent_matches(spark, root))) == Counter(want)


def test_a_late_update_takes_an_alert_back(spark):
    """Updates of two made-up matches: the second only shows how late it is."""
    folder, root = tempfile.mkdtemp(prefix="late-arrivals-"), run_dir(spark, "silence-test")

    def arrive(*updates):
        told = [(match, 2025, status, datetime(2025, 8, 1, 15, minute) if minute is not None else None) for match, status, minute in updates]
        rows_in = spark.createDataFrame(told, "match_id string, season_id long, status string, loaded_at timestamp_ntz")
        full = rows_in.select(*[(F.col(f.name) if f.name in rows_in.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_MATCHES])
        pq.write_table(full.toArrow(), f"{folder}/raw_matches_{len(list(Path(folder).glob('*.parquet')))}.parquet")
        silence.run_silence_alerts(spark, folder, root, silence_minutes=10)
        return {(r.match_id, r.silent_since.minute, r.status, r.resumed_at and r.resumed_at.minute) for r in silence.silent_matches(spark, root).collect()}

    assert arrive(("a", "FirstHalf", 0), ("a", "FirstHalf", 10), ("a", None, None), ("b", "PreMatch", 20)) == set()
    assert arrive(("b", "PreMatch", 21)) == {("a", 10, "FirstHalf", None)}
    assert arrive(("a", "SecondHalf", 31)) == {("a", 10, "FirstHalf", 31)}
    assert arrive(("a", "HalfTime", 20), ("a", "HalfTime", 20)) == {("a", 20, "HalfTime", 31)}
    assert arrive(("a", "HalfTime", 21)) == set()
    assert arrive(("b", "FullTime", 50)) == {("a", 31, "SecondHalf", None)}
