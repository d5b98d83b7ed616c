"""Generic operators against brute force on rows the tests build."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from touchline.operators.dedup import latest_row_per_key, latest_snapshot_per_group
from touchline.operators.sequence import with_previous


def test_previous_row_across_time_buckets(spark):
    rng = random.Random(5)
    start = datetime(2025, 8, 1)
    rows = []
    # One hot key polled every few minutes for days, a few quiet keys, a NULL key
    # and NULL stamps, which sort last.
    for i in range(2000):
        rows.append(("hot", start + timedelta(minutes=7 * i), rng.choice(["A", "B", None])))
    for k in ("q1", "q2", None):
        for i in range(5):
            rows.append((k, start + timedelta(days=3 * i, hours=i), rng.choice(["A", "B"])))
    rows.append(("q1", None, "C"))
    df = spark.createDataFrame(rows, "key string, loaded_at timestamp_ntz, status string")
    got = {
        (r["key"], r["loaded_at"]): (r["has_previous"], r["previous_loaded_at"], r["previous_status"])
        for r in with_previous(df, ["key"], "loaded_at", ["status"]).collect()
    }
    want = {}
    by_key = {}
    for key, at, status in rows:
        by_key.setdefault(key, []).append((at, status))
    for key, items in by_key.items():
        items.sort(key=lambda x: (x[0] is None, x[0] or datetime.min))
        prev = None
        for at, status in items:
            want[(key, at)] = (prev is not None, prev[0] if prev else None, prev[1] if prev else None)
            prev = (at, status)
    assert got == want


def test_dedup_rules_on_repeated_keys(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [("a", t1, 5), ("a", t2, 3), ("a", t2, 1), ("a", None, 9), ("b", t1, 2), ("b", t1, 2), (None, t1, 4)]
    df = spark.createDataFrame(rows, "k string, loaded_at timestamp_ntz, v int")
    latest = {r["k"]: (r["loaded_at"], r["v"]) for r in latest_row_per_key(df, ["k"]).collect()}
    assert latest == {"a": (None, 9), "b": (t1, 2), None: (t1, 4)}
    snap = sorted((r["k"] or "", r["v"]) for r in latest_snapshot_per_group(df.where(F.col("loaded_at").isNotNull()), ["k"]).collect())
    assert snap == [("", 4), ("a", 1), ("a", 3), ("b", 2), ("b", 2)]


def test_cast_violations_report_values_staging_would_reject(spark):
    from touchline import schemas
    from touchline.plans.quality import cast_violations

    t = datetime(2026, 1, 1)
    # Deliberately broken values, made up for the test.
    teams = spark.createDataFrame(
        [("1", 2025, "N", "S", "A", "G", "C", float("nan"), "E", t),
         ("2", 2025, "N", "S", "A", "G", "C", 3.0e10, "E", t),
         ("3", 2025, "N", "S", "A", "G", "C", 2.5, "E", t)],
        schemas.RAW_TEAMS,
    )
    players = spark.createDataFrame(
        [("1", 2025, "T", "p", "d", "f", "l", "F", 7.0, "", "2020-02-30", "E", 1.0, 1.0, "R", 0, t),
         ("1", 2025, "T", "q", "d", "f", "l", "F", float("inf"), "2001-01-01", "2020-01-01", "E", 1.0, 1.0, "R", 0, t)],
        schemas.RAW_PLAYERS,
    )
    got = {(r["source"], r["column_name"], r["value"]): r["rows"]
           for r in cast_violations({"raw_teams": teams, "raw_players": players}).collect()}
    assert got == {
        ("raw_teams", "capacity", "NaN"): 1,
        ("raw_teams", "capacity", "30000000000"): 1,
        ("raw_players", "birth_date", ""): 1,
        ("raw_players", "joined_club", "2020-02-30"): 1,
        ("raw_players", "shirt_num", "Infinity"): 1,
    }
