"""Laws of the stored-table, streaming, sketch and model jobs."""

import math
from datetime import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import ratings, standings, staging
from touchline.session import run_dir
from touchline.sources.tables import read_table

SMALL = "sf0.001"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_table_load_modes(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    raw = read_table(spark, path, "raw_matches")
    assert jobs.table_load(spark, path, "append").count() == 2 * raw.count()
    assert jobs.table_load(spark, path, "replace").count() == raw.count()
    with pytest.raises(Exception):
        jobs.table_load(spark, path, "fail")


def test_squad_merge_equals_latest_snapshots(spark, data_dir):
    path = f"{data_dir}/odd"
    assert rows(jobs.squad_current_merge(spark, path)) == rows(staging.current_squads(read_table(spark, path, "raw_players")))


def test_streams_match_batch_results(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    raw = read_table(spark, path, "raw_matches")
    assert rows(jobs.live_match_state(spark, path)) == rows(staging.current_matches(raw))
    live = jobs.live_standings(spark, path)
    assert rows(live) == rows(standings.fact_standings(raw).select(*live.columns))


def test_streamed_ingest_appends_each_payload_once(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    got = jobs.ingest_resume(spark, path, restarts=3).drop("loaded_at")
    want = jobs.flatten_matches(spark, path).drop("loaded_at")
    assert rows(got) == rows(want)


def test_ingest_run_and_refresh(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    report = {r["table_name"]: r for r in jobs.ingest_run(spark, path).collect()}
    from touchline.sources import landed as L

    landed = read_table(spark, path, "landed_responses")
    assert report["raw_teams"]["payloads_used"] == L.usable(landed, "teams").count()
    assert report["raw_matches"]["payloads_used"] == L.usable(landed, "matches").count()
    assert report["raw_players"]["payloads_used"] == L.usable(L.squad_scope(landed), "squad").count()
    assert report["raw_matches"]["rows_appended"] == jobs.flatten_matches(spark, path).count()
    assert report["raw_players"]["rows_appended"] == jobs.flatten_squads(spark, path).join(
        jobs.distinct_team_keys(spark, path), ["season_id", "team_id"], "left_semi").count()
    first = rows(jobs.elt_refresh(spark, path))
    raw = read_table(spark, path, "raw_matches").unionByName(jobs.flatten_matches(spark, path))
    assert first == rows(standings.fact_standings(raw))


def test_raw_compaction_keeps_results(spark, data_dir):
    path = f"{data_dir}/odd"
    raw = read_table(spark, path, "raw_matches")
    compacted = jobs.raw_compaction(spark, path)
    assert compacted.count() == raw.distinct().count()
    assert rows(standings.fact_standings(compacted)) == rows(standings.fact_standings(raw))


def test_csv_round_trip(spark, data_dir):
    path = f"{data_dir}/odd"
    back = jobs.csv_export(spark, path)
    stg = jobs.stg_matches(spark, path)
    assert back.columns == stg.columns and back.count() == stg.count()
    as_text = stg.select(*[F.col(c).cast("string").alias(c) for c in stg.columns])
    sample = back.where("home_team like '%,%' or ground like '%\"%'").count()
    assert sample == as_text.where("home_team like '%,%' or ground like '%\"%'").count()
    assert rows(back.select("match_id", "season_id", "home_team", "ground", "status")) == rows(
        as_text.select("match_id", "season_id", "home_team", "ground", "status"))


def test_sketches_within_bounds(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    players = read_table(spark, path, "raw_players")
    exact = {r[0]: r[1] for r in players.groupBy("season_id").agg(F.count_distinct("player_id")).collect()}
    for r in jobs.approx_distinct_players(spark, path).collect():
        assert abs(r["players_approx"] - exact[r["season_id"]]) <= 0.05 * exact[r["season_id"]]
    raw = read_table(spark, path, "raw_matches")
    n = raw.count()
    hot = {(r["match_id"], r["season_id"]): r["rows_approx"] for r in jobs.approx_hot_keys(spark, path).collect()}
    truth = {(r[0], r[1]): r[2] for r in raw.groupBy("match_id", "season_id").count().where(F.col("count") > 0.01 * n).collect()}
    assert set(truth) <= set(hot)
    assert all(abs(hot[k] - truth[k]) <= 0.001 * n for k in truth)
    finished = staging.finished(staging.stg_matches(raw)).where("attendance is not null")
    values = {}
    for r in finished.select("season_id", "attendance").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_attendance_quantiles(spark, path).collect():
        vals = sorted(values[r["season_id"]])
        assert r["matches"] == len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def brute_force_elo(outcomes):
    by_season = {}
    for r in outcomes.collect():
        if r["home_team_id"] is not None and r["away_team_id"] is not None:
            by_season.setdefault(r["season_id"], []).append(r)
    out = {}
    for season, ms in by_season.items():
        ms.sort(key=lambda r: (r["kickoff_at"] is None, r["kickoff_at"] or datetime.min,
                               r["match_id"] is None, r["match_id"] or ""))
        rating, played = {}, Counter()
        for r in ms:
            h, a = r["home_team_id"], r["away_team_id"]
            rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = {"W": 1.0, "D": 0.5, "L": 0.0}[r["home_team_status"]]
            if h != a:
                rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            rating.setdefault(h, 1500.0)
            played[h] += 1
            played[a] += 1
        for t in rating:
            out[(season, t)] = (rating[t], played[t])
    return out


def test_elo_matches_brute_force_and_sums(spark, data_dir):
    path = f"{data_dir}/odd"
    outcomes = standings.match_outcomes(staging.stg_matches(read_table(spark, path, "raw_matches")))
    got = {(r["season_id"], r["team_id"]): (r["rating"], r["matches"]) for r in ratings.elo_ratings(outcomes).collect()}
    want = brute_force_elo(outcomes)
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-6) and got[k][1] == want[k][1]
    for season in {k[0] for k in got}:
        teams = [v[0] for k, v in got.items() if k[0] == season]
        assert math.isclose(sum(teams), 1500 * len(teams), abs_tol=1e-6)


def test_elo_of_a_team_against_itself_stays(spark):
    row = ("1", "m", datetime(2025, 8, 1), 1, "a", "a", "W")
    outcomes = spark.createDataFrame([row], "season_id string, match_id string, kickoff_at timestamp_ntz, matchweek int, home_team_id string, away_team_id string, home_team_status string")
    assert [r["rating"] for r in ratings.elo_ratings(outcomes).collect()] == [1500.0]


def test_predictor_probabilities_add_up(spark, data_dir):
    for r in jobs.result_predictor(spark, f"{data_dir}/{SMALL}").collect():
        assert math.isclose(r["p_home"] + r["p_draw"] + r["p_away"], 1.0, abs_tol=1e-6)


def test_publish_view_shows_later_appends(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    view = jobs.publish_view(spark, path).drop("created_at")
    assert rows(view) == rows(jobs.stg_matches(spark, path).drop("created_at"))


def test_incremental_and_movement(spark, data_dir):
    path = f"{data_dir}/odd"
    raw = read_table(spark, path, "raw_matches")
    assert rows(jobs.standings_incremental(spark, path)) == rows(standings.fact_standings(raw))
    moved = jobs.standings_movement(spark, path)
    assert moved.count() == moved.select("season_id", "team_id", "team_name").distinct().count() > 0


def test_plan_is_skew_safe_and_stays_in_the_jvm(spark, data_dir):
    df = standings.fact_standings(read_table(spark, f"{data_dir}/{SMALL}", "raw_matches"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rating_trend_matches_brute_force(spark, data_dir):
    path = f"{data_dir}/odd"
    outcomes = standings.match_outcomes(staging.stg_matches(read_table(spark, path, "raw_matches")))
    by_season = {}
    for r in outcomes.collect():
        if r["home_team_id"] is not None and r["away_team_id"] is not None:
            by_season.setdefault(r["season_id"], []).append(r)
    want, counts = {}, Counter()
    for season, ms in by_season.items():
        ms.sort(key=lambda r: (r["kickoff_at"] is None, r["kickoff_at"] or datetime.min,
                               r["match_id"] is None, r["match_id"] or ""))
        rating = {}
        for r in ms:
            h, a = r["home_team_id"], r["away_team_id"]
            rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = {"W": 1.0, "D": 0.5, "L": 0.0}[r["home_team_status"]]
            if h != a:
                rating[h], rating[a] = rh + 20 * (s - e), ra - 20 * (s - e)
            rating.setdefault(h, 1500.0)
            for t in (h, a):
                want[(season, t, r["matchweek"])] = rating[t]
                counts[(season, t, r["matchweek"])] += 1
    got = {(r["season_id"], r["team_id"], r["matchweek"]): (r["rating"], r["matches"])
           for r in jobs.rating_trend(spark, path).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k][0], v, abs_tol=1e-6) and got[k][1] == counts[k]


def test_heavy_hitters_find_every_hot_key_exactly(spark):
    from touchline.operators.sketches import heavy_hitters

    data = [("hot", 1)] * 3000 + [(None, 1)] * 600 + [("warm", 2)] * 150 + [(f"k{i}", i % 5) for i in range(6000)]
    df = spark.createDataFrame(data, "match_id string, season_id int")
    n = len(data)
    truth = Counter(data)
    want = {k: c for k, c in truth.items() if c > 0.01 * n}
    got = {(r["match_id"], r["season_id"]): r["rows_approx"] for r in heavy_hitters(df, ["match_id", "season_id"], 0.01).collect()}
    assert got == want


def test_second_refresh_with_same_stamp_keeps_the_standings(spark, data_dir):
    from touchline.plans import pipeline
    from touchline.sources import landed as L

    path = f"{data_dir}/{SMALL}"
    landed = read_table(spark, path, "landed_responses")
    raws = {t: read_table(spark, path, t) for t in ("raw_teams", "raw_players", "raw_matches")}
    layers = pipeline.create_layers(spark, run_dir(spark, "elt-test"))
    pipeline.seed_raw(spark, layers["raw"], raws)
    once = rows(pipeline.elt_refresh(spark, landed, layers))
    assert rows(pipeline.elt_refresh(spark, landed, layers)) == once
    assert spark.table(f"{layers['raw']}.raw_matches").count() == raws["raw_matches"].count() + 2 * L.flatten_matches(landed).count()


def test_runs_go_on_with_the_same_tables(spark, data_dir):
    from touchline.plans import pipeline

    path = f"{data_dir}/odd"
    layers = pipeline.lasting_layers(spark, path)
    jobs.ingest_run(spark, path)
    first = spark.table(f"{layers['raw']}.raw_matches").count()
    databases = len(spark.catalog.listDatabases())
    added = {r["table_name"]: r["rows_appended"] for r in jobs.ingest_run(spark, path).collect()}["raw_matches"]
    assert spark.table(f"{layers['raw']}.raw_matches").count() == first + added
    for _ in range(2):
        table = rows(jobs.fact_standings(spark, path))
        assert rows(spark.table(f"{layers['marts']}.fact_standings")) == table
    assert len(spark.catalog.listDatabases()) == databases


def test_later_history_is_copied_once(spark, data_dir):
    from touchline.plans import pipeline

    history = read_table(spark, f"{data_dir}/odd", "raw_matches")
    layers = pipeline.create_layers(spark, run_dir(spark, "later-history-test"))
    name = f"{layers['raw']}.raw_matches"
    some = history.where("season_id < 2025 OR match_id IS NULL OR match_id % 3 > 0")
    assert 0 < some.count() < history.count()
    for source in (some, history, history, history.union(history.limit(1))):
        pipeline.seed_raw(spark, layers["raw"], {"raw_matches": source})
        assert rows(spark.table(name).select(*history.columns)) == rows(source)


def test_scheduled_refresh_adds_the_same_rows_each_run(spark, data_dir):
    path = f"{data_dir}/{SMALL}"
    sizes = {(str(r["loaded_at"])[:10], r["table_name"]): (r["rows_before"], r["rows_after"]) for r in jobs.scheduled_refresh(spark, path).collect()}
    assert len(sizes) == 8
    assert sizes["2026-01-10", "fact_standings"][0] == 0 < sizes["2026-01-10", "fact_standings"][1]
    for table in jobs.RAW_TABLES:
        (start, middle), (again, end) = sizes["2026-01-10", table], sizes["2026-01-17", table]
        assert start == read_table(spark, path, table).count()
        assert middle == again and middle - start == end - middle > 0


def test_scope_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    df = jobs.extract_scope(spark, f"{data_dir}/{SMALL}")
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan and "EqualTo(feed,matches)" in plan


def test_command_line_writes_a_job_result(spark, data_dir, tmp_path):
    from touchline.__main__ import main

    main(["season_summary", f"{data_dir}/{SMALL}", "--output", str(tmp_path / "summary")])
    assert spark.read.parquet(str(tmp_path / "summary")).count() == jobs.season_summary(spark, f"{data_dir}/{SMALL}").count()
