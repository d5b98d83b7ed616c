"""Previews of the next load against plain Python and a full rebuild. The bodies and matches written here are made up."""

import json
from collections import Counter, defaultdict

import pytest

from touchline import jobs, schemas
from touchline.plans import preview, staging
from touchline.sources import landed as L
from touchline.sources.tables import read_table


def _walk(value, path, out):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path:
        out[path, kind] += 1
    for key, own in value.items() if isinstance(value, dict) else ((None, own) for own in value) if isinstance(value, list) else ():
        _walk(own, f"{path}[]" if key is None else f"{path}.{key}" if path else key, out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_paths(spark, data_dir, folder):
    expected = defaultdict(lambda: [0, 0, [], []])
    for r in L.usable(read_table(spark, f"{data_dir}/{folder}", "landed_responses")).collect():
        own = Counter()
        _walk(json.loads(r["body"]), "", own)
        for (path, kind), n in own.items():
            entry = expected[r["feed"], path, kind]
            entry[0] += 1
            entry[1] += n
            entry[2].append(r["fetched_at"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.payload_paths(spark, f"{data_dir}/{folder}").collect()}
    assert found == {key: (n, total, min(at), max(at)) for key, (n, total, at, _) in expected.items()}


def test_json_paths_of_odd_bodies():
    body = '{"a.b": [1, 2.5, [null, {"é": true}]], "x": {}, "y": []}'
    assert preview.json_paths(body) == {
        ("a.b", "array"): 1, ("a.b[]", "number"): 2, ("a.b[]", "array"): 1, ("a.b[][]", "null"): 1, ("a.b[][]", "object"): 1, ("a.b[][].é", "boolean"): 1, ("x", "object"): 1, ("y", "array"): 1,
    }
    assert preview.json_paths("{}") == {}
    assert len(preview.json_paths('{"a":' * 900 + "1" + "}" * 900)) == 900


def _match(i, **fields):
    return {"matchId": i, "matchWeek": 1, "period": "FullTime", "homeTeam": {"id": "a", "score": 1}, "awayTeam": {"id": "b", "score": 0}} | fields


def test_load_preview_of_changed_new_and_equal_matches(spark):
    def landed(*matches):
        return spark.createDataFrame([(1, "matches", 8, 2025, None, 1, 200, json.dumps({"data": list(matches)}), None)] * 2, schemas.LANDED_RESPONSES)

    held = L.flatten_matches(landed(_match("1"), _match("2", period="PreMatch"), _match(None), _match("5")), "2025-01-01 00:00:00")
    found = preview.load_preview(landed(_match("1"), _match("2", attendance=9), _match("3"), _match(None, matchWeek=None)), held).collect()
    assert {tuple(r)[:3] + (tuple(r["changed_columns"]), r["status_before"], r["status_after"]) for r in found} == {
        ("2", "2025", "changed", ("attendance", "away_score_final", "home_score_final", "status"), "PreMatch", "FullTime"),
        ("3", "2025", "new", (), None, "FullTime"),
        (None, "2025", "changed", ("matchweek",), "FullTime", "FullTime"),
    }
    assert len(found) == 3


def test_load_preview_equals_a_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw, landed = read_table(spark, folder, "raw_matches"), read_table(spark, folder, "landed_responses")
    after = staging.stg_matches(raw.unionByName(L.flatten_matches(landed)))
    fresh = lambda df: df.drop("loaded_at", "created_at")
    differing = fresh(after).exceptAll(fresh(staging.stg_matches(raw))).select("match_id", "season_id")
    found = jobs.load_preview(spark, folder)
    assert Counter(map(tuple, found.select("match_id", "season_id").collect())) == Counter(map(tuple, differing.collect()))
    assert not found.isEmpty()
