"""Failure suspects, critical paths and the passenger forecast. All run documents here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tallyho.operators import lineage, rollups
from tallyho.plans import artifacts, trips
from tallyho.sources.declared import ARCHIVE_COLUMNS


def manifest(**nodes):
    """Nodes given as name=(checksum, parents)."""
    return json.dumps({"nodes": {n: {"checksum": {"checksum": c}, "depends_on": {"nodes": p}} for n, (c, p) in nodes.items()}})


def results(**entries):
    return json.dumps({"results": [{"unique_id": n, "status": s, "execution_time": t} for n, (s, t) in entries.items()]})


def archive(spark, *rows):
    filled = [{"target_name": "prod", "invocation_id": f"i{n}", "generated_at": f"2024-01-0{n + 1}", **r} for n, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in ARCHIVE_COLUMNS) for r in filled],
                                 ", ".join(f"{c} string" for c in ARCHIVE_COLUMNS))


def test_suspects_lie_upstream_and_changed_when_failures_began(spark):
    good = {"manifest": manifest(a=("1", []), b=("1", ["a"]), c=("1", ["b", "gone"]), d=("1", [])),
            "run_results": results(c=("success", 1), d=("success", 1))}
    bad = {"manifest": manifest(a=("2", ["n"]), n=("1", ["a"]), b=("1", ["a"]), c=("1", ["b", "gone"]), d=("1", []), e=("1", [])),
           "run_results": results(c=("error", 1), d=("fail", 1), e=("error", 1))}
    later = {"manifest": manifest(a=("3", []), b=("3", ["a"]), c=("3", ["b"])), "run_results": results(c=("error", 1))}
    got = {tuple(r) for r in artifacts.failure_suspects(archive(spark, good, bad, bad | {"generated_at": "2024-01-02", "invocation_id": "i1"}, later)).collect()}
    assert got == {("c", "2024-01-02", "2024-01-01", "a", "modified"), ("c", "2024-01-02", "2024-01-01", "n", "new"),
                   ("d", "2024-01-02", "2024-01-01", None, None), ("e", "2024-01-02", None, None, None)}


def test_unreadable_and_empty_manifests(spark):
    passed, failed = results(a=("success", 1)), results(a=("error", 1))
    new = {"manifest": manifest(a=("1", [])), "run_results": failed}
    for before, change in (("{", None), ('{"nodes": []}', None), (None, None), ('{"nodes": {}}', "new")):
        got = artifacts.failure_suspects(archive(spark, {"manifest": before, "run_results": passed}, new)).collect()
        assert [r.change for r in got] == [change]


def test_longest_chains(spark):
    diamond = manifest(a=("", []), b=("", ["a"]), c=("", ["a", "x"]), d=("", ["b", "c"]), e=("", []))
    took = results(a=("", 1), b=("", 5), c=("", 2.5), d=("", 1), e=("", 6.5), x=("", 99))
    cases = [(1, diamond, took), (1, diamond, took), (2, manifest(a=("", ["b"]), b=("", ["a"])), results(a=("", 2))),
             (3, '{"nodes": {}}', took), (4, None, took), (5, diamond, "{}"), (6, "[", took), (7, diamond, '{"results": [3, {}]}'),
             (8, manifest(a=("", ["a"])), took)]
    df = spark.createDataFrame(cases, "id int, manifest string, run_results string")
    got = {r.id: tuple(r)[1:] for r in lineage.longest_chains(df.withColumn("same", df.id), ["id"], "same").collect()}
    assert got[1] == (16.0, 7.0, ["a", "b", "d"]) and got[2] == (2.0, None, None) and got[3] == (0.0, 0.0, [])
    assert got[7][:2] == (0.0, 0.0) and len(got[7][2]) == 1 and got[8] == (1.0, None, None) and sorted(got) == [1, 2, 3, 7, 8]


def test_forecast_beats_last_week(spark, data_dir):
    start, actual = datetime(2024, 3, 25), {}
    table = pq.read_table(f"{data_dir}/taxi_trips.parquet", columns=["tpep_pickup_datetime", "passenger_count"])
    for at, count in zip(*(c.to_pylist() for c in table.columns)):
        if at is not None and count is not None and abs(count) < float("inf"):
            at = at.replace(minute=0, second=0, microsecond=0)
            actual[at] = actual.get(at, 0) + count
    got = {r.hour: r.expected_passengers for r in trips.passenger_forecast_job(spark, data_dir).collect()}
    assert sorted(got) == [start + timedelta(hours=i) for i in range(168)] and min(got.values()) >= 0
    missed = sum(abs(v - actual.get(h, 0)) for h, v in got.items())
    assert missed < sum(abs(actual.get(h - timedelta(weeks=1), 0) - actual.get(h, 0)) for h in got)


def test_typical_hours_take_the_median_of_days_of_the_same_kind(spark):
    start = datetime(2024, 3, 25)
    rows = [(start - timedelta(days=d), float(d)) for d in range(1, 22)]
    got = rollups.typical_hours(spark.createDataFrame(rows, "hour timestamp_ntz, n double"), "n", start).collect()
    values = {r.hour: r.expected for r in got}
    assert values[start] == 12 and values[start + timedelta(days=5)] == 8.5 and values[start + timedelta(hours=1)] == 0
