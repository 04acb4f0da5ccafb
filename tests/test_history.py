"""Version history, node health, deferred references and source profiles."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb

from tallyho.operators import profile, runs, upsert
from tallyho.plans import artifacts, keyed
from tallyho.sources.declared import ARCHIVE_COLUMNS


def test_version_history_equals_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("messages", "message_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = con.execute(f"SELECT event_id, version, message, from_seq, to_seq FROM ({keyed.MESSAGE_VERSION_HISTORY_SQL})").fetchall()
    got = keyed.message_version_history_job(spark, data_dir).select("event_id", "version", "message", "from_seq", "to_seq")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_versions_run_on_across_blocks(spark):
    current = spark.createDataFrame([("a", "0")], "k string, v string")
    changes = spark.createDataFrame([(i, "a", str(i)) for i in (1, 2, 3, 9, 9, 50)] + [(4, None, "x")], "s long, k string, v string")
    got = upsert.version_history(current, changes, "k", "s", ["v"], block=3).orderBy("version").collect()
    assert [tuple(r)[1:] for r in got] == [(1, "0", None, 1), (2, "1", 1, 2), (3, "2", 2, 3), (4, "3", 3, 9), (5, "9", 9, 50), (6, "50", 50, None)]


def test_node_health_counts_the_unbroken_failures(spark):
    def run(at, **status):
        results = json.dumps({"results": [{"unique_id": k, "status": v} for k, v in status.items()] + [{"status": "error"}, 5]})
        return tuple({"generated_at": at, "run_results": results, "target_name": "prod"}.get(c) for c in ARCHIVE_COLUMNS)

    rows = [run(None, a="error", b="fail"), run("1", a="success", b="fail"), run("2", a="error", b="skipped"),
            run("3", a="fail", b="error", c="pass"), run("3", a="fail", b="error", c="pass")]
    archive = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ARCHIVE_COLUMNS))
    got = {tuple(r) for r in runs.node_health(archive, ARCHIVE_COLUMNS).collect()}
    assert got == {("a", 4, 3, 2, "2"), ("b", 3, 3, 3, None), ("c", 1, 0, 0, None)}


def test_deferred_references_agree_with_the_selection(spark, data_dir):
    selected = {(r.run_dir, r.unique_id) for r in artifacts.rebuild_selection(spark, data_dir).collect()}
    plan = artifacts.deferred_reference_plan(spark, data_dir).collect()
    assert plan and len({(r.run_dir, r.unique_id, r.depends_on) for r in plan}) == len(plan)
    for r in plan:
        assert (r.run_dir, r.unique_id) in selected
        assert (r.read_from == "run") == ((r.run_dir, r.depends_on) in selected)
    assert len({(r.db_name, r.schema_name) for r in plan if r.read_from == "production"}) <= 1


def test_column_profile(spark):
    day = datetime(2024, 1, 2, 3, 4, 5, 6)
    df = spark.createDataFrame([(0.0, "", day, day), (-0.0, "A", None, None), (float("nan"), "a", day, day), (None, None, day, day)],
                               "x double, t string, at timestamp_ntz, instant timestamp")
    got = {r[0]: tuple(r)[1:] for r in profile.column_profile(df, df.dtypes).collect()}
    assert repr(got["x"]) == "(4, 1, 2, 0.0, nan, None, None)"
    assert got["t"] == (4, 1, 3, None, None, None, None)
    assert got["at"] == got["instant"] == (4, 1, 1, None, None, day, day)
    assert [tuple(r)[1:4] for r in profile.column_profile(df.limit(0), df.dtypes).collect()] == [(0, 0, 0)] * 4
