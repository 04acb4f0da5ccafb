"""Keyed table: create, clear, upsert (batch and per batch), seed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyho.operators import upsert as up
from tallyho.plans import keyed
from tallyho.plans.warehouse import KEY_PROPERTY, Warehouse

from tests import brute_force as ref
from tests.helpers import norm_rows, oracle_rows, spark_rows

LOAD = dt.datetime(2030, 1, 1, 12, 0, 0)
MSG_SCHEMA = ("origin_id string, event_id string, message string, created_at timestamp, "
              "inserted_at timestamp, updated_at timestamp")
CHANGE_SCHEMA = ("change_seq bigint, batch_id bigint, event_id string, origin_id string, "
                 "message string, created_at timestamp")


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_upsert_job_equals_sequential_application(spark, data_dir):
    expected = ref.apply_changes(_rows(spark, data_dir, "messages"),
                                 _rows(spark, data_dir, "message_changes"), LOAD)
    got = keyed.message_change_upsert_job(spark, data_dir, load_time=LOAD)
    assert spark_rows(got) == norm_rows(expected)
    assert got.select("event_id").distinct().count() == got.count()
    rejects = Warehouse(spark).table(keyed.REJECTS)
    n_null = spark.read.parquet(f"{data_dir}/message_changes.parquet").where(
        F.col("event_id").isNull()).distinct().count()
    newest = rejects.agg(F.max("run")).first()[0]
    assert rejects.where(F.col("run") == newest).count() == n_null


def test_post_upsert_audit(spark, data_dir):
    table = ref.apply_changes(_rows(spark, data_dir, "messages"),
                              _rows(spark, data_dir, "message_changes"), LOAD)
    expected = []
    for origin, event, message, created, inserted, _ in table:
        if created is None or inserted is None:
            continue
        latency = (int(inserted.timestamp() * 1e6) // 1000) - (int(created.timestamp() * 1e6) // 1000)
        if latency < 0 or latency >= 1000:
            expected.append((event, message, created, inserted, latency))
    assert spark_rows(keyed.post_upsert_latency_audit(spark, data_dir, load_time=LOAD)) == norm_rows(expected)


def test_batch_history(spark, data_dir):
    expected = ref.batch_history(_rows(spark, data_dir, "messages"), _rows(spark, data_dir, "message_changes"))
    got = keyed.batch_upsert_history(spark, data_dir)
    assert spark_rows(got) == norm_rows(expected)
    final = keyed.message_change_upsert_job(spark, data_dir, load_time=LOAD).count()
    assert max(got.collect(), key=lambda r: r.batch_id).rows_after == final


def test_running_total_spans_blocks(spark):
    df = spark.createDataFrame([(b, b % 3) for b in range(-5, 40)], "b bigint, v bigint")
    got = {r.b: r.t for r in up.running_total(df, "b", "v", "t", blocks=4).collect()}
    total = 0
    for b in range(-5, 40):
        total += b % 3
        assert got[b] == total


def _table(spark, rows):
    return spark.createDataFrame(rows, MSG_SCHEMA)


def _changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


T0 = dt.datetime(2024, 1, 1)


def test_upsert_cases(spark):
    current = _table(spark, [("o1", "k1", "old", T0, T0, T0), ("o2", "k2", "keep", T0, T0, T0)])
    changes = _changes(spark, [
        (1, 0, "k1", "o9", "first", T0),
        (3, 0, "k1", "o9", None, T0 + dt.timedelta(seconds=5)),   # later change; NULL message overwrites
        (2, 0, "k1", "o8", "second", T0),
        (4, 0, "k3", "o3", "new", T0),
        (4, 0, "k3", "o3", "new", T0),                             # exact copy counts once
        (5, 0, None, "o4", "no key", T0),
    ])
    out = {r.event_id: r for r in up.upsert(current, changes, ["event_id"], "change_seq",
                                            F.lit(LOAD)).collect()}
    assert set(out) == {"k1", "k2", "k3"}
    assert (out["k1"].origin_id, out["k1"].message, out["k1"].inserted_at) == ("o9", None, T0)
    assert out["k1"].created_at == T0 + dt.timedelta(seconds=5)
    assert out["k2"].asDict() == {"origin_id": "o2", "event_id": "k2", "message": "keep",
                                  "created_at": T0, "inserted_at": T0, "updated_at": T0}
    assert (out["k3"].inserted_at, out["k3"].updated_at) == (LOAD, LOAD)
    rejects = up.rejected_changes(changes, ["event_id"]).collect()
    assert [r.message for r in rejects] == ["no key"]


def test_upsert_composite_key_and_omitted_columns(spark):
    current = spark.createDataFrame([("a", 1, "x", "y", T0, T0)],
                                    "k1 string, k2 int, v string, w string, inserted_at timestamp, updated_at timestamp")
    changes = spark.createDataFrame([(1, "a", 1, "x2"), (2, "a", 2, "new")], "seq int, k1 string, k2 int, v string")
    out = {(r.k1, r.k2): r for r in up.upsert(current, changes, ["k1", "k2"], "seq", F.lit(LOAD)).collect()}
    assert (out[("a", 1)].v, out[("a", 1)].w) == ("x2", "y")
    assert (out[("a", 2)].v, out[("a", 2)].w, out[("a", 2)].inserted_at) == ("new", None, LOAD)


def test_sequence_guard_ignores_older_changes(spark):
    current = _table(spark, [("o", "k1", "m", T0, T0, T0)]).withColumn("last_change_seq", F.lit(None).cast("bigint"))
    first = up.upsert(current, _changes(spark, [(10, 1, "k1", "o", "newer", T0)]), ["event_id"], "change_seq",
                      F.lit(LOAD), seq_col="last_change_seq")
    second = up.upsert(first, _changes(spark, [(5, 0, "k1", "o", "older", T0)]), ["event_id"], "change_seq",
                       F.lit(LOAD), seq_col="last_change_seq")
    r = second.first()
    assert (r.message, r.last_change_seq) == ("newer", 10)


keys = st.sampled_from(["a", "b", "c", None])
change_rows = st.lists(st.tuples(st.integers(0, 30), keys, st.sampled_from(["x", "y", None])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(start=st.lists(st.sampled_from(["a", "b"]), unique=True), batch=change_rows)
def test_upsert_properties(spark, start, batch):
    current = _table(spark, [("o", k, "m0", T0, T0, T0) for k in start])
    seen = {}
    for seq, k, m in batch:
        seen.setdefault(seq, (seq, 0, k, "o", m, T0))
    changes = _changes(spark, list(seen.values()))
    once = up.upsert(current, changes, ["event_id"], "change_seq", F.lit(LOAD))
    twice = up.upsert(once, changes, ["event_id"], "change_seq", F.lit(LOAD))
    expected = ref.apply_changes([r.asDict() for r in current.collect()],
                                 [r.asDict() for r in changes.collect()], LOAD)
    assert spark_rows(once) == norm_rows(expected)
    assert spark_rows(twice) == spark_rows(once)
    assert once.select("event_id").distinct().count() == once.count()


def test_create_and_clear_keyed_table(spark, data_dir):
    wh = Warehouse(spark)
    n = spark.read.parquet(f"{data_dir}/messages.parquet").count()
    assert keyed.create_keyed_table(spark, data_dir).count() == n
    name = keyed.snapshot_table(spark, data_dir, wh, f"created_{len(data_dir)}")
    keyed.apply_changes(wh, name, _changes(spark, [(1, 0, "added", "o", "m", T0)]), load_time=F.lit(LOAD))
    assert keyed.create_keyed_table(spark, data_dir, name=name).count() == n + 1
    with pytest.raises(ValueError):
        keyed.create_keyed_table(spark, data_dir, name=name, mapping=[])
    assert wh.table(name).count() == n + 1
    recreated = keyed.create_keyed_table(spark, data_dir, name=name, recreate=True)
    assert recreated.count() == 0
    assert recreated.columns == [c for c, _ in keyed.MAPPING] + ["inserted_at", "updated_at"]
    assert wh.keys(name) == ["event_id"]
    other = keyed.create_keyed_table(spark, data_dir, name=f"other_{len(data_dir)}", mapping=[("k", "string"), ("v", "int")],
                                     keys=["k"])
    assert other.columns == ["k", "v", "inserted_at", "updated_at"] and other.count() == 0

    cleared = keyed.clear_keyed_table(spark, data_dir, name=name)
    assert cleared.count() == 0 and len(cleared.columns) == 6
    assert wh.properties(name)[KEY_PROPERTY] == "event_id"
    assert wh.clear_table(name).count() == 0
    after = keyed.apply_changes(wh, name, _changes(spark, [(1, 0, "k", "o", "m", T0)]),
                                load_time=F.lit(LOAD))
    assert [(r.event_id, r.inserted_at) for r in after.collect()] == [("k", LOAD)]


def test_seed_job(spark, data_dir):
    n0 = spark.read.parquet(f"{data_dir}/messages.parquet").count()
    start, load = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2)
    out = keyed.seed_message_table_job(spark, data_dir, n=300, writers=4, seed=7, start=start, load_time=load)
    assert out.count() == n0 + 300
    new = out.where(F.col("inserted_at") == F.lit(load)).collect()
    assert len(new) == 300 and len({r.event_id for r in new}) == 300
    assert len({r.origin_id for r in new}) == 4
    for r in new:
        assert start <= r.created_at <= load and r.updated_at == load
        assert len(r.event_id) == 32 and len(r.origin_id) == 32
        assert 9 <= len(r.message[:-1].split(" ")) <= 21 and r.message.endswith(".")
    again = keyed.seed_message_table_job(spark, data_dir, n=300, writers=4, seed=7, start=start, load_time=load)
    assert spark_rows(again) == spark_rows(out)


def test_seed_payload_is_pluggable(spark):
    out = keyed.generate_messages(spark, 5, 2, 1, dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2),
                                  payload=lambda seed: F.concat(F.lit("body "), seed))
    assert {r.message for r in out.collect()} == {f"body 1:{i}" for i in range(5)}


def test_command_line_lists_jobs(capsys):
    from tallyho.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"pickup_hour_totals_job", "message_change_upsert_job", "rebuild_selection", "stream_archive_runs"} <= set(listed)
    assert len(set(listed)) == len(listed)


def test_keyed_table_defaults_load_time(spark):
    wh = Warehouse(spark)
    wh.create_keyed_table("defaults_case", keyed.MAPPING, keyed.KEYS, recreate=True, buckets=2)
    before = spark.sql("SELECT current_timestamp() AS t").first().t
    spark.sql("INSERT INTO default.defaults_case (origin_id, event_id, message, created_at) "
              "VALUES ('o', 'k', 'm', timestamp'2024-01-01 00:00:00')")
    r = wh.table("defaults_case").first()
    # Spark evaluates each column default on its own, so the two may differ by milliseconds;
    # the upsert path stamps both from one load-time value.
    assert r.inserted_at >= before and r.updated_at >= before
    assert abs((r.updated_at - r.inserted_at).total_seconds()) < 5
    assert wh.bucket_count("defaults_case") == 2


@pytest.mark.parametrize("job,sql", [
    (keyed.batch_upsert_history, keyed.BATCH_UPSERT_HISTORY_SQL),
    (keyed.create_keyed_table, keyed.CREATE_KEYED_TABLE_SQL),
    (keyed.clear_keyed_table, keyed.CLEAR_KEYED_TABLE_SQL),
], ids=["batch_upsert_history", "create_keyed_table", "clear_keyed_table"])
def test_keyed_jobs_match_sql(spark, data_dir, job, sql):
    assert spark_rows(job(spark, data_dir)) == oracle_rows(data_dir, sql)


def test_upsert_does_not_shuffle_the_keyed_table(spark, data_dir):
    import contextlib
    import io
    wh = Warehouse(spark)
    name = keyed.snapshot_table(spark, data_dir, wh, None)
    changes = spark.read.parquet(f"{data_dir}/message_changes.parquet")
    plan_df = up.upsert(wh.table(name), changes, ["event_id"], "change_seq", F.lit(LOAD))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        plan_df.explain()
    plan = buf.getvalue()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    table_scan = [line for line in scans if f"{name}[" in line]
    assert table_scan and "Bucketed: true" in table_scan[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_rerunning_changes_leaves_table_unchanged(spark, data_dir):
    wh = Warehouse(spark)
    name = keyed.snapshot_table(spark, data_dir, wh, None)
    files = [f for f in os.listdir(wh.location(name).removeprefix("file:")) if f.startswith("part-")]
    assert len(files) <= wh.bucket_count(name)
    first = spark_rows(keyed.message_change_upsert_job(spark, data_dir, load_time=LOAD, table=name))
    later = LOAD + dt.timedelta(days=1)
    assert spark_rows(keyed.message_change_upsert_job(spark, data_dir, load_time=later, table=name)) == first
