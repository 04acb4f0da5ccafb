"""Latency model, its audits and summaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyho.operators import latency as lat
from tallyho.operators.audits import (
    DataTest, THRESHOLD_AUDIT_TEMPLATE, negative_values, outside_threshold, run_data_tests, sql_audit,
)
from tallyho.plans import messages
from tallyho.plans.warehouse import Warehouse

from tests.helpers import oracle_rows, spark_rows

CASES = [
    (messages.message_latency_job, messages.MESSAGE_LATENCY_SQL),
    (messages.parameterized_threshold_audit, messages.THRESHOLD_AUDIT_SQL),
    (messages.latency_by_origin, messages.LATENCY_BY_ORIGIN_SQL),
    (messages.hourly_latency_profile, messages.HOURLY_LATENCY_PROFILE_SQL),
    (messages.writer_latency_trend, messages.WRITER_LATENCY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_jobs_match_sql(spark, data_dir, job, sql):
    assert spark_rows(job(spark, data_dir)) == oracle_rows(data_dir, sql)


def test_golden_row_has_zero_latency(spark):
    t = dt.datetime(2023, 5, 15, 14, 30, 45, 123456)
    df = spark.createDataFrame([("test", "test", "hello world", t, t)],
                               "origin_id string, event_id string, message string, "
                               "created_at timestamp, inserted_at timestamp")
    assert lat.message_latency(df).first().latency == 0


def test_threshold_audit_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 999, 1000, None)], "latency bigint")
    assert sorted(r.latency for r in outside_threshold(df, "latency", 1000).collect()) == [-1, 1000]
    bound = sql_audit(df, THRESHOLD_AUDIT_TEMPLATE, column="latency", threshold=1000)
    assert sorted(r.latency for r in bound.collect()) == [-1, 1000]
    higher = sql_audit(df, THRESHOLD_AUDIT_TEMPLATE, column="latency", threshold=5000)
    assert sorted(r.latency for r in higher.collect()) == [-1]


def test_negative_audit_passes_zero_nan_null(spark):
    df = spark.createDataFrame([(v,) for v in (-0.0, 0.0, float("nan"), None, -0.01)], "amount double")
    assert [r.amount for r in negative_values(df, "amount").collect()] == [-0.01]


def test_data_tests_count_failures(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, "c"), (2, "")],
                               "hour int, total string")
    report = {(r.test, r.column_name): (r.failures, r.status) for r in run_data_tests(
        {"m": df}, [DataTest("m", "not_null", "hour"), DataTest("m", "unique", "hour"),
                    DataTest("m", "not_null", "total")]).collect()}
    assert report == {("not_null", "hour"): (2, "fail"), ("unique", "hour"): (1, "fail"),
                      ("not_null", "total"): (1, "fail")}


def _write_messages(spark, folder, rows):
    spark.createDataFrame(rows, "origin_id string, event_id string, message string, created_at timestamp, "
                                "inserted_at timestamp, updated_at timestamp").write.parquet(
        f"{folder}/messages.parquet")


def test_latency_job_publishes_only_when_audits_pass(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1, 0, 0, 0)
    good = [("o", f"e{i}", "m", t, t + dt.timedelta(milliseconds=i), t) for i in range(3)]
    _write_messages(spark, f"{scratch_dir}/good", good)
    messages.message_latency_job(spark, f"{scratch_dir}/good", model="latency_gate_case")
    wh = Warehouse(spark)
    assert wh.table("latency_gate_case").count() == 3
    bad = good + [(None, "e9", "m", t, t, t), ("o", "e10", "m", t, t + dt.timedelta(seconds=2), t)]
    _write_messages(spark, f"{scratch_dir}/bad", bad)
    out = messages.message_latency_job(spark, f"{scratch_dir}/bad", model="latency_gate_case")
    assert out.count() == 5
    assert wh.table("latency_gate_case").count() == 3
    report = {r.audit: r.violations for r in wh.table("latency_gate_case_audit_results").collect()}
    assert report == {"not_null_origin_id": 1, "latency_threshold": 1}


def _exact_quantile_ok(values, q, got):
    m = len(values)
    if m == 0:
        return got is None
    target = math.ceil(q * m)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= 0.01 * m for r in ranks)


def test_quantiles_within_rank_error(spark, data_dir):
    got = {r.origin_id: r for r in messages.approx_latency_quantiles_by_origin(spark, data_dir).collect()}
    src = spark.read.parquet(f"{data_dir}/messages.parquet").select(
        "origin_id", lat.millis_crossed("created_at", "inserted_at").alias("l")).collect()
    groups: dict = {}
    for r in src:
        groups.setdefault(r.origin_id, []).append(r.l)
    assert set(got) == set(groups)
    for origin, vals in groups.items():
        values = [v for v in vals if v is not None]
        g = got[origin]
        assert g.messages == len(vals)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _exact_quantile_ok(values, q, v)


def test_distinct_writers_within_tolerance(spark, data_dir):
    got = {r.hour: r for r in messages.approx_distinct_origins_per_hour(spark, data_dir).collect()}
    exact = {r.hour: r for r in spark.read.parquet(f"{data_dir}/messages.parquet")
             .select(lat.utc_hour("created_at").alias("hour"), "origin_id").groupBy("hour")
             .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("origin_id").alias("writers")).collect()}
    assert set(got) == set(exact)
    for h, e in exact.items():
        assert got[h].messages == e.messages
        assert abs(got[h].writers - e.writers) <= max(0.05 * e.writers, 2)


def test_model_build_test_report(spark, data_dir):
    report = {(r.model, r.test, r.column_name): r for r in
              messages.model_build_test_report(spark, data_dir).collect()}
    assert len(report) == 7
    null_origins = oracle_rows(data_dir, "SELECT count(*) FROM messages WHERE origin_id IS NULL")[0][0]
    r = report[("messages", "not_null", "origin_id")]
    assert r.failures == null_origins and r.status == ("pass" if null_origins == 0 else "fail")
    for model in ("pickup_passengers_count", "dropoff_passengers_count"):
        assert report[(model, "unique", "hour")].failures == 0
