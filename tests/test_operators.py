"""Hand-built edge cases for the small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyho.functions.jsondoc import valid_json_or_fail
from tallyho.operators import runs
from tallyho.operators.audits import duplicate_values, null_rows
from tallyho.plans.warehouse import Warehouse

ARCHIVE_SCHEMA = ", ".join(f"{c} string" for c in (
    "invocation_id", "generated_at", "manifest", "run_results", "semantic_manifest",
    "user_id", "project_name", "db_name", "schema_name", "target_name"))


def _archive(spark, rows):
    full = [(i, g, m, r, s, None, None, "db", "sch", t) for i, g, m, r, s, t in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)


def test_latest_run_ranks_null_lowest_and_breaks_ties(spark):
    archive = _archive(spark, [
        ("a", None, "{}", "{}", "{}", "prod"),
        ("b", "2024-02-10T04:24:03Z", "{}", "{}", "{}", "prod"),
        ("c", "2024-02-10T04:24:03Z", '{"a": 1}', "{}", "{}", "prod"),      # tie: greater invocation_id wins
        ("c", "2024-02-10T04:24:03Z", '{"b": 1}', "{}", "{}", "prod"),      # then greater manifest text
        ("z", "2024-02-10 09:00:00", "{}", "{}", "{}", "prod"),             # ' ' sorts before 'T'
        ("q", "2030-01-01T00:00:00Z", "{}", "{}", "{}", "Prod"),            # other target (case matters)
    ])
    chosen = runs.latest_run(archive, "prod").collect()
    assert [(r.invocation_id, r.manifest) for r in chosen] == [("c", '{"b": 1}')]
    per_target = {r.target_name: (r.invocation_id, r.runs) for r in runs.latest_run_per_target(archive).collect()}
    assert per_target == {"prod": ("c", 5), "Prod": ("q", 1)}


def test_latest_run_of_only_null_times_and_no_candidates(spark):
    archive = _archive(spark, [("a", None, "{}", "{}", "{}", "prod"), ("b", None, "{}", "{}", "{}", "prod")])
    assert [r.invocation_id for r in runs.latest_run(archive, "prod").collect()] == ["b"]
    assert runs.latest_run(archive, "staging").count() == 0


def test_result_entries_shapes(spark):
    # Made-up run result documents for the test.
    archive = _archive(spark, [
        ("a", "g", "{}", '{"results": [{"unique_id": "m1", "status": "fail", "execution_time": 2},'
                         ' {"unique_id": null, "status": "error"}, {"status": "success", "execution_time": 0.5}]}',
         "{}", "prod"),
        ("b", "g", "{}", '{"results": {"not": "a list"}}', "{}", "prod"),
        ("c", "g", "{}", "{'results': []}", "{}", "prod"),
        ("d", "g", "{}", None, "{}", "prod"),
    ])
    got = {(r.invocation_id, r.unique_id, r.status, r.execution_time)
           for r in runs.run_node_results(archive, archive.columns).collect()}
    assert got == {("a", "m1", "fail", 2.0), ("a", None, "error", None), ("a", None, "success", 0.5)}
    failed = {(r.unique_id, r.status) for r in runs.failed_nodes(archive.where("invocation_id = 'a'")).collect()}
    assert failed == {(None, "error"), ("m1", "fail")}


def test_identical_archive_rows_count_once(spark):
    row = ("a", "g", "{}", '{"results": [{"unique_id": "m1", "status": "success"}]}', "{}", "prod")
    archive = _archive(spark, [row, row, row[:2] + ('{"other": 1}',) + row[3:]])
    assert runs.run_node_results(archive, archive.columns).count() == 2


def test_null_and_duplicate_audits(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, None), (2, ""), (None, None)], "h int, v string")
    assert null_rows(df, ["h"]).count() == 2
    assert null_rows(df, ["h", "v"]).count() == 3
    assert [(r.h, r["count"]) for r in duplicate_values(df, "h").collect()] == [(1, 2)]


def test_valid_json_or_fail(spark):
    ok = spark.createDataFrame([('{"a": 1}',)], "t string")
    assert ok.select(valid_json_or_fail("t", "doc").alias("t")).first().t == '{"a": 1}'
    bad = spark.createDataFrame([("{'a': 1}",)], "t string")
    with pytest.raises(Exception, match="not valid JSON"):
        bad.select(valid_json_or_fail("t", "doc")).collect()
    missing = spark.createDataFrame([(None,)], "t string")
    with pytest.raises(Exception):
        missing.select(valid_json_or_fail(F.col("t"), "doc")).collect()


def test_publish_audited_gates_on_every_audit(spark):
    from tallyho.plans.audited import publish_audited
    from tallyho.plans.warehouse import Warehouse
    wh = Warehouse(spark)
    good = spark.createDataFrame([(1,), (2,)], "v int")
    audits = {"negative": lambda df: df.where("v < 0"), "too_big": lambda df: df.where("v > 10")}
    first = publish_audited(wh, good, "gate_case", audits)
    assert first.published and first.violations == {"negative": 0, "too_big": 0}
    bad = spark.createDataFrame([(-1,), (20,), (30,)], "v int")
    second = publish_audited(wh, bad, "gate_case", audits)
    assert not second.published and second.violations == {"negative": 1, "too_big": 2}
    assert second.staged.count() == 3
    assert sorted(r.v for r in wh.table("gate_case").collect()) == [1, 2]
    assert {r.audit: r.status for r in wh.table("gate_case_audit_results").collect()} == {
        "negative": "fail", "too_big": "fail"}


def test_named_file_paths_and_overwrite(spark, scratch_dir):
    from tallyho.sinks import _arrow_uri, write_named_files
    assert _arrow_uri("file:/data/state") == "file:///data/state"
    assert _arrow_uri("/data/state") == "file:///data/state"
    assert _arrow_uri("s3a://bucket/state") == "s3://bucket/state"
    assert _arrow_uri("hdfs://nn/state") == "hdfs://nn/state"
    # Made-up documents, including one with a newline, quotes and non-ASCII text.
    docs = spark.createDataFrame([("a.json", '{"x": "line\\nbreak, \\"q\\" é"}\n'), ("b.json", "")],
                                 "file_name string, content string")
    written = {r.file_name: r.bytes for r in write_named_files(docs, f"file:{scratch_dir}/s").collect()}
    assert written == {"a.json": len('{"x": "line\\nbreak, \\"q\\" é"}\n'.encode()), "b.json": 0}
    spark.createDataFrame([("a.json", "{}")], "file_name string, content string").transform(
        lambda d: write_named_files(d, f"{scratch_dir}/s")).collect()
    with open(f"{scratch_dir}/s/a.json", encoding="utf-8", newline="") as f:
        assert f.read() == "{}"
    with open(f"{scratch_dir}/s/b.json", encoding="utf-8") as f:
        assert f.read() == ""


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.dictionaries(st.integers(-50_000, 50_000), st.integers(0, 9), min_size=1, max_size=60),
       blocks=st.sampled_from([1, 3, 16, 4096]))
def test_running_total_matches_python(spark, values, blocks):
    from tallyho.operators.upsert import running_total
    df = spark.createDataFrame(sorted(values.items()), "b bigint, v bigint")
    got = {r.b: r.t for r in running_total(df, "b", "v", "t", blocks=blocks).collect()}
    total, expected = 0, {}
    for b in sorted(values):
        total += values[b]
        expected[b] = total
    assert got == expected


texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00"]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["prod", "dev", None]), texts, texts, texts), min_size=1, max_size=25))
def test_latest_per_group_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g string, k1 string, k2 string, payload string")
    got = {r.g: (r.k1, r.k2, r.payload, r.n)
           for r in runs.latest_per_group(df, ["g"], ["k1", "k2", "payload"], count_as="n").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        best = max(members, key=lambda r: tuple((x is not None, x or "") for x in r[1:]))
        expected[g] = (best[1], best[2], best[3], len(members))
    assert got == expected


def test_materialize_round_trips_including_empty(spark):
    from tallyho.session import materialize
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert sorted(materialize(df, "case").collect()) == sorted(df.collect())
    empty = materialize(df.where("k > 5"), "case_empty")
    assert empty.isEmpty() and empty.schema.simpleString() == "struct<k:int,v:string>"


def test_the_source_of_an_audited_model_is_read_once(spark):
    from tallyho.plans.messages import publish_latency_model
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = dt.datetime(2024, 1, 1)
    rows = [("o", "1", "m", at, at), (None, "2", "m", at, at), (None, "3", "m", at, at)]
    source = spark.createDataFrame(rows, "origin_id string, event_id string, message string, created_at timestamp, inserted_at timestamp")
    publish_latency_model(spark, source.mapInArrow(count, source.schema), model="read_once_case")
    assert read.value == len(rows)
    wh = Warehouse(spark)
    audits = {r.audit: r.violations for r in wh.table("read_once_case_audit_results").collect()}
    assert audits == {"not_null_origin_id": 2, "latency_threshold": 0} and not wh.exists("read_once_case")
    publish_latency_model(spark, source.where("origin_id is not null"), model="read_once_case")
    publish_latency_model(spark, source, model="read_once_case")
    assert wh.table("read_once_case").count() == 1
    publish_latency_model(spark, source.limit(0), model="read_once_case")
    assert wh.table("read_once_case").count() == 0


def test_readers_find_a_table_while_it_gets_a_column(spark):
    from threading import Event, Thread
    wh, done, seen = Warehouse(spark), Event(), []
    wh.replace_table(spark.range(3), "wider_case")

    def look():
        while not done.is_set():
            seen.append(wh.exists("wider_case"))

    reader = Thread(target=look)
    reader.start()
    for width in range(1, 6):
        wh.replace_table(spark.range(width).selectExpr("id", *[f"id as c{i}" for i in range(width)]), "wider_case")
    done.set()
    reader.join()
    assert all(seen) and wh.table("wider_case").agg({"c4": "max"}).first()[0] == 4
