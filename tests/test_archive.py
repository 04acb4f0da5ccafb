"""Run archive jobs against brute-force versions and hand-built cases."""

from __future__ import annotations

import glob
import json
import os

import pytest

from tallyho.operators import lineage, runs
from tallyho.plans import artifacts
from tallyho.plans.warehouse import Warehouse
from tallyho.sinks import replace_files
from tallyho.sources.documents import read_documents

from tests import brute_force as ref
from tests.helpers import norm_rows, oracle_rows, spark_rows


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_latest_run_per_target(spark, data_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.latest_run_per_target(spark, data_dir)) == norm_rows(
        ref.latest_per_target(archive))
    assert spark_rows(artifacts.latest_run_per_target(spark, data_dir)) == oracle_rows(
        data_dir, artifacts.LATEST_RUN_PER_TARGET_SQL)


def test_run_node_results(spark, data_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.run_node_results(spark, data_dir)) == norm_rows(ref.run_node_results(archive))


def test_latest_prod_failed_nodes(spark, data_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.latest_prod_failed_nodes(spark, data_dir)) == norm_rows(
        ref.failed_nodes(archive))


def test_json_validity_audit(spark, data_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.archive_json_validity_audit(spark, data_dir)) == norm_rows(
        ref.validity_audit(archive))


def test_metadata_consistency_audit(spark, data_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.archive_metadata_consistency_audit(spark, data_dir)) == norm_rows(
        ref.metadata_audit(archive))


def test_archive_job(spark, data_dir):
    files = _rows(spark, data_dir, "artifact_files")
    expected, rejected = ref.archive_runs(files, _rows(spark, data_dir, "run_targets"),
                                          _rows(spark, data_dir, "profile_targets"))
    before = spark.read.parquet(f"{data_dir}/run_artifacts.parquet").count()
    name = f"archive_job_{len(data_dir)}"
    assert spark_rows(artifacts.archive_run_documents_job(spark, data_dir, table=name)) == norm_rows(expected)
    wh = Warehouse(spark)
    assert wh.table(name).count() == before + len(expected)
    rejects = wh.table("run_archive_rejects").collect()
    latest = max(r.rejected_at for r in rejects)
    got_rejects = sorted(r.run_dir for r in rejects if r.rejected_at == latest)
    assert got_rejects == sorted(rejected)


def test_restore_and_archive_then_restore(spark, data_dir, scratch_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    chosen = ref.latest(archive, "prod")
    state = f"{scratch_dir}/state"
    if chosen is None:
        assert artifacts.restore_latest_prod_state_job(spark, data_dir, state).count() == 0
        return
    valid = all(ref.parse(chosen[d]) is not ref.INVALID for d in ref.DOCS)
    if not valid:
        with pytest.raises(Exception):
            artifacts.restore_latest_prod_state_job(spark, data_dir, state)
        assert not glob.glob(f"{state}/*")
        return
    out = spark_rows(artifacts.restore_latest_prod_state_job(spark, data_dir, state))
    assert out == norm_rows([(f, chosen["invocation_id"], chosen[c]) for f, c in ref.FILES.items()])
    for f, c in ref.FILES.items():
        with open(f"{state}/{f}", encoding="utf-8", newline="") as body:
            assert body.read() == chosen[c]


def test_archive_then_restore(spark, data_dir, scratch_dir):
    archive = _rows(spark, data_dir, "run_artifacts")
    new, _ = ref.archive_runs(_rows(spark, data_dir, "artifact_files"), _rows(spark, data_dir, "run_targets"),
                              _rows(spark, data_dir, "profile_targets"))
    combined = archive + [dict(zip(ref.ARCHIVE, r)) for r in new]
    chosen = ref.latest(combined, "prod")
    valid = chosen is not None and all(ref.parse(chosen[d]) is not ref.INVALID for d in ref.DOCS)
    if chosen is not None and not valid:
        with pytest.raises(Exception):
            artifacts.archive_then_restore_state(spark, data_dir, f"{scratch_dir}/state")
        return
    got = spark_rows(artifacts.archive_then_restore_state(spark, data_dir, f"{scratch_dir}/state"))
    expected = [] if chosen is None else [(f, chosen["invocation_id"], chosen[c]) for f, c in ref.FILES.items()]
    assert got == norm_rows(expected)


def test_modified_nodes_and_rebuild_selection(spark, data_dir):
    files = _rows(spark, data_dir, "artifact_files")
    archive = _rows(spark, data_dir, "run_artifacts")
    assert spark_rows(artifacts.modified_nodes_vs_prod(spark, data_dir)) == norm_rows(
        ref.modified_nodes(files, archive))
    assert spark_rows(artifacts.rebuild_selection(spark, data_dir)) == norm_rows(
        ref.rebuild_selection(files, archive))


def _manifest(nodes: dict, **meta) -> str:
    return json.dumps({"metadata": meta, "nodes": {
        k: {"unique_id": k, "checksum": {"name": "sha256", "checksum": c},
            "depends_on": {"nodes": parents}} for k, (c, parents) in nodes.items()}})


def test_rebuild_selection_chain_and_cycle(spark, scratch_dir):
    # Made-up run folders and archive rows for the test.
    prod_manifest = _manifest({"a": ("1", []), "b": ("1", ["a"]), "c": ("1", ["b"]), "x": ("1", [])},
                              invocation_id="p")
    prod_results = json.dumps({"results": [{"unique_id": "x", "status": "fail", "execution_time": 1}]})
    new_manifest = _manifest({"a": ("2", []), "b": ("1", ["a"]), "c": ("1", ["b", "missing"]),
                              "d": ("1", ["e"]), "e": ("1", ["d"]), "x": ("1", []), "y": ("1", ["x"]),
                              "n": ("1", [])})
    folder = f"{scratch_dir}/t"
    spark.createDataFrame([("p", "2024-01-01", prod_manifest, prod_results, "{}", "u", "proj", "db", "s", "prod")],
                          ", ".join(f"{c} string" for c in ref.ARCHIVE)).write.parquet(f"{folder}/run_artifacts.parquet")
    spark.createDataFrame([("runs/1", "manifest.json", new_manifest), ("runs/1", "catalog.json", "{}"),
                           ("runs/2", "manifest.json", "{'bad': 1}")],
                          "run_dir string, file_name string, content string").write.parquet(
        f"{folder}/artifact_files.parquet")
    got = {(r.unique_id, r.reason) for r in artifacts.rebuild_selection(spark, folder).collect()}
    assert got == {("a", "modified"), ("b", "downstream"), ("c", "downstream"), ("n", "new"),
                   ("d", "new"), ("e", "new"), ("y", "new"), ("x", "failed")}


def test_archive_from_run_folders(spark, data_dir, scratch_dir):
    files = _rows(spark, data_dir, "artifact_files")
    root = f"{scratch_dir}/project"
    import os
    for f in files:
        folder = os.path.join(root, f["run_dir"])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f["file_name"]), "w", encoding="utf-8", newline="") as out:
            out.write(f["content"])
    from tallyho.sources.documents import read_documents
    read = {(r.run_dir, r.file_name): r.content for r in read_documents(spark, root).collect()}
    on_disk = {(f["run_dir"], f["file_name"]): f["content"] for f in files
               if f["content"] and not f["file_name"].startswith(("_", "."))}
    assert read == on_disk
    wh = Warehouse(spark)
    wh.replace_table(spark.read.parquet(f"{data_dir}/run_artifacts.parquet"), "run_artifacts")
    got = artifacts.archive_run_folders(spark, f"file:{root}", spark.read.parquet(f"{data_dir}/run_targets.parquet"),
                                        spark.read.parquet(f"{data_dir}/profile_targets.parquet"))
    expected, _ = ref.archive_runs(files, _rows(spark, data_dir, "run_targets"),
                                   _rows(spark, data_dir, "profile_targets"))
    assert spark_rows(got) == norm_rows(expected)


def test_stamp_run_context(spark):
    from tallyho.operators.archive import stamp_run_context
    # Made-up run documents for the test.
    docs = spark.createDataFrame(
        [('{"metadata": {"invocation_id": "i1", "generated_at": "g", "user_id": null}}', "{}", "{}")],
        "manifest string, run_results string, semantic_manifest string")
    rows = stamp_run_context(docs, "warehouse", "analytics", "prod").collect()
    assert [(r.invocation_id, r.generated_at, r.user_id, r.project_name, r.db_name, r.target_name)
            for r in rows] == [("i1", "g", None, None, "warehouse", "prod")]
    assert stamp_run_context(docs, "local", "main", "local").count() == 0


def test_archive_then_restore_keeps_append_when_restore_fails(spark, scratch_dir):
    import os
    # Made-up run folders and archive rows for the test; the new prod run has broken run results.
    folder = f"{scratch_dir}/t"
    manifest = json.dumps({"metadata": {"invocation_id": "new", "generated_at": "2030-01-01T00:00:00Z",
                                        "user_id": "u", "project_name": "p"}, "nodes": {}})
    spark.createDataFrame([("runs/new", "manifest.json", manifest), ("runs/new", "run_results.json", '{"results": [,]}'),
                           ("runs/new", "semantic_manifest.json", "{}")],
                          "run_dir string, file_name string, content string").write.parquet(f"{folder}/artifact_files.parquet")
    spark.createDataFrame([("runs/new", "prod")], "run_dir string, target_name string").write.parquet(
        f"{folder}/run_targets.parquet")
    spark.createDataFrame([("prod", "warehouse", "analytics", "duckdb", 3)],
                          "target_name string, db_name string, schema_name string, adapter string, threads bigint"
                          ).write.parquet(f"{folder}/profile_targets.parquet")
    spark.createDataFrame([("old", "2024-01-01T00:00:00Z", "{}", "{}", "{}", "u", "p", "warehouse", "analytics", "prod")],
                          ", ".join(f"{c} string" for c in ref.ARCHIVE)).write.parquet(f"{folder}/run_artifacts.parquet")
    state = f"{scratch_dir}/state"
    with pytest.raises(ValueError, match="run_results"):
        artifacts.archive_then_restore_state(spark, folder, state, table="restore_fails_case")
    archive = Warehouse(spark).table("restore_fails_case")
    assert sorted(r.invocation_id for r in archive.collect()) == ["new", "old"]
    assert not os.path.exists(state) or not os.listdir(state)


def test_archive_rows_add_up(spark, data_dir):
    wh, name = Warehouse(spark), f"archive_twice_{len(data_dir)}"
    before = spark.read.parquet(f"{data_dir}/run_artifacts.parquet").count()
    added = [artifacts.archive_run_documents_job(spark, data_dir, table=name).count() for _ in range(2)]
    assert wh.table(name).count() == before + sum(added)


def test_odd_result_elements_and_repeated_node_keys(spark):
    run = spark.createDataFrame([("i", '{"results": [1, null, {"unique_id": "a", "status": "fail", "execution_time": 1.5}]}',
                                  '{"nodes": {"a": {"checksum": {"checksum": "1"}}, "a": {"checksum": {"checksum": "2"}}}}')],
                                "invocation_id string, run_results string, manifest string")
    entries = runs.result_entries(run, ["invocation_id"]).orderBy("_pos").collect()
    assert [(r.unique_id, r.status, r.execution_time) for r in entries] == [(None,) * 3, (None,) * 3, ("a", "fail", 1.5)]
    assert [(r.unique_id, r.checksum) for r in runs.manifest_nodes(run, []).collect()] == [("a", "2")]


def test_folder_names_are_decoded(spark, scratch_dir):
    names = ["run 1", "50%", "a+b", "é"]
    for name in names:
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/manifest.json", "w") as file:
            file.write("{}")
    assert {r.run_dir for r in read_documents(spark, scratch_dir).collect()} == set(names)


def test_a_cycle_is_walked_once(spark):
    seeds = spark.createDataFrame([("r", "a", "new")], "run_dir string, unique_id string, reason string")
    edges = spark.createDataFrame([("r", *e) for e in ("ab", "bc", "cb", "ca", "xy")], "run_dir string, parent string, child string")
    out = lineage.downstream_closure(seeds, edges, ["run_dir"]).collect()
    assert sorted((r.unique_id, r.reason) for r in out) == [("a", "new"), ("b", "downstream"), ("c", "downstream")]


def test_the_graph_is_not_broadcast(spark, monkeypatch):
    plans, write = [], lineage.materialize
    monkeypatch.setattr(lineage, "materialize", lambda df, label: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(df, label))
    seeds = spark.createDataFrame([("r", "a", "new")], "run_dir string, unique_id string, reason string")
    edges = spark.createDataFrame([("r", "a", "b")], "run_dir string, parent string, child string")
    assert lineage.downstream_closure(seeds, edges, ["run_dir"]).count() == 2
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_deferred_references_are_merged_not_broadcast(spark, data_dir):
    plan = artifacts.deferred_reference_plan(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 3


def test_latest_run_chooses_before_reading_documents(spark, data_dir):
    plan = artifacts.latest_run_per_target(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert any("manifest" not in schema for schema in schemas)


def test_latest_run_pushes_its_choice_into_the_scan(spark, data_dir):
    archive = artifacts.read_archive(spark, data_dir)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # so that the plan names all filters
    try:
        plan = runs.latest_run(archive)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    newest = ref.latest(_rows(spark, data_dir, "run_artifacts"), "prod")
    for column in ("generated_at", "invocation_id"):
        assert (f"EqualTo({column},{newest[column]}" if newest[column] else f"IsNull({column})") in pushed


def test_files_are_replaced_together(spark, scratch_dir):
    def docs(**texts):
        return spark.createDataFrame(list(texts.items()), "file_name string, content string")

    folder = f"{scratch_dir}/state"
    replace_files(docs(a="1", b="1"), folder)
    with pytest.raises(Exception, match="mapInPandas|encode|NoneType"):
        replace_files(docs(a="2", b=None), folder)  # fails halfway
    assert {name: open(f"{folder}/{name}").read() for name in os.listdir(folder) if name[0] != "."} == {"a": "1", "b": "1"}
    replace_files(docs(b="3"), folder)
    assert [name for name in os.listdir(folder) if name[0] != "."] == ["b"]
    assert [sorted(os.listdir(f)) for f in glob.glob(f"{folder}.before-*")] == [["a", "b"]]


def test_archive_retention(spark, data_dir):
    assert spark_rows(artifacts.archive_retention(spark, data_dir)) == oracle_rows(data_dir, artifacts.ARCHIVE_RETENTION_SQL)
