"""Run archive jobs: archive run folders, restore production state, analyse runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.jsondoc import is_json, json_text
from tallyho.operators import archive as arc
from tallyho.operators import lineage, runs
from tallyho.plans.loads import LOAD_COLUMN, LoadTable
from tallyho.plans.warehouse import Warehouse
from tallyho.session import materialize, run_token, warehouse_root
from tallyho.sinks import replace_files
from tallyho.sources.declared import ARCHIVE_COLUMNS, read_table
from tallyho.sources.documents import read_documents

log = logging.getLogger(__name__)

ARCHIVE = "run_artifacts"
REJECTS = "run_archive_rejects"
PROD = "prod"

LATEST_RUN_PER_TARGET_SQL = """
SELECT target_name, invocation_id, generated_at, manifest, run_results, semantic_manifest, runs
FROM (
  SELECT *, count(*) OVER (PARTITION BY target_name)::BIGINT AS runs,
         row_number() OVER (PARTITION BY target_name
                            ORDER BY generated_at DESC NULLS LAST, invocation_id DESC NULLS LAST,
                                     manifest DESC NULLS LAST, run_results DESC NULLS LAST,
                                     semantic_manifest DESC NULLS LAST) AS rn
  FROM run_artifacts WHERE target_name IS NOT NULL)
WHERE rn = 1
"""


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE).select(*ARCHIVE_COLUMNS)


def latest_run_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest archived run and its documents for every target, with run counts."""
    return runs.latest_run_per_target(read_archive(spark, data_dir))


def run_node_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archived run (identical rows once) and executed node."""
    return runs.run_node_results(read_archive(spark, data_dir), ARCHIVE_COLUMNS)


def latest_prod_failed_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that errored or failed in the newest production run."""
    return runs.failed_nodes(runs.latest_run(read_archive(spark, data_dir), PROD))


def prod_node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each production node ran and failed, and since when it has been failing."""
    archive = read_archive(spark, data_dir).where(F.col("target_name") == PROD)
    return runs.node_health(archive, ARCHIVE_COLUMNS)


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archived run, the dependent nodes that bound its duration however many threads it gets."""
    archive = read_archive(spark, data_dir).withColumn("_digest", runs.row_digest(ARCHIVE_COLUMNS))
    return lineage.longest_chains(archive, ["invocation_id", "generated_at", "target_name"], "_digest")


def prod_failure_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failing production node, what changed in it or upstream of it when the failures began."""
    archive = read_archive(spark, data_dir).where(F.col("target_name") == PROD)
    return failure_suspects(archive)


def failure_suspects(archive: DataFrame) -> DataFrame:
    """Failing nodes with the nodes, themselves or upstream, that are new or modified since their last good run.

    Manifests are read only for the runs in which failures began and the last good ones before them. A node
    whose manifests can't be compared, or show no change, keeps one row without a suspect.
    """
    archive = archive.withColumn("_digest", runs.row_digest(ARCHIVE_COLUMNS))
    failing = materialize(runs.node_streaks(archive).where("failing_runs > 0").select(
        F.col("unique_id").alias("failing"), F.col("since._digest").alias("bad"), F.col("passed._digest").alias("good"),
        F.col("since.generated_at").alias("failing_since"), F.col("passed.generated_at").alias("last_good")), "failing_nodes")
    compared = failing.where("good is not null").select(F.explode(F.array("bad", "good")).alias("_digest")).distinct()
    nodes = materialize(runs.manifest_nodes(archive.join(compared, "_digest"), ["_digest"]).dropDuplicates(
        ["_digest", "unique_id"]), "manifest_nodes")
    # A readable manifest without any node makes every node new, an unreadable one leaves nothing to compare.
    readable = archive.join(compared, "_digest").where(F.coalesce(runs.is_json("manifest"), F.lit(False))).where(
        F.from_json("manifest", runs.NODES_SCHEMA)["nodes"].isNotNull()).select(F.col("_digest").alias("good")).distinct()

    upstream = lineage.dependency_edges(nodes, ["_digest"]).select(
        F.col("_digest").alias("bad"), F.col("child").alias("parent"), F.col("parent").alias("child"))
    seeds = failing.join(readable, "good").select("bad", "good", "failing", F.col("failing").alias("unique_id"),
                                                  F.lit("itself").alias("reason"))
    reached = lineage.downstream_closure(seeds, upstream, ["bad"], ["good", "failing"])
    candidates = reached.drop("reason").join(nodes.withColumnRenamed("_digest", "bad"), ["bad", "unique_id"])
    changes = runs.node_changes(candidates, nodes.withColumnRenamed("_digest", "good"), ["good"]).select(
        "failing", F.col("unique_id").alias("suspect_id"), F.col("state").alias("change"))
    return failing.join(changes, "failing", "left").select(
        F.col("failing").alias("unique_id"), "failing_since", "last_good", "suspect_id", "change")


def archive_json_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored document (NULL passes) that is not a single valid JSON value."""
    archive = read_archive(spark, data_dir)
    docs = archive.select("invocation_id", "generated_at", "target_name", F.explode(F.array(*[
        F.struct(F.lit(d).alias("document"), F.col(d).alias("text")) for d in runs.DOCUMENTS
    ])).alias("d")).select("invocation_id", "generated_at", "target_name", "d.document", "d.text")
    return (docs.where(F.col("text").isNotNull() & ~is_json("text"))
            .select("invocation_id", "generated_at", "target_name", "document"))


def archive_metadata_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive fields that disagree with the metadata inside their own manifest.

    One row per disagreeing field of rows whose manifest is valid JSON; two
    NULLs agree, NULL and a value disagree, text compares exactly.
    """
    archive = read_archive(spark, data_dir).where(F.coalesce(is_json("manifest"), F.lit(False)))
    fields = archive.select("invocation_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("stored"),
                 json_text("manifest", f"$.metadata.{f}").alias("from_manifest"))
        for f in arc.METADATA_FIELDS])).alias("f"))
    return (fields.select("invocation_id", "f.field", "f.stored", "f.from_manifest")
            .where(~F.col("stored").eqNullSafe(F.col("from_manifest"))))


ARCHIVE_RETENTION_SQL = """
SELECT * FROM (
  SELECT target_name, generated_at, invocation_id,
         row_number() OVER (PARTITION BY target_name ORDER BY generated_at DESC NULLS LAST,
                                                              invocation_id DESC NULLS LAST) - 1 AS newer_runs,
         count(*)::BIGINT AS archive_rows
  FROM run_artifacts GROUP BY target_name, generated_at, invocation_id)
WHERE newer_runs >= 5
"""


def archive_retention(spark: SparkSession, data_dir: str, *, keep: int = 5) -> DataFrame:
    """Archived runs older than each target's newest ``keep``, with the archive rows they cover.

    Reads only the small columns; the archive itself stays as it is.
    """
    if keep < 1:
        raise ValueError("at least one run per target has to be kept")
    run = ["target_name", "generated_at", "invocation_id"]
    newest = Window.partitionBy("target_name").orderBy(F.desc_nulls_last("generated_at"), F.desc_nulls_last("invocation_id"))
    return (read_archive(spark, data_dir).groupBy(*run).agg(F.count("*").alias("archive_rows"))
            .withColumn("newer_runs", (F.row_number().over(newest) - 1).cast("bigint"))
            .where(F.col("newer_runs") >= keep).select(*run, "newer_runs", "archive_rows"))


# -- archive and restore ---------------------------------------------------

def archive_loads(wh: Warehouse, table: str) -> LoadTable:
    """The run archive as a table that grows by loads, created if it is absent."""
    schema = wh.spark.createDataFrame([], ", ".join(f"{c} string" for c in ARCHIVE_COLUMNS)).schema
    return LoadTable(wh, table, f"{wh.root}/{table}/loads").create(schema, "One row per exported run with its three JSON documents")


def append_runs(wh: Warehouse, rows: DataFrame, table: str, load: str | None = None) -> None:
    """Append rows to an archive table of either kind; a named load is added once, however often it comes."""
    if wh.exists(table) and LOAD_COLUMN not in wh.table(table).columns:
        wh.append(rows, table)
    else:
        archive_loads(wh, table).add(rows, load)


def archive_runs(spark: SparkSession, files: DataFrame, run_targets: DataFrame,
                 profiles: DataFrame, *, warehouse: Warehouse | None = None,
                 archive_table: str = ARCHIVE, rejects_table: str = REJECTS) -> DataFrame:
    """Append qualifying runs to the archive table and list this run's rejects.

    The qualification is written once to the shared checkpoint folder, so
    the appended rows, the rejects and the returned rows all come from the
    same evaluation. Existing archive rows are never changed.
    """
    wh = warehouse or Warehouse(spark)
    qualified = materialize(arc.qualify_runs(arc.assemble_runs(files), run_targets, profiles), "qualified_runs")
    new_rows = arc.archived_rows(qualified)
    rejects = arc.rejected_runs(qualified).withColumn("rejected_at", F.current_timestamp())
    wh.append_or_create(rejects, rejects_table)
    append_runs(wh, new_rows, archive_table)
    for r in arc.rejected_runs(qualified).groupBy("reason").count().collect():
        log.warning("%d runs rejected: %s", r["count"], r.reason)
    return new_rows


def archive_run_folders(spark: SparkSession, root: str, run_targets: DataFrame, profiles: DataFrame,
                        *, warehouse: Warehouse | None = None) -> DataFrame:
    """Archive run folders read straight from storage (``root/<run_dir>/<file>``).

    Each document file is read whole, newlines kept; ``run_dir`` is the
    folder's path relative to ``root``, as listed in ``run_targets``.
    """
    return archive_runs(spark, read_documents(spark, root), run_targets, profiles, warehouse=warehouse)


def archive_from_snapshot(spark: SparkSession, data_dir: str, wh: Warehouse, table: str | None) -> str:
    """The archive table to append to; one that is absent starts from the snapshot in ``data_dir``.

    Without a name the snapshot gets a new table of its own, so no earlier work is touched.
    """
    table = table or f"{ARCHIVE}_{run_token().replace('-', '_').lower()}"
    if not wh.exists(table):
        append_runs(wh, read_archive(spark, data_dir), table, "snapshot")
    return table


def archive_run_documents_job(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Archive each run folder's documents; returns the appended rows.

    They are appended to the archive ``table``, whose rows stay as they are.
    """
    wh = Warehouse(spark)
    return archive_runs(spark, read_table(spark, data_dir, "artifact_files"),
                        read_table(spark, data_dir, "run_targets"),
                        read_table(spark, data_dir, "profile_targets"), warehouse=wh,
                        archive_table=archive_from_snapshot(spark, data_dir, wh, table))


def restore_state(spark: SparkSession, archive: DataFrame, state_dir: str,
                  target: str = PROD) -> DataFrame:
    """Write the newest run's three documents of ``target`` into ``state_dir``.

    All three come from one archive row. Each document gets its own file
    (``state_dir/manifest.json`` and so on) with the document text alone as its
    body; the three replace the earlier ones together. When any chosen document is NULL or
    invalid JSON the job fails before writing; with no candidate nothing is
    written. Returns ``file_name, invocation_id, content``.
    """
    chosen = materialize(runs.latest_run(archive, target), "chosen_run")
    checks = chosen.select(*[F.coalesce(is_json(d), F.lit(False)).alias(d) for d in runs.DOCUMENTS]).collect()
    state = chosen.select("invocation_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("file_name"), F.col(c).alias("content"))
        for f, c in arc.DOCUMENT_FILES.items()])).alias("d")).select(
        "d.file_name", "invocation_id", "d.content")
    if checks:
        bad = [d for d in runs.DOCUMENTS if not checks[0][d]]
        if bad:
            raise ValueError(f"newest {target} run has NULL or invalid documents: {', '.join(bad)}")
        written = replace_files(state, state_dir)
        log.info("restored %s into %s", ", ".join(f"{r.file_name} ({r.bytes} bytes)" for r in written), state_dir)
    return state


def default_state_dir(spark: SparkSession) -> str:
    return f"{warehouse_root(spark)}/state"


def restore_latest_prod_state_job(spark: SparkSession, data_dir: str,
                                  state_dir: str | None = None) -> DataFrame:
    """Restore the newest production run's documents from the archive into state files."""
    return restore_state(spark, read_archive(spark, data_dir), state_dir or default_state_dir(spark))


def archive_then_restore_state(spark: SparkSession, data_dir: str,
                               state_dir: str | None = None, *, table: str | None = None) -> DataFrame:
    """Export-then-import: archive new run folders, then restore production state.

    The restore reads the archive table after the append, so a run archived
    in this call can be the one restored. A failed restore keeps the append.
    """
    wh = Warehouse(spark)
    table = archive_from_snapshot(spark, data_dir, wh, table)
    archive_runs(spark, read_table(spark, data_dir, "artifact_files"),
                 read_table(spark, data_dir, "run_targets"),
                 read_table(spark, data_dir, "profile_targets"), warehouse=wh, archive_table=table)
    return restore_state(spark, wh.table(table), state_dir or default_state_dir(spark))


# -- state comparison ------------------------------------------------------

def _new_manifest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "artifact_files")
    manifests = files.where(F.col("file_name") == "manifest.json").select("run_dir", F.col("content").alias("manifest"))
    return runs.manifest_nodes(manifests, ["run_dir"])


def modified_nodes_vs_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new run folder, the manifest nodes that are new or changed against production."""
    prod = materialize(runs.latest_run(read_archive(spark, data_dir), PROD), "prod_run")
    prod_nodes = runs.manifest_nodes(prod, [])
    changes = runs.node_changes(_new_manifest_nodes(spark, data_dir), prod_nodes)
    return changes.select("run_dir", "unique_id", "state")


def _rebuild(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The nodes to rebuild, all nodes of the new manifests, and the production run they are compared with."""
    # Each computed once: the seeds and the dependency edges both come from the
    # parsed nodes, the node states and the failed nodes both from the prod run.
    nodes = materialize(_new_manifest_nodes(spark, data_dir), "manifest_nodes")
    prod = materialize(runs.latest_run(read_archive(spark, data_dir), PROD, ["db_name", "schema_name"]), "prod_run")
    changed = runs.node_changes(nodes, runs.manifest_nodes(prod, [])).select(
        "run_dir", "unique_id", F.col("state").alias("reason"))
    failed_ids = runs.failed_nodes(prod).select("unique_id").distinct()  # of one run, so small enough to broadcast
    failed = nodes.join(F.broadcast(failed_ids), "unique_id").select("run_dir", "unique_id", F.lit("failed").alias("reason"))
    seeds = lineage.strongest_reason(changed.unionByName(failed), ["run_dir"])
    edges = lineage.dependency_edges(nodes, ["run_dir"])
    closure = lineage.downstream_closure(seeds, edges, ["run_dir"])
    return closure.select("run_dir", "unique_id", "reason"), nodes, prod


def rebuild_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new run folder, the nodes to rebuild and why.

    Seeds are the new, modified and production-failed nodes of the run's
    manifest; the selection adds everything downstream of a seed.
    """
    return _rebuild(spark, data_dir)[0]


def deferred_reference_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each node to rebuild reads its upstream nodes: rebuilt ones from the run's own target.

    All others are read from production, from the place of the archived run that the
    selection was compared with. Upstream entries that are no nodes of the manifest are left out.
    Tables with a row per node are merged, not broadcast: their files are small, their rows are not.
    """
    selected, nodes, prod = _rebuild(spark, data_dir)
    selected = materialize(selected.select("run_dir", "unique_id"), "rebuilt_nodes")
    references = nodes.join(selected.hint("merge"), ["run_dir", "unique_id"]).select(
        "run_dir", "unique_id", F.explode(F.array_distinct("parents")).alias("depends_on"))
    known = references.join(nodes.select("run_dir", F.col("unique_id").alias("depends_on")).hint("merge"),
                            ["run_dir", "depends_on"])
    rebuilt = selected.select("run_dir", F.col("unique_id").alias("depends_on"), F.lit("run").alias("read_from"))
    plan = known.join(rebuilt.hint("merge"), ["run_dir", "depends_on"], "left").fillna("production", "read_from")

    own = read_table(spark, data_dir, "run_targets").select("run_dir", "target_name").distinct().join(
        read_table(spark, data_dir, "profile_targets").select("target_name", "db_name", "schema_name").distinct(),
        "target_name").select("run_dir", F.lit("run").alias("read_from"), F.struct("db_name", "schema_name").alias("own"))
    chosen = prod.select(F.struct("db_name", "schema_name").alias("prod"), F.lit("production").alias("read_from"))
    place = F.coalesce("own", "prod")
    return plan.join(own, ["run_dir", "read_from"], "left").join(chosen, "read_from", "left").select(
        "run_dir", "unique_id", "depends_on", "read_from", place["db_name"].alias("db_name"),
        place["schema_name"].alias("schema_name"))
