"""Archiving run folders: assemble each run's three documents into one row.

A run folder holds ``manifest.json``, ``run_results.json`` and
``semantic_manifest.json`` (other files are ignored). A run is archived when
all three are present and non-empty, its manifest is valid JSON and its
target is a known profile other than ``local``; local runs are skipped
silently and every other run is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.jsondoc import is_json, json_text
from tallyho.sources.declared import ARCHIVE_COLUMNS

# File name in a run folder -> archive column holding its text.
DOCUMENT_FILES: dict[str, str] = {
    "manifest.json": "manifest",
    "run_results.json": "run_results",
    "semantic_manifest.json": "semantic_manifest",
}

# Manifest metadata fields copied into the archive row.
METADATA_FIELDS: tuple[str, ...] = ("invocation_id", "generated_at", "user_id", "project_name")

LOCAL_TARGET = "local"

REJECT_SCHEMA = "run_dir string, target_name string, reason string"


def assemble_runs(files: DataFrame) -> DataFrame:
    """One row per run folder with the text of each of its three documents.

    ``files``: ``run_dir, file_name, content``. A missing document is NULL.
    The grouping shuffles each document once, to the task owning its run.
    """
    docs = files.where(F.col("file_name").isin(*DOCUMENT_FILES))
    return docs.groupBy("run_dir").agg(*[
        F.max(F.when(F.col("file_name") == name, F.col("content"))).alias(column)
        for name, column in DOCUMENT_FILES.items()])


def qualify_runs(assembled: DataFrame, run_targets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decide the fate of every run of ``run_targets``: archived, skipped or rejected.

    A run without any document file is rejected as missing a document.
    """
    runs = run_targets.select("run_dir", "target_name").join(assembled, "run_dir", "left")
    return classify_runs(runs, profiles)


def classify_runs(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Status, reject reason and archive columns for runs with their documents.

    ``runs``: ``run_dir, target_name, manifest, run_results, semantic_manifest``
    (batch or streaming). Returns ``run_dir``, ``status`` (archived, skipped or
    rejected), ``reason`` (for rejects) and the ten archive columns.
    ``profiles`` is the list of deployment targets, a handful of rows; its join is
    left to the optimizer, which broadcasts it by its size.
    """
    profile = profiles.select(
        "target_name", "db_name", "schema_name", F.lit(True).alias("_known"))
    runs = runs.join(profile, "target_name", "left")
    docs = [F.col(c) for c in DOCUMENT_FILES.values()]
    missing = F.lit(False)
    empty = F.lit(False)
    for d in docs:
        missing = missing | d.isNull()
        empty = empty | (d == "")
    reason = (F.when(missing, F.lit("missing document"))
              .when(empty, F.lit("empty document"))
              .when(~F.coalesce(is_json("manifest"), F.lit(False)), F.lit("malformed manifest"))
              .when(F.col("_known").isNull(), F.lit("unknown target")))
    status = (F.when(F.col("target_name") == F.lit(LOCAL_TARGET), F.lit("skipped"))
              .when(reason.isNull(), F.lit("archived"))
              .otherwise(F.lit("rejected")))
    with_status = runs.withColumn("status", status).withColumn(
        "reason", F.when(F.col("status") == "rejected", reason))
    meta = {f: F.when(F.col("status") == "archived", json_text("manifest", f"$.metadata.{f}"))
            for f in METADATA_FIELDS}
    return with_status.withColumns(meta).select(
        "run_dir", "status", "reason", *[F.col(c) for c in ARCHIVE_COLUMNS])


def stamp_run_context(docs: DataFrame, db_name: str, schema_name: str, target_name: str) -> DataFrame:
    """Archive rows for runs of one known target: metadata from each manifest, constant target.

    ``docs`` holds ``manifest, run_results, semantic_manifest``; the target's
    database and schema are stamped as constants. Runs of the ``local`` target
    are never exported, so for it the result is empty.
    """
    meta = {f: json_text("manifest", f"$.metadata.{f}") for f in METADATA_FIELDS}
    stamped = docs.withColumns(meta).withColumns({
        "db_name": F.lit(db_name), "schema_name": F.lit(schema_name), "target_name": F.lit(target_name)})
    return stamped.where(F.lit(target_name != LOCAL_TARGET)).select(*ARCHIVE_COLUMNS)


def archived_rows(qualified: DataFrame) -> DataFrame:
    """The archive rows of qualified runs, in archive column order."""
    return qualified.where(F.col("status") == "archived").select(*ARCHIVE_COLUMNS)


def rejected_runs(qualified: DataFrame) -> DataFrame:
    """``run_dir, target_name, reason`` of each rejected run."""
    return qualified.where(F.col("status") == "rejected").select("run_dir", "target_name", "reason")
