"""Run archive selection and run-document analysis.

The archive holds one row per exported run with three JSON documents: the
manifest (nodes, their checksums and dependencies), the run results (one
entry per executed node) and the semantic manifest.

Choosing "the newest run" is a grouped ``max`` over a struct whose fields are
the ordering keys followed by the payload. It is one pass with map-side
partial aggregation: each task keeps one candidate per target, so a target
holding most of the archive never lands in a single task, unlike a window
sort per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.jsondoc import is_json, json_text

# Newest first: generated_at compared as text (NULL lowest), then invocation_id,
# then the three document texts.
RUN_ORDER: tuple[str, ...] = ("generated_at", "invocation_id", "manifest", "run_results",
                              "semantic_manifest")

DOCUMENTS: tuple[str, ...] = ("manifest", "run_results", "semantic_manifest")

RESULTS_SCHEMA = "struct<results: array<string>>"
NODES_SCHEMA = "struct<nodes: map<string, string>>"


def latest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                     payload: Sequence[str] = (), count_as: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per group (NULL lowest at each step).

    Returns ``group`` columns, the ``order`` and ``payload`` columns of the
    chosen row and, when ``count_as`` is given, the group's row count.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_chosen")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    out = grouped.where(F.col("_chosen").isNotNull()).select(
        *group, *[F.col(f"_chosen.{c}").alias(c) for c in fields],
        *([count_as] if count_as else []))
    return out


def latest_run_per_target(archive: DataFrame) -> DataFrame:
    """Newest archived run of every non-NULL target, with the target's run count.

    The time and id of each target's newest run come from the small columns
    alone; documents are read only for the rows that bear them, to break ties.
    """
    archive = archive.where(F.col("target_name").isNotNull())
    newest = latest_per_group(archive, ["target_name"], RUN_ORDER[:2], count_as="runs").select(
        F.col("target_name").alias("_target"), *(F.col(c).alias(f"_{c}") for c in RUN_ORDER[:2]), "runs")
    # One row per target with a few short values: the optimizer broadcasts it by its size.
    same = [F.col("target_name") == F.col("_target")] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RUN_ORDER[:2]]
    rows = archive.join(newest, same)
    chosen = latest_per_group(rows, ["target_name", "runs"], RUN_ORDER)
    return chosen.select("target_name", "invocation_id", "generated_at", *DOCUMENTS, "runs")


def latest_run(archive: DataFrame, target: str = "prod", payload: Sequence[str] = ()) -> DataFrame:
    """The newest archive row of one target (matched exactly), with ``payload`` columns; empty when there is none.

    The newest time and id are looked up first, from the small columns. As plain values they are pushed
    into the scan for the documents, which then skips the row groups of all other runs.
    """
    archive = archive.where(F.col("target_name") == F.lit(target))
    newest = archive.agg(F.max(F.struct(*RUN_ORDER[:2]))).head()[0]
    for column, value in zip(RUN_ORDER, newest or ()):
        archive = archive.where(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return latest_per_group(archive, [], [*RUN_ORDER, *payload])


def row_digest(cols: Sequence[str]) -> F.Column:
    """SHA-256 of a row's values (NULL-aware), to tell identical rows apart cheaply."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def result_entries(runs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of each run's ``run_results`` results array.

    Runs whose run_results is NULL, invalid or has no results array give no
    rows. Element fields are read as text; ``execution_time`` as a double. An
    element that is no object keeps its row, with NULL fields.
    Adds ``_pos``, the element's position.
    """
    parsed = (runs.where(F.coalesce(is_json("run_results"), F.lit(False)))
              .select(*keep, F.from_json("run_results", RESULTS_SCHEMA).alias("_rr")))
    return parsed.select(*keep, F.posexplode("_rr.results").alias("_pos", "_e")).select(
        *keep, "_pos",
        json_text("_e", "$.unique_id").alias("unique_id"),
        json_text("_e", "$.status").alias("status"),
        json_text("_e", "$.execution_time").try_cast("double").alias("execution_time"),
    )


def run_node_results(archive: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten run results: one row per archive row (identical rows once) and node.

    Identical archive rows are recognised by a digest of all ``columns``; the
    de-duplication runs on the small per-node rows after parsing, so whole
    documents are never shuffled.
    """
    keyed = archive.withColumn("_digest", row_digest(columns))
    entries = result_entries(keyed, ["_digest", "invocation_id", "generated_at", "target_name"])
    return (entries.dropDuplicates(["_digest", "_pos"])
            .select("invocation_id", "generated_at", "target_name", "unique_id", "status",
                    "execution_time"))


def node_health(archive: DataFrame, columns: Sequence[str], statuses: Sequence[str] = ("error", "fail")) -> DataFrame:
    """Per node: runs that executed it, failed ones, and the unbroken failures up to its newest run."""
    return node_streaks(archive.withColumn("_digest", row_digest(columns)), statuses).select(
        "unique_id", "runs", "failed_runs", "failing_runs", F.col("since.generated_at").alias("failing_since"))


def node_streaks(archive: DataFrame, statuses: Sequence[str] = ("error", "fail")) -> DataFrame:
    """Per node its runs, failed runs and newest unbroken failures, with the run that began them (``since``)
    and the newest one that it passed (``passed``). Both are structs that end in the archive row's ``_digest``.

    Identical archive rows count once, skipped elements not at all. Runs are ordered by ``RUN_ORDER``;
    documents only break ties, so they are compared for tied runs alone and all others go by their digest.
    """
    shared = archive.groupBy(*RUN_ORDER[:2]).agg(F.collect_set("_digest").alias("_tied")).where(F.size("_tied") > 1)
    tied = archive.join(shared.select(F.explode("_tied").alias("_digest")), "_digest").dropDuplicates(["_digest"])
    place = Window.partitionBy(*RUN_ORDER[:2]).orderBy(*DOCUMENTS, "_digest")
    ties = tied.select("_digest", F.row_number().over(place).alias("_tie"))
    run = F.struct(*RUN_ORDER[:2], F.coalesce("_tie", F.lit(0)).alias("_tie"), "_digest").alias("run")
    entries = result_entries(archive, [*RUN_ORDER[:2], "_digest"]).where(
        "unique_id is not null and not status <=> 'skipped'").join(ties, "_digest", "left")
    nodes = entries.groupBy("unique_id", run).agg(
        F.max(F.coalesce(F.col("status").isin(*statuses), F.lit(False))).alias("failed"))
    totals = nodes.groupBy("unique_id").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failed_runs"),
        F.max(F.when(~F.col("failed"), F.col("run"))).alias("passed"))
    streaks = nodes.join(totals.select("unique_id", "passed"), "unique_id").where("passed is null or run > passed")
    streaks = streaks.groupBy("unique_id").agg(F.count("*").alias("failing_runs"), F.min("run").alias("since"))
    return totals.join(streaks, "unique_id", "left").select(
        "unique_id", "runs", "failed_runs", F.coalesce("failing_runs", F.lit(0)).cast("bigint").alias("failing_runs"),
        "since", "passed")


def failed_nodes(run: DataFrame, statuses: Sequence[str] = ("error", "fail")) -> DataFrame:
    """Result entries of ``run`` whose status is one of ``statuses`` (case matters)."""
    entries = result_entries(run, ["invocation_id"])
    return entries.where(F.col("status").isin(*statuses)).select("invocation_id", "unique_id", "status")


def manifest_nodes(df: DataFrame, keep: Sequence[str], manifest_col: str = "manifest") -> DataFrame:
    """One row per entry of a valid manifest's ``nodes`` object.

    ``unique_id`` is the entry's key; ``checksum`` its ``checksum.checksum``
    text; ``parents`` its ``depends_on.nodes`` list. Invalid manifests give no rows.
    Of a key that a manifest repeats, the last entry counts, as in JSON parsers.
    """
    parsed = (df.where(F.coalesce(is_json(manifest_col), F.lit(False)))
              .select(*keep, F.from_json(manifest_col, NODES_SCHEMA).alias("_m")))
    entries = F.map_entries("_m.nodes")
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    repeated = F.size(F.array_distinct(F.map_keys("_m.nodes"))) < F.size("_m.nodes")
    nodes = (parsed.select(*keep, F.explode(F.when(repeated, last).otherwise(entries)).alias("_entry"))
             .select(*keep, F.col("_entry.key").alias("unique_id"), F.col("_entry.value").alias("_node")))
    return nodes.select(
        *keep, "unique_id",
        json_text("_node", "$.checksum.checksum").alias("checksum"),
        F.from_json(json_text("_node", "$.depends_on.nodes"), "array<string>").alias("parents"),
    )


def node_changes(new_nodes: DataFrame, prod_nodes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Classify each node of the new manifests against the production manifest, or that of the same ``group``.

    ``new`` when production lacks the key, ``modified`` when the checksums
    differ (NULL against a value differs too); unchanged nodes are dropped.
    The production side is one manifest, which the optimizer broadcasts by its
    measured size; otherwise adaptive execution splits the node ids that
    every run repeats.
    """
    prod = prod_nodes.select(
        *group, "unique_id", F.col("checksum").alias("_prod_checksum"), F.lit(True).alias("_in_prod"))
    joined = new_nodes.join(prod, [*group, "unique_id"], "left")
    state = (F.when(F.col("_in_prod").isNull(), F.lit("new"))
             .when(~F.col("checksum").eqNullSafe(F.col("_prod_checksum")), F.lit("modified")))
    return joined.withColumn("state", state).where(F.col("state").isNotNull()).drop(
        "_prod_checksum", "_in_prod")
