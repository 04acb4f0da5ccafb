"""Archive run folders as their documents land, each run exactly once.

Documents of one run arrive as separate files, possibly in different
micro-batches. A keyed state per run folder collects the three documents; the
run is emitted once, when the last one arrives, and its state is dropped.
The emitted runs then go through the same checks as the batch archive job
(static join with the run targets and the target profiles) and are appended to
the run archive that restores read. Each micro-batch is one load of the archive,
under its own number, so a batch that is repeated after a restart adds nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyho.operators import archive as arc
from tallyho.plans import artifacts
from tallyho.plans.loads import LOAD_COLUMN, LoadTable
from tallyho.plans.warehouse import Warehouse
from tallyho.session import materialize
from tallyho.sources.declared import ARCHIVE_COLUMNS, read_table, table_path
from tallyho.streaming.common import read_stream, run, stream_checkpoint

ASSEMBLED_SCHEMA = "run_dir string, manifest string, run_results string, semantic_manifest string"
STATE_SCHEMA = ("manifest string, run_results string, semantic_manifest string, "
                "has_manifest boolean, has_run_results boolean, has_semantic_manifest boolean")


def _collector():
    """Build the per-run state function; a closure so workers need only pandas."""
    columns = list(arc.DOCUMENT_FILES.values())
    by_file = dict(arc.DOCUMENT_FILES)

    def collect(key, batches, state):
        if state.exists:
            saved = state.get
            docs = {c: saved[i] for i, c in enumerate(columns)}
            seen = {c: bool(saved[len(columns) + i]) for i, c in enumerate(columns)}
        else:
            docs = {c: None for c in columns}
            seen = {c: False for c in columns}
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                column = by_file.get(name)
                if column is not None:
                    docs[column] = content
                    seen[column] = True
        if all(seen.values()):
            state.remove()
            yield pd.DataFrame([{"run_dir": key[0], **docs}])
        else:
            state.update(tuple(docs[c] for c in columns) + tuple(seen[c] for c in columns))

    return collect


def completed_runs(files: DataFrame) -> DataFrame:
    """Streaming runs whose three documents have all arrived, emitted once each."""
    docs = files.where(F.col("file_name").isin(*arc.DOCUMENT_FILES)).select("run_dir", "file_name", "content")
    return docs.groupBy("run_dir").applyInPandasWithState(
        _collector(), ASSEMBLED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _stream_name(checkpoint: str) -> str:
    return checkpoint.rstrip("/").rsplit("/", 1)[-1]


def _own_archive(checkpoint: str) -> str:
    """Name of the archive table that belongs to a stream."""
    return f"{artifacts.ARCHIVE}_{''.join(c if c.isalnum() else '_' for c in _stream_name(checkpoint)).lower()}"


def archive_stream(files: DataFrame, run_targets: DataFrame, profiles: DataFrame, wh: Warehouse, table: str,
                   checkpoint: str, time_limit: float | None = None) -> None:
    """Append every completed run to archive ``table``, or with a reason to ``<table>_rejects``."""
    archive = artifacts.archive_loads(wh, table)
    rejects = reject_loads(wh, table)
    targets = run_targets.select("run_dir", "target_name")

    def append(batch: DataFrame, epoch_id: int) -> None:
        # Written once: the batch also advances the state of unfinished runs, so it has to run even on a repeat.
        completed = materialize(batch, "completed_runs")
        decided = arc.classify_runs(completed.join(targets, "run_dir"), profiles)
        load = f"{_stream_name(checkpoint)}-{epoch_id:09}"
        archive.add(arc.archived_rows(decided), load)
        rejects.add(arc.rejected_runs(decided), load)

    run(completed_runs(files).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), time_limit)


def reject_loads(wh: Warehouse, table: str) -> LoadTable:
    """``run_dir, target_name, reason`` of the runs that streams into archive ``table`` rejected."""
    schema = wh.spark.createDataFrame([], arc.REJECT_SCHEMA).schema
    return LoadTable(wh, f"{table}_rejects", f"{wh.root}/{table}_rejects/loads").create(schema)


def stream_archive_runs(spark: SparkSession, data_dir: str, *, time_limit: float | None = None,
                        table: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive run folders as their documents arrive; returns the archive rows that this stream appended.

    They go to archive ``table``, whose earlier rows stay as they are, and rejected runs with a reason
    to ``<table>_rejects``. Passing the ``checkpoint`` of an earlier run resumes it; by default a new
    stream starts. Without a name the stream has an archive of its own, which starts from the snapshot
    in ``data_dir``.
    """
    wh = Warehouse(spark)
    checkpoint = checkpoint or stream_checkpoint(spark, "archive_runs", fresh=True)
    table = artifacts.archive_from_snapshot(spark, data_dir, wh, table or _own_archive(checkpoint))
    archive_stream(read_stream(spark, table_path(data_dir, "artifact_files"), max_files_per_trigger=max_files_per_trigger),
                   read_table(spark, data_dir, "run_targets"), read_table(spark, data_dir, "profile_targets"),
                   wh, table, checkpoint, time_limit)
    own = F.col(LOAD_COLUMN).startswith(f"{_stream_name(checkpoint)}-")
    return wh.table(table).where(own).select(*ARCHIVE_COLUMNS)


def streamed_state_restore_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, *,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive run folders as they arrive, then restore the newest production state from the same archive.

    A run that has just been streamed in can be the one restored. The archive starts from the
    snapshot in ``data_dir`` and belongs to the ``checkpoint``: passing that of an earlier run goes on with
    both. A failed restore keeps the archived rows and the earlier state files.
    """
    wh = Warehouse(spark)
    checkpoint = checkpoint or stream_checkpoint(spark, "state_restore", fresh=True)
    stream_archive_runs(spark, data_dir, checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger)
    return artifacts.restore_state(spark, wh.table(_own_archive(checkpoint)), state_dir or artifacts.default_state_dir(spark))
