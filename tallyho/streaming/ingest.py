"""Continuous upsert of the message change feed into the keyed messages table."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import upsert as up
from tallyho.plans import keyed
from tallyho.plans.warehouse import Warehouse
from tallyho.session import warehouse_root
from tallyho.sources.declared import MESSAGE_COLUMNS, table_path
from tallyho.streaming.common import has_progress, read_stream, run, stream_checkpoint, stream_warehouse

log = logging.getLogger(__name__)

def ingest_changes(spark: SparkSession, changes: DataFrame, wh: Warehouse, table: str, *,
                   checkpoint: str, rejects_dir: str, time_limit: float | None = None) -> DataFrame:
    """Apply each arriving micro-batch of ``changes`` to ``table`` as one upsert.

    A micro-batch is written as a load under its number, so it costs as much as its own rows,
    and one replayed after a failure changes nothing. A change never overwrites one sent later, even
    when it arrives later (redelivered batches). New keys get the micro-batch's time as
    ``inserted_at``/``updated_at``; existing keys keep theirs. Rejected changes (NULL
    key) go to ``rejects_dir/epoch=<n>``, overwritten on replay, minus those
    an earlier micro-batch already rejected, so each is written once.
    Returns the table.
    """
    messages = keyed.layered_table(wh, table)
    stream = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        rejects = up.rejected_changes(batch, messages.keys)
        earlier = _earlier_rejects(spark, rejects_dir, epoch_id)
        if earlier is not None:
            rejects = rejects.subtract(earlier.select(*rejects.columns))
        rejects.write.mode("overwrite").parquet(f"{rejects_dir}/epoch={epoch_id}")
        messages.upsert(batch, f"{stream}-{epoch_id:09}")
        log.info("applied micro-batch %d to %s", epoch_id, table)

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    run(writer, time_limit)
    return wh.table(table)


def _earlier_rejects(spark: SparkSession, rejects_dir: str, epoch_id: int) -> DataFrame | None:
    """Rejects written by earlier micro-batches, or None before the first one."""
    try:
        written = spark.read.parquet(rejects_dir)
    except AnalysisException:
        return None
    return written.where(F.col("epoch") < epoch_id).drop("epoch")


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """Every change the stream rejected, each once."""
    return spark.read.parquet(rejects_dir).drop("epoch")


def prepare_table(wh: Warehouse, current: DataFrame, table: str) -> DataFrame:
    """Start the messages table, or start it anew, with the rows of ``current``."""
    return keyed.layered_table(wh, table).create(current.select(*[c for c, _ in MESSAGE_COLUMNS]))


def message_stream_ingest_job(spark: SparkSession, data_dir: str, *,
                              time_limit: float | None = None,
                              table: str = "messages_ingest",
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed into the keyed messages table, checkpointed.

    By default starts from the messages snapshot in ``data_dir`` with a new
    checkpoint. Passing the ``checkpoint`` of an earlier run resumes it on the
    table as that run left it, also in a new process. With a time limit each
    micro-batch reads one file unless ``max_files_per_trigger`` says otherwise,
    so that short runs make progress. Rejected changes are kept under
    ``<warehouse>/<table>_rejects/<checkpoint name>``. Returns the table's six
    columns after the feed (or the time limit).
    """
    checkpoint = checkpoint or stream_checkpoint(spark, "message_ingest", fresh=True)
    wh = stream_warehouse(spark, checkpoint)
    if has_progress(spark, checkpoint):
        if not keyed.layered_table(wh, table).resume():
            raise ValueError(f"checkpoint {checkpoint} has progress, but {wh.root} does not hold {table}")
    else:
        prepare_table(wh, spark.read.parquet(table_path(data_dir, "messages")), table)
    rejects_dir = f"{warehouse_root(spark)}/{table}_rejects/{checkpoint.rstrip('/').rsplit('/', 1)[-1]}"
    changes = read_stream(spark, table_path(data_dir, "message_changes"),
                          max_files_per_trigger=max_files_per_trigger or (1 if time_limit else None))
    result = ingest_changes(spark, changes, wh, table, checkpoint=checkpoint,
                            rejects_dir=rejects_dir, time_limit=time_limit)
    return result.select(*[c for c, _ in MESSAGE_COLUMNS])
