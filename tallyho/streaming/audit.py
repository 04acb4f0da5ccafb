"""Streaming latency audit: flag each violating message once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.time import millis_crossed
from tallyho.operators.latency import LATENCY_LIMIT_MS
from tallyho.session import warehouse_root
from tallyho.sources.declared import table_path
from tallyho.streaming.common import read_stream, register_sink, run, stream_checkpoint


def latency_violations(messages: DataFrame, limit: int = LATENCY_LIMIT_MS) -> DataFrame:
    """Messages whose latency is negative or at least ``limit``, with the reason."""
    lat = millis_crossed("created_at", "inserted_at")
    flagged = messages.select("event_id", "origin_id", "created_at", "inserted_at", lat.alias("latency"))
    reason = (F.when(F.col("latency") < 0, F.lit("negative"))
              .when(F.col("latency") >= limit, F.lit("too_slow")))
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def audit_stream(messages: DataFrame, sink: str, checkpoint: str,
                 time_limit: float | None = None) -> None:
    """Append violations to the Parquet folder ``sink``.

    The file sink records each committed micro-batch in its own log, so
    violations are emitted exactly once across failures and restarts; readers
    of ``sink`` see only committed files.
    """
    writer = (latency_violations(messages).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    run(writer, time_limit)


def stream_message_latency_audit(spark: SparkSession, data_dir: str, *,
                                 time_limit: float | None = None, sink: str | None = None,
                                 table: str = "message_latency_violations",
                                 checkpoint: str | None = None) -> DataFrame:
    """Flag arriving messages with latency outside [0, 1000) ms.

    Violations are appended to catalog table ``table``; returns its rows.
    Passing the ``checkpoint`` of an earlier run resumes it (same sink).
    """
    checkpoint = checkpoint or stream_checkpoint(spark, "latency_audit", fresh=True)
    sink = sink or f"{warehouse_root(spark)}/{table}/{checkpoint.rsplit('/', 1)[-1]}"
    audit_stream(read_stream(spark, table_path(data_dir, "messages")), sink, checkpoint, time_limit)
    return register_sink(spark, sink, table)
