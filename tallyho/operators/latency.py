"""Ingestion latency of messages: the model and its summaries.

latency is the signed number of millisecond boundaries crossed from
``created_at`` (the writer's clock just before the write) to ``inserted_at``.
The accepted range is [0, 1000) ms; anything else is a violation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.time import millis_crossed, utc_day, utc_hour

LATENCY_LIMIT_MS = 1000


def with_latency(df: DataFrame) -> DataFrame:
    """Add ``latency`` (bigint) to rows that carry ``created_at`` and ``inserted_at``."""
    return df.withColumn("latency", millis_crossed("created_at", "inserted_at"))


def message_latency(messages: DataFrame) -> DataFrame:
    """The latency model: one row per message, origin_id and updated_at dropped."""
    return messages.select(
        "event_id", "message", "created_at", "inserted_at",
        millis_crossed("created_at", "inserted_at").alias("latency"),
    )


def violation(latency: Column | str = "latency", limit: int = LATENCY_LIMIT_MS) -> Column:
    """TRUE when latency lies outside [0, limit); NULL latency is not a violation."""
    c = F.col(latency) if isinstance(latency, str) else latency
    return F.coalesce((c < 0) | (c >= limit), F.lit(False))


def latency_by_origin(messages: DataFrame) -> DataFrame:
    """Per-writer counts, violations and latency range.

    One partial aggregate per task, so the writer holding a large share of
    rows is summed on every executor before the shuffle.
    """
    lat = millis_crossed("created_at", "inserted_at")
    return (messages.select("origin_id", lat.alias("latency"))
            .groupBy("origin_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("latency").alias("measured"),
                 F.count(F.when(F.col("latency") < 0, 1)).alias("negative"),
                 F.count(F.when(F.col("latency") >= LATENCY_LIMIT_MS, 1)).alias("too_slow"),
                 F.min("latency").alias("min_latency"),
                 F.max("latency").alias("max_latency")))


def hourly_latency_profile(messages: DataFrame) -> DataFrame:
    """Volume, violations, mean and worst latency per UTC hour of ``created_at``."""
    lat = millis_crossed("created_at", "inserted_at")
    return (messages.select(utc_hour("created_at").alias("hour"), lat.alias("latency"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("latency").alias("measured"),
                 F.count(F.when(violation("latency"), 1)).alias("violations"),
                 F.avg("latency").alias("avg_latency"),
                 F.max("latency").alias("max_latency")))


def latency_quantiles_by_origin(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per writer, with exact message counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per group: map tasks
    build partial sketches and only sketches cross the shuffle. Its rank error
    is at most ``1/accuracy`` of the group's size.
    """
    lat = millis_crossed("created_at", "inserted_at")
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (messages.select("origin_id", lat.alias("latency"))
            .groupBy("origin_id")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("origin_id", "messages",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_writers_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct writers (HyperLogLog++) and exact messages per UTC hour."""
    return (messages.select(utc_hour("created_at").alias("hour"), "origin_id")
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("origin_id", rsd).alias("writers")))


def writer_latency_trend(messages: DataFrame) -> DataFrame:
    """Per writer and UTC day of creation: messages, audit violations and their share.

    Shows writers drifting out of the accepted latency range day by day. The
    share is violations over messages with a latency (NULL when there are none).
    """
    lat = millis_crossed("created_at", "inserted_at")
    return (messages.select("origin_id", utc_day("created_at").alias("day"), lat.alias("latency"))
            .groupBy("origin_id", "day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("latency").alias("measured"),
                 F.count(F.when(violation("latency"), 1)).alias("violations"))
            .withColumn("violation_share",
                        F.when(F.col("measured") > 0, F.col("violations") / F.col("measured"))))
