"""Message latency jobs: the audited latency model and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import latency as lat
from tallyho.operators.audits import (
    THRESHOLD_AUDIT_TEMPLATE, DataTest, run_data_tests, sql_audit,
)
from tallyho.plans.audited import count_failures, publish_audited
from tallyho.plans.trips import build_pickup_and_dropoff_totals
from tallyho.plans.warehouse import Warehouse
from tallyho.sources.declared import read_table
from tallyho.sources.jdbc import read_jdbc


MESSAGES = "messages"

# The latency model: millisecond boundaries crossed from created_at to inserted_at.
MESSAGE_LATENCY_SQL = """
SELECT event_id, message, created_at, inserted_at,
       date_diff('ms', created_at, inserted_at) AS latency
FROM messages
"""

LATENCY_BY_ORIGIN_SQL = """
WITH m AS (SELECT origin_id, date_diff('ms', created_at, inserted_at) AS latency FROM messages)
SELECT origin_id,
       count(*)::BIGINT AS messages,
       count(latency)::BIGINT AS measured,
       count(*) FILTER (WHERE latency < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE latency >= 1000)::BIGINT AS too_slow,
       min(latency) AS min_latency,
       max(latency) AS max_latency
FROM m GROUP BY origin_id
"""

HOURLY_LATENCY_PROFILE_SQL = """
WITH m AS (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
                  date_diff('ms', created_at, inserted_at) AS latency FROM messages)
SELECT hour,
       count(*)::BIGINT AS messages,
       count(latency)::BIGINT AS measured,
       count(*) FILTER (WHERE latency < 0 OR latency >= 1000)::BIGINT AS violations,
       avg(latency)::DOUBLE AS avg_latency,
       max(latency) AS max_latency
FROM m GROUP BY hour
"""

WRITER_LATENCY_TREND_SQL = """
WITH m AS (SELECT origin_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  date_diff('ms', created_at, inserted_at) AS latency FROM messages)
SELECT origin_id, day,
       count(*)::BIGINT AS messages,
       count(latency)::BIGINT AS measured,
       count(*) FILTER (WHERE latency < 0 OR latency >= 1000)::BIGINT AS violations,
       CASE WHEN count(latency) > 0
            THEN (count(*) FILTER (WHERE latency < 0 OR latency >= 1000))::DOUBLE / count(latency) END
         AS violation_share
FROM m GROUP BY origin_id, day
"""

THRESHOLD_AUDIT_SQL = """
SELECT * FROM (
  SELECT event_id, message, created_at, inserted_at,
         date_diff('ms', created_at, inserted_at) AS latency
  FROM messages)
WHERE latency >= 1000 OR latency < 0
"""


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def message_latency_job(spark: SparkSession, data_dir: str, *, model: str = "messages_latency",
                        threshold: int = lat.LATENCY_LIMIT_MS,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Build, audit and conditionally publish the latency model from ``data_dir``."""
    return publish_latency_model(spark, read_messages(spark, data_dir), model=model,
                                 threshold=threshold, warehouse=warehouse)


def message_latency_from_store(spark: SparkSession, url: str, table: str = "messages", *,
                               model: str = "messages_latency", threshold: int = lat.LATENCY_LIMIT_MS,
                               properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """The latency job reading the messages table straight from a relational store.

    The store is only read. ``partitioning`` (``partition_column``,
    ``lower_bound``, ``upper_bound``, ``num_partitions``) splits the read into
    parallel range queries.
    """
    source = read_jdbc(spark, url, table, properties=properties, **partitioning)
    return publish_latency_model(spark, source, model=model, threshold=threshold)


def publish_latency_model(spark: SparkSession, source: DataFrame, *, model: str = "messages_latency",
                          threshold: int = lat.LATENCY_LIMIT_MS,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Build, audit and conditionally publish the latency model (write-audit-publish).

    Two audits gate the publish: ``origin_id`` not NULL on the source (counted
    while the model is written, so the source is read once) and the user-written threshold audit template bound to the
    staged model (latency outside [0, threshold)). Only when both find no rows
    is the published table repointed; otherwise it keeps its previous version.
    Each audit's count is stored in ``<model>_audit_results``. Returns the
    model rows, published or not.
    """
    wh = warehouse or Warehouse(spark)
    source, checks = count_failures(source, {"not_null_origin_id": F.col("origin_id").isNull()})
    audits = {
        "latency_threshold": lambda staged: sql_audit(staged, THRESHOLD_AUDIT_TEMPLATE,
                                                      column="latency", threshold=threshold),
    }
    outcome = publish_audited(wh, lat.message_latency(source), model, audits, source_checks=checks,
                              comment="Message ingestion latency in ms")
    return outcome.staged


def parameterized_threshold_audit(spark: SparkSession, data_dir: str, *,
                                  threshold: int = lat.LATENCY_LIMIT_MS,
                                  column: str = "latency",
                                  template: str = THRESHOLD_AUDIT_TEMPLATE) -> DataFrame:
    """Bind a user-written audit template to the latency model at run time."""
    model = lat.message_latency(read_messages(spark, data_dir))
    return sql_audit(model, template, column=column, threshold=threshold)


def latency_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-writer message counts, audit violations and latency range."""
    return lat.latency_by_origin(read_messages(spark, data_dir))


def hourly_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency volume, violations, mean and worst per UTC hour of creation."""
    return lat.hourly_latency_profile(read_messages(spark, data_dir))


def approx_latency_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 latency per writer with exact message counts."""
    return lat.latency_quantiles_by_origin(read_messages(spark, data_dir))


def approx_distinct_origins_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct writers and exact message counts per UTC hour."""
    return lat.distinct_writers_per_hour(read_messages(spark, data_dir))


def writer_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer and UTC day: messages, latency audit violations and their share."""
    return lat.writer_latency_trend(read_messages(spark, data_dir))


def model_build_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three table models, then run their seven data tests.

    Builds ``pickup_passengers_count`` and ``dropoff_passengers_count`` (from one
    scan of the trips) and the latency model (without its audit gate), then
    reports one row per test:
    not_null/unique on hour and not_null on total_passengers for both rollups,
    and not_null on the source's ``origin_id``. Failing tests undo nothing.
    """
    wh = Warehouse(spark)
    build_pickup_and_dropoff_totals(spark, data_dir, wh)
    source = read_messages(spark, data_dir)
    wh.replace_table(lat.message_latency(source), "messages_latency",
                     comment="Message ingestion latency in ms")
    tests = []
    for model in ("pickup_passengers_count", "dropoff_passengers_count"):
        tests += [DataTest(model, "not_null", "hour"), DataTest(model, "unique", "hour"),
                  DataTest(model, "not_null", "total_passengers")]
    tests.append(DataTest(MESSAGES, "not_null", "origin_id"))
    report = run_data_tests({"pickup_passengers_count": wh.table("pickup_passengers_count"),
                             "dropoff_passengers_count": wh.table("dropoff_passengers_count"),
                             MESSAGES: source}, tests)
    return wh.replace_table(report, "model_test_results")
