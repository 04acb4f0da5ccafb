"""Session helpers: a configured SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "tallyho.warehouse.dir"
DATABASE_CONF = "tallyho.database"


def build_session(master: str | None = None, app_name: str = "tallyho",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured the way the jobs expect.

    Instants are interpreted in UTC, adaptive execution is on (runtime
    coalescing, skew-join splitting, broadcast conversion from measured sizes),
    stream state is kept in RocksDB, and the web UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Stream state (per-run documents of the archiver, per-hour and per-writer
        # aggregates) lives in RocksDB on local disk instead of the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs keep table versions.

    ``tallyho.warehouse.dir`` when set, otherwise the session's
    ``spark.sql.warehouse.dir`` (shared storage on a cluster).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate results and stream checkpoints.

    The cluster's ``spark.checkpoint.dir``; where it is unset (local runs), a
    ``_checkpoints`` folder inside the warehouse. The session is not changed.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input only once
    (an eager checkpoint runs it twice: once to count, once to save), and the
    result survives the loss of any executor. Shuffle files are removed as soon
    as the result is written. Python gets at most ``batch_rows`` rows at a time.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/materialized/{label}-{run_token()}"
    values = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if batch_rows:
        values["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(batch_rows)
    with settings(df.sparkSession, values):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def database(spark: SparkSession) -> str:
    """Catalog database that published tables live in."""
    return spark.conf.get(DATABASE_CONF, None) or "default"


def run_token() -> str:
    """Unique, time-ordered token for a new folder of one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
