"""Keyed messages table jobs: create, clear, seed and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import hex_id, sentence
from tallyho.operators import latency as lat
from tallyho.operators import upsert as up
from tallyho.plans.layered import LayeredTable
from tallyho.plans.warehouse import Warehouse
from tallyho.session import run_token
from tallyho.sources.declared import MESSAGE_COLUMNS, read_table


TABLE = "messages"
KEYS = ("event_id",)
# The keyed table's declared columns; inserted_at and updated_at are added by create.
MAPPING: tuple[tuple[str, str], ...] = MESSAGE_COLUMNS[:4]
REJECTS = "message_change_rejects"

# Per delivery batch: keys first seen there and absent from the table, keys seen
# again, rejected (NULL-key) distinct rows, and the table's size afterwards.
BATCH_UPSERT_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM message_changes),
pairs AS (SELECT DISTINCT batch_id, event_id FROM ch WHERE event_id IS NOT NULL),
firsts AS (SELECT event_id, min(batch_id) AS batch_id FROM pairs GROUP BY event_id),
inserted AS (
  SELECT f.batch_id, count(*) AS n FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.event_id = f.event_id)
  GROUP BY f.batch_id),
seen AS (SELECT batch_id, count(*) AS n FROM pairs GROUP BY batch_id),
rejected AS (SELECT batch_id, count(*) AS n FROM ch WHERE event_id IS NULL GROUP BY batch_id),
batches AS (SELECT DISTINCT batch_id FROM ch)
SELECT b.batch_id,
       coalesce(i.n, 0)::BIGINT AS keys_inserted,
       (coalesce(s.n, 0) - coalesce(i.n, 0))::BIGINT AS keys_updated,
       coalesce(r.n, 0)::BIGINT AS rejected,
       ((SELECT count(*) FROM messages)
        + sum(coalesce(i.n, 0)) OVER (ORDER BY b.batch_id))::BIGINT AS rows_after
FROM batches b
LEFT JOIN inserted i USING (batch_id)
LEFT JOIN seen s USING (batch_id)
LEFT JOIN rejected r USING (batch_id)
"""

# Every version of each message: the stored row, then one per change.
MESSAGE_VERSION_HISTORY_SQL = """
SELECT event_id, row_number() OVER w AS version, origin_id, message, created_at, from_seq,
       lead(from_seq) OVER w AS to_seq
FROM (SELECT DISTINCT event_id, origin_id, message, created_at, NULL::BIGINT AS from_seq FROM messages
      UNION ALL
      SELECT event_id, origin_id, message, created_at, change_seq
      FROM (SELECT DISTINCT * FROM message_changes) WHERE event_id IS NOT NULL)
WINDOW w AS (PARTITION BY event_id ORDER BY from_seq NULLS FIRST)
"""

# Each key that an even delivery batch changed, as the other batches alone would have left it.
BATCH_ROLLBACK_SQL = """
WITH ch AS (SELECT DISTINCT * FROM message_changes WHERE event_id IS NOT NULL),
touched AS (SELECT event_id, arg_max(batch_id, change_seq) % 2 <> 0 AS last_stays
            FROM ch GROUP BY event_id HAVING bool_or(batch_id % 2 = 0)),
others AS (SELECT event_id, arg_max({'origin_id': origin_id, 'message': message, 'created_at': created_at}, change_seq) AS v
           FROM ch WHERE batch_id % 2 <> 0 GROUP BY event_id),
stored AS (SELECT DISTINCT event_id, {'origin_id': origin_id, 'message': message, 'created_at': created_at} AS v FROM messages),
after AS (SELECT t.event_id, t.last_stays, o.event_id IS NULL AND s.event_id IS NULL AS absent,
                 CASE WHEN o.event_id IS NULL THEN s.v ELSE o.v END AS v
          FROM touched t LEFT JOIN others o USING (event_id) LEFT JOIN stored s USING (event_id))
SELECT event_id, CASE WHEN absent THEN 'removed' WHEN last_stays THEN 'kept' ELSE 'restored' END AS outcome,
       v.origin_id AS origin_id, v.message AS message, v.created_at AS created_at
FROM after
"""

# Creating the existing keyed table without recreate leaves every row as it is.
CREATE_KEYED_TABLE_SQL = "SELECT * FROM messages"

# Clearing keeps the table and its columns but no rows.
CLEAR_KEYED_TABLE_SQL = "SELECT * FROM messages WHERE FALSE"


def snapshot_table(spark: SparkSession, data_dir: str, wh: Warehouse, table: str | None) -> str:
    """The keyed table to work on; one that is absent starts from the snapshot in ``data_dir``.

    Without a name the snapshot gets a new table of its own, so no earlier work is touched. It is
    loaded with one file per bucket.
    """
    table = table or f"{TABLE}_{run_token().replace('-', '_').lower()}"
    if not wh.exists(table):
        wh.create_keyed_table(table, MAPPING, KEYS)
        source = read_table(spark, data_dir, "messages").select(*[c for c, _ in MESSAGE_COLUMNS])
        wh.replace_table(source.repartition(wh.bucket_count(table), *KEYS), table)
    return table


def layered_table(wh: Warehouse, name: str) -> LayeredTable:
    """The messages table in the form that takes small change batches cheaply."""
    return LayeredTable(wh, name, KEYS, "change_seq", "batch_id")


def layered_snapshot(spark: SparkSession, data_dir: str, wh: Warehouse, name: str | None) -> LayeredTable:
    """A layered messages table; one that is absent starts from the snapshot in ``data_dir``."""
    table = layered_table(wh, name or f"{TABLE}_{run_token().replace('-', '_').lower()}")
    if not wh.exists(table.name):
        table.create(read_table(spark, data_dir, "messages").select(*[c for c, _ in MESSAGE_COLUMNS]))
    return table


def create_keyed_table(spark: SparkSession, data_dir: str, *, name: str | None = None,
                       mapping: Sequence[tuple[str, str]] = MAPPING, keys: Sequence[str] = KEYS,
                       recreate: bool = False) -> DataFrame:
    """Create the keyed table if absent (or recreate it empty); returns its rows.

    Without a ``name`` it works on a new table that holds the messages
    snapshot. A table that exists keeps every row unless ``recreate`` is set.
    """
    wh = Warehouse(spark)
    if not mapping:
        raise ValueError("a keyed table needs at least one column")
    return wh.create_keyed_table(name or snapshot_table(spark, data_dir, wh, None), mapping, keys, recreate=recreate)


def clear_keyed_table(spark: SparkSession, data_dir: str, *, name: str | None = None) -> DataFrame:
    """Remove every row of the keyed table, keeping its columns and key."""
    wh = Warehouse(spark)
    return wh.clear_table(snapshot_table(spark, data_dir, wh, name))


def store_rejects(wh: Warehouse, changes: DataFrame, keys: Sequence[str], rejects_table: str, load_time: Column) -> None:
    """Append the changes that have a NULL key to ``rejects_table``, each once, with the run that rejected them."""
    rejects = up.rejected_changes(changes, keys).withColumns({
        "rejected_at": load_time.cast("timestamp"), "run": F.lit(run_token())})
    wh.append_or_create(rejects, rejects_table)


def apply_changes(wh: Warehouse, table: str, changes: DataFrame, *, order_col: str = "change_seq",
                  load_time: Column | None = None, rejects_table: str = REJECTS,
                  seq_col: str | None = None) -> DataFrame:
    """Upsert a batch of changes into a keyed table and publish the new version.

    Rows with a NULL key are appended to ``rejects_table``. The new version is
    written in full to a new folder and the table is repointed in one step.
    """
    keys = wh.keys(table)
    # One clock reading for the whole job, so rejects and inserted rows share it.
    load_time = load_time if load_time is not None else F.lit(datetime.now(timezone.utc))
    current = wh.table(table)
    store_rejects(wh, changes, keys, rejects_table, load_time)
    result = up.upsert(current, changes, keys, order_col, load_time, seq_col=seq_col)
    return wh.replace_table(result, table)


def message_change_upsert_job(spark: SparkSession, data_dir: str, *, load_time: datetime | None = None,
                              table: str | None = None) -> DataFrame:
    """Apply the change feed to the messages table: latest change per key wins.

    Only the changes are written; see :mod:`tallyho.plans.layered`. A ``table`` made by
    :func:`create_keyed_table` is an ordinary one and is written anew. Applying the same feed to the
    same table again changes nothing.
    """
    wh = Warehouse(spark)
    changes = read_table(spark, data_dir, "message_changes")
    time = F.lit(load_time or datetime.now(timezone.utc))
    if table and wh.exists(table) and not layered_table(wh, table).exists():
        return apply_changes(wh, table, changes, load_time=time)
    messages = layered_snapshot(spark, data_dir, wh, table)
    store_rejects(wh, changes, KEYS, REJECTS, time)
    return messages.upsert(changes, load_time=time).select(*[c for c, _ in MESSAGE_COLUMNS])


def batch_rollback_job(spark: SparkSession, data_dir: str, *, batches: str = "batch_id % 2 = 0",
                       table: str | None = None, load_time: datetime | None = None) -> DataFrame:
    """Take bad delivery batches back out of the messages table, as if they had never been applied.

    ``batches`` is a condition on ``batch_id``. A ``table`` that is absent first gets the snapshot and the
    whole change feed. Returns each key that those batches changed: ``removed`` if it is gone, ``kept`` if
    its newest change came with another batch, otherwise ``restored``; with its values now.
    """
    wh = Warehouse(spark)
    if not table or not wh.exists(table):
        table = layered_snapshot(spark, data_dir, wh, table).name
        message_change_upsert_job(spark, data_dir, table=table, load_time=load_time)
    after = layered_table(wh, table).take_back(F.expr(batches))
    bad = F.coalesce(F.expr(batches), F.lit(False))
    touched = (up.without_null_keys(read_table(spark, data_dir, "message_changes"), KEYS).groupBy(*KEYS)
               .agg(F.max(F.struct("change_seq", (~bad).alias("stays"))).alias("last"), F.max(bad).alias("touched"))
               .where("touched"))
    values = ["origin_id", "message", "created_at"]
    return touched.join(after.select(*KEYS, *values, F.lit(True).alias("present")), list(KEYS), "left").select(
        *KEYS, F.when(F.col("present").isNull(), "removed").when(F.col("last.stays"), "kept").otherwise("restored").alias("outcome"),
        *values)


def post_upsert_latency_audit(spark: SparkSession, data_dir: str, *,
                              load_time: datetime | None = None) -> DataFrame:
    """Upsert the change feed, then audit the table's latency; violations only.

    Updates that move ``created_at`` past ``inserted_at`` show up as negative latency.
    """
    table = message_change_upsert_job(spark, data_dir, load_time=load_time)
    model = lat.message_latency(table)
    return model.where(lat.violation("latency"))


def batch_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, in batch order: keys inserted, updated, rejected, rows after."""
    current = read_table(spark, data_dir, "messages")
    changes = read_table(spark, data_dir, "message_changes")
    return up.batch_history(current, changes, "event_id", "batch_id")


def message_version_history_job(spark: SparkSession, data_dir: str, *, table: str = "message_versions",
                                rejects_table: str = REJECTS) -> DataFrame:
    """Store every version of each message, so that any earlier state can be looked up.

    The stored history is replaced in one step; changes without a key go to ``rejects_table``.
    """
    wh = Warehouse(spark)
    changes = read_table(spark, data_dir, "message_changes")
    store_rejects(wh, changes, KEYS, rejects_table, F.current_timestamp())
    history = up.version_history(read_table(spark, data_dir, "messages"), changes, "event_id", "change_seq",
                                 ["origin_id", "message", "created_at"])
    return wh.replace_table(history, table, comment="One row per message and version")


def generate_messages(spark: SparkSession, n: int, writers: int, seed: int,
                      start: datetime, load_time: datetime,
                      payload: Callable[[Column], Column] = sentence) -> DataFrame:
    """``n`` repeatable messages from ``writers`` writers, created within [start, load_time].

    Every value is a function of (seed, row number), so a retried task or a
    re-run with the same parameters produces the same rows. ``payload`` makes
    the message body from a per-row seed column (default: a filler sentence);
    it must be a Spark column expression so the body is built in the JVM.
    """
    if writers < 1 or n < 0:
        raise ValueError("need n >= 0 and at least one writer")
    span_us = int((load_time - start).total_seconds() * 1_000_000)
    if span_us < 0:
        raise ValueError("start must not be after the load time")
    rows = spark.range(n)
    seed_col = F.lit(seed)
    writer = F.pmod(F.xxhash64(seed_col, F.col("id")), F.lit(writers))
    offset = F.pmod(F.xxhash64(seed_col, F.col("id"), F.lit("created")), F.lit(span_us + 1))
    t = F.lit(load_time).cast("timestamp")
    return rows.select(
        hex_id(F.lit("writer"), seed_col, writer).alias("origin_id"),
        hex_id(F.lit("event"), seed_col, F.col("id")).alias("event_id"),
        payload(F.concat_ws(":", seed_col.cast("string"), F.col("id").cast("string"))).alias("message"),
        F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + offset).alias("created_at"),
        t.alias("inserted_at"), t.alias("updated_at"),
    )


def seed_messages(spark: SparkSession, wh: Warehouse, *, n: int, writers: int, seed: int,
                  start: datetime, load_time: datetime, table: str = TABLE,
                  payload: Callable[[Column], Column] = sentence) -> DataFrame:
    """Create the keyed table if absent, then upsert ``n`` generated messages into it."""
    wh.create_keyed_table(table, MAPPING, KEYS, recreate=False)
    generated = generate_messages(spark, n, writers, seed, start, load_time, payload)
    changes = generated.withColumn("_seq", F.lit(0))
    return apply_changes(wh, table, changes.drop("inserted_at", "updated_at"), order_col="_seq",
                         load_time=F.lit(load_time), rejects_table=f"{table}_seed_rejects")


def seed_message_table_job(spark: SparkSession, data_dir: str, *, n: int = 1000, writers: int = 5,
                           seed: int = 42, start: datetime | None = None,
                           load_time: datetime | None = None, table: str | None = None) -> DataFrame:
    """Seed the messages table with ``n`` generated messages from ``writers`` writers.

    The existing rows are kept (a new table starts from the snapshot); it grows
    by exactly ``n`` rows, each with inserted_at = updated_at = the load time.
    """
    load_time = load_time or datetime.now(timezone.utc).replace(microsecond=0)
    start = start or (load_time - timedelta(hours=1))
    wh = Warehouse(spark)
    return seed_messages(spark, wh, n=n, writers=writers, seed=seed, start=start, load_time=load_time,
                         table=snapshot_table(spark, data_dir, wh, table))
