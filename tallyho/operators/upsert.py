"""Upserts into keyed tables, expressed as one grouped reduction and one join.

A batch of changes is reduced to one winning change per key (the greatest
ordering value; a grouped ``max`` over a struct, so a key changed millions of
times is reduced inside every map task before the shuffle). The winners are
then full-outer-joined with the current table on the key:

* keys without a change keep every value;
* existing keys take the supplied columns of their winning change, a supplied
  NULL replacing a value, and keep ``inserted_at``/``updated_at``;
* new keys take the supplied columns, NULL for omitted ones, and the load time
  for ``inserted_at``/``updated_at``.

Applying the same changes twice yields the same table. When ``seq_col`` is
given, the table remembers the ordering value that last wrote each key, and a
change never overwrites a value written by a later one, whatever order the
batches arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import materialize

TIMESTAMP_COLUMNS: tuple[str, ...] = ("inserted_at", "updated_at")


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def rejected_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct change rows that cannot be applied because a key column is NULL."""
    return changes.where(_any_null(keys)).dropDuplicates()


def without_null_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The change rows that can be applied."""
    return changes.where(~_any_null(keys))


def winning_changes(changes: DataFrame, keys: Sequence[str], order_col: str,
                    value_cols: Sequence[str]) -> DataFrame:
    """The change with the greatest ``order_col`` per key (NULL keys dropped)."""
    return (without_null_keys(changes, keys).groupBy(*keys)
            .agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in value_cols])).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order_col, *value_cols]]))


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str], order_col: str,
           load_time: Column, value_cols: Sequence[str] | None = None,
           seq_col: str | None = None) -> DataFrame:
    """The table after applying ``changes`` to ``current``; same columns as ``current``.

    ``value_cols`` defaults to the non-key columns of ``changes`` that the
    table has (other than the two load timestamps).
    """
    table_cols = [c for c in current.columns]
    if value_cols is None:
        value_cols = [c for c in changes.columns
                      if c in table_cols and c not in keys and c not in TIMESTAMP_COLUMNS
                      and c != seq_col]
    win = winning_changes(changes, keys, order_col, value_cols)
    win = win.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in [order_col, *value_cols]],
                     F.lit(True).alias("_changed"))
    cur = current.withColumn("_present", F.lit(True))
    joined = cur.join(win, list(keys), "full")
    apply = F.coalesce(F.col("_changed"), F.lit(False))
    if seq_col is not None:
        apply = apply & (F.col(seq_col).isNull() | (F.col(f"_new_{order_col}") > F.col(seq_col)))
    present = F.coalesce(F.col("_present"), F.lit(False))
    out = []
    for c in table_cols:
        if c in keys:
            out.append(F.col(c))
        elif c in value_cols:
            out.append(F.when(apply, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in TIMESTAMP_COLUMNS:
            out.append(F.when(present, F.col(c)).otherwise(load_time.cast("timestamp")).alias(c))
        elif c == seq_col:
            out.append(F.when(apply, F.col(f"_new_{order_col}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  blocks: int | None = None) -> DataFrame:
    """Add the running sum of ``value_col`` in ``order_col`` order (distinct values).

    A two-level prefix sum over ``blocks`` ranges of about equally many rows
    (default: the shuffle partitions): the blocks' totals are prefix-summed,
    one row per block, and each block adds its own running sum in its own task.
    """
    ranges = df.repartitionByRange(*([blocks] if blocks else []), order_col)
    blocked = materialize(ranges.withColumn("_blk", F.spark_partition_id()), "running_total")
    totals = blocked.groupBy("_blk").agg(F.sum(value_col).alias("_bt"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    within = (Window.partitionBy("_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (blocked.join(offsets, "_blk")
            .withColumn(out_col, (F.col("_off") + F.sum(value_col).over(within)).cast("bigint"))
            .drop("_blk", "_off"))


def batch_history(current: DataFrame, changes: DataFrame, key: str = "event_id",
                  batch_col: str = "batch_id", base_rows: int | None = None) -> DataFrame:
    """What applying the change feed one batch at a time, in batch order, does.

    Without replaying the batches: a key is inserted by the first batch that
    carries it, if the table did not already hold it, and updated by every
    other batch carrying it. ``rows_after`` is the table's starting row count
    plus the running total of inserts. Redelivered copies of a batch merge
    with it and exactly repeated rows count once.

    Every step is a grouped count over (batch, key) pairs or keys, so a key
    changed in many batches is never gathered into one group. The per-batch
    summary (one row per batch) is written once before the running total so
    the inputs are not re-read by its self-join.
    """
    if base_rows is None:
        base_rows = current.count()
    pairs = changes.where(F.col(key).isNotNull()).select(batch_col, key).distinct()
    keys_per_batch = pairs.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_keys"))
    first_batch = pairs.groupBy(key).agg(F.min(batch_col).alias(batch_col))
    # The table's keys that the feed touches: the table is the streamed side and
    # the feed's keys the build side, so when the feed is small adaptive
    # execution broadcasts it and the table's keys are never shuffled.
    touched = current.select(key).join(first_batch.select(key), key, "left_semi").distinct()
    inserts = (first_batch.join(touched, key, "left_anti")
               .groupBy(batch_col).agg(F.count(F.lit(1)).alias("keys_inserted")))
    rejected = (changes.where(F.col(key).isNull()).dropDuplicates().groupBy(batch_col)
                .agg(F.count(F.lit(1)).alias("rejected")))
    summary = (changes.select(batch_col).distinct()
               .join(keys_per_batch, batch_col, "left").join(inserts, batch_col, "left")
               .join(rejected, batch_col, "left")
               .fillna(0, ["_keys", "keys_inserted", "rejected"])
               .withColumn("keys_updated", F.col("_keys") - F.col("keys_inserted"))
               .drop("_keys"))
    summary = materialize(summary, "batch_summary")
    with_total = running_total(summary, batch_col, "keys_inserted", "_inserted_so_far")
    return with_total.select(
        batch_col, F.col("keys_inserted").cast("bigint").alias("keys_inserted"),
        F.col("keys_updated").cast("bigint").alias("keys_updated"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.lit(base_rows) + F.col("_inserted_so_far")).cast("bigint").alias("rows_after"))


def version_history(current: DataFrame, changes: DataFrame, key: str, order_col: str, columns: Sequence[str],
                    block: int = 1 << 16) -> DataFrame:
    """Every version of each key: its current row first, then one per change in the order of ``order_col``.

    ``from_seq`` is the change that made a version (NULL for the current row), ``to_seq`` the one that
    ended it. Repeated changes count once, those with a NULL key not at all. Versions are numbered
    within blocks of ``order_col`` and then across them, so a key with very many changes is shared out.
    """
    made = changes.distinct().where(F.col(key).isNotNull()).select(key, *columns, F.col(order_col).alias("from_seq"))
    first = current.select(key, *columns).distinct().withColumn("from_seq", F.lit(None).cast("bigint"))
    rows = first.unionByName(made).withColumn(
        "_block", F.coalesce(F.floor(F.col("from_seq") / block), F.lit(-(1 << 62))))
    across = Window.partitionBy(key).orderBy("_block")
    blocks = rows.groupBy(key, "_block").agg(F.count("*").alias("_n"), F.min("from_seq").alias("_first")).select(
        key, "_block", (F.sum("_n").over(across) - F.col("_n")).alias("_before"), F.lead("_first").over(across).alias("_next"))
    within = Window.partitionBy(key, "_block").orderBy("from_seq")
    numbered = rows.withColumn("_at", F.row_number().over(within)).withColumn("_later", F.lead("from_seq").over(within))
    return numbered.join(blocks, [key, "_block"]).select(
        key, (F.col("_before") + F.col("_at")).alias("version"), *columns, "from_seq",
        F.coalesce("_later", "_next").alias("to_seq"))
