"""Keyed tables in layers: small writes, one state for readers, folding, taking batches back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyho.plans import keyed
from tallyho.plans.layered import LayeredTable
from tallyho.plans.loads import LoadTable
from tallyho.plans.warehouse import Warehouse
from tallyho.session import run_token

from tests import brute_force as ref
from tests.helpers import norm_rows, oracle_rows, spark_rows

LOAD = dt.datetime(2030, 1, 1, 12)
COLUMNS = ["origin_id", "event_id", "message", "created_at", "inserted_at", "updated_at"]


def _name() -> str:
    return f"layered_{run_token().replace('-', '_').lower()}"


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("merge_loads,fold_share", [(100, 1e9), (2, 1e9), (100, 0.0)], ids=["read", "merge", "fold"])
def test_batches_add_up_however_they_are_tidied(spark, data_dir, merge_loads, fold_share):
    start, feed = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("messages", "message_changes"))
    table = LayeredTable(Warehouse(spark), _name(), ["event_id"], "change_seq", "batch_id", merge_loads, fold_share)
    table.create(start)
    for part in (2, 0, 1, 1):  # later changes come first, and one batch comes twice
        table.upsert(feed.where(F.pmod("change_seq", F.lit(3)) == part), load_time=F.lit(LOAD))
    assert spark_rows(table.table().select(COLUMNS)) == norm_rows(ref.apply_changes(_rows(start), _rows(feed), LOAD))
    changes = table.changes().select("load").distinct().count()
    assert changes == {(100, 1e9): 4, (2, 1e9): 2, (100, 0.0): 1}[merge_loads, fold_share]


def test_a_small_batch_writes_little_and_a_repeated_load_nothing(spark, data_dir):
    wh = Warehouse(spark)
    table = keyed.layered_snapshot(spark, data_dir, wh, None)
    folder = f"{wh.root}/{table.name}"
    rows = wh.size(folder)
    one = spark.read.parquet(f"{data_dir}/message_changes.parquet").where("event_id is not null").limit(1)
    table.upsert(one, "b1", F.lit(LOAD))
    written = wh.size(folder) - rows
    assert 0 < written < 10_000 < rows
    before = spark_rows(table.table())
    table.upsert(one, "b1", F.lit(LOAD + dt.timedelta(1)))
    assert wh.size(folder) - rows == written and spark_rows(table.table()) == before


def test_reading_shuffles_only_the_changes(spark, data_dir):
    table = keyed.layered_snapshot(spark, data_dir, Warehouse(spark), None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.table()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_a_new_catalog_finds_the_table_in_its_folder(spark, data_dir):
    wh = Warehouse(spark)
    feed = spark.read.parquet(f"{data_dir}/message_changes.parquet")
    table = keyed.layered_snapshot(spark, data_dir, wh, None)
    for step in (lambda: table.upsert(feed), table.fold, lambda: table.upsert(feed.withColumn("change_seq", -F.col("change_seq"))),
                 lambda: table.take_back(F.col("batch_id") > 3)):
        step()
        want = spark_rows(table.table())
        layers = [t.name for t in spark.catalog.listTables() if t.name.startswith(table.name)]
        for name in layers:
            spark.sql(f"DROP {'VIEW' if name == table.name else 'TABLE'} {wh.qualified(name)}")
        assert table.resume() and spark_rows(table.table()) == want
    assert not keyed.layered_table(wh, "never_made").resume()


def test_rollback_leaves_no_trace_of_a_batch(spark, data_dir):
    wh, name = Warehouse(spark), _name()
    got = keyed.batch_rollback_job(spark, data_dir, table=name, load_time=LOAD)
    assert spark_rows(got) == oracle_rows(data_dir, keyed.BATCH_ROLLBACK_SQL)
    start, feed = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("messages", "message_changes"))
    want = norm_rows(ref.apply_changes(_rows(start), _rows(feed.where("batch_id % 2 <> 0")), LOAD))
    assert spark_rows(wh.table(name).select(COLUMNS)) == want
    assert spark_rows(keyed.batch_rollback_job(spark, data_dir, table=name)) == oracle_rows(data_dir, keyed.BATCH_ROLLBACK_SQL)
    assert spark_rows(wh.table(name).select(COLUMNS)) == want


def test_loads_count_once_and_only_when_complete(spark, scratch_dir):
    wh, rows = Warehouse(spark), spark.createDataFrame([(1, "a")], "id long, t string")
    table = LoadTable(wh, _name(), f"{scratch_dir}/loads").create(rows.schema)
    assert table.add(rows, "one") and not table.add(rows, "one") and table.add(rows, "two")
    rows.write.parquet(f"{scratch_dir}/loads/load=three/x")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/loads/load=four/x")
    assert wh.table(table.name).count() == 2
    spark.sql(f"DROP TABLE {wh.qualified(table.name)}")
    assert table.create(rows.schema).loads() == {"one", "two", "three"}  # what was committed, not what was begun
    assert wh.table(table.name).count() == 3
