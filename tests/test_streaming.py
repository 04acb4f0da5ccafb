"""Streams: a run stopped partway and restarted from its checkpoint equals the batch result."""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import sys

import datetime as dt

from pyspark.sql import functions as F
from tallyho.plans import artifacts, keyed, messages, trips
from tallyho.plans.warehouse import Warehouse
from tallyho.sources.declared import MESSAGE_COLUMNS
from tallyho.streaming import archive as sarc
from tallyho.streaming import ingest
from tests.helpers import spark_rows

PARTS = 4


def _land(df, folder, parts, first, last):
    """Append slices ``first..last-1`` of ``df`` (split by row number) as separate files."""
    numbered = df.withColumn("_slice", F.monotonically_increasing_id() % parts)
    for i in range(first, last):
        numbered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _two_phase(spark, src, folder, start_stream):
    """Land half the files, run, land the rest, restart from the same checkpoint."""
    src = src.cache()
    try:
        _land(src, folder, PARTS, 0, PARTS // 2)
        start_stream()
        _land(src, folder, PARTS, PARTS // 2, PARTS)
        start_stream()
    finally:
        src.unpersist()


def test_ingest_job_with_time_limit_finishes_a_short_feed(spark, data_dir):
    out = ingest.message_stream_ingest_job(spark, data_dir, time_limit=20)
    assert out.columns == [c for c, _ in MESSAGE_COLUMNS]
    assert out.count() == keyed.message_change_upsert_job(spark, data_dir).count()


def test_a_streamed_run_can_be_restored(spark, data_dir, scratch_dir):
    def outcome(job, **options):
        try:
            return spark_rows(job(spark, data_dir, f"{scratch_dir}/{job.__name__}", **options))
        except ValueError as refused:
            return str(refused)

    ckpt = f"{scratch_dir}/streamed-{len(data_dir)}"
    got = outcome(sarc.streamed_state_restore_job, checkpoint=ckpt)
    assert got == outcome(artifacts.archive_then_restore_state)
    archive = Warehouse(spark).table(f"run_artifacts_streamed_{len(data_dir)}")
    rows = archive.count()
    assert rows > spark.read.parquet(f"{data_dir}/run_artifacts.parquet").count()
    assert outcome(sarc.streamed_state_restore_job, checkpoint=ckpt) == got and archive.count() == rows


def test_ingest_job_resumes_a_named_checkpoint(spark, data_dir, scratch_dir):
    ckpt = f"{scratch_dir}/ingest"
    first = ingest.message_stream_ingest_job(spark, data_dir, table="resume_case", checkpoint=ckpt)
    snapshot = spark_rows(first)
    again = ingest.message_stream_ingest_job(spark, data_dir, table="resume_case", checkpoint=ckpt)
    assert spark_rows(again) == snapshot


RESTART = """
import sys
from tallyho.session import build_session
from tallyho.streaming import ingest, rollups
folder, scratch = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.sql.warehouse.dir": scratch + "/warehouse"})
for job, name in ((ingest.message_stream_ingest_job, "changes"), (rollups.stream_pickup_hour_totals, "hours")):
    job(spark, folder, checkpoint=scratch + "/checkpoints/" + name).write.mode("overwrite").parquet(scratch + "/" + name)
"""


def test_streams_go_on_in_a_new_process(spark, data_root, scratch_dir):
    folder, source = f"{scratch_dir}/tables", f"{data_root}/sf0.001"
    os.makedirs(folder)
    shutil.copy(f"{source}/messages.parquet", folder)
    feeds = {t: spark.read.parquet(f"{source}/{t}.parquet").repartition(1) for t in ("message_changes", "taxi_trips")}
    for parts in ((0, 1), (1, 2), None):  # the last start finds no new input
        for table, rows in feeds.items():
            if parts:
                _land(rows, f"{folder}/{table}.parquet", 2, *parts)
        subprocess.run([sys.executable, "-c", RESTART, folder, scratch_dir], check=True, capture_output=True)
    keys = ["event_id", "origin_id", "message", "created_at"]
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/changes").select(keys)) == spark_rows(
        keyed.message_change_upsert_job(spark, source).select(keys))
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/hours")) == spark_rows(trips.pickup_hour_totals_job(spark, source))
