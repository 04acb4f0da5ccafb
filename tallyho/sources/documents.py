"""Whole-text documents: each file becomes one row, newlines kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_only(location: str) -> str:
    """``location`` without a ``file:`` scheme or trailing slash."""
    if location.startswith("file://"):
        location = location[len("file://"):]
    elif location.startswith("file:"):
        location = location[len("file:"):]
    return location.rstrip("/")


def read_documents(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Read every file under ``root`` matching ``pattern`` as one row.

    Returns ``run_dir`` (the file's folder, relative to ``root``),
    ``file_name`` and ``content`` (the whole file, newlines kept). Files are
    read on the executors, one row each, never concatenated on the driver.
    Spark skips names starting with ``_`` or ``.`` and gives no row for an
    empty file, so such documents count as missing.
    """
    df = spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True)
    # File paths are URL-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(path, r"\Q" + _path_only(root) + r"\E/(.*)/[^/]+$", 1)
    return df.select(
        relative.alias("run_dir"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"),
    )
