"""Declared sources: tables owned elsewhere, read with a declared column list.

A declared source names its columns and types. Reading it checks the actual
schema against the declaration instead of trusting it: Spark fills a column
that is declared but absent with NULLs when a schema is forced on Parquet, so
the comparison is done on the file's own schema first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 19 columns of a raw taxi meter record, in their declared order and types.
TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)

# The relational messages table: a writer id, the key, a body and three instants.
MESSAGE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("origin_id", "string"),
    ("event_id", "string"),
    ("message", "string"),
    ("created_at", "timestamp"),
    ("inserted_at", "timestamp"),
    ("updated_at", "timestamp"),
)

# The run archive: ten text columns, one row per exported run.
ARCHIVE_COLUMNS: tuple[str, ...] = (
    "invocation_id", "generated_at", "manifest", "run_results", "semantic_manifest",
    "user_id", "project_name", "db_name", "schema_name", "target_name",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``folder``; columns are pruned lazily."""
    return spark.read.parquet(table_path(folder, name))


def schema_differences(df: DataFrame, declared: Sequence[tuple[str, str]]) -> list[tuple]:
    """Compare a DataFrame's columns with a declaration.

    Names match ignoring case. Returns ``(column_name, declared_type,
    actual_type, status)`` with status ``ok``, ``type_mismatch``, ``missing``
    or ``extra``: one entry per declared column, then one per undeclared
    actual column, in their own order.
    """
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    declared_names = {name.lower() for name, _ in declared}
    rows = []
    for name, dtype in declared:
        found = actual.get(name.lower())
        if found is None:
            rows.append((name, dtype, None, "missing"))
        else:
            rows.append((name, dtype, found[1], "ok" if found[1] == dtype else "type_mismatch"))
    for f in df.schema.fields:
        if f.name.lower() not in declared_names:
            rows.append((f.name, None, f.dataType.simpleString(), "extra"))
    return rows


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _strict_cast(c: Column, dtype: str, name: str, source_type: str) -> Column:
    """Cast that fails the query instead of changing a value.

    A value that does not convert fails, and so does a number that would not
    survive the conversion unchanged (2.7 read as bigint, a long too large
    for a double's precision).
    """
    cast = c.try_cast(dtype)
    bad = c.isNotNull() & cast.isNull()
    if source_type in NUMERIC_TYPES or source_type.startswith("decimal"):
        if dtype in NUMERIC_TYPES or dtype.startswith("decimal"):
            bad = bad | (c.isNotNull() & ~cast.try_cast(source_type).eqNullSafe(c))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"value of {name} cannot be read as {dtype}: "),
                                              c.cast("string")))).otherwise(cast)


def conform(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the declared columns in order, with their declared types.

    A missing declared column raises ``ValueError`` before any job runs.
    Columns that already have their type pass through untouched; others are
    cast, and a value that cannot take its type unchanged fails the query
    rather than becoming NULL or being rounded. Undeclared columns are dropped.
    """
    problems = [r for r in schema_differences(df, declared) if r[3] == "missing"]
    if problems:
        raise ValueError("missing declared columns: " + ", ".join(r[0] for r in problems))
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for name, dtype in declared:
        field = by_lower[name.lower()]
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() != dtype:
            c = _strict_cast(c, dtype, name, field.dataType.simpleString())
        cols.append(c.alias(name))
    return df.select(*cols)


def read_declared(spark: SparkSession, source: str, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Read a catalog table by name, or a Parquet location (it has a slash), as a declaration describes it."""
    return conform(spark.read.parquet(source) if "/" in source else spark.table(source), declared)
