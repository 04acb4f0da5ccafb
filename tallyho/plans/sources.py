"""Profiles of the declared sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.profile import column_profile
from tallyho.sources.declared import MESSAGE_COLUMNS, TRIP_COLUMNS, read_declared, read_table

#: Per source: the table that holds it, and its declared columns.
SOURCES = {"taxi": ("taxi_trips", TRIP_COLUMNS), "messages": ("messages", MESSAGE_COLUMNS)}


def profile_sources(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Profile the declared columns of each source, read from the catalog table that `tables` names."""
    return reduce(DataFrame.unionByName, (
        column_profile(read_declared(spark, table, SOURCES[source][1]), SOURCES[source][1]).select(
            F.lit(source).alias("source_name"), "*") for source, table in tables.items()))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, distinct values and range of every declared column of both sources."""
    tables = {}
    for source, (name, _) in SOURCES.items():
        tables[source] = f"{name}_source"
        read_table(spark, data_dir, name).createOrReplaceTempView(tables[source])
    return profile_sources(spark, tables)
