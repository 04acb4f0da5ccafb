"""Column profiles: missing values, distinct values and ranges of a declared source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.sources.declared import NUMERIC_TYPES


def column_profile(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per declared column with its row, NULL and distinct counts and its range.

    Values are counted per column and value first, so a task passes on each value once however
    often it occurs. Instants are shown as UTC wall clock; both zeros are one value, and so are all NaN.
    """
    def entry(name: str, kind: str) -> F.Column:
        c = F.col(f"`{name}`")
        number = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")) if kind in NUMERIC_TYPES else F.lit(None)
        if kind == "timestamp":
            seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
            time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
        else:
            time = c if kind == "timestamp_ntz" else F.lit(None)
        text = number if kind in ("float", "double") else time if kind.startswith("timestamp") else c
        return F.struct(F.lit(name).alias("column_name"), text.cast("string").alias("value"),
                        number.cast("double").alias("number"), time.cast("timestamp_ntz").alias("time"))

    values = df.select(F.explode(F.array(*(entry(*d) for d in declared))).alias("e")).select("e.*")
    values = values.groupBy(*values.columns).count()
    found = values.groupBy("column_name").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("time").alias("earliest"), F.max("time").alias("latest"))
    names = df.sparkSession.createDataFrame([(n,) for n, _ in declared], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["row_count", "nulls", "distinct_values"])
