"""Data-quality audits.

An audit is a query that returns the offending rows; it passes when it
returns none. A test suite counts the offenders of several audits at once:
all not-null checks of one relation share a single aggregation pass, and
each uniqueness check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside_threshold(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Rows whose ``column`` is below 0 or at least ``threshold``; NULL passes."""
    c = F.col(column)
    return df.where((c >= threshold) | (c < 0))


def negative_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose numeric ``column`` is below zero; 0, -0.0, NaN and NULL pass."""
    return df.where(F.col(column) < 0)


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns`` (an empty string is not NULL)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


# A user-written audit template. ``{model}`` is the relation, ``:column`` the
# column name and ``:threshold`` the bound, all supplied at run time.
THRESHOLD_AUDIT_TEMPLATE = """
SELECT * FROM {model}
WHERE IDENTIFIER(:column) >= :threshold OR IDENTIFIER(:column) < 0
"""


def sql_audit(df: DataFrame, template: str, **params) -> DataFrame:
    """Run an audit written in SQL against ``df``.

    ``{model}`` in the template is bound to ``df``; every other keyword becomes
    a named parameter (``:name``), so values are never spliced into the text.
    Column names are bound with ``IDENTIFIER(:name)``.
    """
    return df.sparkSession.sql(template, args=params, model=df)


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``not_null`` or ``unique`` on a column of a relation."""

    model: str
    test: str
    column_name: str


REPORT_SCHEMA = "model string, test string, column_name string, failures bigint, status string"


def _report_row(model: str, test: str, column: str, failures: Column) -> Column:
    return F.struct(F.lit(model).alias("model"), F.lit(test).alias("test"),
                    F.lit(column).alias("column_name"), failures.cast("bigint").alias("failures"))


def run_data_tests(relations: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Count the failures of each test; one row per test.

    ``not_null`` fails once per row whose column is NULL; ``unique`` once per
    distinct non-NULL value that occurs more than once. ``status`` is ``pass``
    when failures is 0, else ``fail``.
    """
    parts = []
    by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.test not in ("not_null", "unique"):
            raise ValueError(f"unknown test {t.test}")
        by_model.setdefault(t.model, []).append(t)
    for model, model_tests in by_model.items():
        df = relations[model]
        not_null = [t for t in model_tests if t.test == "not_null"]
        if not_null:
            counts = df.agg(*[F.count(F.when(F.col(t.column_name).isNull(), 1)).alias(f"c{i}")
                              for i, t in enumerate(not_null)])
            parts.append(counts.select(F.explode(F.array(*[
                _report_row(model, t.test, t.column_name, F.col(f"c{i}"))
                for i, t in enumerate(not_null)])).alias("r")).select("r.*"))
        for t in model_tests:
            if t.test == "unique":
                dup = duplicate_values(df, t.column_name).agg(F.count(F.lit(1)).alias("n"))
                parts.append(dup.select(_report_row(model, t.test, t.column_name,
                                                    F.col("n")).alias("r")).select("r.*"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.lit("fail")))


def trip_quality_issues(trips: DataFrame) -> DataFrame:
    """Trips with a quality problem, one row per trip and ``reason``.

    Reasons: ``missing_time`` (NULL pickup or drop-off), ``dropoff_not_after_pickup``,
    ``non_positive_distance`` (0 or below) and ``no_passengers`` (a count of 0).
    Repeated trips appear as often as they occur.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    checks = [
        ("missing_time", pickup.isNull() | dropoff.isNull()),
        ("dropoff_not_after_pickup", dropoff <= pickup),
        ("non_positive_distance", F.col("trip_distance") <= 0),
        ("no_passengers", F.col("passenger_count") == 0),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return (trips.withColumn("_reasons", reasons)
            .where(F.size("_reasons") > 0)
            .withColumn("reason", F.explode("_reasons")).drop("_reasons"))
