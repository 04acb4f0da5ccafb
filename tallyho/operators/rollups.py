"""Hourly rollups of trip tables.

Each rollup is one pass over the input: Spark aggregates inside every map
task (partial ``HashAggregate``) and shuffles only one row per hour per task,
so a hot hour or a hot zone never lands whole on one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.time import wall_clock_hour


def hourly_total(df: DataFrame, time_col: str, value_col: str,
                 alias: str = "total_passengers") -> DataFrame:
    """Sum ``value_col`` per wall-clock hour of ``time_col``.

    Every row counts, repeated rows included. NULL times form one group with a
    NULL hour; an hour whose values are all NULL sums to NULL. Hours without
    rows get no row (no gap filling). Columns: ``hour``, ``alias``.
    """
    return (df.select(wall_clock_hour(time_col).alias("hour"), F.col(value_col).alias("_v"))
            .groupBy("hour")
            .agg(F.sum("_v").alias(alias)))


def typical_hours(totals: DataFrame, value_col: str, start: datetime, weeks: int = 3, hours: int = 168) -> DataFrame:
    """Expected total of each hour from ``start`` on: the median of that clock hour on earlier days of its kind.

    Working days and weekends are two kinds. ``totals`` has one row per ``hour``; those of the ``weeks`` before
    ``start`` count, absent ones as 0. The median keeps single odd days out. Columns: ``hour``, ``expected``.
    """
    def slots(first: int, last: int) -> DataFrame:
        hour = F.lit(start.isoformat(" ")).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))
        return totals.sparkSession.range(first, last).select(hour.alias("hour")).withColumns(
            {"clock": F.hour("hour"), "weekend": F.weekday("hour") >= 5})

    past = slots(-168 * weeks, 0).join(totals, "hour", "left").groupBy("clock", "weekend").agg(
        F.greatest(F.median(F.coalesce(value_col, F.lit(0.0))), F.lit(0.0)).alias("expected"))
    return slots(0, hours).join(past, ["clock", "weekend"]).select("hour", "expected")


def sorted_by_hour(df: DataFrame) -> DataFrame:
    """Order by hour ascending with the NULL hour last."""
    return df.orderBy(F.asc_nulls_last("hour"))


def pickup_dropoff_totals(trips: DataFrame, pickup_col: str = "tpep_pickup_datetime",
                          dropoff_col: str = "tpep_dropoff_datetime",
                          value_col: str = "passenger_count") -> DataFrame:
    """Trips and passengers per hour by pickup and by drop-off, side by side.

    Each trip contributes one pickup-side and one drop-off-side entry; a single
    grouping over both sides replaces a full outer join of two rollups (no
    second shuffle and no NULL-safe join on the NULL hour).
    """
    sides = trips.select(
        F.explode(F.array(
            F.struct(wall_clock_hour(pickup_col).alias("hour"), F.lit(True).alias("pickup"),
                     F.col(value_col).alias("v")),
            F.struct(wall_clock_hour(dropoff_col).alias("hour"), F.lit(False).alias("pickup"),
                     F.col(value_col).alias("v")),
        )).alias("s")).select("s.*")
    return sides.groupBy("hour").agg(
        F.count(F.when(F.col("pickup"), 1)).alias("pickup_trips"),
        F.sum(F.when(F.col("pickup"), F.col("v"))).alias("pickup_passengers"),
        F.count(F.when(~F.col("pickup"), 1)).alias("dropoff_trips"),
        F.sum(F.when(~F.col("pickup"), F.col("v"))).alias("dropoff_passengers"),
    )


def zone_hour_totals(trips: DataFrame, zone_col: str = "PULocationID",
                     time_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips, passengers and revenue per zone and wall-clock hour.

    A zone holding a large share of all trips is summed inside every map task
    (partial aggregation), so it never arrives whole at one task.
    """
    return (trips.select(F.col(zone_col).alias("zone"), wall_clock_hour(time_col).alias("hour"),
                         "passenger_count", "total_amount")
            .groupBy("zone", "hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("passenger_count").alias("passengers"),
                 F.sum("total_amount").alias("revenue")))
