"""Taxi trip jobs: the typed trips table, hourly passenger totals and their view."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.time import wall_clock_hour
from tallyho.operators import rollups
from tallyho.operators.audits import DataTest, negative_values, run_data_tests, trip_quality_issues
from tallyho.plans.warehouse import Warehouse
from tallyho.session import materialize
from tallyho.sources.declared import TRIP_COLUMNS, conform, read_table, schema_differences, table_path

log = logging.getLogger(__name__)

TRIPS = "taxi_trips"

# Hourly totals as stored: one row per distinct hour, NULL hour last.
PICKUP_HOUR_TOTALS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour,
       sum(passenger_count) AS total_passengers
FROM taxi_trips
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

DROPOFF_HOUR_TOTALS_SQL = """
SELECT date_trunc('hour', tpep_dropoff_datetime) AS hour,
       sum(passenger_count) AS total_passengers
FROM taxi_trips
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

PICKUP_DROPOFF_HOUR_TOTALS_SQL = """
WITH sides AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, TRUE AS pickup, passenger_count AS v FROM taxi_trips
  UNION ALL
  SELECT date_trunc('hour', tpep_dropoff_datetime), FALSE, passenger_count FROM taxi_trips
)
SELECT hour,
       count(*) FILTER (WHERE pickup)::BIGINT AS pickup_trips,
       sum(v) FILTER (WHERE pickup) AS pickup_passengers,
       count(*) FILTER (WHERE NOT pickup)::BIGINT AS dropoff_trips,
       sum(v) FILTER (WHERE NOT pickup) AS dropoff_passengers
FROM sides
GROUP BY hour
"""

NEGATIVE_AMOUNT_SQL = "SELECT * FROM taxi_trips WHERE total_amount < 0"

TAXI_TABLE_SQL = "SELECT * FROM taxi_trips"

ZONE_HOUR_TOTALS_SQL = """
SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour,
       count(*)::BIGINT AS trips, sum(passenger_count) AS passengers, sum(total_amount) AS revenue
FROM taxi_trips
GROUP BY 1, 2
"""

TRIP_QUALITY_AUDIT_SQL = """
SELECT * FROM (
  SELECT *, 'missing_time' AS reason FROM taxi_trips
  WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
  UNION ALL
  SELECT *, 'dropoff_not_after_pickup' FROM taxi_trips WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
  UNION ALL
  SELECT *, 'non_positive_distance' FROM taxi_trips WHERE trip_distance <= 0
  UNION ALL
  SELECT *, 'no_passengers' FROM taxi_trips WHERE passenger_count = 0)
"""


def _declared_values() -> str:
    return ", ".join(f"('{name}', '{dtype}', {i})" for i, (name, dtype) in enumerate(TRIP_COLUMNS))


# Declared trip columns against the source's actual ones (names ignoring case).
TRIP_SCHEMA_CONFORMANCE_SQL = f"""
WITH declared(column_name, declared_type, pos) AS (VALUES {_declared_values()}),
actual AS (
  SELECT column_name AS actual_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'taxi_trips')
SELECT coalesce(d.column_name, a.actual_name) AS column_name, d.declared_type, a.actual_type,
       CASE WHEN a.actual_name IS NULL THEN 'missing'
            WHEN d.column_name IS NULL THEN 'extra'
            WHEN d.declared_type = a.actual_type THEN 'ok'
            ELSE 'type_mismatch' END AS status
FROM declared d FULL JOIN actual a ON lower(d.column_name) = lower(a.actual_name)
"""


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with the 19 declared columns and types (fails on a missing column)."""
    return conform(read_table(spark, data_dir, TRIPS), TRIP_COLUMNS)


def _hour_tests(model: str) -> list[DataTest]:
    return [DataTest(model, "not_null", "hour"), DataTest(model, "unique", "hour"),
            DataTest(model, "not_null", "total_passengers")]


def _report(warehouse: Warehouse, report: DataFrame, name: str) -> DataFrame:
    """Store a test report next to the model and log every failing test."""
    stored = warehouse.replace_table(report, name)
    for r in stored.where(F.col("status") == "fail").collect():
        log.warning("test %s(%s) on %s failed for %d rows", r.test, r.column_name, r.model, r.failures)
    return stored


def build_hour_totals(spark: SparkSession, data_dir: str, time_col: str, model: str,
                      warehouse: Warehouse | None = None, run_tests: bool = True) -> DataFrame:
    """Full refresh of an hourly passenger-total table, then its three tests.

    The table is replaced in one step and stored in hour order (NULL last);
    failing tests are reported in ``<model>_test_results`` and do not remove
    it. ``run_tests=False`` leaves testing to a caller that tests several
    models together.
    """
    wh = warehouse or Warehouse(spark)
    totals = rollups.sorted_by_hour(
        rollups.hourly_total(read_trips(spark, data_dir), time_col, "passenger_count"))
    stored = wh.replace_table(totals, model,
                              comment="Hourly aggregation of passenger counts from taxi trips")
    if run_tests:
        _report(wh, run_data_tests({model: stored}, _hour_tests(model)), f"{model}_test_results")
    return rollups.sorted_by_hour(stored)


def build_pickup_and_dropoff_totals(spark: SparkSession, data_dir: str,
                                    warehouse: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    """Refresh ``pickup_passengers_count`` and ``dropoff_passengers_count`` from one scan.

    Both rollups come from a single pass over the trips (one row per hour and
    side, written once), so the trips are read once instead of twice.
    Returns the two stored tables; tests are left to the caller.
    """
    wh = warehouse or Warehouse(spark)
    both = materialize(rollups.pickup_dropoff_totals(read_trips(spark, data_dir)), "hour_totals")
    stored = []
    for side, model in (("pickup", "pickup_passengers_count"), ("dropoff", "dropoff_passengers_count")):
        totals = both.where(F.col(f"{side}_trips") > 0).select(
            "hour", F.col(f"{side}_passengers").alias("total_passengers"))
        stored.append(wh.replace_table(rollups.sorted_by_hour(totals), model,
                                       comment="Hourly aggregation of passenger counts from taxi trips"))
    return stored[0], stored[1]


def pickup_hour_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total passengers per pickup hour, stored as ``pickup_passengers_count``."""
    return build_hour_totals(spark, data_dir, "tpep_pickup_datetime", "pickup_passengers_count")


def dropoff_hour_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total passengers per drop-off hour, stored as ``dropoff_passengers_count``."""
    return build_hour_totals(spark, data_dir, "tpep_dropoff_datetime", "dropoff_passengers_count")


def passengers_by_hour_view(spark: SparkSession, data_dir: str,
                            view_name: str = "taxi_passengers_by_hour") -> DataFrame:
    """Publish pickup-hour totals as a view that re-reads the trips on every query.

    The view is defined over the trips location itself, so new files are seen
    by the next read; nothing is materialised.
    """
    path = table_path(data_dir, TRIPS).replace("`", "``")
    hour = "make_timestamp_ntz(year(t), month(t), day(t), hour(t), 0, 0)"
    query = (f"SELECT {hour} AS hour, sum(passenger_count) AS total_passengers "
             f"FROM (SELECT tpep_pickup_datetime AS t, passenger_count FROM parquet.`{path}`) "
             f"GROUP BY 1 ORDER BY 1 ASC NULLS LAST")
    return Warehouse(spark).publish_view(view_name, query,
                                         comment="Total passengers per pickup hour")


def pickup_dropoff_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and passengers per hour by pickup and by drop-off, side by side."""
    return rollups.pickup_dropoff_totals(read_trips(spark, data_dir))


def negative_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose ``total_amount`` is negative, all 19 columns, repeats kept."""
    return negative_values(read_trips(spark, data_dir), "total_amount")


def taxi_table_refresh_job(spark: SparkSession, data_dir: str, table: str = "taxi_trips") -> DataFrame:
    """Load raw trips into the stored trips table with the declared types.

    The schema is checked before anything is written; a value that cannot take
    its type fails the write, and the previous table version stays published.
    """
    return Warehouse(spark).replace_table(read_trips(spark, data_dir), table,
                                          comment="Taxi trips with declared column types")


def trip_schema_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared or extra column of the trips source, with its status."""
    rows = schema_differences(read_table(spark, data_dir, TRIPS), TRIP_COLUMNS)
    return spark.createDataFrame(
        rows, "column_name string, declared_type string, actual_type string, status string")


def zone_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup zone and pickup hour."""
    return rollups.zone_hour_totals(read_trips(spark, data_dir))


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with missing times, drop-off not after pickup, no distance or no passengers."""
    return trip_quality_issues(read_trips(spark, data_dir))


TRIPS_UNDER_WAY_SQL = """
SELECT hour, count(*)::BIGINT AS trips, sum(passenger_count) AS passengers
FROM (SELECT passenger_count, unnest(generate_series(date_trunc('hour', tpep_pickup_datetime),
                                                     date_trunc('hour', tpep_dropoff_datetime), INTERVAL 1 HOUR)) AS hour
      FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
GROUP BY hour
"""


def trips_under_way_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and passengers on the road in each hour, from the pickup hour to the drop-off hour.

    Each trip is one arrival and one departure, summed per hour inside the map tasks, so a trip of
    many hours costs no more than a short one. Only the table of hours is put in order.
    """
    trips = read_table(spark, data_dir, "taxi_trips").where("tpep_dropoff_datetime > tpep_pickup_datetime")
    counted = F.col("passenger_count").isNotNull().cast("long")
    edges = trips.select(F.explode(F.array(*(
        F.struct(hour.alias("hour"), F.lit(sign).alias("trips"), (sign * counted).alias("known"),
                 (sign * F.coalesce("passenger_count", F.lit(0.0))).alias("passengers"))
        for hour, sign in ((wall_clock_hour("tpep_pickup_datetime"), 1),
                           (wall_clock_hour("tpep_dropoff_datetime") + F.expr("interval 1 hour"), -1))))).alias("edge"))
    hours = edges.groupBy("edge.hour").agg(*(F.sum(f"edge.{c}").alias(c) for c in ("trips", "known", "passengers")))
    order = Window.orderBy("hour")
    running = hours.select("hour", F.lead("hour").over(order).alias("until"),
                           *(F.sum(c).over(order).alias(c) for c in ("trips", "known", "passengers")))
    every = F.explode(F.expr("sequence(hour, until - interval 1 hour, interval 1 hour)"))
    return running.where("trips > 0").select(
        every.alias("hour"), "trips", F.when(F.col("known") > 0, F.col("passengers")).alias("passengers"))


def passenger_forecast_job(spark: SparkSession, data_dir: str, start: datetime = datetime(2024, 3, 25)) -> DataFrame:
    """Passengers to expect in each pickup hour of the week from ``start`` on, from the trips before it."""
    first, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (start - timedelta(weeks=3), start))
    pickup, passengers = F.col("tpep_pickup_datetime"), F.col("passenger_count")
    trips = read_table(spark, data_dir, TRIPS).where((pickup >= first) & (pickup < end)).where(
        ~F.isnan(passengers) & (F.abs(passengers) < float("inf")))
    totals = rollups.hourly_total(trips, "tpep_pickup_datetime", "passenger_count")
    return rollups.typical_hours(totals, "total_passengers", start).withColumnRenamed("expected", "expected_passengers")
