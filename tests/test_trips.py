"""Trip jobs against DuckDB SQL, plus schema conformance and failed refreshes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyho.operators.rollups import hourly_total
from tallyho.plans import trips
from tallyho.plans.warehouse import Warehouse
from tallyho.sources.declared import TRIP_COLUMNS, conform

from tests.helpers import oracle_rows, spark_rows

CASES = [
    (trips.pickup_hour_totals_job, trips.PICKUP_HOUR_TOTALS_SQL),
    (trips.dropoff_hour_totals_job, trips.DROPOFF_HOUR_TOTALS_SQL),
    (trips.passengers_by_hour_view, trips.PICKUP_HOUR_TOTALS_SQL),
    (trips.pickup_dropoff_hour_totals, trips.PICKUP_DROPOFF_HOUR_TOTALS_SQL),
    (trips.negative_amount_audit, trips.NEGATIVE_AMOUNT_SQL),
    (trips.taxi_table_refresh_job, trips.TAXI_TABLE_SQL),
    (trips.zone_hour_totals, trips.ZONE_HOUR_TOTALS_SQL),
    (trips.trip_quality_audit, trips.TRIP_QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_jobs_match_sql(spark, data_dir, job, sql):
    assert spark_rows(job(spark, data_dir)) == oracle_rows(data_dir, sql)


def test_hour_totals_are_ordered_with_null_last(spark, data_dir):
    hours = [r.hour for r in trips.pickup_hour_totals_job(spark, data_dir).collect()]
    present = [h for h in hours if h is not None]
    assert present == sorted(present)
    assert None not in hours[:-1]


def test_hour_tests_are_reported(spark, data_dir):
    trips.pickup_hour_totals_job(spark, data_dir)
    report = {(r.test, r.column_name): r for r in
              Warehouse(spark).table("pickup_passengers_count_test_results").collect()}
    assert set(report) == {("not_null", "hour"), ("unique", "hour"), ("not_null", "total_passengers")}
    assert report[("unique", "hour")].failures == 0
    expected_null_hours = oracle_rows(
        data_dir, "SELECT count(*) FROM taxi_trips WHERE tpep_pickup_datetime IS NULL")[0][0]
    assert report[("not_null", "hour")].failures == (1 if expected_null_hours else 0)


def test_rollup_edge_rows(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (timestamp_ntz'2024-01-01 10:59:59.999999', 1.0D), (timestamp_ntz'2024-01-01 10:00:00', 2.0D),
        (timestamp_ntz'2024-01-01 11:00:00', CAST(NULL AS double)),
        (CAST(NULL AS timestamp_ntz), 3.0D), (CAST(NULL AS timestamp_ntz), 3.0D)
        AS t(ts, v)""")
    got = {r.hour: r.total for r in hourly_total(df, "ts", "v", "total").collect()}
    import datetime as dt
    assert got == {dt.datetime(2024, 1, 1, 10): 3.0, dt.datetime(2024, 1, 1, 11): None, None: 6.0}


def test_view_reflects_new_trips(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/trips"
    src = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    src.limit(10).write.parquet(f"{folder}/taxi_trips.parquet")
    before = trips.passengers_by_hour_view(spark, folder).count()
    extra = src.limit(1).withColumn("tpep_pickup_datetime",
                                    F.lit("2031-01-01 05:10:00").cast("timestamp_ntz"))
    extra.write.mode("append").parquet(f"{folder}/taxi_trips.parquet")
    assert spark.table("taxi_passengers_by_hour").count() == before + 1


def test_conformance_reports_each_difference(spark):
    df = spark.createDataFrame([(1, "2024-01-01", 1.0)],
                               "vendorid int, tpep_pickup_datetime string, surprise double")
    rows = {r[0]: r for r in trips.schema_differences(df, TRIP_COLUMNS)}
    assert rows["VendorID"][3] == "type_mismatch" and rows["VendorID"][2] == "int"
    assert rows["tpep_pickup_datetime"][3] == "type_mismatch"
    assert rows["trip_distance"] == ("trip_distance", "double", None, "missing")
    assert rows["surprise"] == ("surprise", None, "double", "extra")
    assert len(rows) == 20


def test_conformance_check_on_source(spark, data_dir):
    rows = trips.trip_schema_conformance_check(spark, data_dir).collect()
    assert len(rows) == 19 and {r.status for r in rows} == {"ok"}


def test_failed_refresh_keeps_previous_table(spark, data_dir, scratch_dir):
    wh = Warehouse(spark)
    first = trips.taxi_table_refresh_job(spark, data_dir, table="trips_refresh_case")
    n = first.count()
    bad = f"{scratch_dir}/bad"
    (spark.read.parquet(f"{data_dir}/taxi_trips.parquet").limit(3)
     .withColumn("VendorID", F.lit("not a number")).write.parquet(f"{bad}/taxi_trips.parquet"))
    with pytest.raises(Exception):
        trips.taxi_table_refresh_job(spark, bad, table="trips_refresh_case")
    assert wh.table("trips_refresh_case").count() == n
    missing = f"{scratch_dir}/missing"
    spark.read.parquet(f"{data_dir}/taxi_trips.parquet").drop("airport_fee").limit(3).write.parquet(
        f"{missing}/taxi_trips.parquet")
    with pytest.raises(ValueError, match="airport_fee"):
        trips.taxi_table_refresh_job(spark, missing, table="trips_refresh_case")
    assert wh.table("trips_refresh_case").count() == n


def test_conform_casts_strictly(spark):
    df = spark.createDataFrame([("1",), ("2",)], "VendorID string")
    assert [r.VendorID for r in conform(df, [("VendorID", "bigint")]).collect()] == [1, 2]
    whole = spark.createDataFrame([(2.0,), (None,)], "VendorID double")
    assert [r.VendorID for r in conform(whole, [("VendorID", "bigint")]).collect()] == [2, None]
    fractional = spark.createDataFrame([(2.7,)], "VendorID double")
    with pytest.raises(Exception, match="cannot be read as bigint"):
        conform(fractional, [("VendorID", "bigint")]).collect()
    widened = spark.createDataFrame([(3,)], "fare_amount int")
    assert [r.fare_amount for r in conform(widened, [("fare_amount", "double")]).collect()] == [3.0]


def test_one_scan_pair_equals_separate_jobs(spark, data_dir):
    pickup, dropoff = trips.build_pickup_and_dropoff_totals(spark, data_dir)
    assert spark_rows(pickup) == oracle_rows(data_dir, trips.PICKUP_HOUR_TOTALS_SQL)
    assert spark_rows(dropoff) == oracle_rows(data_dir, trips.DROPOFF_HOUR_TOTALS_SQL)


def test_conformance_matches_sql(spark, data_dir):
    assert spark_rows(trips.trip_schema_conformance_check(spark, data_dir)) == oracle_rows(
        data_dir, trips.TRIP_SCHEMA_CONFORMANCE_SQL)


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    spark.catalog.clearCache()
    rollup = _plan(trips.pickup_dropoff_hour_totals(spark, data_dir))
    assert ("ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,"
            "passenger_count:double>") in rollup
    assert rollup.count("Exchange (") == 1
    audit = _plan(trips.negative_amount_audit(spark, data_dir))
    assert "LessThan(total_amount,0.0)" in audit and "Exchange" not in audit


def test_trips_under_way(spark, data_dir):
    assert spark_rows(trips.trips_under_way_by_hour(spark, data_dir)) == oracle_rows(data_dir, trips.TRIPS_UNDER_WAY_SQL)
