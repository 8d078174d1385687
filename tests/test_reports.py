"""Reports and profiles over a few trips, with answers worked out by hand."""

import datetime as dt

import pytest

from fareframe.plans import dictionary, marts, profiles, reports, sampling, suite
from fareframe.plans.model import FACT_COLUMNS, ZONE_COLUMNS
from fareframe.sources.storage import publish_table, work_root
from tests.rows import trips, zone_lookup


def at(month, day, hour=10, minute=0):
    return dt.datetime(2026, month, day, hour, minute)


def between(start, minutes, **changes):
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes), **changes}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Six trips: two equal ones, a later month, an unknown zone, a reversed one and one without the optional block."""
    folder = str(tmp_path_factory.mktemp("reports"))
    optional = dict.fromkeys(["passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee"])
    rows = [
        between(at(1, 15), 15),
        between(at(1, 15), 15),
        between(at(2, 3), 30, fare_amount=40.0, total_amount=45.0),
        between(at(2, 4), 10, PULocationID=999, payment_type=2, tip_amount=0.0),
        between(at(2, 5), -5, total_amount=-25.0),
        between(at(3, 1), 20, payment_type=0, VendorID=3, **optional),
    ]
    trips(spark, *rows).coalesce(1).write.parquet(f"{folder}/yellow_tripdata.parquet")
    zone_lookup(spark).coalesce(1).write.parquet(f"{folder}/taxi_zone_lookup.parquet")
    return folder


def test_trips_by_pickup_borough(spark, root):
    # Zone 100 is in Manhattan; 12 miles in 80 minutes. Zone 999 has no borough.
    found = {r.pickup_borough: (r.trips, float(r.revenue)) for r in reports.trips_by_pickup_borough(spark, root).collect()}
    assert found == {"Manhattan": (4, 120.0), None: (1, 25.0)}


def test_month_over_month_growth(spark, root):
    found = {(r.pickup_location_id, r.pickup_month.month): (r.trips, r.prev_month_trips, r.growth_pct) for r in reports.month_over_month_zone_growth(spark, root).collect()}
    assert found == {(100, 1): (2, 0, None), (100, 2): (1, 2, -50.0), (100, 3): (1, 1, 0.0), (999, 2): (1, 0, None)}


def test_rolling_seven_days(spark, root):
    found = {r.pickup_date: (r.trips, r.trips_7d) for r in reports.rolling_seven_day_trips(spark, root).collect()}
    assert len(found) == 46
    assert found[dt.date(2026, 1, 21)] == (0, 2) and found[dt.date(2026, 1, 22)] == (0, 0)
    assert found[dt.date(2026, 2, 4)] == (1, 2) and found[dt.date(2026, 3, 1)] == (1, 1)


def test_profile_codes(spark, root):
    found = {(r.column_name, r.code): (r.trips, r.pct_of_column, r.is_documented) for r in profiles.profile_codes(spark, root).collect()}
    assert found["vendor_id", "1"] == (5, 83.33, True)
    assert found["vendor_id", "3"] == (1, 16.67, False)
    assert found["payment_type_id", "2"] == (1, 16.67, True)
    assert found["payment_type_id", "0"] == (1, 16.67, False)
    assert found["store_and_fwd", "<null>"] == (1, 16.67, False)


def test_profile_nulls(spark, root):
    found = {r.column_name: (r.null_rows, r.pct_null, r.shares_null_count) for r in profiles.profile_nulls(spark, root).collect()}
    assert found.pop("payment_type") == found.pop("cbd_congestion_fee") == (0, 0.0, False)
    assert len(found) == 5 and set(found.values()) == {(1, 16.67, True)}


def test_profile_ranges(spark, root):
    row = profiles.profile_ranges(spark, root).first()
    assert (row.min_fare, row.median_fare, row.max_fare) == (20.0, 20.0, 40.0)
    assert (row.min_minutes, row.median_minutes, row.max_minutes) == (-5, 15.0, 30)
    assert (row.reversed_timestamps, row.negative_totals, row.reversed_and_negative, row.total_implausible) == (1, 1, 1, 1)


def test_samples_may_have_any_number_of_groups(spark):
    from pyspark.sql import functions as F

    rows = spark.range(240_000).select((F.col("id") % 120_000).alias("g"), "id")
    sample = sampling.lowest_hash_sample(rows, F.md5(F.col("id").cast("string")), 1, by=["g"])
    assert sample.count() == sample.select("g").distinct().count() == 120_000


def test_stored_marts_are_checked_by_their_stored_columns(spark, root):
    marts.fct_yellow_trips(spark, root)
    marts.dim_taxi_zones(spark, root)
    assert suite.check_mart_column_sets(spark, root).collect() == []
    changed = spark.table("dim_taxi_zones").withColumnRenamed("borough", "district")
    publish_table(changed, "dim_taxi_zones", work_root(spark, "marts"))
    assert [tuple(r) for r in suite.check_mart_column_sets(spark, root).collect()] == [("dim_taxi_zones", "borough", "district")]
    marts.dim_taxi_zones(spark, root)


def test_whole_minutes_and_missing_airport_fees(spark, tmp_path):
    second, micro = dt.timedelta(seconds=1), dt.timedelta(microseconds=1)
    rows = [
        between(at(1, 15), 15, PULocationID=132),
        between(at(1, 15) + second, 15, PULocationID=132, Airport_fee=None),
        {"tpep_pickup_datetime": at(1, 16), "tpep_dropoff_datetime": at(1, 16, minute=9) + micro, "PULocationID": 138, "Airport_fee": 1.75},
        between(at(1, 17), -5, PULocationID=132),
        between(at(2, 1), 5, PULocationID=1),
        between(at(2, 1), 5, DOLocationID=132),
    ]
    trips(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/yellow_tripdata.parquet")
    zone_lookup(spark).coalesce(1).write.parquet(f"{tmp_path}/taxi_zone_lookup.parquet")
    clocks = {tuple(r) for r in reports.vendor_clock_drift(spark, str(tmp_path)).collect()}
    assert clocks == {(1, dt.date(2026, 1, 1), 4, 3, 2, 2, 0.5), (1, dt.date(2026, 2, 1), 2, 2, 2, 2, 1.0)}
    fees = [tuple(r) for r in reports.airport_fee_gaps(spark, str(tmp_path)).collect()]
    assert fees == [(1, dt.date(2026, 1, 1), 3, 1, 1, 2 / 3)]


def test_stored_marts_describe_their_columns(spark, root):
    listed = [tuple(r) for r in dictionary.document_marts(spark, root).collect()]
    assert [r[:3] for r in listed] == [("fct_yellow_trips", i, c) for i, c in enumerate(FACT_COLUMNS, 1)] + [("dim_taxi_zones", i, c) for i, c in enumerate(ZONE_COLUMNS, 1)]
    assert listed[20][3:] == ("decimal(10,2)", dictionary.FACT_DESCRIPTIONS["total_amount"])
    assert all(r[4].strip() for r in listed)
    marts.fct_yellow_trips(spark, root)
    shown = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE fct_yellow_trips").collect()}
    assert shown == dictionary.FACT_DESCRIPTIONS
