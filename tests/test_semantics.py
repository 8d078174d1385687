"""Edge cases of staging, filtering, enrichment and metrics, one change at a time."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareframe.operators.checks import check_relationships, check_unique
from fareframe.operators.profiling import count_distinct_tuples
from fareframe.plans.audit import quarantined_trips
from fareframe.plans.model import (
    FACT_COLUMNS,
    STAGED_COLUMNS,
    add_metrics,
    enrich_with_zones,
    fact_trips,
    plausible_trips,
    raw_plausibility_violation,
    stage_trips,
    stage_zones,
)
from fareframe.plans.profiles import _range_aggregates
from tests.rows import trips, zone_lookup


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_valid_trip_metrics(spark):
    fact = fact_trips(stage_trips(trips(spark, {})), stage_zones(zone_lookup(spark)))
    r = one(fact)
    assert fact.columns == FACT_COLUMNS
    assert r.trip_duration_minutes == 15.0
    assert r.average_speed_mph == 12.0
    assert r.tip_percentage == 20.0
    assert r.pickup_borough == "Manhattan" and r.dropoff_borough == "Manhattan"


def test_trip_key_text(spark):
    staged = stage_trips(trips(spark, {}))
    expected = hashlib.md5(b"1|2026-01-15 10:00:00|2026-01-15 10:15:00|100|200|3.0|25.0").hexdigest()
    assert one(staged).trip_id == expected
    assert staged.columns == STAGED_COLUMNS


def test_key_skips_nulls(spark):
    staged = stage_trips(trips(spark, {"total_amount": None}))
    expected = hashlib.md5(b"1|2026-01-15 10:00:00|2026-01-15 10:15:00|100|200|3.0").hexdigest()
    assert one(staged).trip_id == expected


@pytest.mark.parametrize(
    "change",
    [
        {"tpep_dropoff_datetime": dt.datetime(2026, 1, 15, 10, 0, 0)},
        {"total_amount": -0.01},
        {"tpep_pickup_datetime": dt.datetime(2008, 6, 1, 10, 0, 0), "tpep_dropoff_datetime": dt.datetime(2008, 6, 1, 10, 5, 0)},
    ],
)
def test_dropped_and_flagged(spark, change):
    staged = stage_trips(trips(spark, change))
    assert plausible_trips(staged).count() == 0
    assert staged.where(raw_plausibility_violation()).count() == 1


@pytest.mark.parametrize("distance", [0.0, -1.5])
def test_distance_dropped_not_flagged(spark, distance):
    raw = trips(spark, {"trip_distance": distance})
    staged = stage_trips(raw)
    assert plausible_trips(staged).count() == 0
    assert staged.where(raw_plausibility_violation()).count() == 0
    assert one(_range_aggregates(raw, approximate=False)).zero_distance == (1 if distance == 0 else 0)


@pytest.mark.parametrize(
    "change",
    [
        {"total_amount": 0.0},
        {"tpep_pickup_datetime": dt.datetime(2009, 1, 1), "tpep_dropoff_datetime": dt.datetime(2009, 1, 1, 0, 10)},
        {"tpep_pickup_datetime": dt.datetime(2026, 6, 3, 8), "tpep_dropoff_datetime": dt.datetime(2026, 6, 3, 8, 20)},
    ],
)
def test_kept(spark, change):
    assert plausible_trips(stage_trips(trips(spark, change))).count() == 1


def test_tiny_negative_total_rounds_to_zero_and_is_kept(spark):
    raw = trips(spark, {"total_amount": -0.004})
    staged = stage_trips(raw)
    assert one(staged).total_amount == Decimal("0.00")
    assert plausible_trips(staged).count() == 1
    assert one(_range_aggregates(raw, approximate=False)).negative_totals == 1


@pytest.mark.parametrize("change", [{"total_amount": None}, {"trip_distance": None}])
def test_null_operand_dropped_not_flagged(spark, change):
    staged = stage_trips(trips(spark, change))
    assert plausible_trips(staged).count() == 0
    assert staged.where(raw_plausibility_violation()).count() == 0
    assert one(quarantined_trips(staged)).reasons == ["null_operand"]


def test_quarantine_reasons_in_rule_order(spark):
    change = {
        "tpep_pickup_datetime": dt.datetime(2008, 1, 1, 10),
        "tpep_dropoff_datetime": dt.datetime(2008, 1, 1, 9),
        "total_amount": -5.0,
        "trip_distance": 0.0,
    }
    r = one(quarantined_trips(stage_trips(trips(spark, change))))
    assert r.reasons == ["reversed_time", "negative_total", "non_positive_distance", "pre_2009_pickup"]


@pytest.mark.parametrize("fare", [0.0, -3.0])
def test_non_positive_fare_has_no_tip_percentage(spark, fare):
    fact = fact_trips(stage_trips(trips(spark, {"fare_amount": fare})), stage_zones(zone_lookup(spark)))
    assert one(fact).tip_percentage is None


def test_tip_percentage_rounds_on_the_scaled_value(spark):
    # 1.005 has no exact binary form and lies just below the tie.
    fact = fact_trips(stage_trips(trips(spark, {"fare_amount": 100.0, "tip_amount": 1.005})), stage_zones(zone_lookup(spark)))
    assert one(fact).tip_percentage == 1.0


@pytest.mark.parametrize("code", [0, 5, None])
def test_payment_unknown(spark, code):
    assert one(stage_trips(trips(spark, {"payment_type": code}))).payment_type_desc == "Unknown"


@pytest.mark.parametrize("code", [99.0, None])
def test_rate_unknown(spark, code):
    assert one(stage_trips(trips(spark, {"RatecodeID": code}))).rate_code_desc == "Unknown"


@pytest.mark.parametrize("flag,expected", [("Y", True), ("N", False), ("y", None), ("", None), (None, None)])
def test_store_and_forward_flag(spark, flag, expected):
    assert one(stage_trips(trips(spark, {"store_and_fwd_flag": flag}))).is_store_and_forward is expected


def test_money_at_nearest_cent(spark):
    # The amount is scaled to cents and rounded, ties away from zero: 1.005
    # scales to 100.4999..., 2.675 scales to exactly 267.5.
    r = one(stage_trips(trips(spark, {"fare_amount": 1.005, "extra": 2.675, "tip_amount": -0.125})))
    assert r.fare_amount == Decimal("1.00")
    assert r.extra_amount == Decimal("2.68")
    assert r.tip_amount == Decimal("-0.13")


def test_second_and_minute_boundaries(spark):
    change = {"tpep_pickup_datetime": dt.datetime(2026, 1, 15, 10, 0, 59), "tpep_dropoff_datetime": dt.datetime(2026, 1, 15, 10, 1, 1)}
    raw = trips(spark, change)
    fact = fact_trips(stage_trips(raw), stage_zones(zone_lookup(spark)))
    assert one(fact).trip_duration_minutes == 2 / 60
    assert one(_range_aggregates(raw, approximate=False)).min_minutes == 1


def test_daylight_saving_day_uses_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        change = {"tpep_pickup_datetime": dt.datetime(2026, 3, 8, 2, 30), "tpep_dropoff_datetime": dt.datetime(2026, 3, 8, 3, 10)}
        raw = trips(spark, change)
        fact = fact_trips(stage_trips(raw), stage_zones(zone_lookup(spark)))
        assert one(fact).trip_duration_minutes == 40.0
        assert one(_range_aggregates(raw, approximate=False)).min_minutes == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_sub_second_trip_has_zero_duration_and_null_speed(spark):
    change = {
        "tpep_pickup_datetime": dt.datetime(2026, 1, 15, 10, 0, 0, 100000),
        "tpep_dropoff_datetime": dt.datetime(2026, 1, 15, 10, 0, 0, 900000),
    }
    r = one(fact_trips(stage_trips(trips(spark, change)), stage_zones(zone_lookup(spark))))
    assert r.trip_duration_minutes == 0.0
    assert r.average_speed_mph is None


@pytest.mark.parametrize("zone", [264, 265])
def test_placeholder_zones(spark, zone):
    r = one(fact_trips(stage_trips(trips(spark, {"PULocationID": zone})), stage_zones(zone_lookup(spark))))
    assert r.pickup_borough == "Unknown"
    assert r.pickup_is_known_zone is False
    zones = stage_zones(zone_lookup(spark))
    placeholder = one(zones.where(F.col("location_id") == zone))
    assert placeholder.service_zone == "Unknown"


def test_unmatched_zone(spark):
    staged = stage_trips(trips(spark, {"DOLocationID": 999}))
    zones = stage_zones(zone_lookup(spark))
    r = one(fact_trips(staged, zones))
    assert r.dropoff_borough is None and r.dropoff_is_known_zone is None
    assert check_relationships(staged, "dropoff_location_id", zones, "location_id").count() == 1


def test_duplicates_fail_unique_and_fan_out(spark):
    staged = stage_trips(trips(spark, {}, {}))
    assert one(check_unique(staged, "trip_id")).n_records == 2
    zones = stage_zones(zone_lookup(spark, extra=[(100, "Queens", "Copy", "Boro Zone")]))
    assert one(check_unique(zones, "location_id")).n_records == 2
    enriched = enrich_with_zones(plausible_trips(stage_trips(trips(spark, {}))), zones)
    assert enriched.count() == 2


def test_distinct_tuples_count_nulls(spark):
    raw = trips(spark, {"PULocationID": None}, {"PULocationID": None}, {})
    r = one(raw.agg(count_distinct_tuples(["VendorID", "PULocationID"]).alias("n")))
    assert r.n == 2


def test_empty_input(spark):
    raw = trips(spark, {}).limit(0)
    r = one(_range_aggregates(raw, approximate=False))
    assert r.reversed_timestamps == 0 and r.median_fare is None and r.min_minutes is None
    assert fact_trips(stage_trips(raw), stage_zones(zone_lookup(spark))).count() == 0


def test_metrics_do_not_depend_on_session_zone(spark):
    raw = trips(
        spark,
        {},
        {"tpep_pickup_datetime": dt.datetime(2026, 11, 1, 1, 30), "tpep_dropoff_datetime": dt.datetime(2026, 11, 1, 1, 50)},
    )
    zones = stage_zones(zone_lookup(spark))
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        results.append(sorted(tuple(r) for r in add_metrics(enrich_with_zones(plausible_trips(stage_trips(raw)), zones)).collect()))
    spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_hour_start_keeps_skipped_hours(spark):
    from fareframe.functions import hour_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15),)], "t timestamp_ntz")
        assert df.select(hour_start("t").alias("h")).collect()[0].h == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
