"""Delivery reports over a few trips, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from fareframe.plans import deliveries, reports
from fareframe.plans.model import MONEY_COLUMNS, TripSource, stage_zones
from tests.rows import BASE_TRIP, trips, zone_lookup

REFUND = {c: -BASE_TRIP[c] for c in MONEY_COLUMNS}


def moved(days, **changes):
    return {k: BASE_TRIP[k] + dt.timedelta(days=days) for k in ("tpep_pickup_datetime", "tpep_dropoff_datetime")} | changes


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    # January: a trip twice, its refund, and one from a year before. February: the refund again, a late trip, one without a total.
    january = trips(spark, {}, {}, REFUND, moved(-365))
    february = trips(spark, REFUND, moved(10, total_amount=24.0), moved(30, total_amount=None), moved(31, VendorID=2, extra=None))
    january.coalesce(1).write.parquet(f"{folder}/trip_delivery_2026_01.parquet")
    february.repartition(3).write.parquet(f"{folder}/trip_delivery_2026_02.parquet")
    return folder


def test_late_arrivals(spark, root):
    found = {tuple(r) for r in deliveries.late_arrivals_by_file_month(spark, root).collect()}
    first = dt.date(2026, 1, 1)
    assert found == {(first, dt.date(2025, 1, 1), 1, 4, 0.25), (dt.date(2026, 2, 1), first, 2, 4, 0.5)}


def test_total_gaps(spark, root):
    found = {(r.vendor_id, r.gap): r.trips for r in deliveries.total_amount_gaps(spark, root).collect()}
    assert found == {(1, Decimal("0.00")): 5, (1, Decimal("-1.00")): 1, (1, None): 1, (2, Decimal("0.00")): 1}


def test_refund_pairs_count_repeated_rows_once(spark, root):
    rows = deliveries.negative_total_refund_pairs(spark, root).collect()
    assert [(r.vendor_id, r.pickup_datetime, r.refunded_amount, r.original_rows, r.refund_rows) for r in rows] == [
        (1, BASE_TRIP["tpep_pickup_datetime"], Decimal("25.00"), 2, 2)
    ]


def test_revenue_is_restated_by_late_trips_and_not_by_repeats(spark, root):
    found = {(r.known_month.month, r.pickup_month.year, r.pickup_month.month): (r.trips, r.revenue, r.revenue_change) for r in deliveries.revenue_restatements(spark, root).collect()}
    # January's trip and its refund cancel out; February repeats the refund and adds a late trip of 24 dollars.
    nothing, one, late = Decimal("0.00"), Decimal("25.00"), Decimal("24.00")
    assert found == {(1, 2025, 1): (1, one, one), (2, 2025, 1): (1, one, nothing), (1, 2026, 1): (2, nothing, nothing), (2, 2026, 1): (3, late, late), (2, 2026, 2): (2, one, one)}


def test_zone_changes_swap_with_the_versions(spark):
    old = stage_zones(zone_lookup(spark, [(300, "Queens", "Old", "Boro Zone")]).where("LocationID <> 5"))
    new = stage_zones(zone_lookup(spark).replace("Zone 7", "zone 7", "Zone").replace("Unknown", "N/A", "Borough"))
    found = {(r.location_id, r.change, tuple(r.changed_columns)) for r in deliveries.compare_zones(old, new).collect()}
    assert found == {(300, "removed", ()), (5, "added", ()), (7, "relabelled", ("zone_name",))}
    assert {(r.location_id, r.change) for r in deliveries.compare_zones(new, old).collect()} == {(300, "added"), (5, "removed"), (7, "relabelled")}


@pytest.fixture(scope="module")
def fact_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("overlaps"))

    def trip(start, end, **changes):
        return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": end} | changes

    day = dt.datetime(2026, 1, 15)
    hour = dt.timedelta(hours=1)
    rows = [trip(day + 8 * hour, day + 9 * hour), trip(day + 9 * hour, day + 10 * hour), trip(day + 23 * hour, day + 26 * hour), trip(day + 22 * hour, day + 24 * hour, fare_amount=50.0)]
    trips(spark, *rows).coalesce(1).write.parquet(f"{folder}/yellow_tripdata.parquet")
    zone_lookup(spark).coalesce(1).write.parquet(f"{folder}/taxi_zone_lookup.parquet")
    return folder


def test_peak_trips(spark, fact_root):
    found = {tuple(r) for r in reports.peak_trips_in_progress(spark, fact_root).collect()}
    assert found == {(dt.date(2026, 1, 15), 2, dt.datetime(2026, 1, 15, 23)), (dt.date(2026, 1, 16), 1, dt.datetime(2026, 1, 16))}


def test_fare_rates(spark, fact_root):
    row = reports.fare_per_mile_by_zone_pair(spark, fact_root).first()
    assert (row.pickup_location_id, row.dropoff_location_id, row.trips, row.pickup_zone_name) == (100, 200, 4, "Zone 100")
    assert row.fare_per_mile == pytest.approx(20 / 3)
    assert row.fare_per_minute == pytest.approx((20 / 60 + 20 / 60) / 2)


def test_build_from_deliveries(spark, tmp_path):
    def deliver(month, *changes):
        trips(spark, *changes).repartition(2).write.mode("overwrite").parquet(f"{tmp_path}/trip_delivery_2026_{month}.parquet")

    def built():
        source = TripSource(f"{tmp_path}/trip_delivery_*.parquet", f"{tmp_path}/zones.csv")
        return sorted((r.pickup_datetime.day, r.passenger_count, r.pickup_borough) for r in deliveries.build_marts_from_deliveries(spark, source).collect())

    zone_lookup(spark).coalesce(1).write.csv(f"{tmp_path}/zones.csv", header=True, quoteAll=True)
    # The first trip is corrected in February; the second comes twice alike; the third contradicts itself.
    deliver("01", {}, {}, {"passenger_count": 2.0}, moved(1, extra=None), moved(1, extra=None))
    deliver("02", {"passenger_count": 3.0}, moved(2), moved(2, passenger_count=None), moved(2))
    expected = [(15, 3, "Manhattan"), (16, 1, "Manhattan")]
    assert built() == expected
    assert built() == expected
    assert sorted(str(r.passenger_count) for r in spark.table("unclear_trips").collect()) == ["1.0", "None"]

    # A zone id that the lookup lacks fails an error check: the rows are returned, the stored fact stays.
    deliver("03", moved(40, PULocationID=999))
    assert len(built()) == 3
    assert spark.table("fct_yellow_trips").count() == 2
