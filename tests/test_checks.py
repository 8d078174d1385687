"""Each check kind fails on bad input; the suite and the build honour severities."""

import os
import shutil

from pyspark.sql import functions as F

from fareframe.operators.checks import (
    check_accepted_values,
    check_column_set,
    check_relationships,
    check_rows,
    check_unique,
    null_counts,
)
from fareframe.plans.marts import build
from fareframe.plans.model import TripModel
from fareframe.plans.suite import trip_suite
from tests.conftest import data_dir
from tests.rows import trips, zone_lookup


class Model(TripModel):
    def __init__(self, spark, raw, lookup):
        super().__init__(spark, "")
        self._raw_rows, self._lookup_rows = raw, lookup

    def raw(self):
        return self._raw_rows

    def lookup(self):
        return self._lookup_rows


def report_of(df):
    return {(r.relation, r.check, r.column): (r.failures, r.status) for r in df.collect()}


def test_generic_checks_fail_on_bad_input(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "z"), (2, None)], "k int, v string")
    assert check_unique(df, "k").collect()[0].n_records == 2
    assert null_counts(df, ["k", "v"]).collect() == [("k", 1), ("v", 1)]
    assert check_accepted_values(df, "v", ["a", "b"]).collect()[0][0] == "z"
    parent = spark.createDataFrame([(1,)], "id int")
    assert check_relationships(df, "k", parent, "id").count() == 1
    assert check_column_set(spark, ["k", "w"], ["k", "v"]).collect()[0] == ("v", "w")
    assert check_rows(df, F.col("k") > 1, ["k"]).count() == 1


def test_clean_suite_passes_everything(spark):
    raw = trips(spark, {}, {"VendorID": 2}, {"PULocationID": 132, "DOLocationID": 1})
    report = report_of(trip_suite(Model(spark, raw, zone_lookup(spark))))
    assert len(report) == 47
    assert all(status == "pass" for _, status in report.values()), report


def test_suite_reports_each_failure(spark):
    raw = trips(
        spark,
        {},
        {},  # an exact repeat
        {"VendorID": 9},  # undocumented vendor (warn)
        {"DOLocationID": 999},  # no such zone
        {"total_amount": -1.0},  # raw plausibility (warn), excluded
    )
    lookup = zone_lookup(spark, extra=[(50, "Atlantis", "Copy", "Boro Zone")])
    report = report_of(trip_suite(Model(spark, raw, lookup)))
    assert report[("stg_yellow_trips", "unique", "trip_id")] == (1, "fail")
    assert report[("stg_yellow_trips", "accepted_values", "vendor_id")] == (1, "warn")
    assert report[("stg_yellow_trips", "relationships", "dropoff_location_id")] == (1, "fail")
    assert report[("stg_yellow_trips", "raw_plausibility", None)] == (1, "warn")
    assert report[("stg_taxi_zones", "unique", "location_id")] == (1, "fail")
    assert report[("stg_taxi_zones", "accepted_values", "borough")] == (1, "fail")
    assert report[("int_yellow_trips", "unique", "trip_id")] == (1, "fail")
    assert report[("int_yellow_trips_zone_enriched", "not_null", "dropoff_borough")] == (1, "fail")
    assert report[("fct_yellow_trips", "relationships", "dropoff_location_id")] == (1, "fail")
    assert report[("int_yellow_trips", "clean_plausibility", None)] == (0, "pass")


def test_fan_out_is_counted_on_enriched_rows(spark):
    raw = trips(spark, {"PULocationID": 7})
    lookup = zone_lookup(spark, extra=[(7, "Queens", "Copy", "Boro Zone")])
    report = report_of(trip_suite(Model(spark, raw, lookup)))
    assert report[("stg_yellow_trips", "unique", "trip_id")] == (0, "pass")
    assert report[("int_yellow_trips", "unique", "trip_id")] == (0, "pass")
    assert report[("int_yellow_trips_zone_enriched", "unique", "trip_id")] == (1, "fail")
    assert report[("fct_yellow_trips", "unique", "trip_id")] == (1, "fail")


def test_build_blocks_on_error_and_publishes_when_clean(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    lookup = os.path.join(src, "taxi_zone_lookup.parquet")
    zone_lookup(spark).coalesce(1).write.parquet(lookup)
    clean = os.path.join(src, "yellow_tripdata_clean.parquet")
    trips(spark, {}, {"VendorID": 2}, {"VendorID": 9}).coalesce(1).write.parquet(clean)
    out = os.path.join(scratch_dir, "marts")
    report = report_of(build(spark, clean, lookup, out, "fct_build_test", "dim_build_test"))
    assert report[("stg_yellow_trips", "accepted_values", "vendor_id")] == (1, "warn")
    assert spark.table("fct_build_test").count() == 3
    assert spark.table("dim_build_test").count() == 265

    dirty = os.path.join(src, "yellow_tripdata_dirty.parquet")
    trips(spark, {}, {}).coalesce(1).write.parquet(dirty)
    report = report_of(build(spark, dirty, lookup, out, "fct_build_test", "dim_build_test"))
    assert report[("stg_yellow_trips", "unique", "trip_id")] == (1, "fail")
    assert spark.table("fct_build_test").count() == 3  # unchanged

    again = report_of(build(spark, clean, lookup, out, "fct_build_test", "dim_build_test"))
    assert spark.table("fct_build_test").count() == 3
    assert all(v[1] != "fail" for v in again.values())
    shutil.rmtree(src)


def test_given_tables_do_not_publish(spark, scratch_dir):
    from fareframe.plans.model import trip_paths, zone_path

    root = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "marts")
    report = report_of(build(spark, trip_paths(root), zone_path(root), out, "fct_given_test", "dim_given_test"))
    assert len(report) == 47
    assert report[("stg_yellow_trips", "unique", "trip_id")][1] == "fail"
    assert not spark.catalog.tableExists("fct_given_test")
    assert not spark.catalog.tableExists("dim_given_test")
    assert not os.path.exists(out)
