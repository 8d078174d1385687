"""Physical plans: no shuffle in the fact build, no Python on rows, one scan per profile."""

import re

import pytest

from fareframe.plans import marts, profiles, reports
from fareframe.plans.model import TripModel
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def trip_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*yellow_tripdata", plan))


def test_fact_build_has_no_keyed_shuffle(spark):
    plan = plan_of(TripModel(spark, data_dir("sf0.01")).fact())
    assert "hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_fact_scan_prunes_and_pushes(spark):
    df = reports.trips_by_pickup_borough(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert "GreaterThan(trip_distance,0.0)" in plan
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trip_reads = [r for r in read if "tpep_pickup_datetime" in r]
    assert trip_reads and all("fare_amount" not in r and "mta_tax" not in r for r in trip_reads)


@pytest.mark.parametrize(
    "job",
    [
        marts.int_yellow_trips_derived_metrics,
        marts.run_checks_job,
        reports.trips_by_pickup_borough,
        reports.top_zone_pairs,
        profiles.profile_codes,
        profiles.profile_ranges,
    ],
)
def test_no_python_on_rows(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [profiles.profile_key, profiles.profile_codes, profiles.profile_nulls, profiles.reconcile_exclusions, profiles.approx_profile_ranges],
)
def test_profiles_scan_each_file_group_once(spark, job):
    # The given source has two layouts, so two groups of files.
    assert trip_scans(plan_of(job(spark, data_dir("sf0.01")))) == 2


def test_exact_range_profile_takes_three_passes(spark):
    # Ranges and counts, the median sketch, and the median band histogram.
    assert trip_scans(plan_of(profiles.profile_ranges(spark, data_dir("sf0.01")))) <= 3 * 2


def test_profile_codes_order(spark):
    rows = profiles.profile_codes(spark, data_dir("sf0.01")).collect()
    keys = [(r.column_name, -r.trips, r.code) for r in rows]
    assert keys == sorted(keys)


def test_profile_nulls_order(spark):
    rows = profiles.profile_nulls(spark, data_dir("sf0.01")).collect()
    keys = [(-r.null_rows, r.column_name) for r in rows]
    assert keys == sorted(keys)
