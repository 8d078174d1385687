"""The command-line runner finds every job and writes its result."""

import os

from fareframe.cli import jobs, main
from tests.conftest import data_dir


def test_jobs_are_found():
    found = jobs()
    for name in ("build_marts", "run_checks", "trips_by_pickup_borough", "stream_fact_build", "hash_sample"):
        assert name in found
    assert "build" not in found and len(found) >= 73


def test_main_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "result")
    main(["trips_by_pickup_borough", data_dir("sf0.001"), "--output", out])
    result = spark.read.parquet(out)
    assert result.columns == ["pickup_borough", "trips", "revenue", "avg_speed_mph"]
    assert result.count() > 0


def test_main_never_replaces_an_existing_output(spark, scratch_dir):
    import pytest

    out = os.path.join(scratch_dir, "kept")
    main(["stg_taxi_zones", data_dir("sf0.001"), "--output", out])
    with pytest.raises(Exception):
        main(["stg_taxi_zones", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 265


def test_main_reads_a_csv_lookup_from_elsewhere(spark, scratch_dir):
    zones, out = os.path.join(scratch_dir, "zones.csv"), os.path.join(scratch_dir, "result")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "taxi_zone_lookup.parquet")).toPandas().to_csv(zones, index=False)
    trips = os.path.join(data_dir("sf0.001"), "yellow_tripdata_leg*.parquet")
    main(["trips_by_pickup_borough", "unused", "--trips", trips, "--zones", zones, "--output", out])
    assert 0 < spark.read.parquet(out).agg({"trips": "sum"}).first()[0] <= spark.read.parquet(trips).count()
