"""Streaming builds resume after a stop without loss or duplicates."""

import os
import shutil

from pyspark.sql import functions as F

from fareframe.functions import hour_start
from fareframe.plans import streams
from fareframe.plans.model import TripModel
from fareframe.streaming.trips import (
    _batch_writer,
    current_hourly_counts,
    empty_fact,
    empty_staged,
    fact_builder,
    hourly_counter,
    read_batches,
    stage_files,
    start_file_stream,
)
from tests.conftest import data_dir

FILES = ["yellow_tripdata_legacy.parquet", "yellow_tripdata.parquet"]


def land(src_dir, landing, name):
    shutil.copy(os.path.join(src_dir, name), os.path.join(landing, name))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nothing_landed_gives_empty_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "nothing")
    assert read_batches(spark, out, empty_staged(spark)).count() == 0
    assert len(read_batches(spark, out, empty_fact(spark)).columns) == 34


def test_stage_and_fact_streams_resume(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    pattern = os.path.join(landing, "yellow_tripdata*.parquet")
    zones = os.path.join(src, "taxi_zone_lookup.parquet")
    staged_out, fact_out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "fact")

    # First file lands; both streams run and stop.
    land(src, landing, FILES[0])
    start_file_stream(spark, pattern, staged_out, staged_out + "_progress", stage_files).awaitTermination()
    start_file_stream(spark, pattern, fact_out, fact_out + "_progress", fact_builder(zones)).awaitTermination()
    first = read_batches(spark, staged_out, empty_staged(spark)).count()

    # A rerun with nothing new appends nothing.
    start_file_stream(spark, pattern, staged_out, staged_out + "_progress", stage_files).awaitTermination()
    assert read_batches(spark, staged_out, empty_staged(spark)).count() == first

    # The second file lands; the restarted streams pick up only it.
    land(src, landing, FILES[1])
    land(src, landing, "taxi_zone_lookup.parquet")
    start_file_stream(spark, pattern, staged_out, staged_out + "_progress", stage_files).awaitTermination()
    start_file_stream(spark, pattern, fact_out, fact_out + "_progress", fact_builder(zones)).awaitTermination()

    model = TripModel(spark, landing)
    assert rows(read_batches(spark, staged_out, empty_staged(spark))) == rows(model.staged())
    assert rows(read_batches(spark, fact_out, empty_fact(spark))) == rows(model.fact())

    # Hourly counts, then again after nothing new arrives.
    counts_out = os.path.join(scratch_dir, "hourly")
    for _ in range(2):
        start_file_stream(spark, pattern, counts_out, counts_out + "_progress", hourly_counter(zones)).awaitTermination()
    expected = model.fact().groupBy(
        hour_start("pickup_datetime").alias("hour_start"), "pickup_location_id"
    ).agg(F.count(F.lit(1)).alias("trips"))
    assert rows(current_hourly_counts(spark, counts_out)) == rows(expected)


def test_replayed_batch_is_not_written_twice(spark, scratch_dir):
    src = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(src, landing, FILES[0])
    pattern = os.path.join(landing, "yellow_tripdata*.parquet")
    out = os.path.join(scratch_dir, "staged")
    # A run that wrote batch 0 and stopped before recording it in its progress.
    listing = spark.createDataFrame([(f"file://{os.path.join(landing, FILES[0])}",)], "path string")
    _batch_writer(out, stage_files)(listing, 0)
    before = read_batches(spark, out, empty_staged(spark)).count()
    # The restarted stream replays batch 0 and finds it already committed.
    start_file_stream(spark, pattern, out, out + "_progress", stage_files).awaitTermination()
    after = read_batches(spark, out, empty_staged(spark))
    assert after.count() == before
    assert rows(after) == rows(TripModel(spark, landing).staged())


def test_stream_jobs_go_on_where_they_stopped(spark, scratch_dir):
    src, landing = data_dir("sf0.001"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    land(src, landing, "taxi_zone_lookup.parquet")
    jobs = (streams.stream_stage_trips, streams.stream_fact_build, streams.stream_hourly_zone_counts)
    for name in FILES:
        land(src, landing, name)
        staged, fact, counts = (job(spark, landing) for job in jobs)
        model = TripModel(spark, landing)
        assert rows(staged) == rows(model.staged())
        assert rows(fact) == rows(model.fact())
        assert counts.agg(F.sum("trips")).first()[0] == fact.count()


def test_a_batch_replayed_without_its_marker_counts_once(spark, scratch_dir):
    src, out = data_dir("sf0.001"), os.path.join(scratch_dir, "hourly")
    listing = spark.createDataFrame([(f"file://{os.path.join(src, FILES[0])}",)], "path string")
    write = _batch_writer(out, hourly_counter(os.path.join(src, "taxi_zone_lookup.parquet")))
    write(listing, 0)
    before = rows(current_hourly_counts(spark, out))
    os.remove(os.path.join(out, "batch_id=0", "_SUCCESS"))
    write(listing, 0)
    assert rows(current_hourly_counts(spark, out)) == before
