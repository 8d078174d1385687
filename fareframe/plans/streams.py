"""Streaming jobs over the raw trip files of a folder, run to completion.

A job's output and progress lie in one folder per source under the shared
storage. So a job that is started again goes on where it stopped and processes
only files that landed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareframe.plans.deliveries import delivery_tables
from fareframe.plans.model import TripSource, trip_paths, zone_path
from fareframe.plans.publishing import source_tag
from fareframe.sources.storage import publish_table, work_root
from fareframe.streaming.refunds import match_deliveries, refund_pairs
from fareframe.streaming.trips import (
    current_hourly_counts,
    current_spells,
    empty_fact,
    empty_staged,
    fact_builder,
    find_trip_spells,
    hourly_counter,
    read_batches,
    stage_files,
    start_file_stream,
)

UNMATCHED_TABLE = "unmatched_refunds"


def _run(spark: SparkSession, root: str, name: str, build: Callable[[SparkSession, list[str]], DataFrame]) -> str:
    """Process the files that are new since the last run; return the folder of the job's table."""
    folder = work_root(spark, "streams", name, source_tag(root))
    start_file_stream(spark, trip_paths(root), f"{folder}/table", f"{folder}/progress", build).awaitTermination()
    return f"{folder}/table"


def stream_stage_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stage every raw file under ``root`` through the file stream; return the staged table."""
    return read_batches(spark, _run(spark, root, "staged", stage_files), empty_staged(spark))


def stream_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the plausible trip fact through the file stream; return the stored fact."""
    return read_batches(spark, _run(spark, root, "fact", fact_builder(zone_path(root))), empty_fact(spark))


def stream_hourly_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running plausible-trip counts per pickup hour and zone over the file stream."""
    return current_hourly_counts(spark, _run(spark, root, "hourly", hourly_counter(zone_path(root))))


def stream_vendor_sessions(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Each vendor's busy spells in a zone: runs of pickups without a pause of more than half an hour."""
    return current_spells(spark, _run(spark, root, "spells", find_trip_spells))


def stream_refund_matches(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Match the refunds of each delivery as it arrives; those without a trip go to the table ``unmatched_refunds``."""
    refunds = match_deliveries(spark, delivery_tables(spark, root), work_root(spark, "streams", "refunds", source_tag(root)))
    unmatched = refunds.where("original_trip_id IS NULL").drop("original_trip_id", "delivery", "batch_id")
    publish_table(unmatched, UNMATCHED_TABLE, work_root(spark, "refunds"))
    return refund_pairs(refunds)
