"""Incremental publication of the trip fact: by-month replacement and key upserts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions import month_start
from fareframe.operators.merge import merge_into_parts, publish_parts
from fareframe.plans.model import (
    LEGACY_MARKER,
    FACT_COLUMNS,
    TripModel,
    fact_trips,
    read_trip_source,
    stage_trips,
    trip_paths,
    zone_path,
)
from fareframe.sources.files import list_tables, table_name
from fareframe.sources.storage import publish_partitions, store_rows, work_root


MERGED_TABLE = "fct_yellow_trips_merged"


def source_tag(root: str) -> str:
    return hashlib.md5(f"{trip_paths(root)} {zone_path(root)}".encode()).hexdigest()[:12]


def publish_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Store fact rows in one partition per pickup month, replacing only months present.

    Returns ``(pickup_month, trips)`` for each month written.
    """
    with_month = fact.withColumn("pickup_month", month_start("pickup_datetime"))
    return publish_partitions(with_month, path, "pickup_month")


def publish_fact_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact of ``root`` by pickup month into its stored table."""
    path = work_root(spark, "fact_by_month", source_tag(root))
    return publish_by_month(TripModel(spark, root).fact(), path)


def fact_from_files(spark: SparkSession, files: list[str], zones: DataFrame) -> DataFrame:
    """Fact rows built from the given raw files with the given cleaned zones."""
    return fact_trips(stage_trips(read_trip_source(spark, files)), zones)


def merge_batch_into_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact of the older layout, then upsert the current layout's trips into it.

    The stored table is created fresh for the run; the batch replaces every
    stored trip whose trip_id it carries. A trip_id fixes the pickup time, so
    only months with pickups in the batch are rewritten. Returns the table
    after the merge.
    """
    model = TripModel(spark, root)
    zones = model.zones()
    files = list_tables(spark, trip_paths(root))
    legacy = [f for f in files if LEGACY_MARKER in table_name(f)]
    current = [f for f in files if f not in legacy]
    location = work_root(spark, "merged_fact")
    month = F.date_format("pickup_datetime", "yyyy-MM")
    publish_parts(fact_from_files(spark, legacy, zones), MERGED_TABLE, location, month, "trip_id")
    batch = store_rows(fact_from_files(spark, current, zones), "merge-batch")
    return merge_into_parts(spark, MERGED_TABLE, batch, "trip_id", location, month).select(*FACT_COLUMNS)
