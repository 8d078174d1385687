"""Matching refunds to the trips they reverse while monthly deliveries arrive.

Deliveries are processed one after another, each by a stream of its own files that records its
progress. A refund looks for its trip in its own delivery and in the one before. These two are read
from their files again, so nothing is remembered that could grow, get lost or have to be cleared,
and a trip is forgotten as soon as the next delivery is done.

A delivery's refunds are written once, each with the trips it reverses or with none. So no refund
can be both matched and set aside, and a delivery that is processed again after a stop replaces its
own refunds only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.plans.deliveries import find_originals
from fareframe.plans.model import stage_trips
from fareframe.sources.files import table_name
from fareframe.streaming.trips import read_raw_fixed, stage_files, start_file_stream


def refund_matcher(deliveries: list[str]) -> Callable[[SparkSession, list[str]], DataFrame]:
    """A batch builder of staged refunds, each with the ``original_trip_id`` found in ``deliveries``, or NULL."""

    def build(spark: SparkSession, files: list[str]) -> DataFrame:
        refunds = stage_files(spark, files).where("total_amount < 0")
        return find_originals(refunds, stage_trips(read_raw_fixed(spark, deliveries)))

    return build


def match_deliveries(spark: SparkSession, deliveries: list[str], folder: str) -> DataFrame:
    """Process what is new in ``deliveries``, given in the order of their months, and return all refunds so far."""
    for i, delivery in enumerate(deliveries):
        name = table_name(delivery)
        # As a pattern that only this delivery fits: a stream takes a plain path for a folder.
        pattern = f"{delivery.removesuffix(name)}{{{name}}}"
        build = refund_matcher(deliveries[max(0, i - 1) : i + 1])
        start_file_stream(spark, pattern, f"{folder}/refunds/delivery={name}", f"{folder}/progress/{name}", build).awaitTermination()
    return spark.read.parquet(f"{folder}/refunds")


def refund_pairs(refunds: DataFrame) -> DataFrame:
    """One row for each trip and refund that match, however many rows either has."""
    return refunds.where("original_trip_id IS NOT NULL").groupBy("original_trip_id", F.col("trip_id").alias("refund_trip_id")).agg(
        F.first("vendor_id").alias("vendor_id"),
        F.first("pickup_datetime").alias("pickup_datetime"),
        F.first(-F.col("total_amount")).cast("decimal(10,2)").alias("refunded_amount"),
    )
