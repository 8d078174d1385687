"""Trips and revenue at every level of borough, month and payment type, from one stored summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions import month_start
from fareframe.plans.model import TripModel, TripSource
from fareframe.sources.storage import publish_table, work_root

CELLS_TABLE = "revenue_cells"
DIMENSIONS = ["pickup_borough", "pickup_month", "payment_type_desc"]
#: A sketch of 2**14 registers is off by 0.8% of the distinct number as a rule, and by 5% practically never.
SKETCH_BITS = 14


def summarize_cells(fact: DataFrame) -> DataFrame:
    """One row for each combination of the dimensions, with a sketch of its trip ids that can be merged.

    Each task sums up its own trips first, so only cells are shuffled.
    """
    months = fact.withColumn("pickup_month", month_start("pickup_datetime"))
    return months.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.hll_sketch_agg("trip_id", F.lit(SKETCH_BITS)).alias("trip_ids"),
    )


def roll_up(cells: DataFrame) -> DataFrame:
    """All levels from the cells alone, from the three dimensions together to the grand total.

    ``level`` names a row's dimensions, which tells a missing borough from one that was not chosen.
    """
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    return cells.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *names).alias("level"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("trip_ids")).alias("approx_distinct_trips"),
    )


def revenue_cube(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Store the finest level and derive all levels from it."""
    cells = publish_table(summarize_cells(TripModel(spark, root).fact()), CELLS_TABLE, work_root(spark, "cube"))
    return roll_up(cells).select("level", *DIMENSIONS, "trips", "revenue", "approx_distinct_trips")
