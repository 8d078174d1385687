"""Quick approximate answers for sources too large to summarise exactly.

Each estimate keeps a bounded sketch per task (HyperLogLog++, a quantile
sketch, a frequent-items sketch) and merges sketches, so memory does not
grow with the data and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.operators.approx import approx_distinct_tuples, approx_quantiles
from fareframe.plans.model import KEY_COLUMNS, TripModel

# HyperLogLog++ relative standard deviation for the key estimate.
KEY_RSD = 0.01
# Zones whose counts the sketch holds; counts are exact while there are no more zones than that.
TRACKED_ZONES = 10_000


def approx_distinct_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct seven-column trip keys in the raw source (about 1% error)."""
    raw = TripModel(spark, root).raw()
    out = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        approx_distinct_tuples(KEY_COLUMNS, KEY_RSD).alias("approx_distinct_keys"),
    )
    return out.select(
        "total_rows",
        F.col("approx_distinct_keys").cast("long").alias("approx_distinct_keys"),
        (F.col("total_rows") - F.col("approx_distinct_keys")).cast("long").alias("approx_duplicate_rows"),
    )


def approx_duration_quantiles_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 trip durations per pickup borough."""
    fact = TripModel(spark, root).fact()
    q = fact.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        approx_quantiles("trip_duration_minutes", [0.5, 0.9, 0.99]).alias("_q"),
    )
    return q.select(
        "pickup_borough",
        "trips",
        F.col("_q")[0].cast("double").alias("p50_minutes"),
        F.col("_q")[1].cast("double").alias("p90_minutes"),
        F.col("_q")[2].cast("double").alias("p99_minutes"),
    )


def approx_top_pickup_zones(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Approximate ``n`` busiest pickup zones with estimated trip counts, in bounded memory."""
    top = F.expr(f"approx_top_k(pickup_location_id, {n}, {TRACKED_ZONES})").alias("top")
    return TripModel(spark, root).fact().agg(top).select(F.inline("top").alias("pickup_location_id", "est_trips"))
