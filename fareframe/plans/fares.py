"""Estimating a trip's metered fare from what is known at pickup.

The model is a table of median fares at three levels: all trips, the two service
zones, and the two zones. A level with few trips leans on the level above it, so
rare routes get a sensible estimate and busy ones their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.plans.model import TripModel
from fareframe.sources.storage import publish_table, work_root

MODEL_TABLE = "fare_estimates"
#: Trips before this moment are learned from; later ones are scored.
FIRST_SCORED_PICKUP = "2026-05-01 00:00:00"
#: Number of trips at which a level counts as much as the level above it.
EVEN_TRIPS = 100

AREAS = ["pickup_service_zone", "dropoff_service_zone"]
ZONES = ["pickup_location_id", "dropoff_location_id"]


def learn_fares(trips: DataFrame) -> DataFrame:
    """``level``, its keys, ``trips`` and ``median_fare``: the model, learned from fact rows with a fare.

    Fares are counted by value first, so a median needs a route's different fares, not its trips.
    """
    known = trips.where("fare_amount IS NOT NULL")
    counts = known.groupBy(*AREAS, *ZONES, F.col("fare_amount").cast("double").alias("fare")).agg(F.count(F.lit(1)).alias("n"))
    statistics = [F.sum("n").alias("trips"), F.percentile("fare", F.lit(0.5), F.col("n")).alias("median_fare")]
    levels = {"all": [], "areas": AREAS, "zones": AREAS + ZONES}
    tables = [counts.groupBy(*keys).agg(*statistics).withColumn("level", F.lit(level)) for level, keys in levels.items()]
    return tables[2].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[0], allowMissingColumns=True)


def _lean(level: str, above: Column) -> Column:
    """A level's median, drawn towards the estimate above it; that estimate where the level has no trips."""
    n = F.col(f"{level}_trips")
    return F.coalesce((n * F.col(f"{level}_fare") + EVEN_TRIPS * above) / (n + EVEN_TRIPS), above)


def estimate_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Every column of the fact rows ``trips``, and ``estimated_fare``; 0 if the model has learned nothing."""
    scored = trips
    for level, keys in {"areas": AREAS, "zones": AREAS + ZONES}.items():
        side = model.where(F.col("level") == level).select(
            *(F.col(k).alias(f"_{k}") for k in keys), F.col("trips").alias(f"{level}_trips"), F.col("median_fare").alias(f"{level}_fare")
        )
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        scored = scored.join(side, same, "left").drop(*(f"_{k}" for k in keys))
    overall = F.coalesce(model.where("level = 'all'").agg(F.max("median_fare")).scalar(), F.lit(0.0))
    return scored.select(*trips.columns, _lean("zones", _lean("areas", overall)).alias("estimated_fare"))


def train_fare_estimator(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the earlier months, store the model as a table, and estimate the fares of the last month."""
    fact = TripModel(spark, root).fact()
    first_scored = F.lit(FIRST_SCORED_PICKUP).cast("timestamp_ntz")
    model = publish_table(learn_fares(fact.where(F.col("pickup_datetime") < first_scored)), MODEL_TABLE, work_root(spark, "models"))
    later = fact.where(F.col("pickup_datetime") >= first_scored).select("trip_id", "pickup_datetime", "fare_amount", *AREAS, *ZONES)
    return estimate_fares(later, model).select("trip_id", "pickup_datetime", "fare_amount", "estimated_fare")
