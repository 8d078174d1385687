"""A single trip repeated on a third of all rows flows through every stage intact."""

import datetime as dt

from pyspark.sql import functions as F

from fareframe.operators.merge import upsert_by_key
from fareframe.plans.model import fact_trips, stage_trips, stage_zones
from fareframe.plans.reports import revenue_by_pickup_borough
from fareframe.plans.suite import _unique_counts, trip_pass
from tests.rows import trips, zone_lookup


def skewed_trips(spark, n=3000):
    changes = []
    for i in range(n):
        if i % 3 == 0:
            changes.append({})  # the hot trip, always the same row
        else:
            changes.append({"tpep_pickup_datetime": dt.datetime(2026, 2, 1) + dt.timedelta(minutes=i),
                            "tpep_dropoff_datetime": dt.datetime(2026, 2, 1) + dt.timedelta(minutes=i + 12),
                            "PULocationID": 1 + i % 265})
    return trips(spark, *changes).repartition(12)


def test_hot_trip_counts(spark):
    raw = skewed_trips(spark)
    staged = stage_trips(raw)
    zones = stage_zones(zone_lookup(spark))
    fact = fact_trips(staged, zones)
    assert fact.count() == 3000
    by_borough = {r.pickup_borough: r.trips for r in revenue_by_pickup_borough(fact).collect()}
    assert sum(by_borough.values()) == 3000
    unique = _unique_counts(trip_pass(staged, zones)).collect()[0]
    assert (unique.stg, unique.plausible, unique.enriched) == (1, 1, 1)


def test_hot_trip_merge(spark):
    fact = fact_trips(stage_trips(skewed_trips(spark)), stage_zones(zone_lookup(spark)))
    batch = fact.where(F.col("pickup_location_id") == 100).limit(1).withColumn("tip_percentage", F.lit(99.0))
    merged = upsert_by_key(fact, batch, "trip_id")
    # 2,001 distinct stored rows (the hot trip once); the batch replaces one of them.
    assert merged.count() == 2001
    assert merged.where(F.col("tip_percentage") == 99.0).count() == 1
