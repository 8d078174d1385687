"""Fare estimates: accuracy on the month kept back, and trips unlike any learned from."""

from pyspark.sql import functions as F

from fareframe.plans import fares
from fareframe.plans.model import TripModel, fact_trips, stage_trips, stage_zones
from tests.conftest import data_dir
from tests.rows import trips, zone_lookup


def test_estimates_beat_the_median_fare(spark):
    root = data_dir("sf0.01")
    scored = fares.train_fare_estimator(spark, root)
    fact = TripModel(spark, root).fact()
    assert scored.where("estimated_fare IS NULL").count() == 0
    assert scored.count() == fact.where("pickup_datetime >= '2026-05-01'").count()
    median = fact.where("pickup_datetime < '2026-05-01'").agg(F.median(F.col("fare_amount").cast("double"))).first()[0]
    off, plain = scored.agg(F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))), F.avg(F.abs(F.col("fare_amount") - median))).first()
    assert off <= 0.9 * plain


def test_unseen_zones_and_missing_values(spark):
    zones = stage_zones(zone_lookup(spark))

    def fact(*changes):
        return fact_trips(stage_trips(trips(spark, *changes)), zones)

    model = fares.learn_fares(fact({}, {"fare_amount": 30.0}, {"fare_amount": 70.0}, {"fare_amount": None}))
    odd = fact({"fare_amount": None}, {"PULocationID": 999}, {"PULocationID": None, "DOLocationID": None})
    assert {round(r.estimated_fare, 9) for r in fares.estimate_fares(odd, model).collect()} == {30.0}
    nothing = fares.learn_fares(fact({}).limit(0))
    assert [r.estimated_fare for r in fares.estimate_fares(fact({}), nothing).collect()] == [0.0]
