"""Sketch-based estimates stay within their stated bounds."""

import random

from pyspark.sql import functions as F

from fareframe.operators.approx import approx_distinct_tuples, approx_quantiles
from fareframe.plans.estimates import approx_top_pickup_zones
from fareframe.plans.model import TripModel
from tests.conftest import data_dir


def skewed(spark, n=60000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = 1  # one key holds a third of the rows
        else:
            key = int(rnd.paretovariate(1.2)) % 5000
        rows.append((key, rnd.random() * 100))
    return spark.createDataFrame(rows, "k int, x double").repartition(16)


def test_top_zones_stay_within_their_bound(spark):
    root = data_dir("sf0.01")
    exact = {r.pickup_location_id: r["count"] for r in TripModel(spark, root).fact().groupBy("pickup_location_id").count().collect()}
    n, tenth = sum(exact.values()), sorted(exact.values())[-10]
    found = {r.pickup_location_id: r.est_trips for r in approx_top_pickup_zones(spark, root).collect()}
    assert len(found) == 10
    assert all(abs(est - exact[zone]) <= 0.001 * n and exact[zone] >= tenth - 0.002 * n for zone, est in found.items())
    assert all(zone in found for zone, trips in exact.items() if trips > tenth + 0.002 * n)


def test_quantile_rank_error(spark):
    df = skewed(spark)
    xs = sorted(r.x for r in df.collect())
    q = df.agg(approx_quantiles("x", [0.5, 0.9, 0.99]).alias("q")).collect()[0].q
    n = len(xs)
    for p, v in zip([0.5, 0.9, 0.99], q):
        assert v in set(xs)
        assert sum(x <= v for x in xs) >= (p - 0.01) * n
        assert sum(x >= v for x in xs) >= (1 - p - 0.01) * n


def test_distinct_tuples_estimate(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).alias("a"), (F.col("id") % 3).alias("b"))
    df = df.union(spark.createDataFrame([(None, 1)], "a long, b long"))
    exact = df.distinct().count()
    est = df.agg(approx_distinct_tuples(["a", "b"], 0.01).alias("n")).collect()[0].n
    assert abs(est - exact) <= 0.05 * exact
