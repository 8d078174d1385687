"""Where and when cabs are wanted: waits for the next fare, and lasting shifts of a zone's daily pickups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.operators.temporal import next_within
from fareframe.plans.model import COVERAGE_END, COVERAGE_START, TripModel, TripSource

#: How long after a dropoff the next pickup still counts.
NEXT_FARE_MINUTES = 15
#: The shortest part that a series of days may be split into, and how far a split's gain must exceed the noise.
LEAST_DAYS, GAIN_TO_NOISE = 14, 16


def next_pickup_after_dropoff(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """For each plausible trip, the same vendor's first pickup in the dropoff zone within a quarter of an hour."""
    trips = TripModel(spark, root).plausible()
    dropoffs = trips.select("trip_id", "vendor_id", F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"))
    pickups = trips.select("vendor_id", F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("at"), "trip_id")
    return next_within(dropoffs, pickups, ["vendor_id", "zone"], "at", NEXT_FARE_MINUTES).select(
        "trip_id",
        "vendor_id",
        F.col("zone").alias("dropoff_location_id"),
        F.col("at").alias("dropoff_datetime"),
        F.col("next.trip_id").alias("next_trip_id"),
        F.col("next.at").alias("next_pickup_datetime"),
    )


def split_series(values: list[int]) -> list[tuple[int, int]]:
    """First and last place of each part of a series between lasting shifts of its level.

    A part is split where that removes most of its squared deviation, if this gain exceeds sixteen
    times the remaining variance. Running sums give the gain of every split; all comparisons are
    between whole numbers, so equal gains are found equal.
    """
    sums = [0, *np.cumsum(np.array(values, object)).tolist()]
    squares = [0, *np.cumsum(np.array(values, object) ** 2).tolist()]
    parts, spans = [], [(0, len(values))]
    while spans:
        begin, end = spans.pop()
        n, total = end - begin, sums[end] - sums[begin]
        best = (0, 1, None)  # the gain times n, as a fraction, and its split
        for cut in range(begin + LEAST_DAYS, end - LEAST_DAYS + 1):
            a = cut - begin
            gain, under = (n * (sums[cut] - sums[begin]) - a * total) ** 2, a * (n - a)
            if gain * best[1] > best[0] * under:
                best = (gain, under, cut)
        gain, under, cut = best
        # Both sides of gain > 16 * (deviation - gain) / (n - 2), multiplied by n * under * (n - 2).
        deviation = n * (squares[end] - squares[begin]) - total**2
        if cut is not None and gain * (n - 2) > GAIN_TO_NOISE * (deviation * under - gain):
            spans += [(cut, end), (begin, cut)]
        else:
            parts.append((begin, end - 1))
    return parts


def _zone_parts(days: pd.DataFrame) -> pd.DataFrame:
    """The parts of one zone's days, a row for each day of the covered months."""
    days = days.sort_values("day")
    dates, trips = days["day"].tolist(), days["trips"].tolist()
    zone = days["location_id"].iloc[0]
    rows = [(zone, dates[a], dates[b], sum(trips[a : b + 1]) / (b + 1 - a)) for a, b in split_series(trips)]
    return pd.DataFrame(rows, columns=["location_id", "first_date", "last_date", "mean_daily_trips"])


def zone_volume_breaks(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """The spans of days over which each known zone's daily pickups kept their level.

    Trips are counted by zone and day first, so a zone reaches its task as one row a day.
    """
    model = TripModel(spark, root)
    first, last = (dt.date.fromisoformat(t[:10]) for t in (COVERAGE_START, COVERAGE_END))
    day = F.to_date("pickup_datetime")
    covered = model.plausible().where((day >= F.lit(first)) & (day < F.lit(last)))
    counts = covered.groupBy(F.col("pickup_location_id").alias("location_id"), day.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last - dt.timedelta(days=1))))
    calendar = model.dim().where("is_known_zone").select("location_id").distinct().select("location_id", days.alias("day"))
    series = calendar.join(counts, ["location_id", "day"], "left").na.fill(0, ["trips"])
    return series.groupBy("location_id").applyInPandas(_zone_parts, "location_id int, first_date date, last_date date, mean_daily_trips double")
