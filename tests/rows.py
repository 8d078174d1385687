"""Small hand-built inputs: raw trips and a generated zone lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareframe.plans.model import RAW_SCHEMA, ZONE_LOOKUP_SCHEMA

# One valid trip: 15 minutes, 3 miles, fare 20.00, tip 4.00, total 25.00.
BASE_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2026, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2026, 1, 15, 10, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 25.0,
    "congestion_surcharge": 0.2,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
}


def trips(spark: SparkSession, *changes: dict) -> DataFrame:
    """Raw trips in the declared schema: the base trip with each dict's changes."""
    rows = [tuple({**BASE_TRIP, **c}[f.name] for f in RAW_SCHEMA.fields) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


BOROUGH_CYCLE = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island"]


def zone_lookup(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    """A 265-row lookup generated by rule, with the placeholder and airport ids set."""
    rows = []
    for i in range(1, 266):
        borough = BOROUGH_CYCLE[i % 5]
        service = "Yellow Zone" if borough == "Manhattan" else "Boro Zone"
        zone = f"Zone {i}"
        if i == 1:
            borough, service = "EWR", "EWR"
        if i in (132, 138):
            borough, service = "Queens", "Airports"
        if i == 264:
            borough, zone, service = "Unknown", "N/A", "N/A"
        if i == 265:
            borough, zone, service = "N/A", "Outside of NYC", "N/A"
        rows.append((i, borough, zone, service))
    return spark.createDataFrame(rows + list(extra), ZONE_LOOKUP_SCHEMA)
