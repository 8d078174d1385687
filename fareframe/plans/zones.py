"""The zone labels over time: their history, and the trip fact with the labels of its day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareframe.operators.history import apply_load, attach_versions, start_history
from fareframe.plans.model import (
    FACT_COLUMNS,
    ZONE_ATTRIBUTES,
    ZONE_COLUMNS,
    TripModel,
    TripSource,
    add_metrics,
    earlier_zone_path,
    load_zone_lookup,
    stage_zones,
    zone_path,
)
from fareframe.sources.storage import publish_table, work_root

HISTORY_TABLE = "zone_history"
ZONE_LABELS = ["borough", "zone_name", "service_zone"]
#: The earlier lookup holds from the first accepted pickup on, the present one from its revision on.
FIRST_LOAD, REVISION = dt.date(2009, 1, 1), dt.date(2026, 3, 1)


def apply_zone_lookup(spark: SparkSession, lookup: DataFrame, held_from: dt.date, table: str = HISTORY_TABLE) -> DataFrame:
    """Apply a raw zone lookup to the stored history, which it starts if there is none, and return the history."""
    zones, location = stage_zones(lookup), work_root(spark, "history")
    if not spark.catalog.tableExists(table):
        return publish_table(start_history(zones, held_from, "location_id"), table, location)
    return publish_table(apply_load(spark.table(table), zones, held_from, "location_id", ZONE_LABELS), table, location)


def zone_history(spark: SparkSession, root: str | TripSource, revision: dt.date = REVISION) -> DataFrame:
    """Every version of the zone labels with its period, stored anew from the earlier and the present lookup.

    Later lookups are added with :func:`apply_zone_lookup`.
    """
    earlier = stage_zones(load_zone_lookup(spark, earlier_zone_path(root)))
    publish_table(start_history(earlier, FIRST_LOAD, "location_id"), HISTORY_TABLE, work_root(spark, "history"))
    history = apply_zone_lookup(spark, load_zone_lookup(spark, zone_path(root)), revision)
    return history.select(*ZONE_COLUMNS, "valid_from", "valid_to")


def trips_with_labels_at_pickup(spark: SparkSession, root: str | TripSource, revision: dt.date = REVISION) -> DataFrame:
    """The trip fact with the zone labels that held when each trip began, so that old reports stay the same.

    Trips whose zone had no label then keep their row, with NULL labels.
    """
    roles = {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}
    trips = TripModel(spark, root).plausible()
    labelled = attach_versions(trips, zone_history(spark, root, revision), "location_id", roles, ZONE_ATTRIBUTES, "pickup_datetime")
    return add_metrics(labelled).select(*FACT_COLUMNS)
