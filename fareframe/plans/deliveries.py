"""Reports and the mart build over monthly deliveries; changes between two zone lookups.

Each delivery is one table named ``trip_delivery_<year>_<month>``, holding what
vendors sent in that month.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions import month_start, to_cents
from fareframe.operators.diff import diff_versions
from fareframe.plans.marts import blocks_build, build_from
from fareframe.plans.model import (
    FACT_TABLE,
    KEY_COLUMNS,
    MONEY_COLUMNS,
    TripSource,
    earlier_zone_path,
    fact_trips,
    load_zone_lookup,
    read_trip_source,
    stage_trips,
    stage_zones,
    trip_key,
    with_declared_columns,
    zone_path,
)
from fareframe.sources.files import list_tables, table_name
from fareframe.sources.storage import publish_table, store_rows, work_root

DELIVERY_PATTERN = "trip_delivery_*"
#: The month in a delivery's name, whether it is a file or a folder.
DELIVERY_MONTH = r"(\d{4}_\d{2})(\.parquet)?$"
UNCLEAR_TABLE = "unclear_trips"
ZONE_LABELS = ("borough", "zone_name", "service_zone")


def delivery_tables(spark: SparkSession, root: str | TripSource) -> list[str]:
    """The deliveries under ``root`` in the order of their months."""
    paths = root.trips if isinstance(root, TripSource) else f"{root.rstrip('/')}/{DELIVERY_PATTERN}"
    return sorted(list_tables(spark, paths), key=lambda table: re.search(DELIVERY_MONTH, table_name(table))[1])


def _deliveries(spark: SparkSession, root: str | TripSource, with_file: bool = False) -> DataFrame:
    return read_trip_source(spark, delivery_tables(spark, root), with_file)


def _delivery_month() -> Column:
    """The first day of the month in the name of a row's delivery."""
    digits = F.regexp_extract("source_file", DELIVERY_MONTH, 1)
    return F.to_date(F.concat(F.replace(digits, F.lit("_"), F.lit("-")), F.lit("-01")))


def newest_versions(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows of trips with one clear version, one row each, and all differing rows of the others.

    ``deliveries`` has the raw columns and ``source_file``. Of each trip only the newest delivery
    counts, and exact repeats in it are one row. The smallest and the largest row of that delivery
    tell whether its rows differ, so a trip repeated on any number of rows reaches the shuffle as
    one row per task.
    """
    raw_columns = [c for c in deliveries.columns if c != "source_file"]
    month = F.year("delivery") * 12 + F.month("delivery")
    rows = with_declared_columns(deliveries).select(trip_key().alias("trip_id"), _delivery_month().alias("delivery"), F.struct(*raw_columns).alias("row"))
    rows = rows.select("trip_id", month.alias("month"), "row")
    ends = rows.groupBy("trip_id").agg(F.max(F.struct("month", "row")).alias("last"), F.min(F.struct(-F.col("month"), "row")).alias("first"))
    trips = store_rows(ends.select("trip_id", "last.*", (F.col("last.row") == F.col("first.row")).alias("clear")), "newest-versions")
    unclear = rows.join(trips.where("NOT clear").select("trip_id", "month"), ["trip_id", "month"], "left_semi")
    return trips.where("clear").select("row.*"), unclear.select("trip_id", "row.*").distinct()


def build_marts_from_deliveries(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Build the marts with one row per trip from monthly deliveries, and return the fact rows.

    A newer delivery replaces a trip's older rows. Trips whose newest delivery contradicts itself
    are stored in the table ``unclear_trips`` for review and go no further. Fact and dimension are
    stored unless an error check fails; the fact rows are returned in either case.
    """
    location = work_root(spark, "marts")
    trips, unclear = newest_versions(_deliveries(spark, root, with_file=True))
    publish_table(unclear, UNCLEAR_TABLE, location)
    lookup = load_zone_lookup(spark, zone_path(root))
    if blocks_build(build_from(trips, lookup, location).collect()):
        return fact_trips(stage_trips(trips), stage_zones(lookup))
    return spark.table(FACT_TABLE)


def late_arrivals_by_file_month(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery, the rows picked up in each earlier month, to size late delivery."""
    rows = _deliveries(spark, root, with_file=True).select(_delivery_month().alias("file_month"), month_start("tpep_pickup_datetime").alias("pickup_month"))
    months = rows.groupBy("file_month", "pickup_month").agg(F.count(F.lit(1)).alias("late_rows"))
    # The months of a delivery are few, so its total joins them in a second small aggregation.
    months = months.groupBy("file_month").agg(F.sum("late_rows").alias("file_rows"), F.collect_list(F.struct("pickup_month", "late_rows")).alias("months"))
    late = months.select("file_month", "file_rows", F.inline("months")).where("pickup_month < file_month")
    return late.select("file_month", "pickup_month", "late_rows", "file_rows", (F.col("late_rows") / F.col("file_rows")).alias("late_share"))


def total_amount_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, by how much totals differ from the sum of their charges, to find charges left out."""
    charges = [F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)")) for c in MONEY_COLUMNS.values() if c != "total_amount"]
    gap = (F.col("total_amount") - reduce(Column.__add__, charges)).cast("decimal(12,2)")
    staged = stage_trips(_deliveries(spark, root))
    return staged.groupBy("vendor_id", gap.alias("gap")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup")
    )


TRIP_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance_miles"]
CHARGES = [*MONEY_COLUMNS.values()]


def _reversed(refunds: DataFrame) -> DataFrame:
    """Refunds with every amount turned positive, as the trips they reverse have it."""
    return refunds.withColumns({c: (-F.col(c)).cast("decimal(10,2)") for c in CHARGES})


def _match() -> Column:
    """Whether a ``trip`` and a reversed ``refund`` agree in all columns of the trip and all charges, NULLs being equal."""
    return reduce(Column.__and__, (F.col(f"trip.{c}").eqNullSafe(F.col(f"refund.{c}")) for c in [*TRIP_COLUMNS, *CHARGES]))


def find_originals(refunds: DataFrame, trips: DataFrame) -> DataFrame:
    """Each staged refund row with the ``original_trip_id`` of every trip that it reverses, or NULL if there is none.

    The trips are reduced to those that a refund asks for first. Refunds are few, so Spark can
    broadcast them, and then no other trip is shuffled.
    """
    turned = _reversed(refunds.withColumn("row", F.struct(*refunds.columns)))
    asked = turned.select(*TRIP_COLUMNS, *CHARGES).distinct()
    charged = trips.where("total_amount > 0").select("trip_id", *TRIP_COLUMNS, *CHARGES)
    found = charged.alias("trip").join(asked.alias("refund"), _match(), "left_semi").distinct()
    return turned.alias("refund").join(found.alias("trip"), _match(), "left").select("refund.row.*", F.col("trip.trip_id").alias("original_trip_id"))


def negative_total_refund_pairs(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Refunds, rows with every amount negated, with the trips they reverse, across all deliveries.

    Rows are counted by trip before the two sides meet, so repeated rows do not multiply.
    """
    columns = ["trip_id", *TRIP_COLUMNS, *CHARGES]
    staged = stage_trips(_deliveries(spark, root)).select(*columns)
    sides = [staged.where("total_amount > 0"), _reversed(staged.where("total_amount < 0"))]
    trips, refunds = (side.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")) for side in sides)
    pairs = trips.alias("trip").join(refunds.alias("refund"), _match())
    return pairs.groupBy(F.col("trip.trip_id").alias("original_trip_id"), F.col("refund.trip_id").alias("refund_trip_id")).agg(
        F.first("trip.vendor_id").alias("vendor_id"),
        F.first("trip.pickup_datetime").alias("pickup_datetime"),
        F.first("trip.total_amount").alias("refunded_amount"),
        F.sum("trip.n").alias("original_rows"),
        F.sum("refund.n").alias("refund_rows"),
    )


def revenue_restatements(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Each pickup month's net revenue as known after every delivery, and what that delivery changed.

    A trip is known from its first delivery on, however often it is sent again. Refunds are rows of
    their own and lower the revenue.
    """
    rows = _deliveries(spark, root, with_file=True).withColumn("known_month", _delivery_month())
    trips = rows.groupBy(*KEY_COLUMNS).agg(F.min("known_month").alias("known_month"))
    amount = F.sum(to_cents("total_amount")).cast("decimal(20,2)")
    months = trips.groupBy("known_month", month_start("tpep_pickup_datetime").alias("pickup_month"))
    news = months.agg(F.count(F.lit(1)).alias("trips"), F.coalesce(amount, F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    # From here on there is one row for each pair of months. Each is carried on to all later deliveries.
    names = [re.search(DELIVERY_MONTH, table_name(t))[1].replace("_", "-") for t in delivery_tables(spark, root)]
    deliveries = F.array(*(F.to_date(F.lit(f"{m}-01")) for m in dict.fromkeys(names)))
    later = F.filter(deliveries, lambda m: m >= F.col("since"))
    known = news.withColumnRenamed("known_month", "since").withColumn("known_month", F.explode(later))
    change = F.coalesce(F.sum(F.when(F.col("since") == F.col("known_month"), F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
    return known.groupBy("known_month", "pickup_month").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"), change.alias("revenue_change")
    )


def build_fact_version(spark: SparkSession, deliveries: list[str], lookup: str) -> DataFrame:
    """The fact as :func:`build_marts_from_deliveries` builds it from the given deliveries, stored for comparison only."""
    trips, _ = newest_versions(read_trip_source(spark, deliveries, with_file=True))
    return store_rows(fact_trips(stage_trips(trips), stage_zones(load_zone_lookup(spark, lookup))), "fact-version")


def diff_fact_versions(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Which trips the newest delivery and the present zone lookup added to the fact, removed from it or changed, and where."""
    tables = delivery_tables(spark, root)
    old = build_fact_version(spark, tables[:-1], earlier_zone_path(root))
    return diff_versions(old, build_fact_version(spark, tables, zone_path(root)), "trip_id", part="pickup_datetime")


def compare_zones(old: DataFrame, new: DataFrame) -> DataFrame:
    """Zone ids that were added, removed or relabelled between two cleaned lookups."""
    sides = [
        zones.select("location_id", *(F.col(c).alias(f"{side}_{c}") for c in ZONE_LABELS), F.lit(True).alias(f"in_{side}"))
        for side, zones in (("old", old), ("new", new))
    ]
    both = sides[0].join(sides[1], "location_id", "full")
    in_both = F.col("in_old").isNotNull() & F.col("in_new").isNotNull()
    differ = [F.when(in_both & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in ZONE_LABELS]
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(F.size("changed_columns") > 0, "relabelled")
    labels = [f"{side}_{c}" for c in ZONE_LABELS for side in ("old", "new")]
    changed = both.withColumn("changed_columns", F.array_compact(F.array(*differ)))
    return changed.withColumn("change", change).where("change IS NOT NULL").select("location_id", "change", "changed_columns", *labels)


def zone_dimension_changes(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """What changed between the earlier and the present zone lookup."""
    earlier = load_zone_lookup(spark, earlier_zone_path(root))
    return compare_zones(stage_zones(earlier), stage_zones(load_zone_lookup(spark, zone_path(root))))
