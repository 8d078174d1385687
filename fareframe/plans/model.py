"""The trip star schema: staging, plausibility filter, zone enrichment, metrics.

Lineage::

    raw trip files (20 cols) -> stg_yellow_trips (23) -> int_yellow_trips (23)
                                                               |
    zone lookup (4) -> stg_taxi_zones (5) --x2--> int_yellow_trips_zone_enriched (31)
                              |                                |
                       dim_taxi_zones (5)       int_yellow_trips_derived_metrics (34)
                                                               |
                                                   fct_yellow_trips (34)

All steps are narrow transformations except the two zone joins, which
broadcast the zone relation as long as it is small, so the fact build needs
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions import (
    average_speed,
    decode,
    decode_flag,
    duration_minutes,
    flag_not_in,
    guarded_percentage,
    normalize_placeholders,
    surrogate_key,
    to_cents,
    whole_int,
)
from fareframe.operators.joins import join_dimension_roles
from fareframe.sources.files import read_by_name
from fareframe.sources.lookup import read_lookup

# ---------------------------------------------------------------- sources

TRIP_FILE_PATTERN = "yellow_tripdata*.parquet"
ZONE_FILE = "taxi_zone_lookup.parquet"
EARLIER_ZONE_FILE = "earlier_zone_lookup.parquet"
# Trip files whose base name carries this marker hold the older file layout.
LEGACY_MARKER = "_legacy"

# Raw trip columns as the current file layout names and orders them.
RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# The columns that together describe one trip; their text is the trip key.
KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "total_amount",
]

# The declared raw schema for readers that fix it up front (streams).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Declared types of the zone lookup.
ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# ---------------------------------------------------------------- code lists

# Payment type codes of the trip record data dictionary.
PAYMENT_TYPES = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
# Rate codes of the trip record data dictionary.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
UNKNOWN = "Unknown"
# Vendor codes documented for the feed.
ACCEPTED_VENDORS = [1, 2, 6, 7]
# Borough labels after placeholder cleaning.
ACCEPTED_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR", "Unknown"]
# Service-zone labels after placeholder cleaning.
ACCEPTED_SERVICE_ZONES = ["Yellow Zone", "Boro Zone", "Airports", "EWR", "Unknown"]
# The lookup's two spellings of "no real zone".
ZONE_PLACEHOLDERS = ["N/A", "Unknown"]
# Zone ids that are not geographic zones (unknown, outside the area).
NON_GEOGRAPHIC_ZONES = [264, 265]
# Service zones that mark an airport.
AIRPORT_SERVICE_ZONES = ["Airports", "EWR"]
# First pickup accepted as plausible.
EARLIEST_PICKUP = "2009-01-01 00:00:00"
# Months the source is meant to cover: [start, end).
COVERAGE_START = "2026-01-01 00:00:00"
COVERAGE_END = "2026-06-01 00:00:00"

# ---------------------------------------------------------------- output columns

STAGED_COLUMNS = [
    "trip_id",
    "vendor_id",
    "rate_code_id",
    "payment_type_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "is_store_and_forward",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "total_amount",
    "payment_type_desc",
    "rate_code_desc",
]
ZONE_ATTRIBUTES = ["borough", "zone_name", "service_zone", "is_known_zone"]
ENRICHED_COLUMNS = STAGED_COLUMNS + [f"{r}_{a}" for r in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES]
METRIC_COLUMNS = ["trip_duration_minutes", "average_speed_mph", "tip_percentage"]
FACT_COLUMNS = ENRICHED_COLUMNS + METRIC_COLUMNS
FACT_TABLE, DIM_TABLE = "fct_yellow_trips", "dim_taxi_zones"
ZONE_COLUMNS = ["location_id", "borough", "zone_name", "service_zone", "is_known_zone"]

# Raw money column -> staged decimal column.
MONEY_COLUMNS = {
    "fare_amount": "fare_amount",
    "extra": "extra_amount",
    "mta_tax": "mta_tax_amount",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge_amount",
    "congestion_surcharge": "congestion_surcharge_amount",
    "Airport_fee": "airport_fee_amount",
    "cbd_congestion_fee": "cbd_congestion_fee_amount",
    "total_amount": "total_amount",
}


@dataclass(frozen=True)
class TripSource:
    """Where the raw files are, for jobs whose inputs do not lie in one folder: every job takes this as its ``root``.

    Only jobs over several versions of the zone lookup need ``earlier_zones``.
    """

    trips: str
    zones: str
    earlier_zones: str | None = None


def trip_paths(root: str | TripSource) -> str:
    """Glob of the raw trip files under ``root``."""
    if isinstance(root, TripSource):
        return root.trips
    return f"{root.rstrip('/')}/{TRIP_FILE_PATTERN}"


def zone_path(root: str | TripSource) -> str:
    """Path of the zone lookup under ``root``."""
    if isinstance(root, TripSource):
        return root.zones
    return f"{root.rstrip('/')}/{ZONE_FILE}"


def earlier_zone_path(root: str | TripSource) -> str:
    """Path of the zone lookup as it stood before its last revision."""
    if isinstance(root, TripSource):
        if root.earlier_zones is None:
            raise ValueError("this job compares two zone lookups; give the earlier one as TripSource.earlier_zones")
        return root.earlier_zones
    return f"{root.rstrip('/')}/{EARLIER_ZONE_FILE}"


# ---------------------------------------------------------------- loading


def read_trip_source(spark: SparkSession, paths, with_file: bool = False) -> DataFrame:
    """All raw trip files as one table in the current layout's names and order."""
    return read_by_name(spark, paths, declared=RAW_COLUMNS, with_file=with_file)


def load_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup with its declared types; ill-typed values fail the load."""
    return read_lookup(spark, path, ZONE_LOOKUP_SCHEMA)


# ---------------------------------------------------------------- staging


def trip_key() -> Column:
    """The trip surrogate key over the raw describing columns."""
    return surrogate_key(KEY_COLUMNS)


def with_declared_columns(raw: DataFrame) -> DataFrame:
    """Add any declared raw column the files lack, as NULL of its declared type.

    Present columns are left exactly as read, so their text (and the trip key)
    is unchanged.
    """
    present = {c.lower() for c in raw.columns}
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA.fields if f.name.lower() not in present}
    return raw.withColumns(missing) if missing else raw


def stage_trips(raw: DataFrame) -> DataFrame:
    """Key, rename, type and decode every raw row (no filtering): 23 columns."""
    raw = with_declared_columns(raw)
    rate = whole_int("RatecodeID")
    payment = whole_int("payment_type")
    money = [to_cents(src).alias(dst) for src, dst in MONEY_COLUMNS.items()]
    return raw.select(
        trip_key().alias("trip_id"),
        whole_int("VendorID").alias("vendor_id"),
        rate.alias("rate_code_id"),
        payment.alias("payment_type_id"),
        whole_int("PULocationID").alias("pickup_location_id"),
        whole_int("DOLocationID").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        whole_int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance_miles"),
        decode_flag("store_and_fwd_flag", "Y", "N").alias("is_store_and_forward"),
        *money,
        decode(payment, PAYMENT_TYPES, UNKNOWN).alias("payment_type_desc"),
        decode(rate, RATE_CODES, UNKNOWN).alias("rate_code_desc"),
    )


def stage_zones(lookup: DataFrame) -> DataFrame:
    """Rename, collapse placeholder labels to Unknown, flag non-geographic ids."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        normalize_placeholders("Borough", ZONE_PLACEHOLDERS, UNKNOWN).alias("borough"),
        normalize_placeholders("Zone", ZONE_PLACEHOLDERS, UNKNOWN).alias("zone_name"),
        normalize_placeholders("service_zone", ZONE_PLACEHOLDERS, UNKNOWN).alias("service_zone"),
        flag_not_in(F.col("LocationID"), NON_GEOGRAPHIC_ZONES).alias("is_known_zone"),
    )


# ---------------------------------------------------------------- plausibility rules
#
# Each rule is the condition under which a staged row is implausible. A NULL
# operand makes the rule NULL: it neither fires in a check nor lets the row
# through the filter.


def rule_reversed_time() -> Column:
    return F.col("dropoff_datetime") <= F.col("pickup_datetime")


def rule_negative_total() -> Column:
    return F.col("total_amount") < F.lit(0)


def rule_non_positive_distance() -> Column:
    return F.col("trip_distance_miles") <= F.lit(0.0)


def rule_pre_2009_pickup() -> Column:
    return F.col("pickup_datetime") < F.expr(f"TIMESTAMP_NTZ '{EARLIEST_PICKUP}'")


def rule_null_operand() -> Column:
    return (
        F.col("dropoff_datetime").isNull()
        | F.col("pickup_datetime").isNull()
        | F.col("total_amount").isNull()
        | F.col("trip_distance_miles").isNull()
    )


# Exclusion rules in reporting order.
EXCLUSION_RULES = {
    "reversed_time": rule_reversed_time,
    "negative_total": rule_negative_total,
    "non_positive_distance": rule_non_positive_distance,
    "pre_2009_pickup": rule_pre_2009_pickup,
}


def keep_predicate() -> Column:
    """True only for a plausible row; NULL or false otherwise."""
    return (
        (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & (F.col("total_amount") >= F.lit(0))
        & (F.col("trip_distance_miles") > F.lit(0.0))
        & (F.col("pickup_datetime") >= F.expr(f"TIMESTAMP_NTZ '{EARLIEST_PICKUP}'"))
    )


def is_kept() -> Column:
    """Non-NULL boolean form of :func:`keep_predicate`."""
    return F.coalesce(keep_predicate(), F.lit(False))


def raw_plausibility_violation() -> Column:
    """Warn-level rule on staged rows: reversed, negative or pre-2009 (no distance rule)."""
    return rule_reversed_time() | rule_negative_total() | rule_pre_2009_pickup()


def clean_plausibility_violation() -> Column:
    """Error-level rule on plausible rows: any of the four exclusion rules."""
    return raw_plausibility_violation() | rule_non_positive_distance()


def plausible_trips(staged: DataFrame) -> DataFrame:
    """Keep rows passing all four rules; a NULL operand drops the row."""
    return staged.where(keep_predicate())


# ---------------------------------------------------------------- enrichment and metrics


def enrich_with_zones(trips: DataFrame, zones: DataFrame, extra=()) -> DataFrame:
    """Append pickup_ then dropoff_ zone attributes by left joins on the zone id."""
    return join_dimension_roles(
        trips,
        zones,
        "location_id",
        {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
        ZONE_ATTRIBUTES,
        extra=extra,
    )


def add_metrics(enriched: DataFrame) -> DataFrame:
    """Append duration (minutes), average speed (mph) and tip percentage."""
    return enriched.withColumns(
        {
            "trip_duration_minutes": duration_minutes("pickup_datetime", "dropoff_datetime"),
            "average_speed_mph": average_speed("trip_distance_miles", "pickup_datetime", "dropoff_datetime"),
            "tip_percentage": guarded_percentage("tip_amount", "fare_amount", 2),
        }
    )


def fact_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The 34-column trip fact from staged trips and cleaned zones."""
    return add_metrics(enrich_with_zones(plausible_trips(staged), zones)).select(*FACT_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """The five-column zone dimension."""
    return zones.select(*ZONE_COLUMNS)


# ---------------------------------------------------------------- the model over a root folder


class TripModel:
    """Lazily built relations of the trip model over one source folder.

    The source DataFrames are planned once per model (file listing and
    footer reads happen once); every relation is a lazy plan over them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._plans: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = build()
        return self._plans[name]

    def raw(self) -> DataFrame:
        return self._once("raw", lambda: read_trip_source(self.spark, trip_paths(self.root)))

    def raw_with_file(self) -> DataFrame:
        """The raw source with a ``source_file`` column (each row's file base name)."""
        return self._once("raw_with_file", lambda: read_trip_source(self.spark, trip_paths(self.root), with_file=True))

    def lookup(self) -> DataFrame:
        return self._once("lookup", lambda: load_zone_lookup(self.spark, zone_path(self.root)))

    def staged(self) -> DataFrame:
        return stage_trips(self.raw())

    def zones(self) -> DataFrame:
        return stage_zones(self.lookup())

    def plausible(self) -> DataFrame:
        return plausible_trips(self.staged())

    def enriched(self) -> DataFrame:
        return self._once("enriched", lambda: enrich_with_zones(self.plausible(), self.zones()))

    def metrics(self) -> DataFrame:
        return add_metrics(self.enriched())

    def fact(self) -> DataFrame:
        return self.metrics().select(*FACT_COLUMNS)

    def dim(self) -> DataFrame:
        return dim_zones(self.zones())
