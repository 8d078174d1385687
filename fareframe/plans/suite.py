"""The trip data-quality suite and its individual checks.

The suite has 47 checks over eight relations. Evaluating each on its own
relation would scan and shuffle the trips a dozen times; instead the trip
relations are all derived from one pass:

* every staged row is joined (broadcast) to the pickup and dropoff zones,
  which yields exactly the enriched rows (a repeated zone id fans the row out,
  as the real join would); a marker picks one copy of each staged row, so
  staged-level counts see every staged row once and enriched-, metrics- and
  fact-level counts see every enriched row;
* all NULL, accepted-value, relationship and plausibility counts of all trip
  relations are one aggregation over that pass (no shuffle beyond the final
  single-row merge);
* all trip_id uniqueness checks share one shuffle keyed by trip_id, carrying
  three small counters (staged, plausible and enriched rows per key).

Zone checks run over the 265-row lookup, and column-set checks read schemas only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.operators.checks import (
    Check,
    check_accepted_values,
    check_column_set,
    check_relationships,
    check_rows,
    check_unique,
    column_set_mismatch,
    null_counts,
    run_checks,
)
from fareframe.plans.model import (
    DIM_TABLE,
    FACT_TABLE,
    ACCEPTED_BOROUGHS,
    ACCEPTED_SERVICE_ZONES,
    ACCEPTED_VENDORS,
    FACT_COLUMNS,
    RAW_COLUMNS,
    ZONE_ATTRIBUTES,
    ZONE_COLUMNS,
    TripModel,
    add_metrics,
    clean_plausibility_violation,
    is_kept,
    raw_plausibility_violation,
)

PLAUSIBILITY_COLUMNS = ["trip_id", "pickup_datetime", "dropoff_datetime", "trip_distance_miles", "total_amount"]
STAGED_NOT_NULL = [
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
]


# ---------------------------------------------------------------- individual checks


def check_unique_trip_id(spark: SparkSession, root: str) -> DataFrame:
    """trip_id values on more than one staged row."""
    return check_unique(TripModel(spark, root).staged(), "trip_id")


def check_unique_location_id(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids on more than one row of the cleaned lookup."""
    return check_unique(TripModel(spark, root).zones(), "location_id")


def check_not_null_staged(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the staged columns that must always be filled (zeros included)."""
    return null_counts(TripModel(spark, root).staged(), STAGED_NOT_NULL)


def check_vendor_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Vendor codes outside the documented set (a warning)."""
    return check_accepted_values(TripModel(spark, root).staged(), "vendor_id", ACCEPTED_VENDORS)


def check_zone_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Borough and service-zone labels outside their lists, in zones and enriched trips.

    The enriched trips are scanned once: both borough columns are stacked into
    ``(column_name, value)`` rows before the grouped count.
    """
    model = TripModel(spark, root)
    zones = model.zones()
    enriched = model.enriched()

    def outside(df: DataFrame, relation: str, columns: dict[str, list[str]]) -> DataFrame:
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
            ).alias("s")
        ).select("s.*")
        allowed = None
        for c, values in columns.items():
            cond = (F.col("column_name") == c) & ~F.col("value").isin(values)
            allowed = cond if allowed is None else allowed | cond
        return (
            stacked.where(F.col("value").isNotNull() & allowed)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(relation).alias("relation"), "column_name", "value", "n_records")
        )

    return outside(
        zones, "stg_taxi_zones", {"borough": ACCEPTED_BOROUGHS, "service_zone": ACCEPTED_SERVICE_ZONES}
    ).unionByName(
        outside(
            enriched,
            "int_yellow_trips_zone_enriched",
            {"pickup_borough": ACCEPTED_BOROUGHS, "dropoff_borough": ACCEPTED_BOROUGHS},
        )
    )


def check_trip_zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips whose pickup or dropoff zone id has no zone, per (role, id).

    Both roles are stacked and counted in one grouped aggregation.
    """
    model = TripModel(spark, root)
    legs = model.staged().select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("leg")
    ).select("leg.*")
    orphans = check_relationships(legs, "location_id", model.zones(), "location_id")
    return orphans.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("n_records"))


def check_source_column_set(spark: SparkSession, root: str) -> DataFrame:
    """Raw columns appearing or disappearing against the 20 declared names (no rows read)."""
    return check_column_set(spark, TripModel(spark, root).raw().columns, RAW_COLUMNS)


def check_mart_column_sets(spark: SparkSession, root: str) -> DataFrame:
    """Column names of the stored fact and dimension against their declarations (no rows read).

    A mart that is not stored yet is checked by the columns that its build makes.
    """
    model = TripModel(spark, root)
    rows = []
    for relation, built, declared in (
        (FACT_TABLE, model.metrics(), FACT_COLUMNS),
        (DIM_TABLE, model.zones(), ZONE_COLUMNS),
    ):
        actual = (spark.table(relation) if spark.catalog.tableExists(relation) else built).columns
        found = column_set_mismatch(actual, declared)
        if found:
            rows.append((relation, *found))
    return spark.createDataFrame(rows, "relation string, missing_columns string, extra_columns string")


def check_raw_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with reversed times, negative totals or pre-2009 pickups (a warning)."""
    return check_rows(TripModel(spark, root).staged(), raw_plausibility_violation(), PLAUSIBILITY_COLUMNS)


def check_clean_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Plausible trips that break any exclusion rule; must be empty."""
    return check_rows(TripModel(spark, root).plausible(), clean_plausibility_violation(), PLAUSIBILITY_COLUMNS)


# ---------------------------------------------------------------- the fused suite


def _zone_copies(zones: DataFrame) -> DataFrame:
    """Zone attributes with the copy number of each repeated id (1 for a unique id)."""
    copy = F.row_number().over(
        Window.partitionBy("location_id").orderBy(*[F.col(a).asc_nulls_first() for a in ZONE_ATTRIBUTES])
    )
    return zones.select("location_id", *ZONE_ATTRIBUTES, copy.alias("_copy"))


def trip_pass(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Every staged row joined to both zone roles, with flags for the suite.

    ``_first`` marks one copy of each staged row; ``_kept`` marks plausible
    rows; ``_pickup_copy``/``_dropoff_copy`` are NULL where the id had no zone.
    """
    copies = _zone_copies(zones)
    out = staged
    for role, fk in (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id")):
        side = copies.select(
            F.col("location_id").alias(f"_{role}_id"),
            *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
            F.col("_copy").alias(f"_{role}_copy"),
        )
        out = out.join(side, out[fk] == side[f"_{role}_id"], "left").drop(f"_{role}_id")
    out = add_metrics(out)
    first = (F.coalesce(F.col("_pickup_copy"), F.lit(1)) == 1) & (F.coalesce(F.col("_dropoff_copy"), F.lit(1)) == 1)
    return out.withColumns({"_first": first, "_kept": is_kept()})


def suite_checks(raw_columns, fact_columns, dim_columns) -> list[Check]:
    """The 47 checks, in report order, as fused row checks and grouped counts."""
    first, kept = F.col("_first"), F.col("_kept")
    stg = "stg_yellow_trips"
    zon = "stg_taxi_zones"
    itr = "int_yellow_trips"
    enr = "int_yellow_trips_zone_enriched"
    met = "int_yellow_trips_derived_metrics"
    fct = "fct_yellow_trips"
    dim = "dim_taxi_zones"

    def null(c: str, scope: Column) -> Column:
        return scope & F.col(c).isNull()

    def orphan(fk: str, role: str, scope: Column) -> Column:
        return scope & F.col(fk).isNotNull() & F.col(f"_{role}_copy").isNull()

    def outside(c: str, values, scope: Column) -> tuple[Column, Column]:
        return scope & F.col(c).isNotNull() & ~F.col(c).isin(values), F.col(c)

    def column_set(relation: str, actual, declared) -> Check:
        return Check(relation, "column_set", None, "error", constant=1 if column_set_mismatch(actual, declared) else 0)

    def uniq(relation: str, counter: str) -> Check:
        return Check(relation, "unique", "trip_id", "error", count_of=("unique_trips", counter))

    def zone_uniq(relation: str) -> Check:
        return Check(relation, "unique", "location_id", "error", count_of=("unique_zones", "n"))

    v_vendor, d_vendor = outside("vendor_id", ACCEPTED_VENDORS, first)
    v_zb, d_zb = outside("borough", ACCEPTED_BOROUGHS, F.lit(True))
    v_zs, d_zs = outside("service_zone", ACCEPTED_SERVICE_ZONES, F.lit(True))
    v_pb, d_pb = outside("pickup_borough", ACCEPTED_BOROUGHS, kept)
    v_db, d_db = outside("dropoff_borough", ACCEPTED_BOROUGHS, kept)

    checks = [
        column_set("yellow_tripdata", raw_columns, RAW_COLUMNS),
        uniq(stg, "stg"),
        *[Check(stg, "not_null", c, "error", violation=null(c, first)) for c in STAGED_NOT_NULL],
        Check(stg, "accepted_values", "vendor_id", "warn", violation=v_vendor, distinct_of=d_vendor),
        Check(stg, "relationships", "pickup_location_id", "error", violation=orphan("pickup_location_id", "pickup", first)),
        Check(stg, "relationships", "dropoff_location_id", "error", violation=orphan("dropoff_location_id", "dropoff", first)),
        Check(stg, "raw_plausibility", None, "warn", violation=first & raw_plausibility_violation()),
        zone_uniq(zon),
        *[Check(zon, "not_null", c, "error", violation=F.col(c).isNull()) for c in ZONE_COLUMNS],
        Check(zon, "accepted_values", "borough", "error", violation=v_zb, distinct_of=d_zb),
        Check(zon, "accepted_values", "service_zone", "error", violation=v_zs, distinct_of=d_zs),
        uniq(itr, "plausible"),
        *[Check(itr, "not_null", c, "error", violation=null(c, first & kept)) for c in ("trip_id", "pickup_datetime", "dropoff_datetime")],
        Check(itr, "clean_plausibility", None, "error", violation=first & kept & clean_plausibility_violation()),
        uniq(enr, "enriched"),
        *[
            Check(enr, "not_null", c, "error", violation=null(c, kept))
            for c in ("trip_id", "pickup_borough", "dropoff_borough", "pickup_zone_name", "dropoff_zone_name")
        ],
        Check(enr, "accepted_values", "pickup_borough", "error", violation=v_pb, distinct_of=d_pb),
        Check(enr, "accepted_values", "dropoff_borough", "error", violation=v_db, distinct_of=d_db),
        uniq(met, "enriched"),
        *[Check(met, "not_null", c, "error", violation=null(c, kept)) for c in ("trip_id", "trip_duration_minutes", "average_speed_mph")],
        uniq(fct, "enriched"),
        *[Check(fct, "not_null", c, "error", violation=null(c, kept)) for c in ("trip_id", "pickup_location_id", "dropoff_location_id")],
        column_set(fct, fact_columns, FACT_COLUMNS),
        Check(fct, "relationships", "pickup_location_id", "error", violation=orphan("pickup_location_id", "pickup", kept)),
        Check(fct, "relationships", "dropoff_location_id", "error", violation=orphan("dropoff_location_id", "dropoff", kept)),
        zone_uniq(dim),
        Check(dim, "not_null", "location_id", "error", violation=F.col("location_id").isNull()),
        column_set(dim, dim_columns, ZONE_COLUMNS),
    ]
    return checks


def zone_unique_counts(zones: DataFrame) -> DataFrame:
    """One row: location ids on more than one zone row."""
    return (
        zones.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("n"))
    )


def _unique_counts(passed: DataFrame) -> DataFrame:
    """One row: trip_ids repeated among staged, plausible and enriched rows (one shuffle)."""
    per_key = (
        passed.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.count_if(F.col("_first")).alias("n_stg"),
            F.count_if(F.col("_first") & F.col("_kept")).alias("n_int"),
            F.count_if(F.col("_kept")).alias("n_enr"),
        )
    )
    return per_key.agg(
        F.count_if(F.col("n_stg") > 1).cast("long").alias("stg"),
        F.count_if(F.col("n_int") > 1).cast("long").alias("plausible"),
        F.count_if(F.col("n_enr") > 1).cast("long").alias("enriched"),
    )


_TRIP_RELATIONS = {
    "stg_yellow_trips",
    "int_yellow_trips",
    "int_yellow_trips_zone_enriched",
    "int_yellow_trips_derived_metrics",
    "fct_yellow_trips",
}


def trip_suite(model: TripModel) -> DataFrame:
    """Evaluate the 47 checks into the report (lazy)."""
    spark = model.spark
    zones = model.zones()
    passed = trip_pass(model.staged(), zones)
    checks = suite_checks(model.raw().columns, model.metrics().columns, model.zones().columns)

    def scan_of(c: Check) -> str:
        return "trips" if c.relation in _TRIP_RELATIONS else "zones"

    return run_checks(
        spark,
        checks,
        {"trips": passed, "zones": zones},
        counts={"unique_trips": _unique_counts(passed), "unique_zones": zone_unique_counts(zones)},
        scan_of=scan_of,
    )


def run_trip_checks(spark: SparkSession, root: str) -> DataFrame:
    """The full 47-check report for the trip model over ``root``."""
    return trip_suite(TripModel(spark, root))
