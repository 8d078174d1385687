"""Model jobs and the full mart build.

``build_marts`` loads the sources, stages, filters, enriches and derives the
trip metrics, runs the 47-check suite, and publishes the fact and dimension
only when no error-severity check fails. The report is small (one row per
check) and is the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from fareframe.operators.checks import REPORT_SCHEMA
from fareframe.plans.dictionary import publish_dim, publish_fact
from fareframe.plans.model import (
    DIM_TABLE,
    FACT_TABLE,
    TripModel,
    dim_zones,
    fact_trips,
    load_zone_lookup,
    read_trip_source,
    stage_trips,
    stage_zones,
    trip_paths,
    zone_path,
)
from fareframe.plans.suite import trip_suite
from fareframe.sources.storage import publish_view, work_root

# ---------------------------------------------------------------- relations


def read_trip_source_job(spark: SparkSession, root: str) -> DataFrame:
    """All raw trip files under ``root`` as one name-aligned table."""
    return TripModel(spark, root).raw()


def load_zone_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup under ``root`` with declared types."""
    return TripModel(spark, root).lookup()


def stg_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips: 23 keyed, typed and decoded columns, one row per raw row."""
    return TripModel(spark, root).staged()


def stg_taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned zone lookup: 5 columns."""
    return TripModel(spark, root).zones()


def int_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Plausible staged trips."""
    return TripModel(spark, root).plausible()


def int_yellow_trips_zone_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Plausible trips with pickup and dropoff zone attributes."""
    return TripModel(spark, root).enriched()


def int_yellow_trips_derived_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Enriched plausible trips with duration, speed and tip percentage."""
    return TripModel(spark, root).metrics()


def run_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """The 47-check data-quality report over ``root``."""
    return trip_suite(TripModel(spark, root))


# ---------------------------------------------------------------- stored marts


def fct_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store the trip fact (replacing any earlier copy in full) and return it."""
    return publish_fact(TripModel(spark, root).fact(), work_root(spark, "marts"))


def dim_taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    """Store the zone dimension (replacing any earlier copy in full) and return it."""
    return publish_dim(TripModel(spark, root).dim(), work_root(spark, "marts"))


def build(
    spark: SparkSession,
    trip_glob,
    lookup_path: str,
    output: str,
    fact_table: str = FACT_TABLE,
    dim_table: str = DIM_TABLE,
) -> DataFrame:
    """Load, transform, check and publish; return the check report.

    The marts are stored only when no error check fails; otherwise stored
    tables are left as they were. Warnings never block.
    """
    return build_from(read_trip_source(spark, trip_glob), load_zone_lookup(spark, lookup_path), output, fact_table, dim_table)


def build_from(raw: DataFrame, lookup: DataFrame, output: str, fact_table: str = FACT_TABLE, dim_table: str = DIM_TABLE) -> DataFrame:
    """:func:`build` over raw trips and a zone lookup that are already loaded."""
    spark, zones = raw.sparkSession, stage_zones(lookup)
    staged = stage_trips(raw)
    model = _FixedModel(spark, raw, zones)
    # Staging and intermediate relations are exposed to SQL, never stored.
    publish_view(staged, "stg_yellow_trips")
    publish_view(zones, "stg_taxi_zones")
    publish_view(model.plausible(), "int_yellow_trips")
    publish_view(model.enriched(), "int_yellow_trips_zone_enriched")
    publish_view(model.metrics(), "int_yellow_trips_derived_metrics")
    report_rows = trip_suite(model).collect()
    report = spark.createDataFrame(report_rows, REPORT_SCHEMA)
    if not blocks_build(report_rows):
        publish_fact(fact_trips(staged, zones), output, fact_table)
        publish_dim(dim_zones(zones), output, dim_table)
    return report


def blocks_build(report_rows: list[Row]) -> bool:
    """Whether any error check failed, so that the marts must not be stored."""
    return any(r["severity"] == "error" and r["status"] == "fail" for r in report_rows)


class _FixedModel(TripModel):
    """A model over already loaded relations."""

    def __init__(self, spark: SparkSession, raw: DataFrame, zones: DataFrame):
        super().__init__(spark, "")
        self._given_raw = raw
        self._given_zones = zones

    def raw(self) -> DataFrame:
        return self._given_raw

    def zones(self) -> DataFrame:
        return self._given_zones


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full build over ``root``, storing marts under the shared storage when checks pass."""
    return build(spark, trip_paths(root), zone_path(root), work_root(spark, "marts"))
