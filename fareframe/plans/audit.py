"""Audits of the raw source: repeats, conflicting versions, re-deliveries, exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions import month_start
from fareframe.operators.dedupe import conflicting_columns, distinct_with_counts, key_versions, rows_of_repeated_keys
from fareframe.plans.model import (
    COVERAGE_END,
    COVERAGE_START,
    EXCLUSION_RULES,
    KEY_COLUMNS,
    LEGACY_MARKER,
    RAW_COLUMNS,
    STAGED_COLUMNS,
    TripModel,
    is_kept,
    rule_null_operand,
    trip_key,
)
from fareframe.sources.storage import publish_table, work_root



def _versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw rows with their copy count and trip_id."""
    raw = TripModel(spark, root).raw()
    versions = distinct_with_counts(raw, RAW_COLUMNS, "n_copies")
    return versions.withColumn("trip_id", trip_key())


def dedupe_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats collapsed to one row with ``n_copies``; differing versions all kept."""
    return _versions(spark, root).select(*RAW_COLUMNS, "trip_id", "n_copies")


def _repeated_key_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Distinct versions of the raw rows whose trip_id repeats, and the repeat counts."""
    keyed = TripModel(spark, root).raw().withColumn("trip_id", trip_key())
    rows, repeated = rows_of_repeated_keys(keyed, "trip_id")
    versions = distinct_with_counts(rows, [*RAW_COLUMNS, "trip_id"], "n_copies")
    return versions, repeated


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys on more than one raw row, with how many distinct versions each has.

    The versions of a repeated key carry all its rows, so its row count is
    the sum of their copy counts.
    """
    versions, _ = _repeated_key_versions(spark, root)
    return key_versions(versions, "trip_id")


def conflicting_trip_versions(spark: SparkSession, root: str) -> DataFrame:
    """For keys with differing versions, the non-key raw columns that disagree."""
    others = [c for c in RAW_COLUMNS if c not in KEY_COLUMNS]
    versions, _ = _repeated_key_versions(spark, root)
    return conflicting_columns(versions, "trip_id", others)


def redelivered_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips present in both the current and the older file layout, with row counts."""
    raw = TripModel(spark, root).raw_with_file()
    legacy = F.col("source_file").contains(LEGACY_MARKER)
    counts = raw.select(trip_key().alias("trip_id"), legacy.alias("_legacy")).groupBy("trip_id").agg(
        F.count_if(~F.col("_legacy")).alias("rows_current"),
        F.count_if(F.col("_legacy")).alias("rows_legacy"),
    )
    return counts.where((F.col("rows_current") > 0) & (F.col("rows_legacy") > 0))


def exclusion_reasons() -> F.Column:
    """The failing rules of a staged row, in rule order, plus null_operand."""
    tagged = [F.when(rule(), F.lit(name)) for name, rule in EXCLUSION_RULES.items()]
    tagged.append(F.when(rule_null_operand(), F.lit("null_operand")))
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())


def quarantined_trips(staged: DataFrame) -> DataFrame:
    """Staged rows the plausibility filter drops, tagged with their reasons."""
    return staged.where(~is_kept()).select(*STAGED_COLUMNS, exclusion_reasons().alias("reasons"))


def quarantine_excluded_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store every dropped staged trip with its reasons as its own table and return it."""
    rows = quarantined_trips(TripModel(spark, root).staged())
    return publish_table(rows, "quarantined_yellow_trips", work_root(spark, "quarantine"))


def exclusions_by_month_and_rule(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion counts per pickup month and rule, plus an all-months row per rule."""
    staged = TripModel(spark, root).staged()
    rules = {name: rule() for name, rule in EXCLUSION_RULES.items()}
    rules["excluded"] = ~is_kept()
    with_month = staged.withColumn("pickup_month", month_start("pickup_datetime"))
    wide = with_month.rollup("pickup_month").agg(
        F.grouping("pickup_month").alias("_all"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(p).alias(name) for name, p in rules.items()],
    )
    long = wide.unpivot(["pickup_month", "_all", "rows"], list(rules), "rule", "failing_rows")
    return long.select(
        "pickup_month",
        (F.col("_all") == 1).alias("all_months"),
        "rule",
        F.col("rows").cast("long").alias("rows"),
        F.col("failing_rows").cast("long").alias("failing_rows"),
    )


def out_of_coverage_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Staged pickups outside 2026-01..2026-05 by month, and how many filtering keeps."""
    staged = TripModel(spark, root).staged()
    pickup = F.col("pickup_datetime")
    outside = (pickup < F.expr(f"TIMESTAMP_NTZ '{COVERAGE_START}'")) | (pickup >= F.expr(f"TIMESTAMP_NTZ '{COVERAGE_END}'"))
    return staged.where(outside).groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_kept()).alias("kept_trips"),
    )


def vendor_exclusion_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and pickup month: staged rows and the share failing each rule.

    Shows which vendor's meters produce implausible records and whether that
    changes over time. Shares are of the group's staged rows; a rule with a
    NULL operand does not count as failing, while ``excluded_share`` counts
    every row the plausibility filter drops.
    """
    staged = TripModel(spark, root).staged()
    counts = {name: F.count_if(rule()).alias(name) for name, rule in EXCLUSION_RULES.items()}
    grouped = staged.groupBy("vendor_id", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        *counts.values(),
        F.count_if(F.col("payment_type_id") == 0).alias("missing_block"),
        F.count_if(~is_kept()).alias("excluded"),
    )
    shares = [(F.col(c) / F.col("rows")).alias(f"{c}_share") for c in [*EXCLUSION_RULES, "missing_block", "excluded"]]
    return grouped.select("vendor_id", "pickup_month", "rows", *shares)


def excluded_revenue_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of the staged trips failing each exclusion rule.

    Rules are counted independently (a row can fail several); ``excluded``
    covers every row the plausibility filter drops, NULL operands included.
    Revenue is the exact sum of the staged totals of those rows.
    """
    staged = TripModel(spark, root).staged()
    rules = {name: rule() for name, rule in EXCLUSION_RULES.items()}
    rules["null_operand"] = rule_null_operand()
    rules["excluded"] = ~is_kept()
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.count_if(rule).alias(f"{name}__rows"))
        aggs.append(F.coalesce(F.sum(F.when(rule, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias(f"{name}__revenue"))
    wide = staged.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"{name}__rows").cast("long").alias("rows"),
                    F.col(f"{name}__revenue").alias("revenue"),
                )
                for name in rules
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.*")
