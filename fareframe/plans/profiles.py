"""Profiles of the raw trip source and of the fact.

Profiles read the raw source (aligned by name), not the staged relation, so
they describe the data as delivered. Each profile is a single scan: labelled
columns are stacked or aggregated together rather than scanned once per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions import boundary_diff, round_half_away
from fareframe.operators.profiling import (
    column_medians,
    column_ranges,
    conditional_counts,
    count_distinct_tuples,
    exact_medians,
    flag_shared_counts,
    order_report,
    row_count_and_span,
    share_of_group,
    stack_columns,
    value_counts,
)
from fareframe.plans.model import (
    COVERAGE_END,
    EARLIEST_PICKUP,
    EXCLUSION_RULES,
    KEY_COLUMNS,
    TripModel,
    is_kept,
    rule_null_operand,
    trip_paths,
)
from fareframe.sources.files import file_schemas, table_name

# ---------------------------------------------------------------- schema and files


def _table_name(path: str) -> str:
    return table_name(path).removesuffix(".parquet")


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each raw file's column names and Spark types in file order; reads no rows."""
    rows = [
        (_table_name(path), i + 1, f.name, f.dataType.simpleString())
        for path, schema in file_schemas(spark, trip_paths(root))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "source_table string, position int, column_name string, data_type string")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column (names compared ignoring case): where it appears, spellings, types, drift."""
    pairs = [(_table_name(p), s) for p, s in file_schemas(spark, trip_paths(root))]
    tables = sorted({t for t, _ in pairs})
    preferred = {}
    order: list[str] = []
    seen: dict[str, dict] = {}
    # The first file in name order that carries a column gives its spelling.
    for table, schema in sorted(pairs, key=lambda p: p[0]):
        for f in schema.fields:
            k = f.name.lower()
            entry = seen.setdefault(k, {"present": set(), "spellings": set(), "types": set()})
            entry["present"].add(table)
            entry["spellings"].add(f.name)
            entry["types"].add(f.dataType.simpleString())
            if k not in preferred:
                preferred[k] = f.name
                order.append(k)
    rows = []
    for k in order:
        e = seen[k]
        present = sorted(e["present"])
        missing = [t for t in tables if t not in e["present"]]
        spellings = sorted(e["spellings"])
        types = sorted(e["types"])
        drifted = bool(missing) or len(spellings) > 1 or len(types) > 1
        rows.append((preferred[k], present, missing, spellings, types, drifted))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("present_in", T.ArrayType(T.StringType())),
            T.StructField("missing_from", T.ArrayType(T.StringType())),
            T.StructField("spellings", T.ArrayType(T.StringType())),
            T.StructField("data_types", T.ArrayType(T.StringType())),
            T.StructField("drifted", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes per raw file plus a 'total' line.

    Counting reads no column data: the per-file groups come from the scan's
    file metadata, and the row counts from Parquet row-group headers.
    """
    per_file = (
        spark.read.parquet(trip_paths(root))
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("size_bytes"))
        .groupBy("file_name", "size_bytes")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("file_name", "row_count", F.col("size_bytes").cast("long").alias("size_bytes"))
    )
    total = per_file.agg(
        F.lit("total").alias("file_name"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"),
    )
    return per_file.unionByName(total)


# ---------------------------------------------------------------- raw profiles


def profile_key(spark: SparkSession, root: str) -> DataFrame:
    """Whether the seven describing columns form a key of the raw source."""
    raw = TripModel(spark, root).raw()
    out = raw.agg(*row_count_and_span("tpep_pickup_datetime"), count_distinct_tuples(KEY_COLUMNS).alias("distinct_natural_keys"))
    return out.select(
        "total_rows",
        "distinct_natural_keys",
        (F.col("total_rows") - F.col("distinct_natural_keys")).alias("duplicate_rows"),
        F.col("earliest").alias("earliest_pickup"),
        F.col("latest").alias("latest_pickup"),
    )


# Coded raw columns: label -> (raw column, documented codes as text).
CODED_COLUMNS = {
    "vendor_id": ("VendorID", ["1", "2", "6", "7"]),
    "rate_code_id": ("RatecodeID", ["1", "2", "3", "4", "5", "6"]),
    "payment_type_id": ("payment_type", ["1", "2", "3", "4", "5", "6"]),
    "passenger_count": ("passenger_count", ["1", "2", "3", "4", "5", "6", "7", "8", "9"]),
    "store_and_fwd": ("store_and_fwd_flag", ["Y", "N"]),
}
NULL_CODE = "<null>"


def profile_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of each coded raw column against its documented code list."""
    raw = TripModel(spark, root).raw()
    as_text = {}
    for label, (column, _) in CODED_COLUMNS.items():
        c = F.col(column)
        numeric = isinstance(raw.schema[column].dataType, T.NumericType)
        as_text[label] = c.cast("long").cast("string") if numeric else c
    stacked = stack_columns(raw, as_text, "column_name", "code").na.fill(NULL_CODE, ["code"])
    counts = value_counts(stacked, ["column_name", "code"], "trips")
    documented = None
    for label, (_, codes) in CODED_COLUMNS.items():
        cond = (F.col("column_name") == label) & F.col("code").isin(codes)
        documented = cond if documented is None else documented | cond
    # Every source row has exactly one code per column, so the column's
    # total of trips is the source row count.
    out = counts.select(
        "column_name",
        "code",
        "trips",
        share_of_group("trips", ["column_name"], 2).alias("pct_of_column"),
        (documented & (F.col("code") != NULL_CODE)).alias("is_documented"),
    )
    return order_report(out, ["column_name", F.desc("trips"), "code"])


# Optional raw columns profiled for NULLs: label -> raw column.
NULL_PROFILE_COLUMNS = {
    "passenger_count": "passenger_count",
    "rate_code_id": "RatecodeID",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "congestion_surcharge": "congestion_surcharge",
    "airport_fee": "Airport_fee",
    "cbd_congestion_fee": "cbd_congestion_fee",
    "payment_type": "payment_type",
}


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the optional raw columns, flagging identical non-zero counts."""
    raw = TripModel(spark, root).raw()
    wide = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(label) for label, c in NULL_PROFILE_COLUMNS.items()],
    )
    counts = wide.unpivot(["_total"], list(NULL_PROFILE_COLUMNS), "column_name", "null_rows")
    out = counts.select(
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.when(
            F.col("_total") > 0, round_half_away(F.col("null_rows") * F.lit(100.0) / F.col("_total"), 2)
        ).alias("pct_null"),
        flag_shared_counts("null_rows").alias("shares_null_count"),
    )
    return order_report(out, [F.desc("null_rows"), "column_name"])


def _range_aggregates(raw: DataFrame, approximate: bool) -> DataFrame:
    minutes = boundary_diff("tpep_pickup_datetime", "tpep_dropoff_datetime", 60)
    with_minutes = raw.withColumn("_minutes", minutes)
    pickup = F.col("tpep_pickup_datetime")
    reversed_ = F.col("tpep_dropoff_datetime") <= pickup
    negative = F.col("total_amount") < 0
    pre_2009 = pickup < F.expr(f"TIMESTAMP_NTZ '{EARLIEST_PICKUP}'")
    measures = {"fare": "fare_amount", "distance": "trip_distance", "minutes": "_minutes"}
    counts = conditional_counts(
        {
            "reversed_timestamps": reversed_,
            "negative_totals": negative,
            "zero_distance": F.col("trip_distance") == 0,
            "pre_2009_pickups": pre_2009,
            "post_coverage_pickups": pickup >= F.expr(f"TIMESTAMP_NTZ '{COVERAGE_END}'"),
            "reversed_and_negative": reversed_ & negative,
            "total_implausible": reversed_ | negative | pre_2009,
        }
    )
    if approximate:
        out = with_minutes.agg(*column_ranges(measures), *column_medians(measures, approximate=True), *counts)
    else:
        # Ranges and counts in one aggregation; exact medians in two more
        # passes that never hold all values of a column in one task.
        summary = with_minutes.agg(*column_ranges(measures), *counts).withColumn("_one", F.lit(1))
        medians = exact_medians(with_minutes, measures).withColumn("_one", F.lit(1))
        out = summary.join(F.broadcast(medians), "_one")
    return out.select(
        F.col("min_fare").cast("double"),
        F.col("max_fare").cast("double"),
        "median_fare",
        F.col("min_distance").cast("double"),
        F.col("max_distance").cast("double"),
        "median_distance",
        F.col("min_minutes").cast("long"),
        F.col("max_minutes").cast("long"),
        "median_minutes",
        "reversed_timestamps",
        "negative_totals",
        "zero_distance",
        "pre_2009_pickups",
        "post_coverage_pickups",
        "reversed_and_negative",
        "total_implausible",
    )


def profile_ranges(spark: SparkSession, root: str) -> DataFrame:
    """One-row range profile of raw fare, distance and minutes with anomaly counts."""
    return _range_aggregates(TripModel(spark, root).raw(), approximate=False)


def approx_profile_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The range profile with sketch-based medians (rank error well under 1%)."""
    return _range_aggregates(TripModel(spark, root).raw(), approximate=True)


def profile_null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which optional raw columns are NULL together, by vendor and payment code."""
    raw = TripModel(spark, root).raw()
    flags = {
        "passenger_count_null": "passenger_count",
        "rate_code_null": "RatecodeID",
        "store_and_fwd_null": "store_and_fwd_flag",
        "congestion_surcharge_null": "congestion_surcharge",
        "airport_fee_null": "Airport_fee",
    }
    return raw.groupBy(
        *[F.col(c).isNull().alias(name) for name, c in flags.items()],
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("payment_type").cast("long").alias("payment_type"),
    ).agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------- exclusions


def reconcile_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Source trips and revenue split into kept and excluded, with per-rule counts."""
    staged = TripModel(spark, root).staged()
    kept = is_kept()
    amount = F.col("total_amount")

    def money(cond=None):
        value = F.sum(F.when(cond, amount)) if cond is not None else F.sum(amount)
        return F.coalesce(value, F.lit(0)).cast("decimal(20,2)")

    return staged.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(~kept).alias("excluded_rows"),
        money().alias("source_revenue"),
        money(kept).alias("kept_revenue"),
        money(~kept).alias("excluded_revenue"),
        *conditional_counts({name: rule() for name, rule in EXCLUSION_RULES.items()}),
        F.count_if(rule_null_operand()).alias("null_operand"),
    )


def profile_metric_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of fact trips over 100 mph and with a non-positive fare."""
    fact = TripModel(spark, root).fact()
    out = fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("average_speed_mph") > 100).alias("over_100_mph"),
        F.count_if(F.col("fare_amount") <= 0).alias("non_positive_fare"),
    )

    def share(c: str):
        return F.when(F.col("total_trips") > 0, F.col(c) / F.col("total_trips"))

    return out.select(
        "total_trips",
        "over_100_mph",
        share("over_100_mph").alias("over_100_mph_share"),
        "non_positive_fare",
        share("non_positive_fare").alias("non_positive_fare_share"),
    )
