"""Consumer reports over the trip fact.

Each report is a grouped aggregation of the fact (repeated rows counted each
time). Group keys have few values (boroughs, months, zones, codes), so the
partial aggregation before the shuffle collapses each partition to a handful
of rows; a hot key such as one busy zone never reaches a single task as raw
rows. Shares use a window over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareframe.functions import month_start
from fareframe.operators.profiling import conditional_counts, exact_medians, join_on_keys
from fareframe.plans.model import AIRPORT_SERVICE_ZONES, TripModel, TripSource
from fareframe.sources.storage import store_rows

MONEY_SUM = "decimal(20,2)"


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return TripModel(spark, root).fact()


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def _money_mean(col: str) -> F.Column:
    """Mean of a decimal amount, computed exactly and then given as a double.

    The cents are summed exactly and divided once, so the mean does not
    depend on how rows are partitioned, unlike a sum of doubles.
    """
    return F.sum(col).cast("double") / F.count(col)


# ---------------------------------------------------------------- by borough


def revenue_by_pickup_borough(fact: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean speed per pickup borough (NULL its own group)."""
    return fact.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _money_sum("total_amount").alias("revenue"),
        F.avg("average_speed_mph").alias("avg_speed_mph"),
    )


def trips_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Plausible trips, revenue and average speed by pickup borough."""
    return revenue_by_pickup_borough(_fact(spark, root))


def monthly_revenue_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fare, tip and total revenue per pickup borough."""
    fact = _fact(spark, root)
    return fact.groupBy(month_start("pickup_datetime").alias("pickup_month"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _money_sum("fare_amount").alias("fare_revenue"),
        _money_sum("tip_amount").alias("tip_revenue"),
        _money_sum("total_amount").alias("total_revenue"),
    )


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between pickup and dropoff boroughs with each flow's share of its origin."""
    flows = _fact(spark, root).groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )
    origin = Window.partitionBy("pickup_borough")
    return flows.withColumn(
        "share_of_pickup_borough", F.col("trips") / F.sum("trips").over(origin)
    )


# ---------------------------------------------------------------- by time


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, passengers, miles and revenue by pickup date."""
    fact = _fact(spark, root)
    return fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.col("passenger_count").cast("long")), F.lit(0)).cast("long").alias("passengers"),
        F.sum("trip_distance_miles").alias("distance_miles"),
        _money_sum("total_amount").alias("revenue"),
    )


def hourly_pickups_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and mean duration per pickup zone and wall-clock hour of day."""
    fact = _fact(spark, root)
    return fact.groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips by decoded payment type within each pickup month."""
    mix = _fact(spark, root).groupBy(month_start("pickup_datetime").alias("pickup_month"), "payment_type_desc").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return mix.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month")))


def vendor_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and month: trips, held trips, trips missing the optional block, revenue."""
    fact = _fact(spark, root)
    return fact.groupBy("vendor_id", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("is_store_and_forward")).alias("store_and_forward_trips"),
        F.count_if(F.col("payment_type_id") == 0).alias("missing_block_trips"),
        _money_sum("total_amount").alias("revenue"),
    )


def rolling_seven_day_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips with a trailing seven-day total, days without trips included.

    Each day's count is added to itself and the six following days (an
    explode of seven offsets) and summed by day, so the total needs no
    ordered window over the whole calendar in one task. The calendar spans
    the first to the last pickup date.
    """
    daily = _fact(spark, root).groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    daily = store_rows(daily, "daily-trips")  # three uses of one row per day
    bounds = daily.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("pickup_date"))
    offsets = daily.select("pickup_date", "trips", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_offset"))
    spread_days = offsets.select(F.date_add("pickup_date", F.col("_offset")).alias("pickup_date"), "trips")
    trailing = spread_days.groupBy("pickup_date").agg(F.sum("trips").alias("trips_7d"))
    out = calendar.join(daily, "pickup_date", "left").join(trailing, "pickup_date", "left")
    return out.select(
        "pickup_date",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("trips_7d", F.lit(0)).cast("long").alias("trips_7d"),
    )


def month_over_month_zone_growth(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone and month against the previous calendar month."""
    monthly = _fact(spark, root).groupBy("pickup_location_id", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    # Each count goes to its own month and, as the previous one, to the next.
    zero = F.lit(0).cast("long")
    own = F.struct(F.col("pickup_month").cast("date").alias("pickup_month"), "trips", zero.alias("prev_month_trips"))
    later = F.struct(F.add_months("pickup_month", 1).alias("pickup_month"), zero.alias("trips"), F.col("trips").alias("prev_month_trips"))
    both = monthly.select("pickup_location_id", F.inline(F.array(own, later)))
    joined = both.groupBy("pickup_location_id", "pickup_month").agg(F.sum("trips").alias("trips"), F.sum("prev_month_trips").alias("prev_month_trips")).where("trips > 0")
    prev_trips = F.col("prev_month_trips")
    return joined.select(
        "pickup_location_id",
        "pickup_month",
        "trips",
        prev_trips.alias("prev_month_trips"),
        F.when(prev_trips != 0, (F.col("trips") - prev_trips) / prev_trips * F.lit(100.0)).alias("growth_pct"),
    )


# ---------------------------------------------------------------- rankings


def top_zone_pairs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup-to-dropoff zone pairs with zone names and mean fare."""
    pairs = _fact(spark, root).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _money_mean("fare_amount").alias("avg_fare"),
        F.first("pickup_zone_name", ignorenulls=True).alias("pickup_zone_name"),
        F.first("dropoff_zone_name", ignorenulls=True).alias("dropoff_zone_name"),
    )
    order = [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone_name",
        "dropoff_zone_name",
        "trips",
        "avg_fare",
    )


def top_pickup_zones_per_borough(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` busiest pickup zones within each pickup borough."""
    fact = _fact(spark, root).where(F.col("pickup_borough").isNotNull())
    zones = fact.groupBy("pickup_borough", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.first("pickup_zone_name", ignorenulls=True).alias("zone_name"),
    )
    borough = Window.partitionBy("pickup_borough")
    ranked = zones.withColumn(
        "rank",
        F.row_number().over(borough.orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())).cast("int"),
    ).withColumn("share_of_borough", F.col("trips") / F.sum("trips").over(borough))
    return ranked.where(F.col("rank") <= n).select(
        "pickup_borough", "rank", "pickup_location_id", "zone_name", "trips", "share_of_borough"
    )


# ---------------------------------------------------------------- by code


def tip_percentage_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Tip percentage mean and exact median by decoded payment type."""
    fact = _fact(spark, root)
    stats = fact.groupBy("payment_type_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("tip_percentage").alias("tipped_base_trips"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )
    medians = exact_medians(fact, {"tip_percentage": "tip_percentage"}, by=["payment_type_desc"])
    joined = join_on_keys(stats, medians, ["payment_type_desc"], "left")
    return joined.select(
        "payment_type_desc", "trips", "tipped_base_trips", "avg_tip_percentage", "median_tip_percentage"
    )


def rate_code_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fare and distance statistics per decoded rate code."""
    fact = _fact(spark, root)
    return fact.groupBy("rate_code_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        _money_mean("fare_amount").alias("avg_fare"),
        F.avg("trip_distance_miles").alias("avg_distance_miles"),
    )


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Plausible trips by passenger count (NULL its own group) with shares."""
    counts = _fact(spark, root).groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trip durations in five-minute buckets, the last bucket open from 60 minutes."""
    minutes = F.col("trip_duration_minutes")
    bucket = F.when(minutes >= 60, F.lit(60)).otherwise(F.floor(minutes / 5) * 5).cast("int")
    hist = _fact(spark, root).groupBy(bucket.alias("bucket_start_minutes")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("average_speed_mph").alias("avg_speed_mph")
    )
    return hist.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, how often staged trips were held in the vehicle before sending."""
    staged = TripModel(spark, root).staged()
    flag = F.col("is_store_and_forward")
    out = staged.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(flag).alias("held"),
        F.count_if(~flag).alias("not_held"),
        F.count_if(flag.isNull()).alias("unknown"),
    )
    known = F.col("held") + F.col("not_held")
    return out.withColumn("held_share", F.when(known > 0, F.col("held") / known))


# ---------------------------------------------------------------- zones


def airport_trips_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips from and to airport zones with mean total, duration and fees collected.

    Each fact row yields at most two (zone, direction) rows, produced by one
    projection and an explode, so the fact is scanned once.
    """
    fact = _fact(spark, root)
    roles = F.array(
        F.when(
            F.col("pickup_service_zone").isin(AIRPORT_SERVICE_ZONES),
            F.struct(F.col("pickup_location_id").alias("location_id"), F.lit("from").alias("direction"), F.col("pickup_zone_name").alias("zone_name")),
        ),
        F.when(
            F.col("dropoff_service_zone").isin(AIRPORT_SERVICE_ZONES),
            F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit("to").alias("direction"), F.col("dropoff_zone_name").alias("zone_name")),
        ),
    )
    legs = fact.select(
        F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("leg"),
        "total_amount",
        "trip_duration_minutes",
        "airport_fee_amount",
    )
    return legs.groupBy(F.col("leg.location_id").alias("location_id"), F.col("leg.direction").alias("direction")).agg(
        F.first("leg.zone_name", ignorenulls=True).alias("zone_name"),
        F.count(F.lit(1)).alias("trips"),
        _money_mean("total_amount").alias("avg_total"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        _money_sum("airport_fee_amount").alias("airport_fees"),
    )


def unknown_zone_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of plausible trips starting or ending in a non-geographic zone."""
    fact = _fact(spark, root)
    pu = F.col("pickup_is_known_zone") == F.lit(False)
    do = F.col("dropoff_is_known_zone") == F.lit(False)
    out = fact.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(pu).alias("unknown_pickup"),
        F.count_if(do).alias("unknown_dropoff"),
        F.count_if(pu | do).alias("unknown_either"),
    )
    return out.withColumn("unknown_either_share", F.col("unknown_either") / F.col("trips"))


def zones_without_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Known zones with no plausible pickup in a covered month (2026-01 to 2026-05)."""
    model = TripModel(spark, root)
    covered = F.sequence(F.lit("2026-01-01").cast("date"), F.lit("2026-05-01").cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = model.dim().where(F.col("is_known_zone")).select(
        F.explode(covered).alias("pickup_month"), "location_id", "zone_name", "borough"
    )
    seen = (
        model.fact()
        .select("pickup_location_id", month_start("pickup_datetime").alias("pickup_month"))
        .where(F.col("pickup_month").between(F.lit("2026-01-01").cast("date"), F.lit("2026-05-01").cast("date")))
        .distinct()
    )
    missing = grid.join(
        seen,
        (grid.location_id == seen.pickup_location_id) & (grid.pickup_month == seen.pickup_month),
        "left_anti",
    )
    return missing.select("pickup_month", "location_id", "zone_name", "borough")


# ---------------------------------------------------------------- trip lists


def speed_outlier_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips averaging more than 100 mph, each as often as it occurs."""
    return _fact(spark, root).where(F.col("average_speed_mph") > 100).select(
        "trip_id", "pickup_datetime", "dropoff_datetime", "trip_distance_miles", "trip_duration_minutes", "average_speed_mph"
    )


def non_positive_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips whose fare is zero or negative."""
    return _fact(spark, root).where(F.col("fare_amount") <= 0).select(
        "trip_id", "fare_amount", "total_amount", "payment_type_desc", "tip_percentage"
    )


def fare_per_mile_by_zone_pair(spark: SparkSession, root: str) -> DataFrame:
    """Median fare per mile and per minute of each pickup-to-dropoff pair, to spot mis-metered routes."""
    pair = ["pickup_location_id", "dropoff_location_id"]
    fact = _fact(spark, root)
    fare, minutes = F.col("fare_amount").cast("double"), F.col("trip_duration_minutes")
    rates = fact.select(*pair, (fare / F.col("trip_distance_miles")).alias("mile"), F.when(minutes != 0, fare / minutes).alias("minute"))
    medians = exact_medians(rates, {"mile": "mile", "minute": "minute"}, pair)
    names = [F.first(c, ignorenulls=True).alias(c) for c in ("pickup_zone_name", "dropoff_zone_name")]
    trips = fact.groupBy(*pair).agg(*names, F.count(F.lit(1)).alias("trips"))
    return join_on_keys(trips, medians, pair).select(
        *pair, "pickup_zone_name", "dropoff_zone_name", "trips", F.col("median_mile").alias("fare_per_mile"), F.col("median_minute").alias("fare_per_minute")
    )


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most trips under way at one moment, and the first such moment.

    A trip over midnight counts on each of its days. Starts and ends are added up per moment
    first, so a day's running total has at most one row for each of its moments.
    """
    last_day = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    days = _fact(spark, root).select("pickup_datetime", "dropoff_datetime", F.explode(F.sequence(F.to_date("pickup_datetime"), last_day)).alias("trip_date"))
    midnight, next_midnight = F.col("trip_date").cast("timestamp_ntz"), F.date_add("trip_date", 1).cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup_datetime", midnight).alias("moment"), F.lit(1).alias("step"))
    ends = F.struct(F.least("dropoff_datetime", next_midnight).alias("moment"), F.lit(-1).alias("step"))
    moments = days.select("trip_date", F.inline(F.array(begins, ends))).groupBy("trip_date", "moment").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("trip_date").orderBy("moment"))
    totals = moments.select("trip_date", "moment", running.alias("n")).groupBy("trip_date", "n").agg(F.min("moment").alias("moment"))
    return totals.groupBy("trip_date").agg(F.max("n").alias("peak_trips"), F.max_by("moment", "n").alias("peak_start"))


def vendor_clock_drift(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Per vendor and month, the share of staged trips that begin and end on whole minutes, to spot meters that round.

    An exact clock gives about one in sixty for either time.
    """
    staged = TripModel(spark, root).staged()
    # Seconds with their fractions.
    start, end = (F.extract(F.lit("SECOND"), F.col(t)) == 0 for t in ("pickup_datetime", "dropoff_datetime"))
    counts = conditional_counts({"whole_minute_pickups": start, "whole_minute_dropoffs": end, "whole_minute_trips": start & end})
    months = staged.groupBy("vendor_id", month_start("pickup_datetime").alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"), *counts)
    return months.withColumn("whole_minute_share", F.col("whole_minute_trips") / F.col("trips"))


def airport_fee_gaps(spark: SparkSession, root: str | TripSource) -> DataFrame:
    """Per vendor and month, airport pickups without an airport fee, to find fees not charged or not reported."""
    fact = TripModel(spark, root).fact().where("pickup_service_zone = 'Airports'")
    fee = F.col("airport_fee_amount")
    counts = conditional_counts({"unreported_fees": fee.isNull(), "zero_fees": fee == 0})
    months = fact.groupBy("vendor_id", month_start("pickup_datetime").alias("pickup_month")).agg(F.count(F.lit(1)).alias("airport_pickups"), *counts)
    return months.withColumn("gap_share", (F.col("unreported_fees") + F.col("zero_fees")) / F.col("airport_pickups"))
