"""Reference SQL (DuckDB dialect) stating what the trip queries return.

Each constant is a complete query over the views ``yellow_tripdata``,
``yellow_tripdata_legacy``, ``taxi_zone_lookup``, ``earlier_zone_lookup`` and the monthly deliveries. The tests compare every
Spark query that has one with its result.
"""

# The raw source: both layouts aligned by name, wider types, NULL-filled.
_RAW = """
raw AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
    FROM yellow_tripdata
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee AS Airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee
    FROM yellow_tripdata_legacy
)"""

_STG = """
stg AS (
    SELECT
        md5(concat_ws('|', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                      PULocationID, DOLocationID, trip_distance, total_amount)) AS trip_id,
        CAST(VendorID AS INTEGER) AS vendor_id,
        CAST(RatecodeID AS INTEGER) AS rate_code_id,
        CAST(payment_type AS INTEGER) AS payment_type_id,
        CAST(PULocationID AS INTEGER) AS pickup_location_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        CAST(passenger_count AS INTEGER) AS passenger_count,
        CAST(trip_distance AS DOUBLE) AS trip_distance_miles,
        CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_store_and_forward,
        CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount,
        CAST(extra AS DECIMAL(10,2)) AS extra_amount,
        CAST(mta_tax AS DECIMAL(10,2)) AS mta_tax_amount,
        CAST(tip_amount AS DECIMAL(10,2)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(10,2)) AS tolls_amount,
        CAST(improvement_surcharge AS DECIMAL(10,2)) AS improvement_surcharge_amount,
        CAST(congestion_surcharge AS DECIMAL(10,2)) AS congestion_surcharge_amount,
        CAST(Airport_fee AS DECIMAL(10,2)) AS airport_fee_amount,
        CAST(cbd_congestion_fee AS DECIMAL(10,2)) AS cbd_congestion_fee_amount,
        CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
        CASE CAST(payment_type AS INTEGER)
            WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown'
        END AS payment_type_desc,
        CASE CAST(RatecodeID AS INTEGER)
            WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'Unknown'
        END AS rate_code_desc
    FROM raw
)"""

_ZONES = """
zones AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('N/A', 'Unknown') THEN 'Unknown' ELSE Borough END AS borough,
           CASE WHEN Zone IN ('N/A', 'Unknown') THEN 'Unknown' ELSE Zone END AS zone_name,
           CASE WHEN service_zone IN ('N/A', 'Unknown') THEN 'Unknown' ELSE service_zone END AS service_zone,
           LocationID NOT IN (264, 265) AS is_known_zone
    FROM taxi_zone_lookup
)"""

_INT = """
plausible AS (
    SELECT * FROM stg
    WHERE dropoff_datetime > pickup_datetime
      AND total_amount >= 0
      AND trip_distance_miles > 0
      AND pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
)"""

_ENRICHED = """
enriched AS (
    SELECT p.*,
           pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
           pz.service_zone AS pickup_service_zone, pz.is_known_zone AS pickup_is_known_zone,
           dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
           dz.service_zone AS dropoff_service_zone, dz.is_known_zone AS dropoff_is_known_zone
    FROM plausible p
    LEFT JOIN zones pz ON p.pickup_location_id = pz.location_id
    LEFT JOIN zones dz ON p.dropoff_location_id = dz.location_id
)"""

_FACT = """
fact AS (
    SELECT *,
           CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60.0
               AS trip_duration_minutes,
           trip_distance_miles
               / NULLIF(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 3600.0, 0)
               AS average_speed_mph,
           CASE WHEN fare_amount > 0
                THEN round(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) * 100, 2) END
               AS tip_percentage
    FROM enriched
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_MODEL = _with(_RAW, _STG, _ZONES, _INT, _ENRICHED, _FACT)

READ_TRIP_SOURCE_SQL = _with(_RAW) + "SELECT * FROM raw"
LOAD_ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zone_lookup"
STG_YELLOW_TRIPS_SQL = _with(_RAW, _STG) + "SELECT * FROM stg"
STG_TAXI_ZONES_SQL = _with(_ZONES) + "SELECT * FROM zones"
INT_YELLOW_TRIPS_SQL = _with(_RAW, _STG, _INT) + "SELECT * FROM plausible"
INT_YELLOW_TRIPS_ZONE_ENRICHED_SQL = _with(_RAW, _STG, _ZONES, _INT, _ENRICHED) + "SELECT * FROM enriched"
FCT_YELLOW_TRIPS_SQL = _MODEL + "SELECT * FROM fact"
DIM_TAXI_ZONES_SQL = STG_TAXI_ZONES_SQL

TRIPS_BY_PICKUP_BOROUGH_SQL = _MODEL + """
SELECT pickup_borough, count(*) AS trips, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       avg(average_speed_mph) AS avg_speed_mph
FROM fact GROUP BY pickup_borough"""

MONTHLY_REVENUE_BY_BOROUGH_SQL = _MODEL + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, pickup_borough, count(*) AS trips,
       CAST(coalesce(sum(fare_amount), 0) AS DECIMAL(20,2)) AS fare_revenue,
       CAST(coalesce(sum(tip_amount), 0) AS DECIMAL(20,2)) AS tip_revenue,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY 1, 2"""

DAILY_TRIP_COUNTS_SQL = _MODEL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(trip_distance_miles) AS distance_miles,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY 1"""

HOURLY_PICKUPS_BY_ZONE_SQL = _MODEL + """
SELECT pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM fact GROUP BY 1, 2"""

TOP_ZONE_PAIRS_SQL = _MODEL + """
, pairs AS (
    SELECT pickup_location_id, dropoff_location_id, any_value(pickup_zone_name) AS pickup_zone_name,
           any_value(dropoff_zone_name) AS dropoff_zone_name, count(*) AS trips,
           avg(CAST(fare_amount AS DOUBLE)) AS avg_fare
    FROM fact GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank,
       pickup_location_id, dropoff_location_id, pickup_zone_name, dropoff_zone_name, trips, avg_fare
FROM pairs ORDER BY rank LIMIT 20"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = _MODEL + """
, z AS (
    SELECT pickup_borough, pickup_location_id, any_value(pickup_zone_name) AS zone_name, count(*) AS trips
    FROM fact WHERE pickup_borough IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC, pickup_location_id) AS INTEGER) AS rank,
           trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share_of_borough
    FROM z
)
SELECT pickup_borough, rank, pickup_location_id, zone_name, trips, share_of_borough FROM r WHERE rank <= 5"""

PAYMENT_MIX_BY_MONTH_SQL = _MODEL + """
, m AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, payment_type_desc, count(*) AS trips
    FROM fact GROUP BY 1, 2
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share FROM m"""

TIP_PERCENTAGE_BY_PAYMENT_TYPE_SQL = _MODEL + """
SELECT payment_type_desc, count(*) AS trips, count(tip_percentage) AS tipped_base_trips,
       avg(tip_percentage) AS avg_tip_percentage,
       CAST(quantile_cont(tip_percentage, 0.5) AS DOUBLE) AS median_tip_percentage
FROM fact GROUP BY 1"""

AIRPORT_TRIPS_SUMMARY_SQL = _MODEL + """
, legs AS (
    SELECT pickup_location_id AS location_id, 'from' AS direction, pickup_zone_name AS zone_name,
           total_amount, trip_duration_minutes, airport_fee_amount
    FROM fact WHERE pickup_service_zone IN ('Airports', 'EWR')
    UNION ALL
    SELECT dropoff_location_id, 'to', dropoff_zone_name, total_amount, trip_duration_minutes, airport_fee_amount
    FROM fact WHERE dropoff_service_zone IN ('Airports', 'EWR')
)
SELECT location_id, direction, any_value(zone_name) AS zone_name, count(*) AS trips,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total, avg(trip_duration_minutes) AS avg_duration_minutes,
       CAST(coalesce(sum(airport_fee_amount), 0) AS DECIMAL(20,2)) AS airport_fees
FROM legs GROUP BY 1, 2"""

VENDOR_MONTH_SUMMARY_SQL = _MODEL + """
SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE is_store_and_forward) AS store_and_forward_trips,
       count(*) FILTER (WHERE payment_type_id = 0) AS missing_block_trips,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY 1, 2"""

RATE_CODE_FARE_SUMMARY_SQL = _MODEL + """
SELECT rate_code_desc, count(*) AS trips, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare, avg(trip_distance_miles) AS avg_distance_miles
FROM fact GROUP BY 1"""

BOROUGH_FLOW_MATRIX_SQL = _MODEL + """
, f AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(trip_duration_minutes) AS avg_duration_minutes
    FROM fact GROUP BY 1, 2
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share_of_pickup_borough FROM f"""

DURATION_HISTOGRAM_SQL = _MODEL + """
, h AS (
    SELECT CAST(CASE WHEN trip_duration_minutes >= 60 THEN 60 ELSE 5 * floor(trip_duration_minutes / 5) END AS INTEGER)
               AS bucket_start_minutes,
           count(*) AS trips, avg(average_speed_mph) AS avg_speed_mph
    FROM fact GROUP BY 1
)
SELECT *, trips / sum(trips) OVER () AS share FROM h"""

SPEED_OUTLIER_TRIPS_SQL = _MODEL + """
SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance_miles, trip_duration_minutes, average_speed_mph
FROM fact WHERE average_speed_mph > 100"""

NON_POSITIVE_FARE_TRIPS_SQL = _MODEL + """
SELECT trip_id, fare_amount, total_amount, payment_type_desc, tip_percentage FROM fact WHERE fare_amount <= 0"""

STORE_AND_FORWARD_SHARE_SQL = _with(_RAW, _STG) + """
SELECT vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE is_store_and_forward) AS held,
       count(*) FILTER (WHERE NOT is_store_and_forward) AS not_held,
       count(*) FILTER (WHERE is_store_and_forward IS NULL) AS unknown,
       CASE WHEN count(is_store_and_forward) > 0
            THEN count(*) FILTER (WHERE is_store_and_forward) / count(is_store_and_forward) END AS held_share
FROM stg GROUP BY 1"""

PASSENGER_COUNT_DISTRIBUTION_SQL = _MODEL + """
, p AS (SELECT passenger_count, count(*) AS trips FROM fact GROUP BY 1)
SELECT *, trips / sum(trips) OVER () AS share FROM p"""

ZONES_WITHOUT_PICKUPS_SQL = _MODEL + """
, months AS (
    SELECT CAST(m AS DATE) AS pickup_month
    FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) t(m)
)
SELECT months.pickup_month, z.location_id, z.zone_name, z.borough
FROM months, zones z
WHERE z.is_known_zone
  AND NOT EXISTS (
      SELECT 1 FROM fact f
      WHERE f.pickup_location_id = z.location_id
        AND CAST(date_trunc('month', f.pickup_datetime) AS DATE) = months.pickup_month)"""

ROLLING_SEVEN_DAY_TRIPS_SQL = _MODEL + """
, d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM fact GROUP BY 1)
, cal AS (
    SELECT CAST(x AS DATE) AS pickup_date
    FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM d) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(x)
)
SELECT cal.pickup_date, coalesce(d.trips, 0) AS trips,
       (SELECT coalesce(sum(d2.trips), 0) FROM d d2
        WHERE d2.pickup_date BETWEEN cal.pickup_date - INTERVAL 6 DAY AND cal.pickup_date) AS trips_7d
FROM cal LEFT JOIN d USING (pickup_date)"""

MONTH_OVER_MONTH_ZONE_GROWTH_SQL = _MODEL + """
, m AS (
    SELECT pickup_location_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips
    FROM fact GROUP BY 1, 2
)
SELECT a.pickup_location_id, a.pickup_month, a.trips, coalesce(b.trips, 0) AS prev_month_trips,
       CASE WHEN coalesce(b.trips, 0) <> 0 THEN (a.trips - b.trips) / b.trips * 100.0 END AS growth_pct
FROM m a LEFT JOIN m b
  ON a.pickup_location_id = b.pickup_location_id AND b.pickup_month = CAST(a.pickup_month - INTERVAL 1 MONTH AS DATE)"""

UNKNOWN_ZONE_SHARE_SQL = _MODEL + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_is_known_zone = false) AS unknown_pickup,
       count(*) FILTER (WHERE dropoff_is_known_zone = false) AS unknown_dropoff,
       count(*) FILTER (WHERE pickup_is_known_zone = false OR dropoff_is_known_zone = false) AS unknown_either,
       count(*) FILTER (WHERE pickup_is_known_zone = false OR dropoff_is_known_zone = false) / count(*)
           AS unknown_either_share
FROM fact GROUP BY 1"""

CHECK_UNIQUE_TRIP_ID_SQL = _with(_RAW, _STG) + """
SELECT trip_id, count(*) AS n_records FROM stg WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_STAGED_SQL = _with(_RAW, _STG) + """
SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS null_rows FROM stg
UNION ALL SELECT 'vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM stg
UNION ALL SELECT 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg
UNION ALL SELECT 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM stg
UNION ALL SELECT 'pickup_location_id', count(*) FILTER (WHERE pickup_location_id IS NULL) FROM stg
UNION ALL SELECT 'dropoff_location_id', count(*) FILTER (WHERE dropoff_location_id IS NULL) FROM stg"""

CHECK_VENDOR_ACCEPTED_VALUES_SQL = _with(_RAW, _STG) + """
SELECT vendor_id, count(*) AS n_records FROM stg
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 6, 7) GROUP BY 1"""

CHECK_RAW_PLAUSIBILITY_SQL = _with(_RAW, _STG) + """
SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance_miles, total_amount FROM stg
WHERE dropoff_datetime <= pickup_datetime OR total_amount < 0 OR pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'"""

CHECK_CLEAN_PLAUSIBILITY_SQL = _with(_RAW, _STG, _INT) + """
SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance_miles, total_amount FROM plausible
WHERE dropoff_datetime <= pickup_datetime OR total_amount < 0 OR trip_distance_miles <= 0
   OR pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'"""

CHECK_TRIP_ZONE_RELATIONSHIPS_SQL = _with(_RAW, _STG, _ZONES) + """
SELECT 'pickup' AS role, pickup_location_id AS location_id, count(*) AS n_records FROM stg
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', dropoff_location_id, count(*) FROM stg
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 1, 2"""

CHECK_UNIQUE_LOCATION_ID_SQL = _with(_ZONES) + """
SELECT location_id, count(*) AS n_records FROM zones WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

# ---------------------------------------------------------------- profiles of the raw source

_KEY_TEXT = (
    "md5(concat_ws('|', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "PULocationID, DOLocationID, trip_distance, total_amount))"
)
_RAW_NAMES = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee"
)
# Raw columns outside the seven that describe a trip.
_NON_KEY_NAMES = [
    "passenger_count", "RatecodeID", "store_and_fwd_flag", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee",
]
_KEPT = (
    "coalesce(dropoff_datetime > pickup_datetime AND total_amount >= 0 AND trip_distance_miles > 0 "
    "AND pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00', false)"
)

PROFILE_KEY_SQL = _with(_RAW) + """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                                     PULocationID, DOLocationID, trip_distance, total_amount FROM raw))
           AS distinct_natural_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                                     PULocationID, DOLocationID, trip_distance, total_amount FROM raw))
           AS duplicate_rows,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM raw"""

PROFILE_NULL_PATTERNS_SQL = _with(_RAW) + """
SELECT passenger_count IS NULL AS passenger_count_null, RatecodeID IS NULL AS rate_code_null,
       store_and_fwd_flag IS NULL AS store_and_fwd_null, congestion_surcharge IS NULL AS congestion_surcharge_null,
       Airport_fee IS NULL AS airport_fee_null, CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(payment_type AS BIGINT) AS payment_type, count(*) AS trips
FROM raw GROUP BY ALL"""

RECONCILE_EXCLUSIONS_SQL = _with(_RAW, _STG) + f"""
, k AS (SELECT *, {_KEPT} AS kept FROM stg)
SELECT count(*) AS source_rows, count(*) FILTER (WHERE kept) AS kept_rows,
       count(*) FILTER (WHERE NOT kept) AS excluded_rows,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS source_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE kept), 0) AS DECIMAL(20,2)) AS kept_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT kept), 0) AS DECIMAL(20,2)) AS excluded_revenue,
       count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) AS reversed_time,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE trip_distance_miles <= 0) AS non_positive_distance,
       count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2009-01-01 00:00:00') AS pre_2009_pickup,
       count(*) FILTER (WHERE dropoff_datetime IS NULL OR pickup_datetime IS NULL OR total_amount IS NULL
                           OR trip_distance_miles IS NULL) AS null_operand
FROM k"""

PROFILE_METRIC_OUTLIERS_SQL = _MODEL + """
SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE average_speed_mph > 100) AS over_100_mph,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE average_speed_mph > 100) / count(*) END AS over_100_mph_share,
       count(*) FILTER (WHERE fare_amount <= 0) AS non_positive_fare,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fare_amount <= 0) / count(*) END AS non_positive_fare_share
FROM fact"""

# ---------------------------------------------------------------- audits

_RULE_FLAGS = f"""
, flags AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           dropoff_datetime <= pickup_datetime AS reversed_time,
           total_amount < 0 AS negative_total,
           trip_distance_miles <= 0 AS non_positive_distance,
           pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' AS pre_2009_pickup,
           NOT {_KEPT} AS excluded
    FROM stg
), g AS (
    SELECT pickup_month, false AS all_months, count(*) AS rows,
           count(*) FILTER (WHERE reversed_time) AS reversed_time,
           count(*) FILTER (WHERE negative_total) AS negative_total,
           count(*) FILTER (WHERE non_positive_distance) AS non_positive_distance,
           count(*) FILTER (WHERE pre_2009_pickup) AS pre_2009_pickup,
           count(*) FILTER (WHERE excluded) AS excluded
    FROM flags GROUP BY pickup_month
    UNION ALL
    SELECT NULL, true, count(*),
           count(*) FILTER (WHERE reversed_time), count(*) FILTER (WHERE negative_total),
           count(*) FILTER (WHERE non_positive_distance), count(*) FILTER (WHERE pre_2009_pickup),
           count(*) FILTER (WHERE excluded)
    FROM flags
)"""

EXCLUSIONS_BY_MONTH_AND_RULE_SQL = _with(_RAW, _STG) + _RULE_FLAGS[1:] + "\n" + "\nUNION ALL\n".join(
    f"SELECT pickup_month, all_months, '{r}' AS rule, rows, {r} AS failing_rows FROM g"
    for r in ("reversed_time", "negative_total", "non_positive_distance", "pre_2009_pickup", "excluded")
)

OUT_OF_COVERAGE_PICKUPS_SQL = _with(_RAW, _STG) + f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE {_KEPT}) AS kept_trips
FROM stg
WHERE pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' OR pickup_datetime >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY 1"""

_VERSIONS = f"""
, versions AS (
    SELECT {_KEY_TEXT} AS trip_id, {_RAW_NAMES}, count(*) AS n_copies FROM raw GROUP BY ALL
)"""

DEDUPE_RAW_TRIPS_SQL = _with(_RAW) + _VERSIONS[1:] + f"\nSELECT {_RAW_NAMES}, trip_id, n_copies FROM versions"

DUPLICATE_NATURAL_KEYS_SQL = _with(_RAW) + _VERSIONS[1:] + """
SELECT trip_id, CAST(sum(n_copies) AS BIGINT) AS n_records, count(*) AS n_versions
FROM versions GROUP BY trip_id HAVING sum(n_copies) > 1"""

CONFLICTING_TRIP_VERSIONS_SQL = (
    _with(_RAW)
    + _VERSIONS[1:]
    + """
, multi AS (SELECT trip_id FROM versions GROUP BY trip_id HAVING count(*) > 1)
"""
    + "\nUNION ALL\n".join(
        f"SELECT trip_id, '{c}' AS column_name, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_values "
        f"FROM versions WHERE trip_id IN (SELECT trip_id FROM multi) GROUP BY trip_id "
        f"HAVING count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1"
        for c in _NON_KEY_NAMES
    )
)

REDELIVERED_TRIPS_SQL = f"""
WITH cur AS (SELECT {_KEY_TEXT} AS trip_id, count(*) AS n FROM yellow_tripdata GROUP BY 1),
     leg AS (SELECT {_KEY_TEXT} AS trip_id, count(*) AS n FROM yellow_tripdata_legacy GROUP BY 1)
SELECT cur.trip_id, cur.n AS rows_current, leg.n AS rows_legacy FROM cur JOIN leg USING (trip_id)"""

QUARANTINE_EXCLUDED_TRIPS_SQL = _with(_RAW, _STG) + f"""
SELECT *,
       list_concat(
           CASE WHEN dropoff_datetime <= pickup_datetime THEN ['reversed_time'] ELSE CAST([] AS VARCHAR[]) END,
           CASE WHEN total_amount < 0 THEN ['negative_total'] ELSE CAST([] AS VARCHAR[]) END,
           CASE WHEN trip_distance_miles <= 0 THEN ['non_positive_distance'] ELSE CAST([] AS VARCHAR[]) END,
           CASE WHEN pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' THEN ['pre_2009_pickup']
                ELSE CAST([] AS VARCHAR[]) END,
           CASE WHEN dropoff_datetime IS NULL OR pickup_datetime IS NULL OR total_amount IS NULL
                     OR trip_distance_miles IS NULL THEN ['null_operand'] ELSE CAST([] AS VARCHAR[]) END
       ) AS reasons
FROM stg WHERE NOT {_KEPT}"""

VENDOR_EXCLUSION_SCORECARD_SQL = _with(_RAW, _STG) + f"""
SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS rows,
       count(*) FILTER (WHERE dropoff_datetime <= pickup_datetime) / count(*) AS reversed_time_share,
       count(*) FILTER (WHERE total_amount < 0) / count(*) AS negative_total_share,
       count(*) FILTER (WHERE trip_distance_miles <= 0) / count(*) AS non_positive_distance_share,
       count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2009-01-01 00:00:00') / count(*) AS pre_2009_pickup_share,
       count(*) FILTER (WHERE payment_type_id = 0) / count(*) AS missing_block_share,
       count(*) FILTER (WHERE NOT {_KEPT}) / count(*) AS excluded_share
FROM stg GROUP BY 1, 2"""

EXCLUDED_REVENUE_BY_RULE_SQL = _with(_RAW, _STG) + f"""
, f AS (
    SELECT total_amount,
           dropoff_datetime <= pickup_datetime AS reversed_time,
           total_amount < 0 AS negative_total,
           trip_distance_miles <= 0 AS non_positive_distance,
           pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' AS pre_2009_pickup,
           dropoff_datetime IS NULL OR pickup_datetime IS NULL OR total_amount IS NULL
               OR trip_distance_miles IS NULL AS null_operand,
           NOT {_KEPT} AS excluded
    FROM stg
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {r}) AS rows, "
    f"CAST(coalesce(sum(total_amount) FILTER (WHERE {r}), 0) AS DECIMAL(20,2)) AS revenue FROM f"
    for r in ("reversed_time", "negative_total", "non_positive_distance", "pre_2009_pickup", "null_operand", "excluded")
)

CHECK_ZONE_ACCEPTED_VALUES_SQL = _with(_RAW, _STG, _ZONES, _INT, _ENRICHED) + """
SELECT 'stg_taxi_zones' AS relation, 'borough' AS column_name, borough AS value, count(*) AS n_records FROM zones
WHERE borough IS NOT NULL AND borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown')
GROUP BY 1, 2, 3
UNION ALL
SELECT 'stg_taxi_zones', 'service_zone', service_zone, count(*) FROM zones
WHERE service_zone IS NOT NULL AND service_zone NOT IN ('Yellow Zone', 'Boro Zone', 'Airports', 'EWR', 'Unknown')
GROUP BY 1, 2, 3
UNION ALL
SELECT 'int_yellow_trips_zone_enriched', 'pickup_borough', pickup_borough, count(*) FROM enriched
WHERE pickup_borough IS NOT NULL AND pickup_borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown')
GROUP BY 1, 2, 3
UNION ALL
SELECT 'int_yellow_trips_zone_enriched', 'dropoff_borough', dropoff_borough, count(*) FROM enriched
WHERE dropoff_borough IS NOT NULL AND dropoff_borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown')
GROUP BY 1, 2, 3"""

# ---------------------------------------------------------------- storage and streams

PUBLISH_FACT_BY_MONTH_SQL = _MODEL + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips FROM fact GROUP BY 1"""

STREAM_HOURLY_ZONE_COUNTS_SQL = _MODEL + """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_location_id, count(*) AS trips FROM fact GROUP BY 1, 2"""

WRITE_FILE_SAMPLES_SQL = """
SELECT 'yellow_tripdata.parquet' AS file_name, least(count(*), 10000) AS sample_rows FROM yellow_tripdata
UNION ALL
SELECT 'yellow_tripdata_legacy.parquet', least(count(*), 10000) FROM yellow_tripdata_legacy"""


def _fact_over(branch: int, suffix: str) -> str:
    """The fact CTEs over one branch of the raw union (0 current, 1 older layout), names suffixed."""
    head, tail = _RAW.split("UNION ALL")
    if branch == 0:
        raw = head.replace("\nraw AS (", f"\nraw_{suffix} AS (").rstrip() + "\n)"
    else:
        raw = f"\nraw_{suffix} AS (\n" + tail
    stg = _STG.replace("\nstg AS (", f"\nstg_{suffix} AS (").replace("    FROM raw\n)", f"    FROM raw_{suffix}\n)")
    plausible = _INT.replace("\nplausible AS (", f"\nplausible_{suffix} AS (").replace("FROM stg\n", f"FROM stg_{suffix}\n")
    enriched = _ENRICHED.replace("\nenriched AS (", f"\nenriched_{suffix} AS (").replace(
        "FROM plausible p", f"FROM plausible_{suffix} p"
    )
    fact = _FACT.replace("\nfact AS (", f"\nfact_{suffix} AS (").replace("FROM enriched\n", f"FROM enriched_{suffix}\n")
    return ",".join([raw, stg, plausible, enriched, fact])


MERGE_BATCH_INTO_FACT_SQL = (
    "WITH"
    + _ZONES
    + ","
    + _fact_over(1, "start")
    + ","
    + _fact_over(0, "batch")
    + """
SELECT DISTINCT * FROM fact_batch
UNION ALL
(SELECT DISTINCT * FROM fact_start
 WHERE trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM fact_batch WHERE trip_id IS NOT NULL))"""
)

# ---------------------------------------------------------------- the 47-check report


def _check_report_sql() -> str:
    stg_cols = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    boroughs = "('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown')"
    services = "('Yellow Zone', 'Boro Zone', 'Airports', 'EWR', 'Unknown')"
    rows = []

    def add(relation, check, column, severity, failures_sql):
        col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
        rows.append(f"SELECT '{relation}' AS relation, '{check}' AS \"check\", {col} AS \"column\", "
                    f"'{severity}' AS severity, CAST(({failures_sql}) AS BIGINT) AS failures")

    def unique(rel, src, key):
        return f"SELECT count(*) FROM (SELECT {key} FROM {src} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"

    def nulls(src, c):
        return f"SELECT count(*) FROM {src} WHERE {c} IS NULL"

    def accepted(src, c, values):
        return f"SELECT count(DISTINCT {c}) FROM {src} WHERE {c} IS NOT NULL AND {c} NOT IN {values}"

    def orphans(src, fk, parent):
        return (f"SELECT count(*) FROM {src} WHERE {fk} IS NOT NULL AND {fk} NOT IN "
                f"(SELECT location_id FROM {parent} WHERE location_id IS NOT NULL)")

    add("yellow_tripdata", "column_set", None, "error", "SELECT 0")
    add("stg_yellow_trips", "unique", "trip_id", "error", unique("stg", "stg", "trip_id"))
    for c in stg_cols:
        add("stg_yellow_trips", "not_null", c, "error", nulls("stg", c))
    add("stg_yellow_trips", "accepted_values", "vendor_id", "warn", accepted("stg", "vendor_id", "(1, 2, 6, 7)"))
    add("stg_yellow_trips", "relationships", "pickup_location_id", "error", orphans("stg", "pickup_location_id", "zones"))
    add("stg_yellow_trips", "relationships", "dropoff_location_id", "error", orphans("stg", "dropoff_location_id", "zones"))
    add("stg_yellow_trips", "raw_plausibility", None, "warn",
        "SELECT count(*) FROM stg WHERE dropoff_datetime <= pickup_datetime OR total_amount < 0 "
        "OR pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'")
    add("stg_taxi_zones", "unique", "location_id", "error", unique("zones", "zones", "location_id"))
    for c in ("location_id", "borough", "zone_name", "service_zone", "is_known_zone"):
        add("stg_taxi_zones", "not_null", c, "error", nulls("zones", c))
    add("stg_taxi_zones", "accepted_values", "borough", "error", accepted("zones", "borough", boroughs))
    add("stg_taxi_zones", "accepted_values", "service_zone", "error", accepted("zones", "service_zone", services))
    add("int_yellow_trips", "unique", "trip_id", "error", unique("int", "plausible", "trip_id"))
    for c in ("trip_id", "pickup_datetime", "dropoff_datetime"):
        add("int_yellow_trips", "not_null", c, "error", nulls("plausible", c))
    add("int_yellow_trips", "clean_plausibility", None, "error",
        "SELECT count(*) FROM plausible WHERE dropoff_datetime <= pickup_datetime OR total_amount < 0 "
        "OR trip_distance_miles <= 0 OR pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'")
    add("int_yellow_trips_zone_enriched", "unique", "trip_id", "error", unique("e", "enriched", "trip_id"))
    for c in ("trip_id", "pickup_borough", "dropoff_borough", "pickup_zone_name", "dropoff_zone_name"):
        add("int_yellow_trips_zone_enriched", "not_null", c, "error", nulls("enriched", c))
    add("int_yellow_trips_zone_enriched", "accepted_values", "pickup_borough", "error", accepted("enriched", "pickup_borough", boroughs))
    add("int_yellow_trips_zone_enriched", "accepted_values", "dropoff_borough", "error", accepted("enriched", "dropoff_borough", boroughs))
    add("int_yellow_trips_derived_metrics", "unique", "trip_id", "error", unique("m", "fact", "trip_id"))
    for c in ("trip_id", "trip_duration_minutes", "average_speed_mph"):
        add("int_yellow_trips_derived_metrics", "not_null", c, "error", nulls("fact", c))
    add("fct_yellow_trips", "unique", "trip_id", "error", unique("f", "fact", "trip_id"))
    for c in ("trip_id", "pickup_location_id", "dropoff_location_id"):
        add("fct_yellow_trips", "not_null", c, "error", nulls("fact", c))
    add("fct_yellow_trips", "column_set", None, "error", "SELECT 0")
    add("fct_yellow_trips", "relationships", "pickup_location_id", "error", orphans("fact", "pickup_location_id", "zones"))
    add("fct_yellow_trips", "relationships", "dropoff_location_id", "error", orphans("fact", "dropoff_location_id", "zones"))
    add("dim_taxi_zones", "unique", "location_id", "error", unique("d", "zones", "location_id"))
    add("dim_taxi_zones", "not_null", "location_id", "error", nulls("zones", "location_id"))
    add("dim_taxi_zones", "column_set", None, "error", "SELECT 0")
    body = "\nUNION ALL\n".join(rows)
    return _MODEL + f"""
, report AS (
{body}
)
SELECT relation, "check", "column", severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM report"""


RUN_CHECKS_SQL = _check_report_sql()


# The earlier lookup holds from 2009 on, the present one from its revision on.
_LABELS = """
loads AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone_name, service_zone, 1 AS load FROM earlier_zone_lookup
    UNION ALL
    SELECT CAST(LocationID AS INTEGER), Borough, Zone, service_zone, 2 FROM taxi_zone_lookup
), cleaned AS (
    SELECT location_id, load,
           CASE WHEN borough IN ('N/A', 'Unknown') THEN 'Unknown' ELSE borough END AS borough,
           CASE WHEN zone_name IN ('N/A', 'Unknown') THEN 'Unknown' ELSE zone_name END AS zone_name,
           CASE WHEN service_zone IN ('N/A', 'Unknown') THEN 'Unknown' ELSE service_zone END AS service_zone
    FROM loads
), history AS (
    SELECT location_id, borough, zone_name, service_zone, location_id NOT IN (264, 265) AS is_known_zone,
           CASE min(load) WHEN 1 THEN DATE '2009-01-01' ELSE DATE '2026-03-01' END AS valid_from,
           CASE max(load) WHEN 1 THEN DATE '2026-03-01' END AS valid_to
    FROM cleaned GROUP BY location_id, borough, zone_name, service_zone
)"""

ZONE_HISTORY_SQL = _with(_LABELS) + "SELECT * FROM history"

TRIPS_WITH_LABELS_AT_PICKUP_SQL = _with(_RAW, _STG, _LABELS, _INT, """
enriched AS (
    SELECT p.*,
           pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
           pz.service_zone AS pickup_service_zone, pz.is_known_zone AS pickup_is_known_zone,
           dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
           dz.service_zone AS dropoff_service_zone, dz.is_known_zone AS dropoff_is_known_zone
    FROM plausible p
    LEFT JOIN history pz ON p.pickup_location_id = pz.location_id AND p.pickup_datetime >= pz.valid_from
                        AND p.pickup_datetime < coalesce(pz.valid_to, DATE '9999-01-01')
    LEFT JOIN history dz ON p.dropoff_location_id = dz.location_id AND p.pickup_datetime >= dz.valid_from
                        AND p.pickup_datetime < coalesce(dz.valid_to, DATE '9999-01-01')
)""", _FACT) + "SELECT * FROM fact"

NEXT_PICKUP_AFTER_DROPOFF_SQL = _with(_RAW, _STG, _INT) + """
, dropoffs AS (
    SELECT row_number() OVER () AS n, trip_id, vendor_id, dropoff_location_id, dropoff_datetime FROM plausible
), later AS (
    SELECT d.n, min(struct_pack(t := p.pickup_datetime, id := p.trip_id)) AS next
    FROM dropoffs d JOIN plausible p
      ON p.vendor_id = d.vendor_id AND p.pickup_location_id = d.dropoff_location_id
     AND p.pickup_datetime > d.dropoff_datetime AND p.pickup_datetime <= d.dropoff_datetime + INTERVAL 15 MINUTE
    GROUP BY d.n
)
SELECT trip_id, vendor_id, dropoff_location_id, dropoff_datetime, next.id AS next_trip_id, next.t AS next_pickup_datetime
FROM dropoffs LEFT JOIN later USING (n)"""

STREAM_VENDOR_SESSIONS_SQL = _with(_RAW, _STG, _INT) + """
, marked AS (
    SELECT vendor_id, pickup_location_id, pickup_datetime,
           coalesce(pickup_datetime > lag(pickup_datetime) OVER pickups + INTERVAL 30 MINUTE, true) AS begins
    FROM plausible WINDOW pickups AS (PARTITION BY vendor_id, pickup_location_id ORDER BY pickup_datetime)
), numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY vendor_id, pickup_location_id ORDER BY pickup_datetime) AS spell FROM marked
)
SELECT vendor_id, pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY vendor_id, pickup_location_id, spell"""

_MONTHS = ["2026_01", "2026_02", "2026_03", "2026_04", "2026_05"]


def _staged_deliveries(months: list[str]) -> str:
    """The staged trips of some deliveries, with the number of each row's delivery."""
    rows = " UNION ALL ".join(f"SELECT *, {i} AS delivery FROM trip_delivery_{m}" for i, m in enumerate(months, 1))
    return f"""
raw AS ({rows}),""" + _STG.replace("    FROM raw", "        , delivery\n    FROM raw")


_SAME_TRIP = " AND ".join(
    [
        *(f"o.{c} IS NOT DISTINCT FROM r.{c}" for c in ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance_miles")),
        *(
            f"o.{c} IS NOT DISTINCT FROM -r.{c}"
            for c in (
                "fare_amount", "extra_amount", "mta_tax_amount", "tip_amount", "tolls_amount", "improvement_surcharge_amount",
                "congestion_surcharge_amount", "airport_fee_amount", "cbd_congestion_fee_amount", "total_amount",
            )
        ),
    ]
)

NEGATIVE_TOTAL_REFUND_PAIRS_SQL = _with(_staged_deliveries(_MONTHS)) + f"""
, numbered AS (SELECT *, row_number() OVER () AS n FROM stg)
SELECT o.trip_id AS original_trip_id, r.trip_id AS refund_trip_id, any_value(o.vendor_id) AS vendor_id,
       any_value(o.pickup_datetime) AS pickup_datetime, any_value(o.total_amount) AS refunded_amount,
       count(DISTINCT o.n) AS original_rows, count(DISTINCT r.n) AS refund_rows
FROM numbered r JOIN numbered o ON r.total_amount < 0 AND {_SAME_TRIP}
GROUP BY 1, 2"""

STREAM_REFUND_MATCHES_SQL = _with(_staged_deliveries(_MONTHS)) + f"""
SELECT DISTINCT o.trip_id AS original_trip_id, r.trip_id AS refund_trip_id, o.vendor_id, o.pickup_datetime, o.total_amount AS refunded_amount
FROM stg r JOIN stg o ON r.total_amount < 0 AND o.delivery BETWEEN r.delivery - 1 AND r.delivery AND {_SAME_TRIP}"""

VENDOR_CLOCK_DRIFT_SQL = _with(_RAW, _STG) + """
, t AS (
    SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           pickup_datetime = date_trunc('minute', pickup_datetime) AS a, dropoff_datetime = date_trunc('minute', dropoff_datetime) AS b
    FROM stg
)
SELECT vendor_id, pickup_month, count(*) AS trips, count(*) FILTER (a) AS whole_minute_pickups,
       count(*) FILTER (b) AS whole_minute_dropoffs, count(*) FILTER (a AND b) AS whole_minute_trips,
       count(*) FILTER (a AND b) / count(*) AS whole_minute_share
FROM t GROUP BY 1, 2"""

AIRPORT_FEE_GAPS_SQL = _MODEL + """
SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS airport_pickups,
       count(*) FILTER (airport_fee_amount IS NULL) AS unreported_fees, count(*) FILTER (airport_fee_amount = 0) AS zero_fees,
       count(*) FILTER (coalesce(airport_fee_amount, 0) = 0) / count(*) AS gap_share
FROM fact WHERE pickup_service_zone = 'Airports' GROUP BY 1, 2"""

REVENUE_RESTATEMENTS_SQL = _with(_staged_deliveries(_MONTHS)) + """
, first_known AS (
    SELECT trip_id, any_value(pickup_datetime) AS pickup, any_value(total_amount) AS amount, min(delivery) AS since FROM stg GROUP BY trip_id
), known AS (
    SELECT CAST(make_date(2026, d.n, 1) AS DATE) AS known_month, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, amount, since = d.n AS new
    FROM first_known JOIN (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS n) d ON since <= d.n
)
SELECT known_month, pickup_month, count(*) AS trips, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(amount) FILTER (new), 0) AS DECIMAL(20,2)) AS revenue_change
FROM known GROUP BY 1, 2"""
