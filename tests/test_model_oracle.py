"""Every modelled relation and report equals its reference SQL at sf0.01."""

import pytest

from fareframe.plans import audit, deliveries, demand, marts, profiles, publishing, reports, sampling, sql, streams, suite, zones
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "read_trip_source": (marts.read_trip_source_job, sql.READ_TRIP_SOURCE_SQL),
    "load_zone_lookup": (marts.load_zone_lookup_job, sql.LOAD_ZONE_LOOKUP_SQL),
    "stg_yellow_trips": (marts.stg_yellow_trips, sql.STG_YELLOW_TRIPS_SQL),
    "stg_taxi_zones": (marts.stg_taxi_zones, sql.STG_TAXI_ZONES_SQL),
    "int_yellow_trips": (marts.int_yellow_trips, sql.INT_YELLOW_TRIPS_SQL),
    "int_yellow_trips_zone_enriched": (marts.int_yellow_trips_zone_enriched, sql.INT_YELLOW_TRIPS_ZONE_ENRICHED_SQL),
    "int_yellow_trips_derived_metrics": (marts.int_yellow_trips_derived_metrics, sql.FCT_YELLOW_TRIPS_SQL),
    "trips_by_pickup_borough": (reports.trips_by_pickup_borough, sql.TRIPS_BY_PICKUP_BOROUGH_SQL),
    "monthly_revenue_by_borough": (reports.monthly_revenue_by_borough, sql.MONTHLY_REVENUE_BY_BOROUGH_SQL),
    "daily_trip_counts": (reports.daily_trip_counts, sql.DAILY_TRIP_COUNTS_SQL),
    "hourly_pickups_by_zone": (reports.hourly_pickups_by_zone, sql.HOURLY_PICKUPS_BY_ZONE_SQL),
    "top_zone_pairs": (reports.top_zone_pairs, sql.TOP_ZONE_PAIRS_SQL),
    "top_pickup_zones_per_borough": (reports.top_pickup_zones_per_borough, sql.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    "payment_mix_by_month": (reports.payment_mix_by_month, sql.PAYMENT_MIX_BY_MONTH_SQL),
    "tip_percentage_by_payment_type": (reports.tip_percentage_by_payment_type, sql.TIP_PERCENTAGE_BY_PAYMENT_TYPE_SQL),
    "airport_trips_summary": (reports.airport_trips_summary, sql.AIRPORT_TRIPS_SUMMARY_SQL),
    "vendor_month_summary": (reports.vendor_month_summary, sql.VENDOR_MONTH_SUMMARY_SQL),
    "rate_code_fare_summary": (reports.rate_code_fare_summary, sql.RATE_CODE_FARE_SUMMARY_SQL),
    "borough_flow_matrix": (reports.borough_flow_matrix, sql.BOROUGH_FLOW_MATRIX_SQL),
    "duration_histogram": (reports.duration_histogram, sql.DURATION_HISTOGRAM_SQL),
    "speed_outlier_trips": (reports.speed_outlier_trips, sql.SPEED_OUTLIER_TRIPS_SQL),
    "non_positive_fare_trips": (reports.non_positive_fare_trips, sql.NON_POSITIVE_FARE_TRIPS_SQL),
    "store_and_forward_share": (reports.store_and_forward_share, sql.STORE_AND_FORWARD_SHARE_SQL),
    "passenger_count_distribution": (reports.passenger_count_distribution, sql.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "zones_without_pickups": (reports.zones_without_pickups, sql.ZONES_WITHOUT_PICKUPS_SQL),
    "rolling_seven_day_trips": (reports.rolling_seven_day_trips, sql.ROLLING_SEVEN_DAY_TRIPS_SQL),
    "month_over_month_zone_growth": (reports.month_over_month_zone_growth, sql.MONTH_OVER_MONTH_ZONE_GROWTH_SQL),
    "unknown_zone_share": (reports.unknown_zone_share, sql.UNKNOWN_ZONE_SHARE_SQL),
    "check_unique_trip_id": (suite.check_unique_trip_id, sql.CHECK_UNIQUE_TRIP_ID_SQL),
    "check_unique_location_id": (suite.check_unique_location_id, sql.CHECK_UNIQUE_LOCATION_ID_SQL),
    "check_not_null_staged": (suite.check_not_null_staged, sql.CHECK_NOT_NULL_STAGED_SQL),
    "check_vendor_accepted_values": (suite.check_vendor_accepted_values, sql.CHECK_VENDOR_ACCEPTED_VALUES_SQL),
    "check_raw_plausibility": (suite.check_raw_plausibility, sql.CHECK_RAW_PLAUSIBILITY_SQL),
    "check_clean_plausibility": (suite.check_clean_plausibility, sql.CHECK_CLEAN_PLAUSIBILITY_SQL),
    "check_trip_zone_relationships": (suite.check_trip_zone_relationships, sql.CHECK_TRIP_ZONE_RELATIONSHIPS_SQL),
    "check_zone_accepted_values": (suite.check_zone_accepted_values, sql.CHECK_ZONE_ACCEPTED_VALUES_SQL),
    "run_checks": (marts.run_checks_job, sql.RUN_CHECKS_SQL),
    "build_marts": (marts.build_marts, sql.RUN_CHECKS_SQL),
    "fct_yellow_trips": (marts.fct_yellow_trips, sql.FCT_YELLOW_TRIPS_SQL),
    "dim_taxi_zones": (marts.dim_taxi_zones, sql.DIM_TAXI_ZONES_SQL),
    "exclusions_by_month_and_rule": (audit.exclusions_by_month_and_rule, sql.EXCLUSIONS_BY_MONTH_AND_RULE_SQL),
    "out_of_coverage_pickups": (audit.out_of_coverage_pickups, sql.OUT_OF_COVERAGE_PICKUPS_SQL),
    "duplicate_natural_keys": (audit.duplicate_natural_keys, sql.DUPLICATE_NATURAL_KEYS_SQL),
    "conflicting_trip_versions": (audit.conflicting_trip_versions, sql.CONFLICTING_TRIP_VERSIONS_SQL),
    "dedupe_raw_trips": (audit.dedupe_raw_trips, sql.DEDUPE_RAW_TRIPS_SQL),
    "redelivered_trips": (audit.redelivered_trips, sql.REDELIVERED_TRIPS_SQL),
    "quarantine_excluded_trips": (audit.quarantine_excluded_trips, sql.QUARANTINE_EXCLUDED_TRIPS_SQL),
    "profile_key": (profiles.profile_key, sql.PROFILE_KEY_SQL),
    "reconcile_exclusions": (profiles.reconcile_exclusions, sql.RECONCILE_EXCLUSIONS_SQL),
    "profile_null_patterns": (profiles.profile_null_patterns, sql.PROFILE_NULL_PATTERNS_SQL),
    "profile_metric_outliers": (profiles.profile_metric_outliers, sql.PROFILE_METRIC_OUTLIERS_SQL),
    "write_file_samples": (sampling.write_file_samples, sql.WRITE_FILE_SAMPLES_SQL),
    "merge_batch_into_fact": (publishing.merge_batch_into_fact, sql.MERGE_BATCH_INTO_FACT_SQL),
    "publish_fact_by_month": (publishing.publish_fact_by_month, sql.PUBLISH_FACT_BY_MONTH_SQL),
    "stream_stage_trips": (streams.stream_stage_trips, sql.STG_YELLOW_TRIPS_SQL),
    "stream_fact_build": (streams.stream_fact_build, sql.FCT_YELLOW_TRIPS_SQL),
    "stream_hourly_zone_counts": (streams.stream_hourly_zone_counts, sql.STREAM_HOURLY_ZONE_COUNTS_SQL),
    "vendor_exclusion_scorecard": (audit.vendor_exclusion_scorecard, sql.VENDOR_EXCLUSION_SCORECARD_SQL),
    "excluded_revenue_by_rule": (audit.excluded_revenue_by_rule, sql.EXCLUDED_REVENUE_BY_RULE_SQL),
    "vendor_clock_drift": (reports.vendor_clock_drift, sql.VENDOR_CLOCK_DRIFT_SQL),
    "airport_fee_gaps": (reports.airport_fee_gaps, sql.AIRPORT_FEE_GAPS_SQL),
    "revenue_restatements": (deliveries.revenue_restatements, sql.REVENUE_RESTATEMENTS_SQL),
    "zone_history": (zones.zone_history, sql.ZONE_HISTORY_SQL),
    "trips_with_labels_at_pickup": (zones.trips_with_labels_at_pickup, sql.TRIPS_WITH_LABELS_AT_PICKUP_SQL),
    "next_pickup_after_dropoff": (demand.next_pickup_after_dropoff, sql.NEXT_PICKUP_AFTER_DROPOFF_SQL),
    "stream_vendor_sessions": (streams.stream_vendor_sessions, sql.STREAM_VENDOR_SESSIONS_SQL),
    "stream_refund_matches": (streams.stream_refund_matches, sql.STREAM_REFUND_MATCHES_SQL),
    "negative_total_refund_pairs": (deliveries.negative_total_refund_pairs, sql.NEGATIVE_TOTAL_REFUND_PAIRS_SQL),
}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, con, name):
    job, query = CASES[name]
    assert_same(job(spark, data_dir("sf0.01")), con, query)
