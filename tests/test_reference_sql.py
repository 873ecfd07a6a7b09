"""Every report and job against its reference SQL, run in DuckDB over the same tables."""

import pytest

from tests.conftest import data_dir
from tests.duckdb_check import assert_same_rows
from tripyard.plans import (
    demand,
    distribution,
    fleet,
    lake_jobs,
    month_changes,
    quality,
    revenue,
    stream_jobs,
    warehouse_jobs,
    zones,
)

REPORTS = [
    (zones.trips_by_pickup_borough, zones.TRIPS_BY_PICKUP_BOROUGH_SQL),
    (zones.zone_od_matrix, zones.ZONE_OD_MATRIX_SQL),
    (zones.borough_flow_matrix, zones.BOROUGH_FLOW_MATRIX_SQL),
    (zones.top_pickup_zones_per_borough, zones.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    (zones.busiest_hour_per_zone, zones.BUSIEST_HOUR_PER_ZONE_SQL),
    (zones.first_seen_pickup_zones, zones.FIRST_SEEN_PICKUP_ZONES_SQL),
    (zones.airport_trip_summary, zones.AIRPORT_TRIP_SUMMARY_SQL),
    (zones.zone_share_of_borough, zones.ZONE_SHARE_OF_BOROUGH_SQL),
    (zones.zone_fare_outliers, zones.ZONE_FARE_OUTLIERS_SQL),
    (zones.longest_idle_gap_per_zone, zones.LONGEST_IDLE_GAP_PER_ZONE_SQL),
    (zones.od_travel_time_percentiles, zones.OD_TRAVEL_TIME_PERCENTILES_SQL),
    (revenue.revenue_by_vendor_month, revenue.REVENUE_BY_VENDOR_MONTH_SQL),
    (revenue.payment_mix_by_month, revenue.PAYMENT_MIX_BY_MONTH_SQL),
    (revenue.tip_rate_by_payment, revenue.TIP_RATE_BY_PAYMENT_SQL),
    (revenue.refund_and_void_summary, revenue.REFUND_AND_VOID_SUMMARY_SQL),
    (revenue.surcharge_revenue_by_month, revenue.SURCHARGE_REVENUE_BY_MONTH_SQL),
    (revenue.cumulative_daily_revenue, revenue.CUMULATIVE_DAILY_REVENUE_SQL),
    (revenue.revenue_rollup_borough_month, revenue.REVENUE_ROLLUP_BOROUGH_MONTH_SQL),
    (revenue.vendor_payment_cube, revenue.VENDOR_PAYMENT_CUBE_SQL),
    (demand.passenger_count_distribution, demand.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (demand.monthly_volume_by_vendor, demand.MONTHLY_VOLUME_BY_VENDOR_SQL),
    (demand.daily_trip_counts, demand.DAILY_TRIP_COUNTS_SQL),
    (demand.hourly_demand_profile, demand.HOURLY_DEMAND_PROFILE_SQL),
    (demand.duration_histogram, demand.DURATION_HISTOGRAM_SQL),
    (demand.distance_band_fare_stats, demand.DISTANCE_BAND_FARE_STATS_SQL),
    (demand.average_speed_by_borough_hour, demand.AVERAGE_SPEED_BY_BOROUGH_HOUR_SQL),
    (demand.store_and_forward_share, demand.STORE_AND_FORWARD_SHARE_SQL),
    (demand.rolling_7day_trips_by_borough, demand.ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL),
    (demand.month_over_month_growth, demand.MONTH_OVER_MONTH_GROWTH_SQL),
    (fleet.peak_trips_in_progress, fleet.PEAK_TRIPS_SQL),
    (fleet.shareable_trips_by_zone, fleet.SHAREABLE_TRIPS_SQL),
    (fleet.match_empty_cabs, fleet.EMPTY_CABS_SQL),
    (zones.publish_trip_flows, zones.PUBLISH_TRIP_FLOWS_SQL),
    (distribution.fare_percentiles_by_rate_code, distribution.FARE_PERCENTILES_BY_RATE_CODE_SQL),
    (distribution.approx_fare_quantiles, distribution.APPROX_FARE_QUANTILES_SQL),
    (distribution.approx_heavy_hitter_zones, distribution.APPROX_HEAVY_HITTER_ZONES_SQL),
    (quality.clean_rejections_by_rule, quality.CLEAN_REJECTIONS_BY_RULE_SQL),
    (quality.late_row_report, quality.LATE_ROW_REPORT_SQL),
    (quality.duplicate_trip_report, quality.DUPLICATE_TRIP_REPORT_SQL),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.numeric_column_profile, quality.NUMERIC_COLUMN_PROFILE_SQL),
    (quality.amount_consistency_check, quality.AMOUNT_CONSISTENCY_CHECK_SQL),
    (quality.implausible_trip_flags, quality.IMPLAUSIBLE_TRIP_FLAGS_SQL),
    (quality.check_trip_foreign_keys, quality.CHECK_TRIP_FOREIGN_KEYS_SQL),
    (quality.load_reconciliation, quality.LOAD_RECONCILIATION_SQL),
    (quality.lookup_quality_report, quality.LOOKUP_QUALITY_REPORT_SQL),
    (quality.vendor_rule_failure_rates, quality.VENDOR_RULE_FAILURE_RATES_SQL),
    (warehouse_jobs.normalize_lookup_text, warehouse_jobs.NORMALIZED_ZONE_LOOKUP_SQL),
    (warehouse_jobs.borough_dimension, warehouse_jobs.BOROUGH_ROWS_SQL),
    (warehouse_jobs.location_dimension, warehouse_jobs.LOCATION_ROWS_SQL),
    (warehouse_jobs.code_dimensions, warehouse_jobs.CODE_DIMENSION_ROWS_SQL),
    (warehouse_jobs.conformed_trips, warehouse_jobs.CONFORMED_TRIPS_SQL),
    (warehouse_jobs.serial_trip_ids, warehouse_jobs.NUMBERED_TRIPS_SQL),
    (warehouse_jobs.primary_key_violations, warehouse_jobs.PRIMARY_KEY_VIOLATIONS_SQL),
    (warehouse_jobs.column_domain_violations, warehouse_jobs.COLUMN_DOMAIN_VIOLATIONS_SQL),
    (warehouse_jobs.enriched_trips, warehouse_jobs.ENRICHED_TRIPS_SQL),
    (warehouse_jobs.history_trips_by_month, warehouse_jobs.HISTORY_TRIPS_BY_MONTH_SQL),
    (warehouse_jobs.reload_duplicate_detection, warehouse_jobs.RELOAD_DUPLICATE_DETECTION_SQL),
]

# Jobs that write zones or tables before reading them back; slower, so they run
# on the table copy with nulls, repeats and repeated keys only.
JOBS = [
    (lake_jobs.run_land_raw_month, lake_jobs.LATEST_RAW_MONTH_SQL),
    (lake_jobs.run_inspect_raw_month, lake_jobs.RAW_MONTH_SCHEMA_SQL),
    (lake_jobs.run_preview_rows, lake_jobs.PREVIEW_ROWS_SQL),
    (lake_jobs.run_clean_month, lake_jobs.LATEST_CLEAN_MONTH_SQL),
    (lake_jobs.run_backfill_clean_zone, lake_jobs.ALL_CLEAN_TRIPS_SQL),
    (lake_jobs.run_quarantine_rejected_trips, lake_jobs.QUARANTINED_TRIPS_SQL),
    (warehouse_jobs.run_load_dimensions, warehouse_jobs.DIMENSION_LOAD_REPORT_SQL),
    (warehouse_jobs.run_load_fact_month, warehouse_jobs.LATEST_MONTH_FACT_LOAD_SQL),
    (warehouse_jobs.run_resume_fact_loads, warehouse_jobs.ALL_MONTHS_FACT_LOAD_SQL),
    (warehouse_jobs.run_monthly_warehouse_refresh, warehouse_jobs.REFRESHED_TRIPS_SQL),
    (month_changes.run_withdraw_fact_month, month_changes.RETURNED_MONTH_SQL),
    (stream_jobs.run_stream_clean_trips, lake_jobs.ALL_CLEAN_TRIPS_SQL),
    (stream_jobs.run_stream_dedupe_trips, stream_jobs.DISTINCT_RAW_TRIPS_SQL),
    (stream_jobs.run_stream_running_revenue_by_vendor, stream_jobs.RUNNING_REVENUE_BY_VENDOR_SQL),
    (stream_jobs.run_stream_zone_last_seen, stream_jobs.ZONE_LAST_SEEN_SQL),
    (stream_jobs.run_stream_hourly_pickups_by_borough, stream_jobs.HOURLY_PICKUPS_BY_BOROUGH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[f.__name__ for f, _ in REPORTS])
def test_report_matches_reference_sql(spark, sf, query, sql):
    root = data_dir(sf)
    assert_same_rows(query(spark, root), root, sql, rel=1e-7)


@pytest.mark.parametrize("query,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_job_matches_reference_sql(spark, query, sql):
    root = data_dir("odd")
    assert_same_rows(query(spark, root), root, sql, rel=1e-7)
