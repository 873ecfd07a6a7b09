"""Wall-clock reports give the same rows whatever the session time zone."""

import pytest

from tests.conftest import data_dir
from tests.duckdb_check import assert_same_rows
from tripyard.plans import demand, quality, revenue, zones


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "query,sql",
    [
        (demand.daily_trip_counts, demand.DAILY_TRIP_COUNTS_SQL),
        (demand.hourly_demand_profile, demand.HOURLY_DEMAND_PROFILE_SQL),
        (demand.duration_histogram, demand.DURATION_HISTOGRAM_SQL),
        (demand.average_speed_by_borough_hour, demand.AVERAGE_SPEED_BY_BOROUGH_HOUR_SQL),
        (quality.late_row_report, quality.LATE_ROW_REPORT_SQL),
        (quality.implausible_trip_flags, quality.IMPLAUSIBLE_TRIP_FLAGS_SQL),
        (revenue.cumulative_daily_revenue, revenue.CUMULATIVE_DAILY_REVENUE_SQL),
        (zones.longest_idle_gap_per_zone, zones.LONGEST_IDLE_GAP_PER_ZONE_SQL),
        (zones.busiest_hour_per_zone, zones.BUSIEST_HOUR_PER_ZONE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_reports_ignore_the_session_time_zone(new_york, query, sql):
    root = data_dir("sf0.01")
    assert_same_rows(query(new_york, root), root, sql, rel=1e-7)
