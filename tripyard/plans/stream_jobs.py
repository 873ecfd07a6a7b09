"""Runnable streaming jobs: land the source months into a fresh raw zone, drain
the stream over it, and read the sink back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans.common import CLEAN_TRIPS_SQL, NORMALIZED_LOOKUP_SQL, ZONE_LABELS_SQL, pickup_zone_labels
from tripyard.plans.lake_jobs import source_months
from tripyard.plans.revenue import cents_sum_sql
from tripyard.plans.warehouse_jobs import fact_references
from tripyard.session import fresh_work_dir
from tripyard.sources import lake, tables
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming import trip_stream as ts


def _landed(spark: SparkSession, root: str, work_root: str | None) -> str:
    """Land the source months one after another, so their files arrive in month order."""
    base = work_root or fresh_work_dir(spark, "stream")
    trips = tables.trip_records(spark, root)
    for m in source_months(trips):
        lake.land_raw_month(spark, trips, base + "/raw", m)
    return base


def run_stream_clean_trips(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream the landed months through cleaning into a clean zone; read it back."""
    base = _landed(spark, root, work_root)
    ts.stream_clean_trips(spark, base + "/raw", base + "/clean", base + "/ck-clean")
    return ts.read_stream_zone(spark, base + "/clean")


def run_stream_dedupe_trips(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream the landed months, passing each distinct raw row once; read the output back."""
    base = _landed(spark, root, work_root)
    ts.stream_dedupe_trips(spark, base + "/raw", base + "/distinct", base + "/ck-distinct")
    return ts.read_stream_zone(spark, base + "/distinct")


DISTINCT_RAW_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"


def run_stream_running_revenue_by_vendor(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Running revenue per vendor once the stream of landed months is drained."""
    base = _landed(spark, root, work_root)
    ts.stream_running_revenue_by_vendor(spark, base + "/raw", base + "/by-vendor", base + "/ck-by-vendor")
    return spark.read.parquet(base + "/by-vendor").select("vendor_id", "trips", "total_amount_sum")


RUNNING_REVENUE_BY_VENDOR_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT VendorID AS vendor_id, count(*) AS trips, {cents_sum_sql('total_amount')} AS total_amount_sum
FROM clean GROUP BY 1
"""


def run_stream_zone_last_seen(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Pickups and latest pickup per zone once the stream of landed months is drained."""
    base = _landed(spark, root, work_root)
    ts.stream_zone_last_seen(spark, base + "/raw", base + "/last-seen", base + "/ck-last-seen")
    return spark.read.parquet(base + "/last-seen").select("PULocationID", "pickups", "last_pickup")


ZONE_LAST_SEEN_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT PULocationID, count(*) AS pickups, max(tpep_pickup_datetime) AS last_pickup FROM clean GROUP BY 1
"""


def run_stream_hourly_pickups_by_borough(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Hourly pickups per borough over the delivered months, late rows included."""
    base = _landed(spark, root, work_root)
    ts.stream_hourly_pickups_by_borough(
        spark, base + "/raw", pickup_zone_labels(spark, root), base + "/hourly", base + "/ck-hourly"
    )
    return ts.hourly_pickups_in_span(spark, base + "/hourly").select("window_start", "pickup_borough", "trips")


HOURLY_PICKUPS_BY_BOROUGH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
span AS (SELECT CAST(min(source_month) || '-01' AS DATE) AS lo,
                CAST(max(source_month) || '-01' AS DATE) + INTERVAL 1 MONTH AS hi FROM trip_records)
SELECT date_trunc('hour', c.tpep_pickup_datetime) AS window_start, z.borough AS pickup_borough, count(*) AS trips
FROM clean c LEFT JOIN zl z ON c.PULocationID = z.LocationID, span
WHERE c.tpep_pickup_datetime >= span.lo AND c.tpep_pickup_datetime < span.hi
GROUP BY 1, 2
"""


def run_stream_fact_append(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream the landed months into a warehouse holding the stored trips; return the appended rows."""
    base = _landed(spark, root, work_root)
    wh = Warehouse(spark, base + "/warehouse", tables.warehouse_trips(spark, root))
    wh.create()
    ts.stream_fact_append(
        spark, base + "/raw", wh, fact_references(spark, root), base + "/quarantine", base + "/ck-fact"
    )
    return wh.read("trips", include_stored=False)
