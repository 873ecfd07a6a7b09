"""Lake jobs: land raw months, inspect them, clean them and set rejected rows aside.

The month-level jobs take explicit zone folders.  The ``run_*`` functions are
runnable end to end from the input tables: they land the source months into a
fresh lake under the session's shared checkpoint folder (or ``lake_root``),
run the job and read its zone back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips, rejected_trips
from tripyard.plans.common import CLEAN_TRIPS_SQL
from tripyard.schema import RAW_COLUMNS, RAW_NAMES_WITH_MONTH
from tripyard.session import fresh_work_dir
from tripyard.sources import lake, tables


# -- month jobs ---------------------------------------------------------------
def clean_month(
    spark: SparkSession, raw_root: str, clean_root: str, month: str, quarantine_root: str | None = None
) -> dict[str, int]:
    """Raw-to-clean job for one month; safe to rerun and leaves other months alone.

    Reads the complete raw month, keeps the rows passing the validity rules and
    replaces the clean zone's month (empty if every row fails).  With
    ``quarantine_root`` the failing rows, with the rules they break, replace the
    quarantine zone's month as well.  Returns the rows written per zone,
    gathered by observed metrics during the writes (placed after the filter, so
    the rules are still pushed into the scan).
    """
    raw = lake.read_month(spark, raw_root, month)
    kept = Observation(f"clean-{month}")
    lake.write_month(clean_trips(raw).observe(kept, F.count(F.lit(1)).alias("rows")), clean_root, month)
    written = {"clean": int(kept.get["rows"])}
    if quarantine_root:
        held = Observation(f"quarantine-{month}")
        lake.write_month(rejected_trips(raw).observe(held, F.count(F.lit(1)).alias("rows")), quarantine_root, month)
        written["quarantine"] = int(held.get["rows"])
    return written


def backfill_clean_zone(
    spark: SparkSession,
    raw_root: str,
    clean_root: str,
    quarantine_root: str | None = None,
    concurrent_months: int = 4,
) -> list[str]:
    """Clean every complete raw month lacking a complete clean copy; returns the months cleaned.

    A month left half-written by a stopped run has no ``_SUCCESS`` and is
    cleaned again, replacing the partial folder; complete months are skipped.  With a quarantine
    zone, a month is complete when both its copies are.
    Months are independent, so up to ``concurrent_months`` of them are
    submitted at once and the Spark scheduler shares the cluster between their
    jobs; a failed month raises after the others finish, and a rerun redoes it.
    """
    done = set(lake.zone_months(spark, clean_root))
    if quarantine_root:
        done &= set(lake.zone_months(spark, quarantine_root))
    todo = [m for m in lake.zone_months(spark, raw_root) if m not in done]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_months)) as pool:
        futures = [pool.submit(clean_month, spark, raw_root, clean_root, m, quarantine_root) for m in todo]
        for f in futures:
            f.result()
    return todo


def source_months(trips: DataFrame) -> list[str]:
    """Distinct source months, ascending (one row per month reaches the driver)."""
    return [r[0] for r in trips.select("source_month").distinct().orderBy("source_month").collect()]


def latest_month(trips: DataFrame) -> str:
    """The largest source_month (one value reaches the driver)."""
    return trips.agg(F.max("source_month")).first()[0]


def land_all_months(spark: SparkSession, trip_records: DataFrame, raw_root: str) -> list[str]:
    """Land every source month of a trip table into the raw zone in one pass."""
    return lake.land_months(spark, trip_records, raw_root)


# -- runnable jobs over the input tables ----------------------------------------
def _lake(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root or fresh_work_dir(spark, "lake")


def run_land_raw_month(spark: SparkSession, root: str, month: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Land one source month (default: the latest) and read the raw zone's month back."""
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    raw_root = _lake(spark, lake_root) + "/raw"
    lake.land_raw_month(spark, trips, raw_root, month)
    return lake.read_month(spark, raw_root, month).select(*RAW_NAMES_WITH_MONTH)


LATEST_RAW_MONTH_SQL = """
SELECT * FROM trip_records WHERE source_month = (SELECT max(source_month) FROM trip_records)
"""


def run_inspect_raw_month(spark: SparkSession, root: str, month: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Column names, Spark SQL types and nullability of a landed month, read as part of the raw zone."""
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    raw_root = _lake(spark, lake_root) + "/raw"
    lake.land_raw_month(spark, trips, raw_root, month)
    return lake.describe_schema(lake.read_zone(spark, raw_root, [month]))


RAW_MONTH_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}', '{t}', true)" for i, (n, t) in enumerate(RAW_COLUMNS + [("source_month", "string")])
) + ") AS t(position, column_name, data_type, nullable)"


def run_preview_rows(
    spark: SparkSession,
    root: str,
    month: str | None = None,
    n: int = 10,
    order_by: tuple[str, ...] = ("tpep_pickup_datetime",),
    lake_root: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of a landed month, untruncated, in the given order (ties by all columns)."""
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    raw_root = _lake(spark, lake_root) + "/raw"
    lake.land_raw_month(spark, trips, raw_root, month)
    return lake.preview_rows(lake.read_month(spark, raw_root, month).select(*RAW_NAMES_WITH_MONTH), n, list(order_by) if order_by else None)


PREVIEW_ROWS_SQL = f"""
SELECT * FROM trip_records WHERE source_month = (SELECT max(source_month) FROM trip_records)
ORDER BY tpep_pickup_datetime NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in RAW_NAMES_WITH_MONTH if c != "tpep_pickup_datetime")}
LIMIT 10
"""


def run_clean_month(spark: SparkSession, root: str, month: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Land and clean one month (default: the latest); read the clean zone's month back."""
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    base = _lake(spark, lake_root)
    lake.land_raw_month(spark, trips, base + "/raw", month)
    clean_month(spark, base + "/raw", base + "/clean", month)
    return lake.read_month(spark, base + "/clean", month).select(*RAW_NAMES_WITH_MONTH)


LATEST_CLEAN_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT * FROM clean WHERE source_month = (SELECT max(source_month) FROM trip_records)
"""


def run_backfill_clean_zone(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land every month, backfill the clean zone and read all of it back."""
    base = _lake(spark, lake_root)
    land_all_months(spark, tables.trip_records(spark, root), base + "/raw")
    backfill_clean_zone(spark, base + "/raw", base + "/clean")
    return lake.read_zone(spark, base + "/clean").select(*RAW_NAMES_WITH_MONTH)


ALL_CLEAN_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT * FROM clean
"""


def run_quarantine_rejected_trips(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land and clean every month with a quarantine zone; read the quarantined rows back."""
    base = _lake(spark, lake_root)
    land_all_months(spark, tables.trip_records(spark, root), base + "/raw")
    backfill_clean_zone(spark, base + "/raw", base + "/clean", base + "/quarantine")
    return lake.read_zone(spark, base + "/quarantine").select(*RAW_NAMES_WITH_MONTH, "failed_rules")


_RULES_LIST_SQL = ", ".join(
    f"CASE WHEN ({p}) IS NOT TRUE THEN '{n}' END"
    for n, p in [
        ("passenger_count", "passenger_count >= 1"),
        ("trip_distance", "trip_distance > 0 AND (isfinite(trip_distance) OR isinf(trip_distance))"),
        ("fare_amount", "fare_amount > 0 AND (isfinite(fare_amount) OR isinf(fare_amount))"),
        ("total_amount", "total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))"),
        ("time_order", "tpep_pickup_datetime < tpep_dropoff_datetime"),
    ]
)
QUARANTINED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([{_RULES_LIST_SQL}], lambda x: x IS NOT NULL) AS failed_rules FROM trip_records
) WHERE len(failed_rules) > 0
"""
