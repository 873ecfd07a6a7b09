"""Jobs that change what is already in the warehouse: correct or withdraw a month's file, and
load orphans once their codes are known.

Each job may stop at any point; run again with the same arguments, it ends as if it had
not stopped.  The trips table changes only when a new batch is complete, in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.operators.conform import numbered_trips
from tripyard.operators.constraints import is_orphan, with_missing_parent_flags
from tripyard.plans.common import CLEAN_TRIPS_SQL, clean_trip_records
from tripyard.plans.lake_jobs import clean_month, latest_month, source_months
from tripyard.plans.warehouse_jobs import (
    CONFORMED_CTE_SQL,
    FACT_COLS_SQL,
    FACT_ORDER_SQL,
    fact_references,
    finish_fact_month,
    load_fact_month,
    resume_fact_loads,
    stage_fact_month,
    staged_month_fits,
)
from tripyard.schema import FACT_NAMES, MONTH_COLUMN, TRIPS, WAREHOUSE
from tripyard.session import Staged, fresh_work_dir
from tripyard.sources import fs, lake, tables
from tripyard.sources.warehouse import WITHDRAWN, Warehouse

References = list[tuple[str, DataFrame, str]]


def _zones(lake_root: str) -> tuple[str, str, str]:
    return f"{lake_root}/raw", f"{lake_root}/clean", f"{lake_root}/quarantine"


def replace_fact_month(
    warehouse: Warehouse, corrected: DataFrame, references: References, month: str, lake_root: str, delivery: str
) -> str:
    """Load a corrected file of a month in place of every trip that came from its old one.

    The month is replaced in the raw, clean and quarantine zones, too.  If a value of the
    corrected file does not fit its column, the job is rejected and the old month stays
    everywhere.  ``delivery`` names the corrected file: a delivery that is loaded already
    is not loaded again.  Returns 'loaded' or 'rejected'.
    """
    spark = warehouse.spark
    if any((b.name, b.delivery) == (month, delivery) for b in warehouse.current("trips")):
        return "loaded"
    raw, clean, quarantine = _zones(lake_root)
    with stage_fact_month(clean_trips(corrected), references, month) as staged:
        if staged_month_fits(staged):
            lake.land_raw_month(spark, corrected, raw, month)
            clean_month(spark, raw, clean, month)
        finish_fact_month(warehouse, staged, references, month, quarantine, month, delivery)
    return warehouse.load_status(f"{month}~{delivery}") or "loaded"


def withdraw_fact_month(warehouse: Warehouse, month: str, lake_root: str) -> None:
    """Take a month's file out of the lake and the warehouse, with its orphans.

    The ids of its trips are never given again.  The month loads like any other when its
    file returns.  Withdrawing a month that is not loaded changes nothing.
    """
    if warehouse.has_month(month):
        for zone in _zones(lake_root):
            lake.withdraw_month(warehouse.spark, zone, month)
        nothing = warehouse.spark.createDataFrame([], TRIPS.spark_schema)
        warehouse.mark_max_id(warehouse.write_batch("trips", nothing, month, WITHDRAWN), None)


def load_returned_month(warehouse: Warehouse, file: DataFrame, references: References, month: str, lake_root: str) -> None:
    """Land, clean and load a month unless it is loaded."""
    raw, clean, quarantine = _zones(lake_root)
    if not warehouse.has_month(month):
        lake.land_raw_month(warehouse.spark, file, raw, month)
        clean_month(warehouse.spark, raw, clean, month)
        rows = lake.read_month(warehouse.spark, clean, month)
        load_fact_month(warehouse, rows, references, month, quarantine, batch=month)


# -- orphans whose codes are known by now -------------------------------------------------
def add_new_codes(warehouse: Warehouse, table: str, codes: DataFrame) -> None:
    """Insert the rows of a code list whose key the warehouse does not have yet."""
    spec = WAREHOUSE[table]
    new = codes.select(*spec.names).join(warehouse.read(table).select(spec.key), spec.key, "left_anti")
    if new.limit(1).count():
        result = warehouse.insert_rows(table, new, f"codes-{len(warehouse.batches(table)) + 1}")
        if result.status == "rejected":
            raise ValueError(f"new codes don't fit: {result.reasons}")


def release_quarantined_trips(warehouse: Warehouse, references: References, quarantine_root: str) -> DataFrame:
    """Load every quarantined trip whose codes and zones are all known now; returns them.

    The trips of all months are numbered together after the largest id ever given.  They
    and the remaining orphans are first written down beside the warehouse; this decision
    then holds, whatever happens.  Month by month, the trips are appended as a batch of
    their month, and what remains replaces its quarantine.  A stopped release is finished
    by the next call, and a trip is never appended twice.
    """
    spark = warehouse.spark
    releases = f"{warehouse.root}/_releases"
    number = len(fs.list_children(spark, releases))
    last = f"{releases}/{number:06d}"
    if not number or fs.exists(spark, f"{last}/_DONE"):
        number, last = number + 1, f"{releases}/{number + 1:06d}"
    if not fs.exists(spark, f"{last}/_DECIDED"):
        orphans = lake.read_zone(spark, quarantine_root)
        if orphans is None or not _decide(warehouse, orphans, references, last):
            return spark.createDataFrame([], TRIPS.spark_schema)

    appended = {b.name: b.folder for b in warehouse.current("trips")}
    months = fs.read_text(spark, f"{last}/_DECIDED").split()
    for month in months:
        name = f"released-{number:06d}-{month}"
        if name not in appended:
            trips = lake.read_month(spark, f"{last}/released", month)
            appended[name] = warehouse.write_batch("trips", trips, name)
        rest = lake.read_month(spark, f"{last}/remaining", month)
        lake.write_month(rest, quarantine_root, month)
    fs.write_text(spark, f"{last}/_DONE", "")
    return lake.read_zone(spark, f"{last}/released", months).select(*TRIPS.names)


def _decide(warehouse: Warehouse, orphans: DataFrame, references: References, folder: str) -> bool:
    """Write down which orphans are released, with their ids, and which remain."""
    spark, columns = warehouse.spark, [c for c, _, _ in references]
    with Staged(with_missing_parent_flags(orphans, references), "orphans") as flagged:
        known = flagged.where(~is_orphan(columns)).select(*FACT_NAMES, MONTH_COLUMN)
        months = source_months(known)
        if not months:
            return False
        with numbered_trips(known, warehouse.next_trip_id()) as (numbered, _):
            lake.land_months(spark, numbered, f"{folder}/released")
        failed = F.filter(F.array(*[F.when(F.col(f"missing_{c}"), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
        remaining = flagged.where(is_orphan(columns)).select(*FACT_NAMES, failed.alias("failed_keys"), MONTH_COLUMN)
        for month in months:  # a month may have no orphans left
            lake.land_raw_month(spark, remaining, f"{folder}/remaining", month)
        fs.write_text(spark, f"{folder}/_DECIDED", " ".join(months))
    return True


# -- runnable ------------------------------------------------------------------------------
def loaded_warehouse(spark: SparkSession, root: str, base: str) -> Warehouse:
    """A warehouse below ``base`` with the stored trips and every month of trip_records."""
    warehouse = Warehouse(spark, base + "/warehouse", tables.warehouse_trips(spark, root))
    warehouse.create()
    months = source_months(tables.trip_records(spark, root))
    resume_fact_loads(warehouse, clean_trip_records(spark, root), fact_references(spark, root), months, base + "/lake/quarantine")
    return warehouse


def run_withdraw_fact_month(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Withdraw the latest (or given) month from a full warehouse, load it again when its file
    returns, and read the whole trips table back."""
    base = fresh_work_dir(spark, "withdrawn-month")
    warehouse = loaded_warehouse(spark, root, base)
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    withdraw_fact_month(warehouse, month, base + "/lake")
    load_returned_month(warehouse, trips, fact_references(spark, root), month, base + "/lake")
    return warehouse.read("trips")


#: Every trip of a full warehouse with its file's month (NULL for the stored ones), and the largest id.
LOADED_TRIPS_CTE_SQL = f"""{CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
loaded AS (
  SELECT CAST(NULL AS VARCHAR) AS source_month, trip_id, {FACT_COLS_SQL} FROM warehouse_trips
  UNION ALL
  SELECT source_month, CAST((SELECT m FROM stored_max) + row_number() OVER (ORDER BY source_month, {FACT_ORDER_SQL}) AS BIGINT),
         {FACT_COLS_SQL}
  FROM loadable
),
last_id AS (SELECT coalesce(max(trip_id), 0) AS m FROM loaded)"""

RETURNED_MONTH_SQL = f"""
WITH {LOADED_TRIPS_CTE_SQL}, latest AS (SELECT max(source_month) AS month FROM trip_records)
SELECT trip_id, {FACT_COLS_SQL} FROM loaded WHERE source_month IS DISTINCT FROM (SELECT month FROM latest)
UNION ALL
SELECT CAST((SELECT m FROM last_id) + row_number() OVER (ORDER BY {FACT_ORDER_SQL}) AS BIGINT), {FACT_COLS_SQL}
FROM loadable WHERE source_month = (SELECT month FROM latest)
"""
