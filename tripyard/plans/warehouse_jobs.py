"""Warehouse jobs: dimensions, key and domain checks, fact loads and enrichment.

The load jobs take a ``Warehouse`` and explicit folders; the ``run_*`` functions
build a fresh warehouse (and lake) under the session's shared checkpoint folder
from the input tables and read the result back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY, cents
from tripyard.functions.joins import bounded_broadcast
from tripyard.functions.timecols import date_of, month_of
from tripyard.operators.conform import (
    assign_serial_ids,
    conform_trips,
    fits_fact_types,
    next_id,
    numbered_trips,
    renamed_trips,
)
from tripyard.operators.constraints import (
    check_column_domains,
    check_primary_key,
    domain_violations,
    is_orphan,
    prepare_parent_keys,
    varchar_too_long,
    with_missing_parent_flags,
)
from tripyard.operators.dimensions import (
    build_borough_dimension,
    build_location_dimension,
    code_batches,
    normalize_lookup,
    published_code_lists,
    seed_code_dimensions,
)
from tripyard.operators.enrich import enrich_trips
from tripyard.plans.common import (
    BOROUGH_DIMENSION_SQL,
    CLEAN_TRIPS_SQL,
    NORMALIZED_LOOKUP_SQL,
    ZONE_LABELS_SQL,
    clean_trip_records,
    normalized_lookup,
    pickup_zone_labels,
)
from tripyard.plans.lake_jobs import clean_month, latest_month, source_months
from tripyard.schema import DIMENSIONS, FACT_NAMES, RAW_TO_FACT, TRIPS, WAREHOUSE, TableSpec
from tripyard.session import Staged, fresh_work_dir, materialize
from tripyard.sources import fs, lake, tables
from tripyard.sources.lookup_csv import scan_lookup_csv
from tripyard.sources.warehouse import Warehouse, create_catalog_tables

DIMENSION_ORDER = ("vendor", "ratecode", "payment", "borough", "location_table")
SEED_BATCH = "seed"

# Fact column -> (input table, key) that must hold its non-NULL values.
FACT_REFERENCES = [
    ("vendor_id", "vendor_codes", "vendor_id"),
    ("rate_code_id", "rate_codes", "rate_code_id"),
    ("payment_type_id", "payment_codes", "payment_type_id"),
    ("pickup_location_id", "zone_lookup", "LocationID"),
    ("dropoff_location_id", "zone_lookup", "LocationID"),
]


# -- dimensions ------------------------------------------------------------------
def normalize_lookup_text(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup with missing cells and sentinels as 'Unknown' and boroughs stripped."""
    return normalize_lookup(tables.zone_lookup(spark, root))


NORMALIZED_ZONE_LOOKUP_SQL = f"WITH {NORMALIZED_LOOKUP_SQL} SELECT LocationID, Borough, Zone, service_zone FROM lk"


def borough_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Borough rows numbered in first-seen order of the normalised lookup."""
    return build_borough_dimension(normalized_lookup(spark, root))


BOROUGH_ROWS_SQL = f"WITH {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL} SELECT borough_id, borough_name FROM boroughs"


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Location rows (one per lookup row) with their borough ids."""
    return build_location_dimension(normalized_lookup(spark, root))


LOCATION_ROWS_CTE_SQL = """
locs AS (
  SELECT lk.LocationID AS pulocation_id, lk.Zone AS zone_name, lk.service_zone,
         CAST(coalesce(b.borough_id, (SELECT min(borough_id) FROM boroughs WHERE borough_name = 'Unknown'), 1)
              AS INTEGER) AS borough_id
  FROM lk LEFT JOIN boroughs b ON lk.Borough = b.borough_name
)"""
LOCATION_ROWS_SQL = (
    f"WITH {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL}, {LOCATION_ROWS_CTE_SQL} "
    "SELECT pulocation_id, zone_name, service_zone, borough_id FROM locs"
)


def code_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The vendor, rate-code and payment lists as (dimension, code, name) rows."""
    c = tables.code_lists(spark, root)
    return seed_code_dimensions(c["vendor_codes"], c["rate_codes"], c["payment_codes"])


CODE_DIMENSION_ROWS_SQL = """
SELECT 'vendor' AS dimension, CAST(vendor_id AS INTEGER) AS code, vendor_name AS name FROM vendor_codes
UNION ALL SELECT 'ratecode', CAST(rate_code_id AS INTEGER), rate_name FROM rate_codes
UNION ALL SELECT 'payment', CAST(payment_type_id AS INTEGER), payment_name FROM payment_codes
"""


def dimension_batches(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five dimension batches in warehouse column names."""
    return dimensions_from(tables.zone_lookup(spark, root), tables.code_lists(spark, root))


def dimensions_from(zone_lookup: DataFrame, codes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimension batches from a zone lookup and the three code lists."""
    batches = code_batches(codes["vendor_codes"], codes["rate_codes"], codes["payment_codes"])
    lookup = normalize_lookup(zone_lookup)
    boroughs = build_borough_dimension(lookup)
    batches["borough"] = boroughs
    batches["location_table"] = build_location_dimension(lookup, boroughs)
    return batches


def load_dimensions(warehouse: Warehouse, batches: dict[str, DataFrame]) -> DataFrame:
    """Insert the dimension batches, boroughs before locations; one report row per table.

    A batch already stored completely is left as it is, so the job can be rerun
    after a stop.
    """
    def insert(name: str) -> tuple[str, int, int, str]:
        if warehouse.has_batch(name, SEED_BATCH):
            n = warehouse.read(name).count()
            return (name, n, n, "loaded")
        r = warehouse.insert_rows(name, batches[name], SEED_BATCH)
        return (r.table, r.offered, r.stored, r.status)

    # The three code lists reference nothing, so they load side by side; the
    # boroughs then load before the locations that reference them.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(insert, DIMENSION_ORDER[:3]))
    rows += [insert(name) for name in DIMENSION_ORDER[3:]]
    schema = "table_name string, offered bigint, stored bigint, status string"
    return warehouse.spark.createDataFrame(rows, schema)


def run_load_dimensions(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create an empty warehouse and load the five dimensions into it."""
    wh = Warehouse(spark, warehouse_root or fresh_work_dir(spark, "warehouse"))
    wh.create()
    return load_dimensions(wh, dimension_batches(spark, root))


def _len_bad(col: str, n: int) -> str:
    return f"coalesce(max(length(rtrim({col}))), 0) > {n}"


def _key_bad(col: str) -> str:
    return f"(count(*) > count({col}) OR count(DISTINCT {col}) < count({col}))"


DIMENSION_LOAD_REPORT_SQL = f"""
WITH {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL}, {LOCATION_ROWS_CTE_SQL},
chk AS (
  SELECT 'vendor' AS table_name, count(*) AS offered,
         {_key_bad('vendor_id')} OR {_len_bad('vendor_name', 50)} AS bad FROM vendor_codes
  UNION ALL SELECT 'ratecode', count(*), {_key_bad('rate_code_id')} OR {_len_bad('rate_name', 50)} FROM rate_codes
  UNION ALL SELECT 'payment', count(*), {_key_bad('payment_type_id')} OR {_len_bad('payment_name', 50)} FROM payment_codes
  UNION ALL SELECT 'borough', count(*), {_key_bad('borough_id')} OR {_len_bad('borough_name', 50)} FROM boroughs
  UNION ALL SELECT 'location_table', count(*),
         {_key_bad('pulocation_id')} OR {_len_bad('zone_name', 100)} OR {_len_bad('service_zone', 50)} FROM locs
),
fin AS (
  SELECT table_name, offered,
         CASE WHEN table_name = 'location_table'
              THEN bad OR EXISTS (SELECT 1 FROM locs WHERE borough_id IS NOT NULL AND (
                     (SELECT bad FROM chk WHERE table_name = 'borough')
                     OR borough_id NOT IN (SELECT borough_id FROM boroughs)))
              ELSE bad END AS bad
  FROM chk
)
SELECT table_name, offered, CAST(CASE WHEN bad THEN 0 ELSE offered END AS BIGINT) AS stored,
       CASE WHEN bad THEN 'rejected' ELSE 'loaded' END AS status
FROM fin
"""


# -- conformed trips and ids ---------------------------------------------------------
def conformed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of all months renamed and cast to the fact columns (no ids)."""
    return conform_trips(clean_trip_records(spark, root))


def serial_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Conformed trips numbered from the stored warehouse maximum plus one, in fact order."""
    stored = tables.warehouse_trips(spark, root)
    return assign_serial_ids(conformed_trips(spark, root), next_id(stored))


def _fits_sql() -> str:
    out = []
    for _, fact, t in RAW_TO_FACT:
        if t == "int":
            out.append(f"coalesce({fact} BETWEEN -2147483648 AND 2147483647, true)")
        elif t == "float":
            out.append(f"NOT coalesce(abs({fact}) > 3.4028234663852886e38 AND isfinite({fact}), false)")
    return " AND ".join(out)


_RENAMED_SQL = ", ".join(f"{raw} AS {fact}" for raw, fact, _ in RAW_TO_FACT)
_CAST_SQL = ", ".join(
    f"CAST({fact} AS {'INTEGER' if t == 'int' else 'FLOAT' if t == 'float' else 'TIMESTAMP'}) AS {fact}"
    for _, fact, t in RAW_TO_FACT
)
FACT_COLS_SQL = ", ".join(FACT_NAMES)
FACT_ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in ["pickup_datetime", "dropoff_datetime"] + [c for c in FACT_NAMES if c not in ("pickup_datetime", "dropoff_datetime")]
)
CONFORMED_CTE_SQL = f"""
renamed AS (SELECT {_RENAMED_SQL}, source_month FROM clean),
conf AS (SELECT {_CAST_SQL}, source_month FROM renamed WHERE {_fits_sql()}),
bad_months AS (SELECT DISTINCT source_month FROM renamed WHERE NOT ({_fits_sql()})),
loadable AS (
  SELECT * FROM conf
  WHERE (vendor_id IS NULL OR vendor_id IN (SELECT vendor_id FROM vendor_codes))
    AND (rate_code_id IS NULL OR rate_code_id IN (SELECT rate_code_id FROM rate_codes))
    AND (payment_type_id IS NULL OR payment_type_id IN (SELECT payment_type_id FROM payment_codes))
    AND (pickup_location_id IS NULL OR pickup_location_id IN (SELECT LocationID FROM zone_lookup))
    AND (dropoff_location_id IS NULL OR dropoff_location_id IN (SELECT LocationID FROM zone_lookup))
    AND source_month NOT IN (SELECT source_month FROM bad_months)
),
stored_max AS (SELECT coalesce(max(trip_id), 0) AS m FROM warehouse_trips)"""

CONFORMED_TRIPS_SQL = f"WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL} SELECT {FACT_COLS_SQL} FROM conf"

NUMBERED_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL}
SELECT CAST((SELECT m FROM stored_max) + row_number() OVER (ORDER BY {FACT_ORDER_SQL}) AS BIGINT) AS trip_id,
       {FACT_COLS_SQL}
FROM conf
"""


# -- key and domain checks ------------------------------------------------------------
def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys in the five dimension batches and in new trip ids with the stored ones."""
    batches = dimension_batches(spark, root)
    parts = [
        check_primary_key(batches[spec.name], spec.key).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in DIMENSIONS
    ]
    stored = tables.warehouse_trips(spark, root)
    parts.append(
        check_primary_key(serial_trip_ids(spark, root), "trip_id", stored).select(
            F.lit("trips").alias("table_name"), "*"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "key_value", "occurrences")


PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL}, {LOCATION_ROWS_CTE_SQL}, {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
keys AS (
  SELECT 'vendor' AS table_name, CAST(vendor_id AS VARCHAR) AS k FROM vendor_codes
  UNION ALL SELECT 'ratecode', CAST(rate_code_id AS VARCHAR) FROM rate_codes
  UNION ALL SELECT 'payment', CAST(payment_type_id AS VARCHAR) FROM payment_codes
  UNION ALL SELECT 'borough', CAST(borough_id AS VARCHAR) FROM boroughs
  UNION ALL SELECT 'location_table', CAST(pulocation_id AS VARCHAR) FROM locs
  UNION ALL SELECT 'trips', CAST(trip_id AS VARCHAR) FROM warehouse_trips
  UNION ALL SELECT 'trips', CAST((SELECT m FROM stored_max) + row_number() OVER () AS VARCHAR) FROM conf
)
SELECT table_name, k AS key_value, count(*) AS occurrences FROM keys
GROUP BY table_name, k HAVING k IS NULL OR count(*) > 1
"""


def column_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values that do not fit their warehouse column, per table, month (trips only) and column."""
    batches = dimension_batches(spark, root)
    parts = [
        check_column_domains(batches[spec.name], spec).select(
            F.lit(spec.name).alias("table_name"), F.lit(None).cast("string").alias("source_month"), "*"
        )
        for spec in DIMENSIONS
    ]
    renamed = renamed_trips(clean_trip_records(spark, root), keep=["source_month"])
    parts.append(
        check_column_domains(renamed, TRIPS, group_by=["source_month"]).select(F.lit("trips").alias("table_name"), "*")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "source_month", "column_name", "violations")


def _domain_sql() -> str:
    dims = [
        ("vendor", "vendor_codes", "vendor_name", 50),
        ("ratecode", "rate_codes", "rate_name", 50),
        ("payment", "payment_codes", "payment_name", 50),
        ("borough", "boroughs", "borough_name", 50),
        ("location_table", "locs", "zone_name", 100),
        ("location_table", "locs", "service_zone", 50),
    ]
    parts = [
        f"SELECT '{t}' AS table_name, CAST(NULL AS VARCHAR) AS source_month, '{c}' AS column_name, count(*) AS violations "
        f"FROM {src} WHERE length(rtrim({c})) > {n} HAVING count(*) > 0"
        for t, src, c, n in dims
    ]
    for _, fact, t in RAW_TO_FACT:
        if t == "int":
            cond = f"{fact} < -2147483648 OR {fact} > 2147483647"
        elif t == "float":
            cond = f"abs({fact}) > 3.4028234663852886e38 AND isfinite({fact})"
        else:
            continue
        parts.append(
            f"SELECT 'trips', source_month, '{fact}', count(*) FROM renamed WHERE {cond} GROUP BY source_month"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_DOMAIN_VIOLATIONS_SQL = f"""
WITH {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL}, {LOCATION_ROWS_CTE_SQL}, {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL}
{_domain_sql()}
"""


# -- fact loads ---------------------------------------------------------------------
def fact_references(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, str]]:
    """(fact column, parent table, parent key) for the five fact references, from the input tables."""
    return [(c, tables.read_table(spark, root, t), k) for c, t, k in FACT_REFERENCES]


def stage_fact_month(
    clean: DataFrame, references: list[tuple[str, DataFrame, str]], month: str, prepared: bool = False
) -> Staged:
    """One pass over a month of clean trips: fact-typed values with their fit and
    missing-parent flags, staged until the month is loaded."""
    clean = clean.where(F.col("source_month") == month) if "source_month" in clean.columns else clean
    renamed = renamed_trips(clean)
    casts = {fact: t for _, fact, t in RAW_TO_FACT}
    typed = renamed.select(
        fits_fact_types(renamed).alias("__fits"), *[F.col(c).try_cast(casts[c]).alias(c) for c in FACT_NAMES]
    )
    return Staged(with_missing_parent_flags(typed, references, prepared=prepared), "month")


def staged_month_fits(staged: DataFrame) -> bool:
    """Whether every value of a staged month fits its fact column."""
    return not staged.where(~F.col("__fits")).limit(1).count()


def finish_fact_month(
    warehouse: Warehouse,
    staged: DataFrame,
    references: list[tuple[str, DataFrame, str]],
    month: str,
    quarantine_root: str,
    batch: str,
    delivery: str | None = None,
) -> DataFrame:
    """Reject the staged month whole if a value does not fit, else quarantine its
    orphans, number the rest after the largest id ever given and append them, in place
    of the month's earlier trips if they came with a new ``delivery``."""
    if not staged_month_fits(staged):
        warehouse.record_load(f"{batch}~{delivery}" if delivery else batch, "rejected")
        return warehouse.spark.createDataFrame([], TRIPS.spark_schema)
    cols = [c for c, _, _ in references]
    failed = F.filter(F.array(*[F.when(F.col(f"missing_{c}"), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    orphans = staged.where(is_orphan(cols)).select(*FACT_NAMES, failed.alias("failed_keys"))
    lake.write_month(orphans, quarantine_root, month)
    loadable = staged.where(~is_orphan(cols)).select(*FACT_NAMES)
    start = warehouse.next_trip_id()
    with numbered_trips(loadable, start) as (numbered, count):
        folder = warehouse.write_batch("trips", numbered, batch, delivery)
    warehouse.mark_max_id(folder, start + count - 1 if count else None)
    warehouse.record_load(batch, "loaded")
    return warehouse.read_batch("trips", folder)


def load_fact_month(
    warehouse: Warehouse,
    clean: DataFrame,
    references: list[tuple[str, DataFrame, str]],
    month: str,
    quarantine_root: str,
    batch: str | None = None,
    prepared: bool = False,
) -> DataFrame:
    """Load one month of clean trips into the trips table; returns the appended rows.

    The month is rejected whole (nothing appended, status recorded) when a
    value does not fit its fact column.  Rows whose non-NULL code or zone has no
    parent go to the quarantine zone with the names of the failing columns; the
    rest are numbered after the largest stored id and written as one batch.
    ``batch`` defaults to a fresh name, so loading a month twice appends it
    twice; the resumable jobs pass the month itself.

    The source month is read once: a staging pass writes the conformed values
    with their fit and parent flags to the shared work folder, and the
    domain check, the quarantine and the numbering all read that stage.
    """
    with stage_fact_month(clean, references, month, prepared) as staged:
        return finish_fact_month(warehouse, staged, references, month, quarantine_root, batch or f"{month}-{fs_token()}")


def fs_token() -> str:
    """A short random suffix for batch names of repeatable loads."""
    return uuid.uuid4().hex[:8]


def resume_fact_loads(
    warehouse: Warehouse,
    clean_months: dict[str, DataFrame] | DataFrame,
    references: list[tuple[str, DataFrame, str]],
    months: list[str],
    quarantine_root: str,
    concurrent_months: int = 4,
) -> list[str]:
    """Load every month not yet in the warehouse, ascending; returns the months loaded now.

    A month counts as done once its batch is completely written (or its
    rejection recorded); a month stopped half-way is rewritten from scratch
    under the same batch name.  Ids continue from the largest complete batch,
    so a resumed run numbers exactly as an uninterrupted one.
    """
    todo = [m for m in sorted(months) if not warehouse.has_month(m) and warehouse.load_status(m) != "rejected"]
    if not todo:
        return []
    parents = prepare_parent_keys(references)

    def stage(m: str) -> Staged:
        src = clean_months[m] if isinstance(clean_months, dict) else clean_months
        return stage_fact_month(src, parents, m, prepared=True)

    # Staging does not depend on ids, so months are staged side by side; the
    # numbering then runs strictly in month order.
    with ThreadPoolExecutor(max_workers=max(1, concurrent_months)) as pool:
        staged = [pool.submit(stage, m) for m in todo]
        for m, future in zip(todo, staged):
            with future.result() as rows:
                finish_fact_month(warehouse, rows, parents, m, quarantine_root, batch=m)
    return todo


def _new_warehouse(spark: SparkSession, root: str, warehouse_root: str | None) -> Warehouse:
    wh = Warehouse(spark, warehouse_root or fresh_work_dir(spark, "warehouse"), tables.warehouse_trips(spark, root))
    wh.create()
    return wh


def run_load_fact_month(spark: SparkSession, root: str, month: str | None = None, work_root: str | None = None) -> DataFrame:
    """Load the latest (or given) month of clean trips into a warehouse holding the stored trips."""
    base = work_root or fresh_work_dir(spark, "fact")
    wh = _new_warehouse(spark, root, base + "/warehouse")
    trips = tables.trip_records(spark, root)
    month = month or latest_month(trips)
    return load_fact_month(wh, clean_trip_records(spark, root), fact_references(spark, root), month, base + "/quarantine")


LATEST_MONTH_FACT_LOAD_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
m AS (SELECT max(source_month) AS m FROM trip_records)
SELECT CAST((SELECT m FROM stored_max) + row_number() OVER (ORDER BY {FACT_ORDER_SQL}) AS BIGINT) AS trip_id,
       {FACT_COLS_SQL}
FROM loadable WHERE source_month = (SELECT m FROM m)
"""


def run_resume_fact_loads(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Load every source month in order into a warehouse holding the stored trips; return the appended rows."""
    base = work_root or fresh_work_dir(spark, "fact")
    wh = _new_warehouse(spark, root, base + "/warehouse")
    trips = tables.trip_records(spark, root)
    resume_fact_loads(wh, clean_trip_records(spark, root), fact_references(spark, root), source_months(trips), base + "/quarantine")
    return wh.read("trips", include_stored=False)


ALL_MONTHS_FACT_LOAD_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL}
SELECT CAST((SELECT m FROM stored_max) + row_number() OVER (ORDER BY source_month, {FACT_ORDER_SQL}) AS BIGINT)
         AS trip_id,
       {FACT_COLS_SQL}
FROM loadable
"""


def monthly_warehouse_refresh(
    spark: SparkSession, root: str, month: str, lake_root: str, warehouse_root: str
) -> DataFrame:
    """Scheduled run for one month: land, clean, ensure the warehouse and its dimensions,
    load the month's fact once.  Every step is idempotent, so a rerun after success
    adds nothing and a rerun after a stop finishes the same result."""
    warehouse = Warehouse(spark, warehouse_root, tables.warehouse_trips(spark, root))
    trips = tables.trip_records(spark, root)
    return _refresh(warehouse, trips, dimension_batches(spark, root), fact_references(spark, root), month, lake_root)


def build_warehouse(
    spark: SparkSession,
    trip_files: dict[str, str],
    lookup_csv: str,
    lake_root: str,
    warehouse_root: str,
    database: str,
    codes: dict[str, DataFrame] | None = None,
) -> list[str]:
    """From monthly trip files (month -> path) and the zone lookup CSV to six tables that
    ``spark.sql`` reads.

    Code and lookup rows that do not fit the warehouse are set aside below the lake, one by
    one, and trips whose codes or zones are then unknown are quarantined.  Without code
    lists (``vendor_codes``, ``rate_codes``, ``payment_codes``) the published ones are used.
    Run it again with more files to add their months; what is loaded stays as it is.
    Returns the names of the tables.
    """
    warehouse = Warehouse(spark, warehouse_root)
    batches, unfit = fitting_dimensions(scan_lookup_csv(spark, lookup_csv), codes or published_code_lists(spark))
    for table, rows in unfit.items():
        lake.overwrite_parquet(rows, f"{lake_root}/unfit/{table}")
    references = [(key.column, key.parent, key.parent_column) for key in TRIPS.foreign_keys]
    for month in sorted(trip_files):
        trips = lake.scan_parquet(spark, trip_files[month])
        _refresh(warehouse, trips, batches, references, month, lake_root)
    return create_catalog_tables(spark, database, warehouse_root)


def fitting_dimensions(
    lookup: DataFrame, codes: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The five dimension batches without rows whose text is too long for its column or
    whose key is missing, and these rows.

    Of several lookup rows with one LocationID, the smallest (Borough, Zone, service_zone)
    loads.  Boroughs are numbered over the rows that load.
    """
    def fits(df: DataFrame, spec: TableSpec, source: dict[str, str] | None = None) -> F.Column:
        key = F.col((source or {}).get(spec.key, spec.key))
        bad = [p for n, p in domain_violations(spec, source) if (source or {}).get(n, n) in df.columns]
        return F.coalesce(~reduce(or_, bad), F.lit(True)) & key.isNotNull()

    batches, unfit = {}, {}
    for table, rows in code_batches(codes["vendor_codes"], codes["rate_codes"], codes["payment_codes"]).items():
        fitting = fits(rows, WAREHOUSE[table])
        batches[table], unfit[table] = rows.where(fitting), rows.where(~fitting)

    lookup = normalize_lookup(lookup)
    zone = {"pulocation_id": "LocationID", "zone_name": "Zone"}
    fitting = fits(lookup, WAREHOUSE["location_table"], zone) & ~varchar_too_long(F.col("Borough"), 50)
    unfit["location_table"] = lookup.where(~fitting)
    best = F.min(F.struct("Borough", "Zone", "service_zone")).alias("best")
    lookup = lookup.where(fitting).groupBy("LocationID").agg(best).select("LocationID", "best.*")
    batches["borough"] = build_borough_dimension(lookup)
    batches["location_table"] = build_location_dimension(lookup, batches["borough"])
    return batches, unfit


def _refresh(
    wh: Warehouse,
    trips: DataFrame,
    dimensions: dict[str, DataFrame],
    references: list[tuple[str, DataFrame | str, str]],
    month: str,
    lake_root: str,
) -> DataFrame:
    """Whatever is missing of one month: its files, the dimensions, its trips.  References
    name a table of the warehouse or bring their own rows."""
    spark = wh.spark
    raw, clean, quarantine = lake_root + "/raw", lake_root + "/clean", lake_root + "/quarantine"
    if not lake.is_complete(spark, lake.month_path(raw, month)):
        lake.land_raw_month(spark, trips, raw, month)
    if not lake.is_complete(spark, lake.month_path(clean, month)):
        clean_month(spark, raw, clean, month)
    if not wh.exists():
        wh.create()
    if not fs.exists(spark, f"{wh.root}/_DIMENSIONS"):
        load_dimensions(wh, dimensions)
        fs.write_text(spark, f"{wh.root}/_DIMENSIONS", "")
    if not wh.has_month(month) and wh.load_status(month) != "rejected":
        parents = [(column, wh.read(p) if isinstance(p, str) else p, key) for column, p, key in references]
        load_fact_month(wh, lake.read_month(spark, clean, month), parents, month, quarantine, batch=month)
    return wh.read("trips")


def run_monthly_warehouse_refresh(spark: SparkSession, root: str, month: str | None = None, work_root: str | None = None) -> DataFrame:
    """Refresh a fresh lake and warehouse for the latest (or given) month; return the trips table."""
    base = work_root or fresh_work_dir(spark, "refresh")
    month = month or latest_month(tables.trip_records(spark, root))
    return monthly_warehouse_refresh(spark, root, month, base + "/lake", base + "/warehouse")


REFRESHED_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
m AS (SELECT max(source_month) AS m FROM trip_records)
SELECT trip_id, {FACT_COLS_SQL} FROM warehouse_trips
UNION ALL
SELECT CAST((SELECT m FROM stored_max) + row_number() OVER (ORDER BY {FACT_ORDER_SQL}) AS BIGINT), {FACT_COLS_SQL}
FROM loadable WHERE source_month = (SELECT m FROM m)
"""


# -- reports over the fact -------------------------------------------------------------
def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact trips labelled with vendor, rate, payment, and zone and borough at both ends."""
    c = tables.code_lists(spark, root)
    return enrich_trips(
        tables.warehouse_trips(spark, root),
        c["vendor_codes"],
        c["rate_codes"],
        c["payment_codes"],
        pickup_zone_labels(spark, root),
    )


ENRICHED_TRIPS_SQL = f"""
WITH {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL}
SELECT w.trip_id, v.vendor_name, r.rate_name, p.payment_name,
       pz.zone_name AS pickup_zone, pz.borough AS pickup_borough,
       dz.zone_name AS dropoff_zone, dz.borough AS dropoff_borough
FROM warehouse_trips w
LEFT JOIN vendor_codes v ON w.vendor_id = v.vendor_id
LEFT JOIN rate_codes r ON w.rate_code_id = r.rate_code_id
LEFT JOIN payment_codes p ON w.payment_type_id = p.payment_type_id
LEFT JOIN zl pz ON w.pickup_location_id = pz.LocationID
LEFT JOIN zl dz ON w.dropoff_location_id = dz.LocationID
"""


def history_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly conformed trips and their revenue per wall-clock pickup month.

    Both sides are reduced to one row per month before they are joined.
    """
    def per_month(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(month_of("pickup_datetime").alias("pickup_month")).agg(
            F.count(F.lit(1)).alias(name), F.sum(cents("total_amount")).alias(name + "_total")
        )

    s = per_month(tables.warehouse_trips(spark, root), "stored_trips")
    n = per_month(conformed_trips(spark, root), "new_trips")
    j = s.join(n, s["pickup_month"].eqNullSafe(n["pickup_month"]), "full")
    zero = F.lit(0).cast(MONEY)
    return j.select(
        F.coalesce(s["pickup_month"], n["pickup_month"]).alias("pickup_month"),
        F.coalesce("stored_trips", F.lit(0)).cast("bigint").alias("stored_trips"),
        F.coalesce("new_trips", F.lit(0)).cast("bigint").alias("new_trips"),
        (F.coalesce("stored_trips_total", zero) + F.coalesce("new_trips_total", zero)).cast(MONEY).alias(
            "total_amount_sum"
        ),
    )


HISTORY_TRIPS_BY_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
s AS (SELECT strftime(pickup_datetime, '%Y-%m') AS m, count(*) AS n, sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS t
      FROM warehouse_trips GROUP BY 1),
c AS (SELECT strftime(pickup_datetime, '%Y-%m') AS m, count(*) AS n, sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS t
      FROM conf GROUP BY 1)
SELECT coalesce(s.m, c.m) AS pickup_month, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_trips,
       CAST(coalesce(c.n, 0) AS BIGINT) AS new_trips,
       CAST(coalesce(s.t, 0) + coalesce(c.t, 0) AS DECIMAL(18,2)) AS total_amount_sum
FROM s FULL OUTER JOIN c ON s.m IS NOT DISTINCT FROM c.m
"""


def reload_duplicate_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per source month: conformed rows and how many equal a stored fact row on all 18 columns.

    Both sides are first collapsed to distinct rows (with counts on the new
    side), so a row repeated many times is one join key, not a skewed one, and
    the stored fact is first cut to the pickup dates the new rows have.
    """
    counted = (
        conform_trips(clean_trip_records(spark, root), keep=["source_month"])
        .groupBy("source_month", *FACT_NAMES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with Staged(counted, "counted") as new:
        # Only stored rows on a pickup date of the new rows can match; the dates are
        # few (bounded by the calendar), so they prune the stored fact before its shuffle.
        dates = new.select(date_of("pickup_datetime").alias("__d")).distinct()
        stored_all = tables.warehouse_trips(spark, root).select(*FACT_NAMES)
        stored = (
            stored_all.join(bounded_broadcast(dates), date_of(stored_all["pickup_datetime"]).eqNullSafe(F.col("__d")), "left_semi")
            .distinct()
        )
        a, b = new.alias("a"), stored.alias("b")
        cond = None
        for c in FACT_NAMES:
            e = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
            cond = e if cond is None else cond & e
        hits = a.join(b, cond, "left_semi").groupBy("source_month").agg(F.sum("n").alias("already_stored"))
        totals = new.groupBy("source_month").agg(F.sum("n").alias("new_rows"))
        months = tables.trip_records(spark, root).select("source_month").distinct()
        return materialize(
            months.join(totals, "source_month", "left")
            .join(hits, "source_month", "left")
            .select(
                "source_month",
                F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
                F.coalesce("already_stored", F.lit(0)).cast("bigint").alias("already_stored"),
            )
        )


RELOAD_DUPLICATE_DETECTION_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {CONFORMED_CTE_SQL},
months AS (SELECT DISTINCT source_month FROM trip_records),
flag AS (
  SELECT c.source_month, EXISTS (
    SELECT 1 FROM warehouse_trips w WHERE {" AND ".join(f"w.{x} IS NOT DISTINCT FROM c.{x}" for x in FACT_NAMES)}
  ) AS hit FROM conf c
)
SELECT m.source_month, count(f.source_month) AS new_rows, count(*) FILTER (WHERE f.hit) AS already_stored
FROM months m LEFT JOIN flag f ON m.source_month = f.source_month
GROUP BY m.source_month
"""
