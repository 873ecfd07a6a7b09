"""Data-quality reports over the raw trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.joins import BROADCAST_MAX_ROWS
from tripyard.functions.money import MONEY, cents
from tripyard.functions.rules import clean_condition, rule_failed, validity_rules
from tripyard.functions.text import MISSING_TOKENS, SENTINELS, strip_whitespace
from tripyard.functions.timecols import month_of, seconds_between
from tripyard.operators.cleaning import rejections_by_rule
from tripyard.operators.constraints import check_foreign_keys, is_orphan, with_missing_parent_flags
from tripyard.operators.dimensions import normalize_lookup
from tripyard.plans.common import (
    MISSING_TOKENS_SQL,
    CLEAN_PREDICATE_SQL,
    CLEAN_TRIPS_SQL,
    NORMALIZED_LOOKUP_SQL,
    clean_trip_records,
)
from tripyard.schema import RAW_COLUMNS, RAW_FOREIGN_KEYS, RAW_NAMES_WITH_MONTH
from tripyard.session import materialize
from tripyard.sources import tables


def clean_rejections_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows each validity rule rejects, per source month and rule, zeros included."""
    return rejections_by_rule(tables.trip_records(spark, root))


def _rule_sql(name: str, pred: str) -> str:
    return f"SELECT source_month, '{name}' AS rule, count(*) FILTER (WHERE ({pred}) IS NOT TRUE) AS rejected FROM trip_records GROUP BY 1"


_RULES_SQL = [
    ("passenger_count", "passenger_count >= 1"),
    ("trip_distance", "trip_distance > 0 AND (isfinite(trip_distance) OR isinf(trip_distance))"),
    ("fare_amount", "fare_amount > 0 AND (isfinite(fare_amount) OR isinf(fare_amount))"),
    ("total_amount", "total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))"),
    ("time_order", "tpep_pickup_datetime < tpep_dropoff_datetime"),
]
CLEAN_REJECTIONS_BY_RULE_SQL = "\nUNION ALL\n".join(_rule_sql(n, p) for n, p in _RULES_SQL)


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose wall-clock pickup month differs from the month of their file."""
    raw = tables.trip_records(spark, root)
    pm = month_of("tpep_pickup_datetime")
    return (
        raw.where(pm != F.col("source_month"))
        .groupBy("source_month", pm.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


LATE_ROW_REPORT_SQL = """
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM trip_records WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month GROUP BY 1, 2
"""


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows occurring more than once (NULLs and NaNs equal), with their number of copies.

    Most rows occur once, and a table of whole rows takes much memory.  So rows are
    counted by a 64-bit hash first, and only those whose hash repeats are grouped by all
    columns.  Both times the partial aggregate collapses copies before the shuffle, so a
    row repeated millions of times costs one map-side entry.
    """
    trips = tables.trip_records(spark, root)
    row_hash = F.xxhash64(*RAW_NAMES_WITH_MONTH).alias("row_hash")
    repeated = trips.groupBy(row_hash).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("row_hash")
    repeated = materialize(repeated)
    few = repeated.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    return (
        trips.withColumn("row_hash", row_hash)
        .join(repeated.hint("broadcast" if few else "shuffle_hash"), "row_hash", "left_semi")
        .groupBy(*RAW_NAMES_WITH_MONTH)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT {", ".join(RAW_NAMES_WITH_MONTH)}, count(*) AS copies
FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per source month and raw column (NaN and empty strings are not NULL)."""
    names = [n for n, _ in RAW_COLUMNS]
    wide = tables.trip_records(spark, root).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.when(F.col(n).isNull(), 1)).alias(n) for n in names]
    )
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("nulls")) for n in names]))
    return wide.select("source_month", F.col("__rows").alias("rows"), cells.alias("c")).select(
        "source_month", "c.column_name", "rows", "c.nulls"
    )


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_month, '{n}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {n} IS NULL) AS nulls "
    f"FROM trip_records GROUP BY 1"
    for n, _ in RAW_COLUMNS
)

NUMERIC_TYPES = ("int", "bigint", "double")


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per month and numeric raw column: non-NULL and NaN counts, and min, max and mean
    over the values that are neither NULL nor NaN."""
    cols = [(n, t) for n, t in RAW_COLUMNS if t in NUMERIC_TYPES]
    aggs = []
    for n, t in cols:
        v = F.col(n).cast("double")
        good = F.when(~F.isnan(v), v) if t == "double" else v
        aggs += [
            F.count(n).alias(f"{n}__nn"),
            (F.count(F.when(F.isnan(v), 1)) if t == "double" else F.lit(0).cast("bigint")).alias(f"{n}__nan"),
            F.min(good).alias(f"{n}__min"),
            F.max(good).alias(f"{n}__max"),
            F.avg(good).alias(f"{n}__mean"),
        ]
    wide = tables.trip_records(spark, root).groupBy("source_month").agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"{n}__nn").alias("non_null"),
                    F.col(f"{n}__nan").alias("nan_values"),
                    F.col(f"{n}__min").alias("min_value"),
                    F.col(f"{n}__max").alias("max_value"),
                    F.col(f"{n}__mean").alias("mean_value"),
                )
                for n, _ in cols
            ]
        )
    )
    return wide.select("source_month", cells.alias("c")).select("source_month", "c.*")


def _numeric_profile_sql(n: str, t: str) -> str:
    if t == "double":
        nan = f"(NOT isfinite({n}) AND NOT isinf({n}))"
        good = f"CASE WHEN NOT {nan} THEN {n} END"
        nan_count = f"count(*) FILTER (WHERE {nan})"
    else:
        good, nan_count = f"CAST({n} AS DOUBLE)", "CAST(0 AS BIGINT)"
    return (
        f"SELECT source_month, '{n}' AS column_name, count({n}) AS non_null, {nan_count} AS nan_values, "
        f"CAST(min({good}) AS DOUBLE) AS min_value, CAST(max({good}) AS DOUBLE) AS max_value, "
        f"CAST(avg({good}) AS DOUBLE) AS mean_value FROM trip_records GROUP BY 1"
    )


NUMERIC_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _numeric_profile_sql(n, t) for n, t in RAW_COLUMNS if t in NUMERIC_TYPES
)

CHARGE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)


def amount_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Per month: clean trips whose total differs from the sum of its charges by more than a cent.

    Amounts are rounded to cents first and compared exactly as decimals; NULL
    charges count as zero.
    """
    zero = F.lit(0).cast(MONEY)
    parts = sum((F.coalesce(cents(c), zero) for c in CHARGE_COMPONENTS[1:]), F.coalesce(cents(CHARGE_COMPONENTS[0]), zero))
    gap = F.abs(F.coalesce(cents("total_amount"), zero) - parts)
    bad = gap > F.lit(0.01).cast(MONEY)
    return (
        clean_trip_records(spark, root)
        .groupBy("source_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(bad, 1)).alias("inconsistent"),
            F.coalesce(F.sum(F.when(bad, gap)), zero).cast(MONEY).alias("gap_sum"),
        )
    )


_PARTS_SQL = " + ".join(f"coalesce(TRY_CAST({c} AS DECIMAL(18,2)), 0)" for c in CHARGE_COMPONENTS)
AMOUNT_CONSISTENCY_CHECK_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
g AS (SELECT source_month, abs(coalesce(TRY_CAST(total_amount AS DECIMAL(18,2)), 0) - ({_PARTS_SQL})) AS gap FROM clean)
SELECT source_month, count(*) AS trips, count(*) FILTER (WHERE gap > 0.01) AS inconsistent,
       CAST(coalesce(sum(gap) FILTER (WHERE gap > 0.01), 0) AS DECIMAL(18,2)) AS gap_sum
FROM g GROUP BY 1
"""


def implausible_trip_flags(
    spark: SparkSession, root: str, max_hours: float = 24, max_mph: float = 100, max_miles: float = 500
) -> DataFrame:
    """Clean trips per month carrying each implausibility flag (only flags that occur)."""
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").cast("double")
    flags = [
        ("long_duration", secs > max_hours * 3600),
        ("high_speed", F.col("trip_distance") / (secs / 3600.0) > max_mph),
        ("far_distance", F.col("trip_distance") > max_miles),
        ("outside_month", month_of("tpep_pickup_datetime") != F.col("source_month")),
    ]
    wide = clean_trip_records(spark, root).groupBy("source_month").agg(
        *[F.count(F.when(p, 1)).alias(n) for n, p in flags]
    )
    long = wide.unpivot("source_month", [n for n, _ in flags], "flag", "trips")
    return long.where(F.col("trips") > 0)


_FLAGS_SQL = [
    ("long_duration", "epoch(tpep_dropoff_datetime - tpep_pickup_datetime) > 24 * 3600"),
    ("high_speed", "trip_distance / (epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600.0) > 100"),
    ("far_distance", "trip_distance > 500"),
    ("outside_month", "strftime(tpep_pickup_datetime, '%Y-%m') <> source_month"),
]
IMPLAUSIBLE_TRIP_FLAGS_SQL = f"WITH {CLEAN_TRIPS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT source_month, '{n}' AS flag, count(*) AS trips FROM clean WHERE {p} GROUP BY 1" for n, p in _FLAGS_SQL
)


def code_references(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, str]]:
    """(raw column, parent table, parent key) for the five trip references."""
    return [(c, tables.read_table(spark, root, t), k) for c, t, k in RAW_FOREIGN_KEYS]


def check_trip_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips whose non-NULL codes or zones have no parent row, per month, column and value."""
    return check_foreign_keys(clean_trip_records(spark, root), code_references(spark, root), ["source_month"])


_FK_SQL = [
    ("VendorID", "SELECT vendor_id FROM vendor_codes WHERE vendor_id IS NOT NULL"),
    ("RatecodeID", "SELECT rate_code_id FROM rate_codes WHERE rate_code_id IS NOT NULL"),
    ("payment_type", "SELECT payment_type_id FROM payment_codes WHERE payment_type_id IS NOT NULL"),
    ("PULocationID", "SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL"),
    ("DOLocationID", "SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL"),
]
CHECK_TRIP_FOREIGN_KEYS_SQL = f"WITH {CLEAN_TRIPS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT source_month, '{c}' AS column_name, CAST({c} AS BIGINT) AS key_value, count(*) AS rows FROM clean "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({p}) GROUP BY 1, 2, 3"
    for c, p in _FK_SQL
)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per source month: raw, clean, rejected, orphan and loadable rows, and loadable rows
    without a rate code.  One scan; the five parent lookups are broadcast joins."""
    refs = code_references(spark, root)
    flagged = with_missing_parent_flags(tables.trip_records(spark, root), refs)
    is_clean = F.coalesce(clean_condition(), F.lit(False))
    orphan = is_clean & is_orphan([c for c, _, _ in refs])
    loadable = is_clean & ~is_orphan([c for c, _, _ in refs])
    out = flagged.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(is_clean, 1)).alias("clean_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_rows"),
        F.count(F.when(loadable, 1)).alias("loadable_rows"),
        F.count(F.when(loadable & F.col("RatecodeID").isNull(), 1)).alias("null_rate_code_rows"),
    )
    return out.select(
        "source_month",
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rejected_rows"),
        "orphan_rows",
        "loadable_rows",
        "null_rate_code_rows",
    )


_ORPHAN_SQL = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ({p}))" for c, p in _FK_SQL)
LOAD_RECONCILIATION_SQL = f"""
WITH f AS (SELECT source_month, coalesce({CLEAN_PREDICATE_SQL}, false) AS is_clean,
                  coalesce({_ORPHAN_SQL}, false) AS orphan, RatecodeID FROM trip_records)
SELECT source_month, count(*) AS raw_rows, count(*) FILTER (WHERE is_clean) AS clean_rows,
       count(*) - count(*) FILTER (WHERE is_clean) AS rejected_rows,
       count(*) FILTER (WHERE is_clean AND orphan) AS orphan_rows,
       count(*) FILTER (WHERE is_clean AND NOT orphan) AS loadable_rows,
       count(*) FILTER (WHERE is_clean AND NOT orphan AND RatecodeID IS NULL) AS null_rate_code_rows
FROM f GROUP BY 1
"""


def lookup_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the zone lookup that the dimension build has to absorb, one row per
    (LocationID, column, issue, value) with the number of lookup rows carrying it.

    Issues: missing_value (NULL, a missing-value token or 'NV'), padded_borough
    (outer white space), case_variant_borough (same name in another case),
    repeated_location_id, repeated_zone_name, too_long (beyond the warehouse
    column's VARCHAR length).  The lookup is small; every issue is one
    aggregation over it.
    """
    lk = tables.zone_lookup(spark, root)
    text = ["Borough", "Zone", "service_zone"]

    def issue(df: DataFrame, column: str, name: str, value) -> DataFrame:
        return df.select(
            "LocationID", F.lit(column).alias("column_name"), F.lit(name).alias("issue"), value.cast("string").alias("value")
        )

    parts = []
    for c in text:
        missing = F.col(c).isNull() | F.col(c).isin(*(MISSING_TOKENS + SENTINELS))
        parts.append(issue(lk.where(missing), c, "missing_value", F.col(c)))
    parts.append(issue(lk.where(strip_whitespace("Borough") != F.col("Borough")), "Borough", "padded_borough", F.col("Borough")))
    norm = normalize_lookup(lk)
    names = norm.select("Borough").distinct()
    variants = names.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(F.lower("Borough")))).where("n > 1")
    parts.append(issue(norm.join(variants.select("Borough"), "Borough", "left_semi"), "Borough", "case_variant_borough", F.col("Borough")))
    repeated_ids = lk.groupBy("LocationID").count().where("count > 1").select("LocationID")
    parts.append(issue(lk.join(repeated_ids, "LocationID", "left_semi"), "LocationID", "repeated_location_id", F.col("LocationID")))
    zone_ids = norm.groupBy("Zone").agg(F.countDistinct("LocationID").alias("ids")).where("ids > 1").select("Zone")
    parts.append(issue(norm.join(zone_ids, "Zone", "left_semi"), "Zone", "repeated_zone_name", F.col("Zone")))
    for c, n in (("Zone", 100), ("service_zone", 50), ("Borough", 50)):
        parts.append(issue(norm.where(F.char_length(F.rtrim(c)) > n), c, "too_long", F.col(c)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("LocationID", "column_name", "issue", "value").agg(F.count(F.lit(1)).alias("rows"))


def _lookup_issue_sql() -> str:
    parts = [
        f"SELECT LocationID, '{c}' AS column_name, 'missing_value' AS issue, CAST({c} AS VARCHAR) AS value FROM zone_lookup "
        f"WHERE {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL}, 'NV')"
        for c in ("Borough", "Zone", "service_zone")
    ]
    parts.append(
        "SELECT LocationID, 'Borough', 'padded_borough', Borough FROM zone_lookup "
        "WHERE regexp_replace(Borough, '^\\s+|\\s+$', '', 'g') <> Borough"
    )
    parts.append(
        "SELECT LocationID, 'Borough', 'case_variant_borough', Borough FROM lk WHERE Borough IN ("
        "SELECT Borough FROM (SELECT DISTINCT Borough FROM lk) "
        "QUALIFY count(*) OVER (PARTITION BY lower(Borough)) > 1)"
    )
    parts.append(
        "SELECT LocationID, 'LocationID', 'repeated_location_id', CAST(LocationID AS VARCHAR) FROM zone_lookup "
        "WHERE LocationID IN (SELECT LocationID FROM zone_lookup GROUP BY 1 HAVING count(*) > 1)"
    )
    parts.append(
        "SELECT LocationID, 'Zone', 'repeated_zone_name', Zone FROM lk "
        "WHERE Zone IN (SELECT Zone FROM lk GROUP BY 1 HAVING count(DISTINCT LocationID) > 1)"
    )
    for c, n in (("Zone", 100), ("service_zone", 50), ("Borough", 50)):
        parts.append(f"SELECT LocationID, '{c}', 'too_long', {c} FROM lk WHERE length(rtrim({c})) > {n}")
    return "\nUNION ALL\n".join(parts)


def _lookup_quality_report_sql() -> str:
    return (
        f"WITH {NORMALIZED_LOOKUP_SQL}, issues AS ({_lookup_issue_sql()}) "
        "SELECT LocationID, column_name, issue, value, count(*) AS rows FROM issues GROUP BY ALL"
    )


LOOKUP_QUALITY_REPORT_SQL = _lookup_quality_report_sql()


def vendor_rule_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per source month, vendor (NULL is a group) and validity rule: raw rows, rows the
    rule rejects and their share, to send each meter vendor its own error rates."""
    rules = validity_rules()
    wide = tables.trip_records(spark, root).groupBy("source_month", F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(rule_failed(p), 1)).alias(n) for n, p in rules]
    )
    long = wide.unpivot(["source_month", "vendor_id", "rows"], [n for n, _ in rules], "rule", "rejected")
    return long.withColumn("share", F.col("rejected") / F.col("rows"))


VENDOR_RULE_FAILURE_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT source_month, VendorID AS vendor_id, count(*) AS rows, '{n}' AS rule, "
    f"count(*) FILTER (WHERE ({p}) IS NOT TRUE) AS rejected, "
    f"count(*) FILTER (WHERE ({p}) IS NOT TRUE) / count(*) AS share FROM trip_records GROUP BY 1, 2"
    for n, p in _RULES_SQL
)
