"""Revenue reports over clean trips (and the refunds among raw rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY, cents, money_sum, money_sum_or_zero
from tripyard.functions.timecols import date_of
from tripyard.plans.common import (
    CLEAN_TRIPS_SQL,
    NORMALIZED_LOOKUP_SQL,
    ZONE_LABELS_SQL,
    clean_trip_records,
    pickup_zone_labels,
)
from tripyard.sources import tables


def cents_sum_sql(col: str) -> str:
    """DuckDB spelling of money_sum: sum of values rounded to cents, as decimal(18,2)."""
    return f"CAST(sum(TRY_CAST({col} AS DECIMAL(18,2))) AS DECIMAL(18,2))"


def revenue_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    """Fare, tip and total revenue per source month and vendor code (NULL is a group)."""
    return (
        clean_trip_records(spark, root)
        .groupBy("source_month", F.col("VendorID").alias("vendor_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("fare_amount").alias("fare_sum"),
            money_sum("tip_amount").alias("tip_sum"),
            money_sum("total_amount").alias("total_sum"),
        )
    )


REVENUE_BY_VENDOR_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT source_month, VendorID AS vendor_id, count(*) AS trips,
       {cents_sum_sql('fare_amount')} AS fare_sum, {cents_sum_sql('tip_amount')} AS tip_sum,
       {cents_sum_sql('total_amount')} AS total_sum
FROM clean GROUP BY source_month, VendorID
"""


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's clean trips and revenue per payment type, with its label."""
    per_type = (
        clean_trip_records(spark, root)
        .groupBy("source_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_amount_sum"))
    )
    names = tables.read_table(spark, root, "payment_codes").select(
        F.col("payment_type_id").cast("bigint").alias("payment_type"), "payment_name"
    )
    month = Window.partitionBy("source_month")
    return per_type.join(names, "payment_type", "left").select(
        "source_month",
        "payment_type",
        "payment_name",
        "trips",
        (F.col("trips") / F.sum("trips").over(month)).alias("share"),
        "total_amount_sum",
    )


PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
g AS (SELECT source_month, payment_type, count(*) AS trips, {cents_sum_sql('total_amount')} AS total_amount_sum
      FROM clean GROUP BY source_month, payment_type)
SELECT g.source_month, g.payment_type, p.payment_name, g.trips,
       g.trips / sum(g.trips) OVER (PARTITION BY g.source_month) AS share, g.total_amount_sum
FROM g LEFT JOIN payment_codes p ON g.payment_type = p.payment_type_id
"""


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """How often and how much riders tip, per payment type and pickup borough."""
    rate = F.col("tip_amount") / F.col("fare_amount")
    per_zone = (
        clean_trip_records(spark, root)
        .groupBy("payment_type", "PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped"),
            F.sum(rate).alias("rate_sum"),
            F.count(rate).alias("rate_n"),
        )
    )
    labels = pickup_zone_labels(spark, root).select(
        F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough")
    )
    return (
        per_zone.join(labels, "PULocationID", "left")
        .groupBy("payment_type", "pickup_borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("tipped").alias("tipped_trips"),
            F.try_divide(F.sum("rate_sum"), F.sum("rate_n")).alias("mean_tip_rate"),
        )
    )


TIP_RATE_BY_PAYMENT_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL}
SELECT c.payment_type, z.borough AS pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE c.tip_amount > 0) AS tipped_trips,
       avg(c.tip_amount / c.fare_amount) AS mean_tip_rate
FROM clean c LEFT JOIN zl z ON c.PULocationID = z.LocationID
GROUP BY c.payment_type, z.borough
"""


def refund_and_void_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with negative totals (refunds and voids) per month and payment type."""
    raw = tables.trip_records(spark, root).where(F.col("total_amount") < 0)
    per_type = raw.groupBy("source_month", "payment_type").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("total_amount").alias("total_amount_sum")
    )
    names = tables.read_table(spark, root, "payment_codes").select(
        F.col("payment_type_id").cast("bigint").alias("payment_type"), "payment_name"
    )
    return per_type.join(names, "payment_type", "left").select(
        "source_month", "payment_type", "payment_name", "rows", "total_amount_sum"
    )


REFUND_AND_VOID_SUMMARY_SQL = f"""
SELECT r.source_month, r.payment_type, p.payment_name, count(*) AS rows,
       {cents_sum_sql('r.total_amount')} AS total_amount_sum
FROM trip_records r LEFT JOIN payment_codes p ON r.payment_type = p.payment_type_id
WHERE r.total_amount < 0
GROUP BY r.source_month, r.payment_type, p.payment_name
"""


SURCHARGE_COLUMNS = [
    ("mta_tax", "mta_tax_sum"),
    ("improvement_surcharge", "improvement_sum"),
    ("congestion_surcharge", "congestion_sum"),
    ("Airport_fee", "airport_fee_sum"),
    ("cbd_congestion_fee", "cbd_fee_sum"),
    ("tolls_amount", "tolls_sum"),
]


def surcharge_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Taxes, surcharges, fees and tolls collected per source month (NULL counts as 0)."""
    return (
        clean_trip_records(spark, root)
        .groupBy("source_month")
        .agg(*[money_sum_or_zero(c).alias(a) for c, a in SURCHARGE_COLUMNS])
    )


SURCHARGE_REVENUE_BY_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT source_month,
       {", ".join(f"coalesce({cents_sum_sql(c)}, 0::DECIMAL(18,2)) AS {a}" for c, a in SURCHARGE_COLUMNS)}
FROM clean GROUP BY source_month
"""


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per wall-clock pickup date and its running total over all dates.

    The running total is a window over the per-date aggregate (one row per
    date), never over trip rows.
    """
    daily = (
        clean_trip_records(spark, root)
        .groupBy(date_of("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.sum(cents("total_amount")).alias("day_total"))
    )
    upto = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "pickup_date",
        F.col("day_total").cast(MONEY).alias("total_amount_sum"),
        F.sum("day_total").over(upto).cast(MONEY).alias("running_total"),
    )


CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {cents_sum_sql('total_amount')} AS total_amount_sum
      FROM clean GROUP BY 1)
SELECT pickup_date, total_amount_sum,
       CAST(sum(total_amount_sum) OVER (ORDER BY pickup_date) AS DECIMAL(18,2)) AS running_total
FROM d
"""


def revenue_rollup_borough_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup borough and month with borough subtotals and a grand total.

    level 0 is (borough, month), level 1 the borough subtotal, level 2 the grand
    total; a NULL borough stays distinct from subtotals through ``level``.
    """
    per_zone = (
        clean_trip_records(spark, root)
        .groupBy("PULocationID", "source_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("total"))
    )
    labels = pickup_zone_labels(spark, root).select(
        F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough")
    )
    return (
        per_zone.join(labels, "PULocationID", "left")
        .rollup("pickup_borough", "source_month")
        .agg(
            (F.grouping("pickup_borough") + F.grouping("source_month")).cast("int").alias("level"),
            F.sum("trips").alias("trips"),
            F.sum("total").cast(MONEY).alias("total_amount_sum"),
        )
        .select("level", "pickup_borough", "source_month", "trips", "total_amount_sum")
    )


REVENUE_ROLLUP_BOROUGH_MONTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
t AS (SELECT z.borough AS pickup_borough, c.source_month, c.total_amount
      FROM clean c LEFT JOIN zl z ON c.PULocationID = z.LocationID)
SELECT CAST(grouping(pickup_borough) + grouping(source_month) AS INTEGER) AS level,
       pickup_borough, source_month, count(*) AS trips, {cents_sum_sql('total_amount')} AS total_amount_sum
FROM t GROUP BY ROLLUP (pickup_borough, source_month)
"""


def vendor_payment_cube(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue for every vendor and payment combination with all subtotals,
    which are summed from the combinations, not from the trips."""
    return (
        clean_trip_records(spark, root)
        .groupBy(F.col("VendorID").alias("vendor_id"), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("total"))
        .cube("vendor_id", "payment_type")
        .agg(
            (F.grouping("vendor_id") == 1).alias("vendor_all"),
            (F.grouping("payment_type") == 1).alias("payment_all"),
            F.sum("trips").alias("trips"),
            F.sum("total").cast(MONEY).alias("total_amount_sum"),
        )
        .select("vendor_all", "payment_all", "vendor_id", "payment_type", "trips", "total_amount_sum")
    )


VENDOR_PAYMENT_CUBE_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT grouping(VendorID) = 1 AS vendor_all, grouping(payment_type) = 1 AS payment_all,
       VendorID AS vendor_id, payment_type, count(*) AS trips, {cents_sum_sql('total_amount')} AS total_amount_sum
FROM clean GROUP BY CUBE (VendorID, payment_type)
"""
