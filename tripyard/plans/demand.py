"""Trip volume and demand reports over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY, cents
from tripyard.functions.timecols import date_of, hour_of, iso_weekday, month_of, month_start, seconds_between
from tripyard.plans.common import (
    CLEAN_TRIPS_SQL,
    NORMALIZED_LOOKUP_SQL,
    ZONE_LABELS_SQL,
    clean_trip_records,
    pickup_zone_labels,
)
from tripyard.plans.revenue import cents_sum_sql
from tripyard.session import materialize
from tripyard.sources import tables


def _pickup_borough_labels(spark: SparkSession, root: str) -> DataFrame:
    return pickup_zone_labels(spark, root).select(
        F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough")
    )


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per source month and passenger count, with the share of the month."""
    counts = clean_trip_records(spark, root).groupBy("source_month", "passenger_count").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month = Window.partitionBy("source_month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(month))


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
g AS (SELECT source_month, passenger_count, count(*) AS trips FROM clean GROUP BY 1, 2)
SELECT source_month, passenger_count, trips, trips / sum(trips) OVER (PARTITION BY source_month) AS share FROM g
"""


def monthly_volume_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips and passengers per source month and vendor, with the vendor's name."""
    counts = (
        clean_trip_records(spark, root)
        .groupBy("source_month", F.col("VendorID").alias("vendor_id"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passengers"))
    )
    names = tables.read_table(spark, root, "vendor_codes").select("vendor_id", "vendor_name")
    return counts.join(names, "vendor_id", "left").select(
        "source_month", "vendor_id", "vendor_name", "trips", "passengers"
    )


MONTHLY_VOLUME_BY_VENDOR_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT c.source_month, c.VendorID AS vendor_id, v.vendor_name, count(*) AS trips,
       CAST(sum(c.passenger_count) AS BIGINT) AS passengers
FROM clean c LEFT JOIN vendor_codes v ON c.VendorID = v.vendor_id
GROUP BY c.source_month, c.VendorID, v.vendor_name
"""


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips, miles and money per wall-clock pickup date."""
    return (
        clean_trip_records(spark, root)
        .groupBy(date_of("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("distance_sum"),
            F.sum(cents("total_amount")).cast(MONEY).alias("total_amount_sum"),
        )
    )


DAILY_TRIP_COUNTS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(trip_distance) AS distance_sum, {cents_sum_sql('total_amount')} AS total_amount_sum
FROM clean GROUP BY 1
"""


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average clean pickups per weekday (1 = Monday) and hour over the delivered months.

    The span runs from the first day of the smallest source month to the last
    day of the largest; trips_per_day divides by the number of dates in the span
    falling on that weekday.  All 168 weekday-hour cells are returned.
    """
    clean = clean_trip_records(spark, root)
    # One row per (month, date, hour): the fact is reduced before anything else.
    per_hour = materialize(
        clean.groupBy(
            "source_month",
            date_of("tpep_pickup_datetime").alias("d"),
            hour_of("tpep_pickup_datetime").alias("hour"),
        ).agg(F.count(F.lit(1)).alias("n"))
    )
    span = per_hour.agg(
        month_start(F.min("source_month")).alias("lo"), F.last_day(month_start(F.max("source_month"))).alias("hi")
    )
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    in_span = per_hour.where((F.col("d") >= lo) & (F.col("d") <= hi))
    trips = in_span.groupBy(iso_weekday("d").alias("weekday"), "hour").agg(F.sum("n").alias("trips"))
    days = (
        span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
        .groupBy(iso_weekday("d").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    cells = days.select("weekday", "days").withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return cells.join(trips, ["weekday", "hour"], "left").select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        (F.coalesce("trips", F.lit(0)) / F.col("days")).alias("trips_per_day"),
    )


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
span AS (SELECT CAST(min(source_month) || '-01' AS DATE) AS lo,
                last_day(CAST(max(source_month) || '-01' AS DATE)) AS hi FROM clean),
days AS (SELECT isodow(d) AS weekday, count(*) AS days
         FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM span) GROUP BY 1),
cells AS (SELECT weekday, days, h AS hour FROM days, range(24) t(h)),
t AS (SELECT isodow(tpep_pickup_datetime) AS weekday, hour(tpep_pickup_datetime) AS hour, count(*) AS trips
      FROM clean, span
      WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN span.lo AND span.hi GROUP BY 1, 2)
SELECT CAST(c.weekday AS INTEGER) AS weekday, CAST(c.hour AS INTEGER) AS hour,
       CAST(coalesce(t.trips, 0) AS BIGINT) AS trips, coalesce(t.trips, 0) / c.days AS trips_per_day
FROM cells c LEFT JOIN t ON c.weekday = t.weekday AND c.hour = t.hour
"""


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per five-minute duration bucket; trips of 120 minutes or more share bucket 120."""
    minutes = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    bucket = F.when(minutes < 120, (F.floor(minutes / 5) * 5)).otherwise(F.lit(120)).cast("int")
    return clean_trip_records(spark, root).groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


DURATION_HISTOGRAM_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
m AS (SELECT epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60.0 AS minutes FROM clean)
SELECT CAST(CASE WHEN minutes < 120 THEN floor(minutes / 5) * 5 ELSE 120 END AS INTEGER) AS bucket_start,
       count(*) AS trips
FROM m GROUP BY 1
"""

DISTANCE_BANDS = [(0, 1, "0-1"), (1, 2, "1-2"), (2, 5, "2-5"), (5, 10, "5-10"), (10, 20, "10-20"), (20, None, "20+")]


def _band(c):
    expr = None
    for lo, hi, name in DISTANCE_BANDS:
        cond = c >= lo if hi is None else (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def distance_band_fare_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and fare per mile per trip-distance band (lower bound included)."""
    return (
        clean_trip_records(spark, root)
        .groupBy(_band(F.col("trip_distance")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )


DISTANCE_BAND_FARE_STATS_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
b AS (SELECT CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
                  WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10'
                  WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS band, fare_amount, trip_distance FROM clean)
SELECT band, count(*) AS trips, avg(fare_amount) AS mean_fare, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM b GROUP BY band
"""


def average_speed_by_borough_hour(spark: SparkSession, root: str) -> DataFrame:
    """Miles per hour (total distance over total time) by pickup borough and pickup hour."""
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").cast("double")
    per_zone = (
        clean_trip_records(spark, root)
        .groupBy("PULocationID", hour_of("tpep_pickup_datetime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum(secs).alias("seconds"),
        )
    )
    return (
        per_zone.join(_pickup_borough_labels(spark, root), "PULocationID", "left")
        .groupBy("pickup_borough", "hour")
        .agg(F.sum("trips").alias("trips"), (F.sum("miles") / (F.sum("seconds") / 3600.0)).alias("mph"))
        .select("pickup_borough", F.col("hour").cast("int"), "trips", "mph")
    )


AVERAGE_SPEED_BY_BOROUGH_HOUR_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL}
SELECT z.borough AS pickup_borough, CAST(hour(c.tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       sum(c.trip_distance) / (sum(epoch(c.tpep_dropoff_datetime - c.tpep_pickup_datetime)) / 3600.0) AS mph
FROM clean c LEFT JOIN zl z ON c.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean trips held in the vehicle before sending ('Y'), per month and vendor."""
    return (
        clean_trip_records(spark, root)
        .groupBy("source_month", F.col("VendorID").alias("vendor_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("flagged"),
        )
        .withColumn("share", F.col("flagged") / F.col("trips"))
    )


STORE_AND_FORWARD_SHARE_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT source_month, VendorID AS vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flagged,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS share
FROM clean GROUP BY 1, 2
"""


def rolling_7day_trips_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per borough and date with the trailing seven-calendar-day total.

    The range window runs over (borough, date) aggregates, a few hundred rows
    per borough whatever the fact size.
    """
    per_zone = clean_trip_records(spark, root).groupBy(
        "PULocationID", date_of("tpep_pickup_datetime").alias("pickup_date")
    ).agg(F.count(F.lit(1)).alias("trips"))
    daily = (
        per_zone.join(_pickup_borough_labels(spark, root), "PULocationID", "left")
        .groupBy("pickup_borough", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )
    week = Window.partitionBy("pickup_borough").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(week))


ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
d AS (SELECT z.borough AS pickup_borough, CAST(c.tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM clean c LEFT JOIN zl z ON c.PULocationID = z.LocationID GROUP BY 1, 2)
SELECT a.pickup_borough, a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON a.pickup_borough IS NOT DISTINCT FROM b.pickup_borough
  AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_borough, a.pickup_date, a.trips
"""


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per pickup borough and month against the calendar month before.

    prev_trips is 0 when the borough had no trips in a delivered previous month
    and NULL when that month was not delivered; growth is NULL when prev_trips is
    NULL or 0.
    """
    per_zone = clean_trip_records(spark, root).groupBy("PULocationID", "source_month").agg(
        F.count(F.lit(1)).alias("trips")
    )
    counts = materialize(
        per_zone.join(_pickup_borough_labels(spark, root), "PULocationID", "left")
        .groupBy("pickup_borough", "source_month")
        .agg(F.sum("trips").alias("trips"))
    )
    months = tables.trip_records(spark, root).select(F.col("source_month").alias("prev_month")).distinct()
    prev_month = month_of(F.add_months(month_start("source_month"), -1))
    cur = counts.withColumn("prev_month", prev_month)
    prev = counts.select(
        F.col("pickup_borough").alias("pb"), F.col("source_month").alias("pm"), F.col("trips").alias("pt")
    )
    joined = cur.join(
        prev, cur["pickup_borough"].eqNullSafe(prev["pb"]) & (cur["prev_month"] == prev["pm"]), "left"
    ).join(months.withColumn("delivered", F.lit(True)), "prev_month", "left")
    prev_trips = F.when(F.col("delivered"), F.coalesce("pt", F.lit(0)))
    return joined.select(
        "pickup_borough",
        "source_month",
        "trips",
        prev_trips.cast("bigint").alias("prev_trips"),
        F.when(prev_trips > 0, F.col("trips") / prev_trips - 1).alias("growth"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
c AS (SELECT z.borough AS pickup_borough, t.source_month, count(*) AS trips
      FROM clean t LEFT JOIN zl z ON t.PULocationID = z.LocationID GROUP BY 1, 2),
months AS (SELECT DISTINCT source_month FROM c),
x AS (SELECT c.*, strftime(CAST(c.source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month FROM c)
SELECT x.pickup_borough, x.source_month, x.trips,
       CASE WHEN m.source_month IS NOT NULL THEN coalesce(p.trips, 0) END AS prev_trips,
       CASE WHEN m.source_month IS NOT NULL AND coalesce(p.trips, 0) > 0 THEN x.trips / p.trips - 1 END AS growth
FROM x LEFT JOIN c p ON x.pickup_borough IS NOT DISTINCT FROM p.pickup_borough AND p.source_month = x.prev_month
LEFT JOIN months m ON m.source_month = x.prev_month
"""
