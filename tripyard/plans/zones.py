"""Reports by pickup zone and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY, cents
from tripyard.functions.timecols import epoch_seconds, hour_of, month_of, seconds_between
from tripyard.session import materialize
from tripyard.operators.dimensions import build_borough_dimension, build_location_dimension, location_borough_ids
from tripyard.plans.common import (
    BOROUGH_DIMENSION_SQL,
    CLEAN_TRIPS_SQL,
    NORMALIZED_LOOKUP_SQL,
    ZONE_LABELS_SQL,
    clean_trip_records,
    normalized_lookup,
    pickup_zone_labels,
)


def trips_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips and their summed totals per pickup borough of the warehouse dimensions.

    The end-to-end check of the warehouse: borough ids come from the borough
    dimension, each zone's id from the location dimension (smallest id when a
    zone is listed twice).  Zones missing from the lookup form one NULL row.
    """
    per_zone = clean_trip_records(spark, root).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("total")
    )
    lookup = normalized_lookup(spark, root)
    boroughs = build_borough_dimension(lookup)
    zone_ids = location_borough_ids(build_location_dimension(lookup, boroughs))
    labeled = per_zone.join(zone_ids, per_zone["PULocationID"] == zone_ids["pulocation_id"], "left").join(
        boroughs, "borough_id", "left"
    )
    return labeled.groupBy("borough_id", "borough_name").agg(
        F.sum("trips").alias("trips"), F.sum("total").cast(MONEY).alias("total_amount_sum")
    )


TRIPS_BY_PICKUP_BOROUGH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {BOROUGH_DIMENSION_SQL},
locs AS (
  SELECT lk.LocationID, min(b.borough_id) AS borough_id
  FROM lk JOIN boroughs b ON lk.Borough = b.borough_name GROUP BY lk.LocationID
)
SELECT b.borough_id, b.borough_name, count(*) AS trips,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount_sum
FROM clean t
LEFT JOIN locs l ON t.PULocationID = l.LocationID
LEFT JOIN boroughs b ON l.borough_id = b.borough_id
GROUP BY b.borough_id, b.borough_name
"""


def _labels(spark: SparkSession, root: str, id_col: str, borough_col: str) -> DataFrame:
    return pickup_zone_labels(spark, root).select(
        F.col("LocationID").alias(id_col), F.col("borough").alias(borough_col), "zone_name"
    )


def zone_od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and mean total per (pickup zone, drop-off zone) pair."""
    return (
        clean_trip_records(spark, root)
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("mean_distance"),
            F.avg("total_amount").alias("mean_total"),
        )
    )


ZONE_OD_MATRIX_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_distance) AS mean_distance,
       avg(total_amount) AS mean_total
FROM clean GROUP BY 1, 2
"""


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips between every pickup borough and drop-off borough (NULL for unknown zones)."""
    pairs = clean_trip_records(spark, root).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    pu = _labels(spark, root, "PULocationID", "pickup_borough").drop("zone_name")
    do = _labels(spark, root, "DOLocationID", "dropoff_borough").drop("zone_name")
    return (
        pairs.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("trips").alias("trips"))
    )


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL}
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips
FROM clean c LEFT JOIN zl p ON c.PULocationID = p.LocationID LEFT JOIN zl d ON c.DOLocationID = d.LocationID
GROUP BY 1, 2
"""


def top_pickup_zones_per_borough(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zones of each borough; rank = 1 + zones with strictly more, ties kept."""
    per_zone = clean_trip_records(spark, root).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    labeled = per_zone.join(_labels(spark, root, "PULocationID", "pickup_borough"), "PULocationID", "left")
    w = Window.partitionBy("pickup_borough").orderBy(F.col("trips").desc())
    return (
        labeled.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("pickup_borough", "PULocationID", "zone_name", "trips", "rank")
    )


TOP_PICKUP_ZONES_PER_BOROUGH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
z AS (SELECT PULocationID, count(*) AS trips FROM clean GROUP BY 1),
r AS (SELECT l.borough AS pickup_borough, z.PULocationID, l.zone_name, z.trips,
             CAST(rank() OVER (PARTITION BY l.borough ORDER BY z.trips DESC) AS INTEGER) AS rank
      FROM z LEFT JOIN zl l ON z.PULocationID = l.LocationID)
SELECT * FROM r WHERE rank <= 5
"""


def busiest_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone, the wall-clock hour with the most pickups (smallest hour on ties)."""
    per_hour = clean_trip_records(spark, root).groupBy("PULocationID", hour_of("tpep_pickup_datetime").alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("best")
    return per_hour.groupBy("PULocationID").agg(best, F.sum("n").alias("trips")).select(
        "PULocationID",
        (-F.col("best.neg_h")).cast("int").alias("busiest_hour"),
        F.col("best.n").alias("hour_trips"),
        "trips",
    )


BUSIEST_HOUR_PER_ZONE_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
h AS (SELECT PULocationID, hour(tpep_pickup_datetime) AS h, count(*) AS n FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, h) AS rn,
             sum(n) OVER (PARTITION BY PULocationID) AS trips FROM h)
SELECT PULocationID, CAST(h AS INTEGER) AS busiest_hour, n AS hour_trips, CAST(trips AS BIGINT) AS trips
FROM r WHERE rn = 1
"""


def first_seen_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's earliest clean pickup, the smallest file month at that time, and its trips."""
    first = F.min(F.struct("tpep_pickup_datetime", "source_month")).alias("first")
    return (
        clean_trip_records(spark, root)
        .groupBy("PULocationID")
        .agg(first, F.count(F.lit(1)).alias("trips"))
        .select(
            "PULocationID",
            F.col("first.tpep_pickup_datetime").alias("first_pickup"),
            F.col("first.source_month").alias("first_source_month"),
            "trips",
        )
    )


FIRST_SEEN_PICKUP_ZONES_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT PULocationID, min(tpep_pickup_datetime) AS first_pickup,
       arg_min(source_month, (tpep_pickup_datetime, source_month)) AS first_source_month, count(*) AS trips
FROM clean GROUP BY 1
"""


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume, fares, tips, fee share and distance of clean trips from airport zones.

    An airport zone has service_zone 'Airports' in any of its lookup rows.
    """
    airports = (
        normalized_lookup(spark, root)
        .where(F.col("service_zone") == "Airports")
        .select(F.col("LocationID").alias("PULocationID"))
        .distinct()
    )
    per_zone = (
        clean_trip_records(spark, root)
        .groupBy("source_month", "PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare"),
            F.count("fare_amount").alias("fare_n"),
            F.sum("tip_amount").alias("tip"),
            F.count("tip_amount").alias("tip_n"),
            F.count(F.when(F.col("Airport_fee") > 0, 1)).alias("fee_trips"),
            F.sum("trip_distance").alias("miles"),
            F.count("trip_distance").alias("miles_n"),
        )
    )
    return (
        per_zone.join(airports, "PULocationID", "left_semi")
        .groupBy("source_month")
        .agg(
            F.sum("trips").alias("trips"),
            F.try_divide(F.sum("fare"), F.sum("fare_n")).alias("mean_fare"),
            F.try_divide(F.sum("tip"), F.sum("tip_n")).alias("mean_tip"),
            (F.sum("fee_trips") / F.sum("trips")).alias("fee_share"),
            F.try_divide(F.sum("miles"), F.sum("miles_n")).alias("mean_distance"),
        )
    )


AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}
SELECT source_month, count(*) AS trips, avg(fare_amount) AS mean_fare, avg(tip_amount) AS mean_tip,
       count(*) FILTER (WHERE Airport_fee > 0) / count(*) AS fee_share, avg(trip_distance) AS mean_distance
FROM clean WHERE PULocationID IN (SELECT LocationID FROM lk WHERE service_zone = 'Airports')
GROUP BY 1
"""


def zone_share_of_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's share of its borough's clean pickups (unknown zones pooled under NULL)."""
    per_zone = clean_trip_records(spark, root).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    labeled = per_zone.join(
        _labels(spark, root, "PULocationID", "pickup_borough").drop("zone_name"), "PULocationID", "left"
    )
    borough = Window.partitionBy("pickup_borough")
    return labeled.select(
        "PULocationID",
        "pickup_borough",
        "trips",
        F.sum("trips").over(borough).alias("borough_trips"),
    ).withColumn("share", F.col("trips") / F.col("borough_trips"))


ZONE_SHARE_OF_BOROUGH_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
z AS (SELECT c.PULocationID, l.borough AS pickup_borough, count(*) AS trips
      FROM clean c LEFT JOIN zl l ON c.PULocationID = l.LocationID GROUP BY 1, 2)
SELECT PULocationID, pickup_borough, trips,
       CAST(sum(trips) OVER (PARTITION BY pickup_borough) AS BIGINT) AS borough_trips,
       trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share
FROM z
"""


def zone_fare_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: mean and population std of fares and the trips more than 3 std from the mean.

    The fact is scanned once and reduced to (zone, fare, count); the moments and
    the outlier count are computed from that, so a zone holding most trips never
    lands in one task as raw rows.
    """
    fares = materialize(
        clean_trip_records(spark, root).groupBy("PULocationID", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    )
    mean = F.sum(F.col("fare_amount") * F.col("n")) / F.sum("n")
    # Rounding must not carry the mean of equal fares past them.
    mean = F.least(F.greatest(mean, F.min("fare_amount")), F.max("fare_amount"))
    means = fares.groupBy(F.col("PULocationID").alias("zone")).agg(mean.alias("mean_fare"))
    squares = F.col("n") * (F.col("fare_amount") - F.col("mean_fare")) ** 2
    stats = (
        fares.join(means, F.col("PULocationID").eqNullSafe(F.col("zone")))
        .groupBy("PULocationID", "mean_fare")
        .agg(F.sum("n").alias("trips"), F.sqrt(F.sum(squares) / F.sum("n")).alias("std_fare"))
    )
    f, st = fares.alias("f"), stats.alias("st")
    far = F.abs(F.col("f.fare_amount") - F.col("st.mean_fare")) > 3 * F.col("st.std_fare")
    outliers = (
        f.join(st, F.col("f.PULocationID").eqNullSafe(F.col("st.PULocationID")))
        .where(far & (F.col("st.std_fare") > 0))
        .groupBy(F.col("f.PULocationID").alias("zone"))
        .agg(F.sum("f.n").alias("outliers"))
    )
    return st.join(outliers, F.col("st.PULocationID").eqNullSafe(F.col("zone")), "left").select(
        F.col("st.PULocationID").alias("PULocationID"),
        "trips",
        "mean_fare",
        "std_fare",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )


ZONE_FARE_OUTLIERS_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
s AS (SELECT PULocationID, count(*) AS trips, avg(fare_amount) AS mean_fare, stddev_pop(fare_amount) AS std_fare
      FROM clean GROUP BY 1)
SELECT s.PULocationID, s.trips, s.mean_fare, s.std_fare,
       (SELECT count(*) FROM clean c WHERE c.PULocationID IS NOT DISTINCT FROM s.PULocationID
          AND s.std_fare > 0 AND abs(c.fare_amount - s.mean_fare) > 3 * s.std_fare) AS outliers
FROM s
"""


def longest_idle_gap_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone, the longest time between consecutive clean pickups and where it starts.

    Pickup times are whole seconds, so the fact first collapses to distinct
    (zone, second) rows.  Gaps are found by a window per (zone, month), which
    bounds the rows any one task sorts even for a zone holding a third of all
    trips, and the gaps across month borders are stitched from per-month
    first and last times.  Equal pickup times give gaps of zero; a zone with one
    pickup has no gap.
    """
    ts = "tpep_pickup_datetime"
    times = (
        clean_trip_records(spark, root)
        .groupBy("PULocationID", F.col(ts).alias("t"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.year("t") * 12 + F.month("t"))
    )
    w = Window.partitionBy("PULocationID", "bucket").orderBy("t")
    gaps = times.withColumn("prev", F.lag("t").over(w))
    gap_secs = seconds_between(F.col("prev"), F.col("t")).cast("bigint")
    # Ordering key for "largest gap, then earliest start".
    best_in = F.max(F.struct(gap_secs.alias("g"), (-epoch_seconds("prev")).alias("k"),
                             F.col("prev").alias("start")))
    per_bucket = gaps.groupBy("PULocationID", "bucket").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.sum("n").alias("pickups"),
        F.count(F.lit(1)).alias("distinct_t"),
        best_in.alias("inner"),
    )
    wb = Window.partitionBy("PULocationID").orderBy("bucket")
    stitched = per_bucket.withColumn("prev_last", F.lag("last_t").over(wb))
    cross = F.struct(
        seconds_between(F.col("prev_last"), F.col("first_t")).cast("bigint").alias("g"),
        (-epoch_seconds("prev_last")).alias("k"),
        F.col("prev_last").alias("start"),
    )
    cand = stitched.select(
        "PULocationID",
        "pickups",
        "distinct_t",
        "first_t",
        F.when(F.col("inner.g").isNotNull(), F.col("inner")).alias("inner"),
        F.when(F.col("prev_last").isNotNull(), cross).alias("cross"),
    )
    per_zone = cand.groupBy("PULocationID").agg(
        F.sum("pickups").alias("pickups"),
        F.sum("distinct_t").alias("distinct_t"),
        F.min("first_t").alias("only_t"),
        F.max(F.greatest("inner", "cross")).alias("best"),
    )
    single_time = (F.col("distinct_t") == 1) & (F.col("pickups") > 1)
    return per_zone.select(
        "PULocationID",
        "pickups",
        F.when(single_time, F.lit(0).cast("bigint")).otherwise(F.col("best.g")).alias("max_gap_seconds"),
        F.when(single_time, F.col("only_t")).otherwise(F.col("best.start")).alias("gap_start"),
    )


LONGEST_IDLE_GAP_PER_ZONE_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
g AS (SELECT PULocationID, tpep_pickup_datetime AS t,
             lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime) AS prev
      FROM clean),
r AS (SELECT PULocationID, CAST(epoch(t - prev) AS BIGINT) AS gap, prev,
             row_number() OVER (PARTITION BY PULocationID ORDER BY epoch(t - prev) DESC NULLS LAST, prev) AS rn,
             count(*) OVER (PARTITION BY PULocationID) AS pickups
      FROM g)
SELECT PULocationID, pickups, gap AS max_gap_seconds, prev AS gap_start FROM r WHERE rn = 1
"""


def od_travel_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile duration (seconds) of clean trips per (pickup zone, drop-off zone).

    An arrival-time table for dispatch.  Percentiles interpolate between the two
    nearest ranks.  Spark's exact percentile keeps one count per distinct
    duration and merges partial results, so a pair holding a large share of all
    trips costs memory in its distinct durations, not in its trips.
    """
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").cast("double")
    return (
        clean_trip_records(spark, root)
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile(secs, 0.5).alias("p50_seconds"),
            F.percentile(secs, 0.9).alias("p90_seconds"),
        )
    )


OD_TRAVEL_TIME_PERCENTILES_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips,
       quantile_cont(epoch(tpep_dropoff_datetime - tpep_pickup_datetime), 0.5) AS p50_seconds,
       quantile_cont(epoch(tpep_dropoff_datetime - tpep_pickup_datetime), 0.9) AS p90_seconds
FROM clean GROUP BY 1, 2
"""


def publish_trip_flows(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Monthly trip flows in which every row stands for at least ``least`` distinct trips.

    Level 1 has pickup and drop-off zones.  Flows that are too rare there pass to level 2,
    with the drop-off borough instead of its zone, and what is too rare then to level 3, between
    boroughs.  The rest is withheld.  Trips are added up once; the levels work on those sums.
    """
    trips = clean_trip_records(spark, root).distinct()
    flows = trips.groupBy(
        month_of("tpep_pickup_datetime").alias("month"), F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone")
    ).agg(F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("total_amount_sum"))
    for end in ("pickup", "dropoff"):
        names = _labels(spark, root, f"{end}_zone", f"{end}_borough").drop("zone_name")
        flows = flows.join(names, f"{end}_zone", "left")

    boroughs = ["pickup_borough", "dropoff_borough"]
    rest, levels = materialize(flows), []
    for level, zones in enumerate((["pickup_zone", "dropoff_zone"], ["pickup_zone"], []), 1):
        sums = F.sum("trips").alias("trips"), F.sum("total_amount_sum").cast(MONEY).alias("total_amount_sum")
        grouped = rest.groupBy("month", *zones, *boroughs).agg(*sums)
        shown = [F.col(z) if z in zones else F.lit(None).cast("int").alias(z) for z in ("pickup_zone", "dropoff_zone")]
        levels.append(grouped.where(F.col("trips") >= least).select(F.lit(level).alias("level"), "month", *shown, *boroughs, "trips", "total_amount_sum"))
        rest = grouped.where(F.col("trips") < least)
    return levels[0].union(levels[1]).union(levels[2])


PUBLISH_TRIP_FLOWS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, {NORMALIZED_LOOKUP_SQL}, {ZONE_LABELS_SQL},
t AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, PULocationID AS pz, DOLocationID AS dz,
         p.borough AS pb, d.borough AS db, TRY_CAST(total_amount AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT * FROM clean) c
  LEFT JOIN zl p ON c.PULocationID = p.LocationID LEFT JOIN zl d ON c.DOLocationID = d.LocationID
),
one AS (SELECT *, count(*) OVER (PARTITION BY month, pz, dz) AS n FROM t),
two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY month, pz, db) AS n FROM one WHERE n < 10),
three AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY month, pb, db) AS n FROM two WHERE n < 10)
SELECT level, month, pickup_zone, dropoff_zone, pb AS pickup_borough, db AS dropoff_borough, count(*) AS trips,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount_sum
FROM (
  SELECT 1 AS level, month, pz AS pickup_zone, dz AS dropoff_zone, pb, db, amount FROM one WHERE n >= 10
  UNION ALL SELECT 2, month, pz, NULL, pb, db, amount FROM two WHERE n >= 10
  UNION ALL SELECT 3, month, NULL, NULL, pb, db, amount FROM three WHERE n >= 10
) GROUP BY ALL
"""
