"""Distribution reports: exact and approximate quantiles, distinct counts,
heavy hitters and stratified samples.

The approximate ones use Spark's mergeable sketches (Greenwald-Khanna for
quantiles, HyperLogLog++ for distinct counts), whose memory does not grow with
the group size, so a rate code or month holding a third of all trips is as
cheap as any other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast
from tripyard.plans.common import (
    CLEAN_TRIPS_SQL,
    clean_trip_records,
    pickup_zone_labels,
)
from tripyard.schema import RAW_NAMES_WITH_MONTH

# Nearest-rank percentiles as exact fractions (numerator, denominator).
EXACT_PERCENTILES = [("p25", 25, 100), ("p50", 50, 100), ("p75", 75, 100), ("p95", 95, 100)]


def fare_percentiles_by_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank quartiles and 95th percentile of fares per rate code.

    The p-th percentile is the smallest fare v with at least p of the fares <= v.
    Fares are first counted per (rate code, fare value); the cumulative window
    then runs over distinct fare values, bounded by the number of cent amounts
    rather than by the number of trips.
    """
    counts = clean_trip_records(spark, root).groupBy("RatecodeID", "fare_amount").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("RatecodeID").orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "RatecodeID",
        "fare_amount",
        F.sum("c").over(upto).alias("cum"),
        F.sum("c").over(Window.partitionBy("RatecodeID")).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.expr(f"(n * {num} + {den - 1}) div {den}"), F.col("fare_amount"))).alias(name)
        for name, num, den in EXACT_PERCENTILES
    ]
    return cum.groupBy(F.col("RatecodeID").alias("rate_code_id")).agg(F.max("n").alias("trips"), *picks)


FARE_PERCENTILES_BY_RATE_CODE_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
f AS (SELECT RatecodeID, fare_amount, count(*) AS c FROM clean GROUP BY 1, 2),
w AS (SELECT *, sum(c) OVER (PARTITION BY RatecodeID ORDER BY fare_amount ROWS UNBOUNDED PRECEDING) AS cum,
             sum(c) OVER (PARTITION BY RatecodeID) AS n FROM f)
SELECT RatecodeID AS rate_code_id, CAST(max(n) AS BIGINT) AS trips,
       {", ".join(f"min(fare_amount) FILTER (WHERE cum >= (n * {num} + {den - 1}) // {den}) AS {name}"
                  for name, num, den in EXACT_PERCENTILES)}
FROM w GROUP BY RatecodeID
"""


APPROX_PERCENTILES = [("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100)]


def approx_fare_quantiles(spark: SparkSession, root: str, method: str = "counts", accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of fares per rate code, each a fare of the group.

    ``method="counts"`` (default) counts fares per (rate code, fare value) and
    picks the value holding the rank nearest p * n, so the rank error is at most
    half a rank; the work is bounded by the number of distinct cent amounts.
    ``method="sketch"`` uses Spark's mergeable percentile_approx sketch
    (rank error at most n / accuracy, constant memory per group), the choice
    when a group holds too many distinct values to count.  trips is exact.
    """
    clean = clean_trip_records(spark, root)
    if method == "sketch":
        q = F.percentile_approx("fare_amount", [num / den for _, num, den in APPROX_PERCENTILES], accuracy)
        return (
            clean.groupBy(F.col("RatecodeID").alias("rate_code_id"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("rate_code_id", "trips", *[F.col("q")[i].alias(n) for i, (n, _, _) in enumerate(APPROX_PERCENTILES)])
        )
    counts = clean.groupBy("RatecodeID", "fare_amount").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("RatecodeID").orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "RatecodeID",
        "fare_amount",
        F.sum("c").over(upto).alias("cum"),
        F.sum("c").over(Window.partitionBy("RatecodeID")).alias("n"),
    )
    # Nearest rank to p * n, in exact integer arithmetic, kept within 1..n.
    picks = [
        F.min(
            F.when(
                F.col("cum") >= F.greatest(F.lit(1), F.expr(f"(n * {num} * 2 + {den}) div ({den} * 2)")),
                F.col("fare_amount"),
            )
        ).alias(name)
        for name, num, den in APPROX_PERCENTILES
    ]
    return cum.groupBy(F.col("RatecodeID").alias("rate_code_id")).agg(F.max("n").alias("trips"), *picks)


def approx_distinct_od_pairs(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup zone, drop-off zone) pairs per source month, NULL a value.

    HyperLogLog++ with relative standard deviation ``rsd``; the null flags keep
    (NULL, x) and (x, NULL) apart in the hash.
    """
    pair = F.struct(
        F.col("PULocationID"), F.col("PULocationID").isNull(), F.col("DOLocationID"), F.col("DOLocationID").isNull()
    )
    return (
        clean_trip_records(spark, root)
        .groupBy("source_month")
        .agg(F.approx_count_distinct(pair, rsd).alias("od_pairs"))
    )


def approx_heavy_hitter_zones(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all clean pickups, with their counts.

    Zone ids are a small domain, so the counts are exact: a partial aggregate per
    task, one row per zone after the shuffle.  That meets any error bound an
    approximate sketch would be held to and costs no more.
    """
    per_zone = clean_trip_records(spark, root).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    # est >= share * n in exact integer arithmetic (share as a fraction), so no
    # zone flips at the boundary through floating-point rounding.
    frac = Fraction(str(share))
    return (
        per_zone.withColumn("n", total)
        .where(
            F.col("PULocationID").isNotNull()
            & (F.col("est_trips") * frac.denominator >= F.col("n") * frac.numerator)
        )
        .select("PULocationID", "est_trips")
    )


def stratified_trip_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Clean trips kept independently with probability ``fraction``, labelled with the pickup borough.

    Every row draws its own uniform number, so per-borough counts follow a
    binomial around fraction * n.  The number is a hash of the seed and the row's
    place in its file, so the same seed gives the same rows however files are split.  The zone labels are broadcast after a size check; the fact is never
    shuffled.
    """
    labels = pickup_zone_labels(spark, root).select(
        F.col("LocationID").alias("__zone"), F.col("borough").alias("pickup_borough")
    )
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = clean_trip_records(spark, root).where(F.pmod(draw, F.lit(1 << 53)) < int(fraction * (1 << 53)))
    joined = kept.join(bounded_broadcast(labels), kept["PULocationID"] == F.col("__zone"), "left")
    return joined.select(*RAW_NAMES_WITH_MONTH, "pickup_borough")


# Reference SQL for the two reports above that are deterministic as built: the
# nearest-rank quantiles of the default method and the exact heavy-hitter counts.
APPROX_FARE_QUANTILES_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
f AS (SELECT RatecodeID, fare_amount, count(*) AS c FROM clean GROUP BY 1, 2),
w AS (SELECT *, sum(c) OVER (PARTITION BY RatecodeID ORDER BY fare_amount ROWS UNBOUNDED PRECEDING) AS cum,
             sum(c) OVER (PARTITION BY RatecodeID) AS n FROM f)
SELECT RatecodeID AS rate_code_id, CAST(max(n) AS BIGINT) AS trips,
       {", ".join(f"min(fare_amount) FILTER (WHERE cum >= greatest(1, (n * {num} * 2 + {den}) // ({den} * 2))) AS {name}"
                  for name, num, den in APPROX_PERCENTILES)}
FROM w GROUP BY RatecodeID
"""

APPROX_HEAVY_HITTER_ZONES_SQL = f"""
WITH {CLEAN_TRIPS_SQL},
z AS (SELECT PULocationID, count(*) AS est_trips, sum(count(*)) OVER () AS n FROM clean GROUP BY 1)
SELECT PULocationID, est_trips FROM z WHERE PULocationID IS NOT NULL AND est_trips * 100 >= n
"""
