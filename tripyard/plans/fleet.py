"""Reports for running a fleet: trips under way at once, and trips that could share a cab.

Both compare trips that are close in time.  Time is cut into slices, so one vendor or one
route with most of the trips still spreads over many tasks, and only one row per slice is
carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.timecols import epoch_seconds
from tripyard.plans.common import CLEAN_TRIPS_SQL, clean_trip_records

SLICE_SECONDS = 3600


def _slice(seconds: Column, length: int = SLICE_SECONDS) -> Column:
    return F.floor(seconds / length).cast("long")


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: distinct clean trips, the most of them under way at one moment, and the
    earliest such moment.

    A pickup adds a trip and a drop-off takes one away.  The changes are added up per moment,
    then in order within each hour; the trips that run on from earlier hours come on top.
    """
    trips = clean_trip_records(spark, root).distinct()
    change = F.explode(F.array(
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    ))
    moments = (
        trips.select(F.col("VendorID").alias("vendor_id"), change.alias("c"))
        .groupBy("vendor_id", _slice(epoch_seconds("c.at")).alias("hour"), F.col("c.at").alias("at"))
        .agg(F.sum("c.started").alias("started"), F.sum("c.change").alias("change"))
    )
    within = Window.partitionBy("vendor_id", "hour").orderBy("at")
    under_way = moments.withColumn("under_way", F.sum("change").over(within))
    hours = under_way.groupBy("vendor_id", "hour").agg(
        F.sum("started").alias("trips"),
        F.sum("change").alias("change"),
        F.min(F.struct((-F.col("under_way")).alias("less"), "at")).alias("peak"),
    )
    before = Window.partitionBy("vendor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = hours.select("vendor_id", "trips", F.struct((F.col("peak.less") - carried).alias("less"), "peak.at").alias("peak"))
    return peaks.groupBy("vendor_id").agg(F.sum("trips").alias("trips"), F.min("peak").alias("peak")).select(
        "vendor_id", "trips", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_start")
    )


PEAK_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, t AS (SELECT DISTINCT * FROM clean),
moments AS (
  SELECT VendorID, moment, sum(change) AS change FROM (
    SELECT VendorID, tpep_pickup_datetime AS moment, 1 AS change FROM t
    UNION ALL SELECT VendorID, tpep_dropoff_datetime, -1 FROM t) GROUP BY ALL
),
running AS (SELECT VendorID, moment, sum(change) OVER (PARTITION BY VendorID ORDER BY moment) AS n FROM moments),
best AS (SELECT *, row_number() OVER (PARTITION BY VendorID ORDER BY n DESC, moment) AS rank FROM running)
SELECT b.VendorID AS vendor_id, (SELECT count(*) FROM t WHERE t.VendorID IS NOT DISTINCT FROM b.VendorID) AS trips,
       CAST(n AS BIGINT) AS peak_trips, moment AS peak_start
FROM best b WHERE rank = 1
"""


def shareable_trips_by_zone(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Per pickup zone: distinct clean trips, and how many have another one on the same route
    with a pickup at most ``window_seconds`` earlier or later.

    Only the nearest pickups before and after a trip decide, so no trips are paired.  A pickup
    close to the end of a time slice is also shown to the next one, where it isn't counted.
    """
    length = max(SLICE_SECONDS, 12 * window_seconds)
    trips = clean_trip_records(spark, root).distinct()
    pickups = trips.groupBy("PULocationID", "DOLocationID", epoch_seconds("tpep_pickup_datetime").alias("at")).agg(
        F.count("*").alias("n")
    )
    own = _slice(F.col("at"), length)
    near = [own, _slice(F.col("at") - window_seconds, length), _slice(F.col("at") + window_seconds, length)]
    shown = pickups.withColumn("slice", F.explode(F.array_distinct(F.array(*near)))).withColumn("counted", F.col("slice") == own)
    route = Window.partitionBy("PULocationID", "DOLocationID", "slice").orderBy("at")
    close = (F.col("n") > 1) | (F.col("at") - F.lag("at").over(route) <= window_seconds)
    close = F.coalesce(close, F.lit(False)) | F.coalesce(F.lead("at").over(route) - F.col("at") <= window_seconds, F.lit(False))
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    marked = shown.withColumn("shareable", F.when(close & known, F.col("n")).otherwise(0)).where("counted")
    return marked.groupBy("PULocationID").agg(F.sum("n").alias("trips"), F.sum("shareable").alias("shareable")).select(
        "PULocationID", "trips", "shareable", (F.col("shareable") / F.col("trips")).alias("share")
    )


SHAREABLE_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, t AS (SELECT DISTINCT * FROM clean),
near AS (
  SELECT PULocationID, PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND (
           coalesce(tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER w <= INTERVAL 5 MINUTE, false)
           OR coalesce(lead(tpep_pickup_datetime) OVER w - tpep_pickup_datetime <= INTERVAL 5 MINUTE, false)) AS shareable
  FROM t WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
)
SELECT PULocationID, count(*) AS trips, count(*) FILTER (WHERE shareable) AS shareable,
       count(*) FILTER (WHERE shareable) / count(*) AS share
FROM near GROUP BY 1
"""


def match_empty_cabs(spark: SparkSession, root: str, patience_seconds: int = 3600) -> DataFrame:
    """Per zone: pickups, drop-offs, how many pickups took a cab that had just been emptied
    there, and how long these cabs had waited on average."""
    return reuse_of_cabs(clean_trip_records(spark, root).distinct(), patience_seconds)


def reuse_of_cabs(trips: DataFrame, patience_seconds: int = 3600) -> DataFrame:
    """A pickup takes the cab emptied last in its zone.  Count a drop-off as a step up and a
    pickup as a step down: a pickup then takes the cab of the last step up at its own
    height, which is the event before it there.  A cab that has waited longer than the
    patience is gone, and so are all that were emptied before it.

    Heights are summed up within each hour and carried on from hour to hour.
    """
    ends = F.explode(F.array(
        F.struct(F.col("DOLocationID").alias("zone_id"), F.col("tpep_dropoff_datetime").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("PULocationID").alias("zone_id"), F.col("tpep_pickup_datetime").alias("at"), F.lit(-1).alias("step")),
    ))
    events = trips.select(ends.alias("e")).select("e.zone_id", epoch_seconds("e.at").alias("at"), "e.step").where("zone_id IS NOT NULL")
    events = events.withColumn("hour", _slice(F.col("at")))
    by_hour = events.groupBy("zone_id", "hour").agg(F.sum("step").alias("change"))
    earlier = Window.partitionBy("zone_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_hour.select("zone_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))

    # Drop-offs come before pickups of the same moment.
    within = Window.partitionBy("zone_id", "hour").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    heights = events.withColumn("after", F.sum("step").over(within)).join(carried, ["zone_id", "hour"])
    height = F.col("carried") + F.col("after") + F.when(F.col("step") < 0, 1).otherwise(0)
    level = Window.partitionBy("zone_id", "height").orderBy("at", F.desc("step"))
    waits = heights.withColumn("height", height).withColumn("wait", F.when(F.col("step") < 0, F.col("at") - F.lag("at").over(level)))
    waited = F.when(F.col("wait") <= patience_seconds, F.col("wait"))
    return waits.groupBy("zone_id").agg(
        F.count_if(F.col("step") < 0).alias("pickups"),
        F.count_if(F.col("step") > 0).alias("dropoffs"),
        F.count(waited).alias("reused"),
        (F.sum(waited).cast("double") / F.nullif(F.count(waited), F.lit(0))).alias("mean_wait_seconds"),
    )


EMPTY_CABS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, t AS (SELECT DISTINCT * FROM clean),
events AS (
  SELECT DOLocationID AS zone_id, tpep_dropoff_datetime AS moment, 1 AS step FROM t WHERE DOLocationID IS NOT NULL
  UNION ALL SELECT PULocationID, tpep_pickup_datetime, -1 FROM t WHERE PULocationID IS NOT NULL
),
heights AS (
  SELECT *, sum(step) OVER (PARTITION BY zone_id ORDER BY moment, step DESC ROWS UNBOUNDED PRECEDING)
            + CASE WHEN step < 0 THEN 1 ELSE 0 END AS height FROM events
),
waits AS (
  SELECT *, CASE WHEN step < 0 THEN epoch(moment) - epoch(lag(moment) OVER (PARTITION BY zone_id, height ORDER BY moment, step DESC))
            END AS wait FROM heights
)
SELECT zone_id, count(*) FILTER (WHERE step < 0) AS pickups, count(*) FILTER (WHERE step > 0) AS dropoffs,
       count(*) FILTER (WHERE wait <= 3600) AS reused, avg(wait) FILTER (WHERE wait <= 3600) AS mean_wait_seconds
FROM waits GROUP BY 1
"""
