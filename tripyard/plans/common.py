"""Building blocks shared by the reports: clean trips, normalised lookup, zone labels.

Reports aggregate the trip fact by its own keys first (pickup zone, hour, ...)
and join the lookup-sized dimensions to those partial aggregates, so no fact row
is ever joined or shuffled for labelling: the only fact shuffle is the
partially-aggregated exchange of a groupBy, which stays small even when one zone
holds a third of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.cleaning import clean_trips
from tripyard.operators.dimensions import normalize_lookup, zone_labels
from tripyard.sources import tables


def clean_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of trip_records (all months, orphans and repeats included)."""
    return clean_trips(tables.trip_records(spark, root))


def normalized_lookup(spark: SparkSession, root: str) -> DataFrame:
    return normalize_lookup(tables.zone_lookup(spark, root))


def pickup_zone_labels(spark: SparkSession, root: str) -> DataFrame:
    """LocationID -> borough, zone_name, service_zone (one row per id)."""
    return zone_labels(normalized_lookup(spark, root))


# Shared pieces of the reference SQL (DuckDB dialect) used to test the reports.
# The token list is the missing-value list of the lookup normalisation.
MISSING_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# "Not NaN" is spelled isfinite(x) OR isinf(x): DuckDB's isnan() can miss a NaN
# when combined with a comparison it pushes into the Parquet scan.
CLEAN_PREDICATE_SQL = """passenger_count >= 1
    AND trip_distance > 0 AND (isfinite(trip_distance) OR isinf(trip_distance))
    AND fare_amount > 0 AND (isfinite(fare_amount) OR isinf(fare_amount))
    AND total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))
    AND tpep_pickup_datetime < tpep_dropoff_datetime"""

CLEAN_TRIPS_SQL = f"""
clean AS (
  SELECT * FROM trip_records
  WHERE {CLEAN_PREDICATE_SQL}
)"""

NORMALIZED_LOOKUP_SQL = f"""
lk AS (
  SELECT LocationID,
    regexp_replace(CASE WHEN Borough IS NULL OR Borough IN ({MISSING_TOKENS_SQL}, 'NV') THEN 'Unknown' ELSE Borough END,
                   '^\\s+|\\s+$', '', 'g') AS Borough,
    CASE WHEN Zone IS NULL OR Zone IN ({MISSING_TOKENS_SQL}, 'NV') THEN 'Unknown' ELSE Zone END AS Zone,
    CASE WHEN service_zone IS NULL OR service_zone IN ({MISSING_TOKENS_SQL}, 'NV') THEN 'Unknown' ELSE service_zone END
      AS service_zone
  FROM zone_lookup
)"""

ZONE_LABELS_SQL = """
zl AS (
  SELECT LocationID, Borough AS borough, Zone AS zone_name, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY Borough, Zone, service_zone) AS rn FROM lk
  ) WHERE rn = 1
)"""

BOROUGH_DIMENSION_SQL = """
boroughs AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seen NULLS LAST, Borough) AS INTEGER) AS borough_id,
         Borough AS borough_name
  FROM (SELECT Borough, min(LocationID) AS first_seen FROM lk GROUP BY Borough)
)"""
