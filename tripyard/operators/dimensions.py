"""Dimension building from the zone lookup and the code lists.

Everything here works on lookup-sized data (one row per zone or code); the
functions still avoid driver loops so they run unchanged on a larger lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.text import MISSING_TOKENS, SENTINELS, UNKNOWN, null_if_missing, strip_whitespace
from tripyard.schema import DEFAULT_PAYMENT_CODES, DEFAULT_RATE_CODES, DEFAULT_VENDOR_CODES

LOOKUP_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")


def _string_columns(df: DataFrame, columns: list[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_missing(df: DataFrame, value: str = UNKNOWN, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL string cells with ``value``; numeric columns stay as they are."""
    cols = set(_string_columns(df, columns))
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns])


def replace_sentinels(
    df: DataFrame, tokens: tuple[str, ...] = SENTINELS, value: str = UNKNOWN, columns: list[str] | None = None
) -> DataFrame:
    """Replace whole cells equal (case-sensitively) to a token; never a substring."""
    cols = set(_string_columns(df, columns))
    return df.select(
        *[F.when(F.col(c).isin(*tokens), F.lit(value)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def normalize_key(df: DataFrame, column: str) -> DataFrame:
    """Cast a column to string and strip its outer Unicode white space."""
    return df.withColumn(column, strip_whitespace(F.col(column).cast("string")))


def normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Missing cells, missing-value tokens and 'NV' become 'Unknown'; Borough is stripped.

    Zone and service_zone keep their padding; LocationID is never filled.
    """
    out = lookup
    for c in LOOKUP_TEXT_COLUMNS:
        out = out.withColumn(c, null_if_missing(F.col(c).cast("string"), MISSING_TOKENS))
    out = fill_missing(out, UNKNOWN, list(LOOKUP_TEXT_COLUMNS))
    out = replace_sentinels(out, SENTINELS, UNKNOWN, list(LOOKUP_TEXT_COLUMNS))
    return normalize_key(out, "Borough")


def distinct_first_seen(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Distinct values of ``column`` with the smallest ``order_by`` at which each appears."""
    return df.groupBy(column).agg(F.min(order_by).alias("first_seen"))


def build_borough_dimension(lookup_norm: DataFrame) -> DataFrame:
    """(borough_id, borough_name): distinct normalised names numbered 1..n by first LocationID.

    The window runs over the distinct names only, never over lookup rows.
    """
    firsts = distinct_first_seen(lookup_norm, "Borough", "LocationID")
    w = Window.orderBy(F.col("first_seen").asc_nulls_last(), F.col("Borough"))
    return firsts.select(
        F.row_number().over(w).cast("int").alias("borough_id"),
        F.col("Borough").alias("borough_name"),
    )


def build_location_dimension(lookup_norm: DataFrame, boroughs: DataFrame | None = None) -> DataFrame:
    """(pulocation_id, zone_name, service_zone, borough_id), one row per lookup row.

    A borough missing from ``boroughs`` takes the id named 'Unknown' there, or 1.
    """
    if boroughs is None:
        boroughs = build_borough_dimension(lookup_norm)
    unknown_id = boroughs.where(F.col("borough_name") == UNKNOWN).select(F.min("borough_id")).scalar()
    joined = lookup_norm.join(boroughs, lookup_norm["Borough"] == boroughs["borough_name"], "left")
    return joined.select(
        F.col("LocationID").alias("pulocation_id"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
        F.coalesce(F.col("borough_id"), unknown_id, F.lit(1)).cast("int").alias("borough_id"),
    )


def zone_labels(lookup_norm: DataFrame) -> DataFrame:
    """One row per LocationID: borough, zone_name and service_zone of the lookup row
    with the smallest (Borough, Zone) among that id's rows."""
    best = F.min(F.struct("Borough", "Zone", "service_zone")).alias("best")
    return lookup_norm.groupBy("LocationID").agg(best).select(
        "LocationID",
        F.col("best.Borough").alias("borough"),
        F.col("best.Zone").alias("zone_name"),
        F.col("best.service_zone").alias("service_zone"),
    )


def location_borough_ids(locations: DataFrame) -> DataFrame:
    """One row per location id with its smallest borough_id (for repeated lookup ids)."""
    return locations.groupBy("pulocation_id").agg(F.min("borough_id").alias("borough_id"))


def seed_code_dimensions(vendor_codes: DataFrame, rate_codes: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """(dimension, code, name) rows of the three code lists, codes never renumbered."""
    parts = [
        vendor_codes.select(F.lit("vendor").alias("dimension"), F.col("vendor_id"), F.col("vendor_name")),
        rate_codes.select(F.lit("ratecode").alias("dimension"), F.col("rate_code_id"), F.col("rate_name")),
        payment_codes.select(F.lit("payment").alias("dimension"), F.col("payment_type_id"), F.col("payment_name")),
    ]
    out = parts[0].toDF("dimension", "code", "name")
    for p in parts[1:]:
        out = out.unionByName(p.toDF("dimension", "code", "name"))
    return out.select("dimension", F.col("code").cast("int"), F.col("name").cast("string"))


def code_batches(vendor_codes: DataFrame, rate_codes: DataFrame, payment_codes: DataFrame) -> dict[str, DataFrame]:
    """The three code lists as warehouse dimension batches."""
    return {
        "vendor": vendor_codes.select(F.col("vendor_id").cast("int"), F.col("vendor_name").cast("string")),
        "ratecode": rate_codes.select(F.col("rate_code_id").cast("int"), F.col("rate_name").cast("string")),
        "payment": payment_codes.select(
            F.col("payment_type_id").cast("int"), F.col("payment_name").cast("string")
        ),
    }


def published_code_lists(spark) -> dict[str, DataFrame]:
    """The published vendor, rate-code and payment lists as code-list tables, for a
    warehouse seeded without code-list files (a few fixed rows each)."""
    return {
        "vendor_codes": spark.createDataFrame(DEFAULT_VENDOR_CODES, "vendor_id int, vendor_name string"),
        "rate_codes": spark.createDataFrame(DEFAULT_RATE_CODES, "rate_code_id int, rate_name string"),
        "payment_codes": spark.createDataFrame(DEFAULT_PAYMENT_CODES, "payment_type_id int, payment_name string"),
    }
