"""Daily totals per pickup zone that are kept in storage and follow the monthly files.

Each file has its own part of the totals.  A file that arrives, or arrives again, is read
by itself, and its part is replaced; no other month's trips are touched.  A date's trips may
come from several files, so readers add the parts up, which have a row per date and zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY, cents
from tripyard.functions.timecols import date_of
from tripyard.operators.cleaning import clean_trips
from tripyard.sources import lake


def refresh_daily_totals(file: DataFrame, month: str, totals_root: str) -> None:
    """Bring the totals up to date with a month's file; the same file again changes nothing."""
    by_day = clean_trips(file).groupBy(date_of("tpep_pickup_datetime").alias("pickup_date"), "PULocationID")
    part = by_day.agg(F.count("*").alias("trips"), F.sum(cents("total_amount")).cast(MONEY).alias("total_amount_sum"))
    lake.write_month(part, totals_root, month)


def read_daily_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """pickup_date, PULocationID, trips and total_amount_sum over the latest version of every file."""
    parts = lake.read_zone(spark, totals_root)
    if parts is None:
        return spark.createDataFrame([], f"pickup_date date, PULocationID int, trips long, total_amount_sum {MONEY}")
    return parts.groupBy("pickup_date", "PULocationID").agg(
        F.sum("trips").alias("trips"), F.sum("total_amount_sum").cast(MONEY).alias("total_amount_sum")
    )
