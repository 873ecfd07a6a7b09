"""Match refunds with the trips they pay back.

A refund repeats its trip with every amount negated, often in a later month's file.  Rows
are first counted per distinct trip and month, so a trip that fills a third of the table
is one row here, and matching is arithmetic on counts instead of a join of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.schema import MONTH_COLUMN, RAW_NAMES, RAW_NAMES_WITH_MONTH
from tripyard.sources import lake

AMOUNTS = RAW_NAMES[RAW_NAMES.index("fare_amount") :]


def is_refund() -> Column:
    return F.coalesce(F.col("total_amount") < 0, F.lit(False))


def _turned(df: DataFrame, condition: Column) -> DataFrame:
    """Amounts with the other sign where the condition holds."""
    return df.withColumns({c: F.when(condition, 0 - F.col(c)).otherwise(F.col(c)) for c in AMOUNTS})


def match_refunds(trips: DataFrame) -> DataFrame:
    """Each distinct trip or refund and month once (amounts as in the trip), with ``refund``
    and how many of its rows are ``left``: trips that no refund cancels, refunds without a trip.

    A refund cancels one row that equals it but for its signs and month; the smallest
    month goes first.  NULL equals NULL, and NaN equals NaN.
    """
    rows = _turned(trips.select(*RAW_NAMES_WITH_MONTH, is_refund().alias("refund")), F.col("refund"))
    counted = rows.groupBy(*RAW_NAMES_WITH_MONTH, "refund").agg(F.count("*").alias("n"))
    same = Window.partitionBy(*RAW_NAMES)
    earlier = Window.partitionBy(*RAW_NAMES, "refund").orderBy(MONTH_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    others = F.when(F.col("refund"), F.sum(F.when(~F.col("refund"), F.col("n"))).over(same)).otherwise(
        F.sum(F.when(F.col("refund"), F.col("n"))).over(same)
    )
    matched = F.greatest(F.coalesce(others, F.lit(0)) - F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.lit(0))
    return counted.withColumn("left", F.greatest(F.col("n") - matched, F.lit(0))).drop("n")


def _rows(matched: DataFrame) -> DataFrame:
    """As many rows as are left."""
    copies = matched.where(F.col("left") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("left").cast("int"))))
    return copies.select(*RAW_NAMES_WITH_MONTH)


def settle_refunded_trips(trips: DataFrame, unmatched_root: str) -> DataFrame:
    """The clean trips that no refund cancels, once per occurrence.  Refunds that match no
    trip are set aside below ``unmatched_root``."""
    matched = match_refunds(trips)
    lake.overwrite_parquet(_turned(_rows(matched.where("refund")), F.lit(True)), unmatched_root)
    return clean_trips(_rows(matched.where("NOT refund")))
