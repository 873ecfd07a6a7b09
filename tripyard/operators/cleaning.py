"""Raw-to-clean filters.

Each rule is one ``where`` so Catalyst merges them into a single Filter inside
the scan's codegen stage; the single-column comparisons are pushed into the
Parquet reader.  Cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.rules import clean_condition, failed_rules, rule_failed, validity_rules
from tripyard.schema import MONTH_COLUMN


def _rule(name: str) -> Column:
    return dict(validity_rules())[name]


def filter_passengers(df: DataFrame) -> DataFrame:
    """Keep trips with at least one passenger."""
    return df.where(_rule("passenger_count"))


def filter_distance(df: DataFrame) -> DataFrame:
    """Keep strictly positive, non-NaN distances."""
    return df.where(_rule("trip_distance"))


def filter_fare(df: DataFrame) -> DataFrame:
    """Keep strictly positive, non-NaN fares."""
    return df.where(_rule("fare_amount"))


def filter_total(df: DataFrame) -> DataFrame:
    """Keep strictly positive, non-NaN totals."""
    return df.where(_rule("total_amount"))


def filter_time_order(df: DataFrame) -> DataFrame:
    """Keep trips whose pickup is strictly before the drop-off."""
    return df.where(_rule("time_order"))


def clean_trips(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows passing every validity rule; all columns and all repeats kept."""
    return df.where(clean_condition(rules))


def rejected_trips(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` naming them in rule order."""
    rules = rules or validity_rules()
    return df.withColumn("failed_rules", failed_rules(rules)).where(F.size("failed_rules") > 0)


def rejections_by_rule(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """(source_month, rule, rejected): rows each rule rejects per month, zeros included.

    One pass: a conditional count per rule, then the counts unpivoted.
    """
    rules = rules or validity_rules()
    aggs = [F.count(F.when(rule_failed(p), 1)).alias(n) for n, p in rules]
    wide = df.groupBy(MONTH_COLUMN).agg(*aggs)
    return wide.unpivot(MONTH_COLUMN, [n for n, _ in rules], "rule", "rejected")
