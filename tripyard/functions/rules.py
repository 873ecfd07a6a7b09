"""The five validity rules of a clean trip, as named Column predicates.

A rule holds only when it is true: NULL fails, and so does NaN, which Spark
would otherwise order above every number.  The rules stay plain comparisons so
that Catalyst pushes the four single-column ones into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _positive(name: str) -> Column:
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


def validity_rules() -> list[tuple[str, Column]]:
    """(rule name, predicate) in reporting order."""
    return [
        ("passenger_count", F.col("passenger_count") >= 1),
        ("trip_distance", _positive("trip_distance")),
        ("fare_amount", _positive("fare_amount")),
        ("total_amount", _positive("total_amount")),
        ("time_order", F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime")),
    ]


RULE_NAMES: tuple[str, ...] = ("passenger_count", "trip_distance", "fare_amount", "total_amount", "time_order")


def clean_condition(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Conjunction of the rules; NULL counts as failure when used in a filter."""
    preds = [p for _, p in (rules or validity_rules())]
    return reduce(lambda a, b: a & b, preds)


def rule_failed(pred: Column) -> Column:
    """True when a rule is not true for the row (false or NULL)."""
    return ~F.coalesce(pred, F.lit(False))


def failed_rules(rules: list[tuple[str, Column]] | None = None) -> Column:
    """array<string> of the rules a row breaks, in rule order."""
    items = [F.when(rule_failed(p), F.lit(n)) for n, p in (rules or validity_rules())]
    return F.filter(F.array(*items), lambda x: x.isNotNull())
