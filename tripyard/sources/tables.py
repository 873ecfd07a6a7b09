"""Access to the input tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "trip_records",
    "warehouse_trips",
    "zone_lookup",
    "vendor_codes",
    "rate_codes",
    "payment_codes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the schema stored in its footer."""
    return spark.read.parquet(table_path(root, name))


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def warehouse_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouse_trips")


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_lookup")


def code_lists(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in ("vendor_codes", "rate_codes", "payment_codes")}


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = TABLES) -> list[str]:
    """Register the input tables as temporary views under their own names, for Spark SQL.

    Views are lazy: nothing is read until a query runs, and Catalyst prunes
    columns and pushes filters into each Parquet scan as for DataFrame code.
    """
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
