"""The trip lake: one folder per zone (raw, clean, quarantine), one
``source_month=YYYY-MM`` folder per month inside it.

A month folder is written by one overwrite job and is complete once Spark's
committer has left ``_SUCCESS`` in it.  Readers only see complete months, so a
stopped job never exposes half a month, and rerunning a month replaces exactly
that folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import MONTH_COLUMN
from tripyard.sources import fs
from tripyard.sources.layouts import common_layout, read_in_layout

_MONTH = re.compile(r"^\d{4}-\d{2}$")
SUCCESS = "_SUCCESS"


def check_month(month: str) -> str:
    """The month itself if it is YYYY-MM; anything else (a path fragment, say) is refused."""
    if not isinstance(month, str) or not _MONTH.match(month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    return month


def month_path(zone_root: str, month: str) -> str:
    return f"{zone_root.rstrip('/')}/{MONTH_COLUMN}={check_month(month)}"


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read a Parquet file or folder with the schema in its footers."""
    return spark.read.parquet(uri)


def overwrite_parquet(df: DataFrame, uri: str) -> None:
    """Replace the dataset at ``uri`` with ``df``.

    Refuses before anything is deleted when ``df`` reads from under ``uri``:
    Spark would delete its own input first and then fail.
    """
    spark = df.sparkSession
    clash = fs.any_under(spark, df.inputFiles(), uri)
    if clash:
        raise ValueError(f"refusing to overwrite {uri}: it holds the job's input {clash}")
    df.write.mode("overwrite").parquet(uri)
    if not fs.exists(spark, f"{uri.rstrip('/')}/{SUCCESS}"):
        # Committers that skip the marker: write it ourselves after the commit.
        fs.write_text(spark, f"{uri.rstrip('/')}/{SUCCESS}", "")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a month or batch folder carries its commit marker."""
    return fs.exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def zone_months(spark: SparkSession, zone_root: str, complete_only: bool = True) -> list[str]:
    """Months present in a zone, ascending; by default only completely written ones."""
    months = []
    for name in fs.list_children(spark, zone_root):
        if name.startswith(MONTH_COLUMN + "="):
            m = name.split("=", 1)[1]
            if _MONTH.match(m) and (not complete_only or is_complete(spark, month_path(zone_root, m))):
                months.append(m)
    return sorted(months)


def read_zone(
    spark: SparkSession, zone_root: str, months: list[str] | None = None, schema: T.StructType | None = None
) -> DataFrame | None:
    """Complete months of a zone as one DataFrame with a string ``source_month``.

    Monthly files may drift: columns come and go, change their type or the case of their
    name.  Each month is read with its own footer schema and brought to ``schema``
    (default: all columns of all months, with types that hold every value; see
    ``sources.layouts``).  Returns None when the zone holds no complete month.
    """
    available = zone_months(spark, zone_root)
    wanted = available if months is None else [m for m in months if m in available]
    if not wanted:
        return None
    month_field = T.StructField(MONTH_COLUMN, T.StringType(), True)

    def with_month(s: T.StructType) -> T.StructType:
        return T.StructType([*(f for f in s.fields if f.name != MONTH_COLUMN), month_field])

    schemas = {month_path(zone_root, m): with_month(spark.read.parquet(month_path(zone_root, m)).schema) for m in wanted}
    layout = with_month(schema or common_layout(list(schemas.values())))
    return read_in_layout(spark, schemas, layout, basePath=zone_root)


def read_month(spark: SparkSession, zone_root: str, month: str) -> DataFrame:
    """One complete month of a zone; an incomplete or missing month is an error."""
    path = month_path(zone_root, month)
    if not is_complete(spark, path):
        raise FileNotFoundError(f"month {month} is not completely written under {zone_root}")
    df = read_zone(spark, zone_root, [month])
    assert df is not None
    return df


def write_month(df: DataFrame, zone_root: str, month: str) -> None:
    """Replace one month folder of a zone with ``df`` (its month column dropped)."""
    out = df.drop(MONTH_COLUMN) if MONTH_COLUMN in df.columns else df
    overwrite_parquet(out, month_path(zone_root, month))


def withdraw_month(spark: SparkSession, zone_root: str, month: str) -> None:
    """Take a month out of a zone: its folder is replaced by an empty one without the
    commit marker, which every reader passes over.  A month that isn't there stays so."""
    if is_complete(spark, month_path(zone_root, month)):
        nothing = spark.createDataFrame([], read_month(spark, zone_root, month).drop(MONTH_COLUMN).schema)
        unmarked = nothing.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        unmarked.parquet(month_path(zone_root, month))


def land_raw_month(spark: SparkSession, source: DataFrame | str, raw_root: str, month: str) -> None:
    """Copy one source month into the raw zone, rows and values unchanged.

    ``source`` is a monthly file (or folder) or a DataFrame; when it carries a
    ``source_month`` column only the rows of ``month`` are landed.  Other months
    of the zone are untouched and landing twice leaves one copy.
    """
    check_month(month)
    df = scan_parquet(spark, source) if isinstance(source, str) else source
    if MONTH_COLUMN in df.columns:
        df = df.where(F.col(MONTH_COLUMN) == month)
    write_month(df, raw_root, month)


def land_months(spark: SparkSession, source: DataFrame, raw_root: str) -> list[str]:
    """Land every month present in ``source`` (which carries ``source_month``) in one job.

    One scan of the source and one partitioned write, with no shuffle (each
    task writes its rows into their month folders): dynamic partition
    overwrite replaces exactly the months written and leaves the others alone.
    Every month in the source has rows, so none is skipped.  Completion markers
    are written only after the job commits; a month left unmarked by a stop is
    incomplete and is landed again.  Returns the months landed.
    """
    clash = fs.any_under(spark, source.inputFiles(), raw_root)
    if clash:
        raise ValueError(f"refusing to overwrite {raw_root}: it holds the job's input {clash}")
    months = [r[0] for r in source.select(MONTH_COLUMN).distinct().collect()]
    for m in months:
        check_month(m)
    (
        source.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(raw_root)
    )
    for m in sorted(months):
        fs.write_text(spark, f"{month_path(raw_root, m)}/{SUCCESS}", "")
    return sorted(months)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), stored name, Spark SQL type name, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, values untruncated.

    Without an order any ``n`` rows are returned (the source has none).  With one,
    ties are broken by every column ascending, NULLs first, so the result is
    reproducible; Spark plans this as a top-k, not a full sort.
    """
    if order_by:
        rest = [c for c in df.columns if c not in order_by]
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in list(order_by) + rest])
    return df.limit(n)
