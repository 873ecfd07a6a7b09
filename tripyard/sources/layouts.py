"""One layout for files whose columns changed over the years.

Column names match whatever their case.  A column takes a type that holds the values of
all files, or the one that a given layout names; a column that a file lacks is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import MONTH_COLUMN, RAW_SCHEMA

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampNTZType, T.TimestampType, T.DateType)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type for the values of both."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, _WHOLE) and isinstance(b, _WHOLE):
        return T.LongType()
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    if isinstance(a, _TIMES) and isinstance(b, _TIMES):
        return T.TimestampNTZType()  # the wall clock is what the trips share
    return T.StringType()


def common_layout(schemas: list[T.StructType], layout: T.StructType | None = None) -> T.StructType:
    """Columns of ``layout`` first, then all others by name; the same whatever the order of
    the schemas.  Of several spellings the first in code-point order counts."""
    fixed = {f.name.lower(): f for f in layout.fields} if layout else {}
    others: dict[str, tuple[str, T.DataType]] = {}
    order: list[str] = []
    for field in (f for s in schemas for f in s.fields):
        key = field.name.lower()
        if key not in fixed:
            name, kind = others.get(key, (field.name, field.dataType))
            others[key] = (min(name, field.name), _wider(kind, field.dataType))
            if key not in order:
                order.append(key)
    if layout:
        order.sort()
    return T.StructType([*fixed.values(), *(T.StructField(*others[key], True) for key in order)])


def _converted(df: DataFrame, own: dict[str, T.StructField], field: T.StructField) -> Column:
    found = own.get(field.name.lower())
    if found is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = df[f"`{found.name}`"]
    if isinstance(found.dataType, (T.DoubleType, T.FloatType)) and isinstance(field.dataType, _WHOLE):
        value = F.when(~F.isnan(value), value)  # how a float column says "missing"
    return value.cast(field.dataType).alias(field.name)


def in_layout(df: DataFrame, layout: T.StructType) -> DataFrame:
    """The columns of ``layout``, matched by name whatever the case, and cast to its types.
    A value beyond its new type raises an error instead of getting lost."""
    own = {f.name.lower(): f for f in df.schema.fields}
    return df.select(*[_converted(df, own, f) for f in layout.fields])


def same_layout(schema: T.StructType, layout: T.StructType) -> bool:
    """Whether Spark can read such a file under the layout: it matches Parquet columns by
    name whatever their case, and columns that are not there are NULL."""
    wanted = {f.name.lower(): f.dataType for f in layout.fields}
    return all(wanted.get(f.name.lower()) == f.dataType for f in schema.fields)


def read_in_layout(
    spark: SparkSession, files: dict[str, T.StructType], layout: T.StructType, month: Column | None = None, **options: str
) -> DataFrame:
    """Files or folders, each with its own schema, as one DataFrame in ``layout``.  Those
    with the same layout are read together, so the plan grows with the layouts, not the
    files.  ``month`` computes source_month for files that don't hold it."""
    together: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, schema in files.items():
        schema = layout if same_layout(schema, layout) else schema
        together.setdefault(schema.json(), (schema, []))[1].append(path)
    out = None
    for schema, paths in together.values():
        part = spark.read.schema(schema).options(**options).parquet(*paths)
        part = in_layout(part if month is None else part.withColumn(MONTH_COLUMN, month), layout)
        out = part if out is None else out.unionByName(part)
    return out


def read_monthly_files(spark: SparkSession, paths: list[str], layout: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Monthly trip files, named after their month (YYYY-MM), as one table in ``layout``
    with further columns behind.  Nothing is filtered, and repeats stay."""
    schemas = {path: spark.read.parquet(path).schema for path in paths}
    # A path may be a folder of part files, whose names can look like months, too.
    names = "|".join(re.escape(path.rstrip("/").rsplit("/", 1)[-1]) for path in paths)
    file = F.regexp_extract(F.col("_metadata.file_path"), f"/({names})(/|$)", 1)
    month = F.regexp_extract(file, r"(?<!\d)\d{4}-\d{2}(?!\d)", 0)
    return read_in_layout(spark, schemas, common_layout(list(schemas.values()), layout), month)
