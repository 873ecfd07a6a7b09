"""Input tables and intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import fresh_work_dir
from tripyard.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def columns(df: DataFrame) -> list[Column]:
    """All columns, whatever their names hold."""
    return [F.col(f"`{c}`") for c in df.columns]


def schema_with_row(df: DataFrame, others: str) -> T.StructType:
    """Schema of ``row`` as in ``df`` and of other columns."""
    return T.StructType([df.schema["row"], *T.StructType.fromDDL(others).fields])


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result as Parquet to the shared work folder and read it
    back: later steps scan it by column, and a lost executor does not recompute it."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
