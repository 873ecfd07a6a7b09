"""From clean raw trips to warehouse fact rows: rename and cast, then number."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.constraints import domain_violations
from tripyard.schema import FACT_NAMES, RAW_TO_FACT, TRIPS
from tripyard.session import Staged, ensure_checkpoint_dir

# Fact column -> raw column holding its value before the cast.
FACT_SOURCE = {fact: raw for raw, fact, _ in RAW_TO_FACT}


def renamed_trips(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw columns renamed to fact names, types unchanged (the input of the domain checks)."""
    return clean.select(*[F.col(raw).alias(fact) for raw, fact, _ in RAW_TO_FACT], *(keep or []))


def fits_fact_types(df: DataFrame) -> F.Column:
    """True when every renamed value fits its fact column (integers in int, doubles in float range)."""
    bad = [F.coalesce(p, F.lit(False)) for _, p in domain_violations(TRIPS)]
    return ~reduce(lambda a, b: a | b, bad)


def conform_trips(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 18 fact columns (all but trip_id) from clean raw trips.

    Integers become int and doubles the nearest float; rows holding a value
    that does not fit (an integer beyond int, a finite double beyond float
    range) are left out rather than failing the job.  ``keep`` carries extra
    columns through (e.g. source_month).
    """
    renamed = renamed_trips(clean, keep)
    fitting = renamed.where(fits_fact_types(renamed))
    casts = {fact: t for _, fact, t in RAW_TO_FACT}
    return fitting.select(*[F.col(c).cast(casts[c]).alias(c) for c in FACT_NAMES], *(keep or []))


def fact_order(df: DataFrame) -> list[F.Column]:
    """pickup time, drop-off time, then the other fact columns in table order; NULLs first."""
    first = ["pickup_datetime", "dropoff_datetime"]
    rest = [c for c in FACT_NAMES if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def assign_serial_ids(
    df: DataFrame, start: int | F.Column, id_column: str = "trip_id", num_partitions: int | None = None
) -> DataFrame:
    """Consecutive ids from ``start`` in the fact order, identical rows adjacent.

    The rows are range-partitioned on the full sort key (plus a per-row
    tiebreaker, so even a third of the data made of identical rows spreads over
    many tasks), sorted within each partition and numbered there.  The numbered
    rows are checkpointed to the shared checkpoint folder so the numbering is
    computed once; the row count of each partition (one number per partition,
    the only thing that reaches the driver) gives each partition its offset.
    Jobs that write the rows and are done use ``numbered_trips``, which leaves
    nothing behind.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return _add_offsets(_numbered_ranges(df, num_partitions).checkpoint(eager=True), start, id_column)[0]


@contextmanager
def numbered_trips(df: DataFrame, start: int) -> Iterator[tuple[DataFrame, int]]:
    """The rows with ids as ``assign_serial_ids`` gives them, and their number.  They are
    staged as Parquet until the ``with`` block ends."""
    with Staged(_numbered_ranges(df), "numbered") as numbered:
        yield _add_offsets(numbered, start, "trip_id")


def _numbered_ranges(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The rows with the number of their range of the fact order and their position in it."""
    order = fact_order(df)
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    # Without an explicit count the ranges start at spark.sql.shuffle.partitions
    # and adaptive execution merges small neighbours; merged ranges stay in key
    # order, so numbering within each resulting partition is still correct.
    keys = [*order, F.col("__tb")]
    ranged = tagged.repartitionByRange(num_partitions, *keys) if num_partitions else tagged.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*order, F.col("__tb")).drop("__tb")
    return ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    )


def _add_offsets(numbered: DataFrame, start: int | F.Column, id_column: str) -> tuple[DataFrame, int]:
    """Ids from positions: each range starts where the one before it ends."""
    sizes = sorted(numbered.groupBy("__pid").count().collect())
    firsts = accumulate((n for _, n in sizes), initial=0)
    offsets = numbered.sparkSession.createDataFrame(
        [(pid, first) for (pid, _), first in zip(sizes, firsts, strict=False)], "__pid int, __first long"
    )
    start = start if isinstance(start, F.Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets), "__pid")  # one row per range
    ids = (start + F.col("__first") + F.col("__pos")).cast("bigint").alias(id_column)
    return out.select(ids, *[c for c in numbered.columns if c not in ("__pid", "__pos")]), sum(n for _, n in sizes)


def next_id(stored: DataFrame | None, id_column: str = "trip_id") -> int:
    """Stored maximum id plus one (1 when nothing is stored)."""
    if stored is None:
        return 1
    m = stored.agg(F.max(id_column)).first()[0]
    return 1 if m is None else int(m) + 1
