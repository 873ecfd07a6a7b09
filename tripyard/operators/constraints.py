"""Key, domain and reference checks, each a Spark job returning the violations.

Parquet tables do not enforce keys, so these run before every warehouse write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.joins import BROADCAST_MAX_ROWS
from tripyard.schema import TableSpec

INT_MIN, INT_MAX = -2147483648, 2147483647
FLOAT_MAX = 3.4028234663852886e38


def check_primary_key(df: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """(key_value, occurrences) for keys that are NULL or occur more than once across
    the batch and the stored rows.  key_value is the key as decimal text."""
    keys = df.select(F.col(key).alias("k"))
    if existing is not None:
        keys = keys.unionByName(existing.select(F.col(key).alias("k")))
    counts = keys.groupBy("k").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("k").isNull() | (F.col("occurrences") > 1)).select(
        F.col("k").cast("string").alias("key_value"), "occurrences"
    )


def varchar_too_long(c: Column, length: int) -> Column:
    """A string longer than ``length`` characters once trailing spaces are ignored."""
    return F.char_length(F.rtrim(c)) > length


def int_out_of_range(c: Column) -> Column:
    return (c < INT_MIN) | (c > INT_MAX)


def float_out_of_range(c: Column) -> Column:
    """A finite double whose magnitude exceeds the largest float (NaN and infinities pass)."""
    return (F.abs(c) > FLOAT_MAX) & ~F.isnan(c) & (F.abs(c) != float("inf"))


def domain_violations(spec: TableSpec, source: dict[str, str] | None = None) -> list[tuple[str, Column]]:
    """(column, violation predicate) for every checked column of a table spec.

    ``source`` maps a spec column to the input column holding its value before
    the cast (defaults to the same name).
    """
    out = []
    for col in spec.columns:
        c = F.col((source or {}).get(col.name, col.name))
        if col.length:
            out.append((col.name, varchar_too_long(c, col.length)))
        elif col.type == "int":
            out.append((col.name, int_out_of_range(c)))
        elif col.type == "float":
            out.append((col.name, float_out_of_range(c)))
    return out


def check_column_domains(
    df: DataFrame, spec: TableSpec, source: dict[str, str] | None = None, group_by: list[str] | None = None
) -> DataFrame:
    """(group columns..., column_name, violations) for columns with at least one violating value.

    One pass: a conditional count per column, unpivoted, zero rows dropped.
    """
    checks = [(n, p) for n, p in domain_violations(spec, source) if (source or {}).get(n, n) in df.columns]
    group_by = group_by or []
    aggs = [F.count(F.when(p, 1)).alias(n) for n, p in checks]
    wide = df.groupBy(*group_by).agg(*aggs)
    long = wide.select(
        *group_by,
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("violations")) for n, _ in checks])).alias("v"),
    )
    return long.select(*group_by, "v.column_name", "v.violations").where(F.col("violations") > 0)


def prepare_parent_keys(references: list[tuple[str, DataFrame, str]]) -> list[tuple[str, DataFrame, str]]:
    """Distinct non-NULL parent keys per reference, hinted for broadcast after one size check.

    Parents are code lists and zone lookups; the check counts all of them at
    once, and beyond the bound the joins are left to the planner.
    """
    keyed = []
    for i, (column, parent, key) in enumerate(references):
        tag = f"__parent_{i}"
        keys = parent.select(F.col(key).cast("bigint").alias(tag)).where(F.col(tag).isNotNull()).distinct()
        keyed.append((column, keys, tag))
    total = None
    for _, keys, tag in keyed:
        part = keys.select(F.col(tag).alias("k"))
        total = part if total is None else total.unionByName(part)
    small = total is None or total.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    return [(c, F.broadcast(k) if small else k, t) for c, k, t in keyed]


def with_missing_parent_flags(
    df: DataFrame, references: list[tuple[str, DataFrame, str]], prepared: bool = False
) -> DataFrame:
    """Add ``missing_<column>``: the row's non-NULL key has no parent row.

    ``references`` lists (column, parent DataFrame, parent key), or the output
    of ``prepare_parent_keys`` with ``prepared=True``.  The parents are small
    and broadcast, so the fact is scanned once, without a shuffle.
    """
    refs = references if prepared else prepare_parent_keys(references)
    out = df
    for column, keys, tag in refs:
        hits = keys.withColumn(tag + "_hit", F.lit(True))
        out = out.join(hits, out[column].cast("bigint") == hits[tag], "left")
        out = out.withColumn(f"missing_{column}", F.col(column).isNotNull() & F.col(tag + "_hit").isNull()).drop(
            tag, tag + "_hit"
        )
    return out


def is_orphan(columns: list[str]) -> Column:
    """True when any of the columns' missing_<column> flags is set."""
    return reduce(lambda a, b: a | b, [F.col(f"missing_{c}") for c in columns])


def check_foreign_keys(df: DataFrame, references: list[tuple[str, DataFrame, str]], group_by: list[str]) -> DataFrame:
    """(group columns..., column_name, key_value, rows) for non-NULL keys without a parent.

    Rows are flagged against the small sets of parent keys in the scan; only orphans
    are then turned into one row per missing key, and partially aggregated before the
    shuffle.  A row missing in two columns counts under each.
    """
    columns = [c for c, _, _ in references]
    flagged = with_missing_parent_flags(df.select(*group_by, *columns), references)
    missing = F.array(
        *[F.when(F.col(f"missing_{c}"), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("key_value"))) for c in columns]
    )
    return (
        flagged.where(is_orphan(columns))
        .select(*group_by, F.explode(F.filter(missing, lambda pair: pair.isNotNull())).alias("p"))
        .groupBy(*group_by, "p.column_name", "p.key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
