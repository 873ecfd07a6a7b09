"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "trip_records",
    "warehouse_trips",
    "zone_lookup",
    "vendor_codes",
    "rate_codes",
    "payment_codes",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.9g}") if not math.isnan(v) else math.inf))
        elif isinstance(v, (int, decimal.Decimal)):
            key.append((1, float(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            key.append((2, v.isoformat()))
        elif isinstance(v, bool):
            key.append((1, float(v)))
        else:
            key.append((3, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows (floats within tolerance)."""
    cols, expected = run_sql(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got = sorted(got, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(x, y, rel, abs_) for x, y in zip(g, e)), (g, e)
