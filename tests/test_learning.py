"""Learned reports: PageRank against a brute-force power iteration, predictions
against held-out error thresholds, forecast and clusters by their shape."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.duckdb_check import run_sql
from tripyard.plans import graph
from tripyard.plans.common import CLEAN_TRIPS_SQL, clean_trip_records
from tripyard.sources.tables import read_table


def test_pagerank_matches_power_iteration(spark):
    root = data_dir("sf0.001")
    got = {r.zone_id: r.rank for r in graph.zone_flow_pagerank(spark, root).collect()}
    _, edges = run_sql(
        root,
        f"WITH {CLEAN_TRIPS_SQL} SELECT PULocationID, DOLocationID, count(*) FROM clean "
        "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2",
    )
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], where=out[:, None] > 0, out=np.zeros_like(w))
    n = len(nodes)
    x = np.full(n, 1 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (x @ p + x[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert max(abs(got[z] - x[idx[z]]) for z in nodes) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-9


def test_equal_fares_do_not_deviate(spark, tmp_path):
    from tests.rows import trip, trips_df
    from tripyard.plans.zones import zone_fare_outliers

    trips_df(spark, [trip(fare_amount=12.1)] * 7).write.parquet(str(tmp_path / "trip_records.parquet"))
    row = zone_fare_outliers(spark, str(tmp_path)).first()
    assert (row.trips, row.mean_fare, row.std_fare, row.outliers) == (7, 12.1, 0.0, 0)
