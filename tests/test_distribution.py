"""Approximate and sampled reports checked against brute-force answers on the same rows."""

import math
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tripyard.plans import distribution
from tripyard.plans.common import clean_trip_records, pickup_zone_labels


def _clean(spark, root):
    return clean_trip_records(spark, root).collect()


@pytest.mark.parametrize("method", ["counts", "sketch"])
def test_approx_quantiles_are_fares_within_rank_error(spark, method):
    root = data_dir("sf0.01")
    groups = defaultdict(list)
    for r in _clean(spark, root):
        groups[r.RatecodeID].append(r.fare_amount)
    for row in distribution.approx_fare_quantiles(spark, root, method=method).collect():
        fares = sorted(groups[row.rate_code_id])
        n = len(fares)
        assert row.trips == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in fares
            lo = fares.index(v) + 1
            hi = n - fares[::-1].index(v)
            target = p * n
            # counts: the nearest rank (error at most half a rank); sketch: within n / accuracy plus one.
            slack = 0.5 + 1e-9 if method == "counts" else 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


def test_approx_distinct_pairs_within_five_percent(spark):
    root = data_dir("odd")
    exact = defaultdict(set)
    for r in _clean(spark, root):
        exact[r.source_month].add((r.PULocationID, r.DOLocationID))
    for row in distribution.approx_distinct_od_pairs(spark, root).collect():
        assert abs(row.od_pairs - len(exact[row.source_month])) <= 0.05 * len(exact[row.source_month])


def test_heavy_hitters_meet_their_bounds(spark):
    root = data_dir("sf0.01")
    counts = Counter(r.PULocationID for r in _clean(spark, root))
    n = sum(counts.values())
    got = {r.PULocationID: r.est_trips for r in distribution.approx_heavy_hitter_zones(spark, root).collect()}
    for z, c in counts.items():
        if z is not None and c >= 0.01 * n:
            assert z in got
    for z, est in got.items():
        assert counts[z] >= 0.009 * n and abs(est - counts[z]) <= 0.001 * n


def test_stratified_sample_is_a_seeded_sub_multiset_within_bounds(spark):
    root = data_dir("sf0.01")
    f = 0.05
    sample = distribution.stratified_trip_sample(spark, root, fraction=f, seed=7)
    rows = sample.collect()
    again = distribution.stratified_trip_sample(spark, root, fraction=f, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    labels = {r.LocationID: r.borough for r in pickup_zone_labels(spark, root).collect()}
    population = Counter(labels.get(r.PULocationID) for r in _clean(spark, root))
    kept = Counter(r.pickup_borough for r in rows)
    for b, n in population.items():
        assert abs(kept[b] - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    clean = Counter(tuple(r) for r in _clean(spark, root))
    for r, c in Counter(tuple(r)[:-1] for r in rows).items():
        assert clean[r] >= c


def test_sample_does_not_depend_on_file_splits(spark, small):
    def sample(split_bytes):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            return sorted(map(str, distribution.stratified_trip_sample(spark, small, fraction=0.2).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert sample("128m") == sample("20k") != []
