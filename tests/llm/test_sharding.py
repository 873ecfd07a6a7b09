import time
from collections import Counter

import numpy as np

from tests.llm.texts import ROWS, documents
from tripyard.llm.sharding import _draw_left, draw_counts, shuffle_into_shards


def test_every_row_once_in_even_gapless_shards(spark):
    rows = [(i % 50, f"text {i % 7}") for i in range(1003)] + ROWS + [(None, None)] * 3
    df = documents(spark, rows).withColumnRenamed("lang", "shard").repartition(5)
    placed = shuffle_into_shards(df, 7, max_block_rows=50).collect()
    assert Counter((r["row"]["doc_id"], r["row"]["text"]) for r in placed) == Counter(rows)
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_is_random_and_repeatable(spark):
    df = documents(spark, [(i, "x") for i in range(4000)]).coalesce(2)
    place = lambda seed: [r["row"]["doc_id"] for r in shuffle_into_shards(df, 4, seed).orderBy("shard", "slot").collect()]
    one, two = place(1), place(2)
    assert one == place(1) and one != two
    assert abs(np.corrcoef(one, range(4000))[0, 1]) < 0.08
    # Each shard draws evenly from the whole input.
    assert all(abs(np.mean(one[k : k + 1000]) - 2000) < 200 for k in range(0, 4000, 1000))


def test_fewer_rows_than_shards_and_none(spark):
    assert {r["shard"] for r in shuffle_into_shards(documents(spark, ROWS[:2]), 5).collect()} == {0, 1}
    assert shuffle_into_shards(documents(spark, []), 5).count() == 0


def test_counts_follow_the_hypergeometric_law():
    draws = np.array([draw_counts([60, 40], [50, 50], seed) for seed in range(2000)])
    assert (draws.sum(axis=2) == [60, 40]).all() and (draws.sum(axis=1) == 50).all()
    assert abs(draws[:, 0, 0].mean() - 30) < 0.2
    assert abs(draws[:, 0, 0].var() - 50 * 0.6 * 0.4 * 50 / 99) < 0.6


def test_counts_of_more_than_a_billion_rows():
    partitions, blocks = [1_000_000, 999_500_000], [600_300_000, 400_200_000]
    counts = draw_counts(partitions, blocks, 1)
    assert counts.sum(axis=1).tolist() == partitions and counts.sum(axis=0).tolist() == blocks
    assert abs(counts[0, 0] - 600_000) < 5_000


def test_counts_of_fifty_billion_rows_take_seconds():
    begin = time.process_time()
    partitions, blocks = [500_000_000] * 100, [1_000_000_000] * 50
    counts = draw_counts(partitions, blocks, 1)
    assert counts.sum(axis=1).tolist() == partitions and counts.sum(axis=0).tolist() == blocks
    deviation = (500_000_000 * 0.02 * 0.98 * 0.99) ** 0.5
    assert 0.9 < np.std(counts - 10_000_000) / deviation < 1.1
    assert time.process_time() - begin < 20


def test_large_draws_follow_the_same_law_as_small_ones():
    rng = np.random.default_rng(5)
    for left, right, rows in [(30, 70, 20), (5, 3, 7), (1000, 9000, 9500), (1, 1, 1), (4, 6, 0), (4, 6, 10)]:
        ours = np.array([_draw_left(rng, left, right, rows) for _ in range(20_000)])
        numpy = rng.hypergeometric(left, right, rows, 20_000)
        assert abs(ours.mean() - numpy.mean()) <= 0.05 * max(1, numpy.std())
        assert abs(ours.std() - numpy.std()) <= 0.05 * max(1, numpy.std())
        assert ours.min() >= max(0, rows - right) and ours.max() <= min(rows, left)
