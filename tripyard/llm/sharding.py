"""Shuffle rows uniformly into shards of exact sizes, with DataFrame operations only.

How many rows go from each input partition to each block of each shard is drawn
first, from the multivariate hypergeometric distribution: the law these counts
follow when a single machine shuffles everything.  With the counts fixed, every
partition deals its rows out in random order, and every block orders what it got at
random.  The result is a uniform shuffle whose shard sizes differ by one at most, and
no step handles more than one partition or block at a time.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm import tables


#: numpy draws hypergeometric counts only from fewer rows than this.
NUMPY_ROWS = 1_000_000_000


def draw_counts(partition_rows: list[int], block_rows: list[int], seed: int) -> np.ndarray:
    """Rows that go from each partition to each block; sums match both arguments."""
    rng, room = np.random.default_rng(seed), np.array(block_rows, np.int64)
    matrix = np.zeros((len(partition_rows), len(room)), np.int64)
    for k, rows in enumerate(partition_rows):
        matrix[k] = _deal(rng, room, rows)
        room -= matrix[k]
    return matrix


def _deal(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows each block gets; blocks too large for numpy are split in halves first."""
    if room.sum() < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(room, rows, method="marginals")
    if len(room) == 1:
        return np.array([rows])
    half = len(room) // 2
    left = _draw_left(rng, int(room[:half].sum()), int(room[half:].sum()), rows)
    return np.concatenate([_deal(rng, room[:half], left), _deal(rng, room[half:], rows - left)])


def _draw_left(rng: np.random.Generator, left: int, right: int, rows: int) -> int:
    """One hypergeometric count: how many of ``rows`` places fall among the ``left`` ones.

    The probabilities follow from their ratios, starting at the most likely count.  Counts
    over nine standard deviations away are below the precision of a double.
    """
    total = left + right
    mode = (rows + 1) * (left + 1) // (total + 2)
    reach = 60 + int(9 * (rows * (left / total) * (right / total) * ((total - rows) / (total - 1))) ** 0.5)
    counts = np.arange(max(0, rows - right, mode - reach), min(rows, left, mode + reach) + 1, dtype=np.float64)
    now, after = counts[:-1], counts[1:]
    steps = np.log((left - now) / after * (rows - now) / (right - rows + after))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, max_block_rows: int = 1_000_000) -> DataFrame:
    """``row`` (all columns of the input, whatever their names), shard and slot.

    Shards are numbered from 0, slots from 0 without gaps within each shard.  Equal
    rows are separate rows, nulls are values like any other, and an empty input gives
    an empty result.  Only one count per input partition reaches the driver.
    """
    spark = df.sparkSession
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
        F.spark_partition_id().alias("source"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = tables.saved(rows, "shard-rows")
    sources = sorted((r["source"], r["count"]) for r in rows.groupBy("source").count().collect())
    total = sum(n for _, n in sources)

    blocks = []  # shard, first slot, rows
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        pieces = max(1, -(-size // max_block_rows))
        cuts = [size * k // pieces for k in range(pieces + 1)]
        blocks += [(shard, a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    matrix = draw_counts([n for _, n in sources], [n for _, _, n in blocks], seed)

    dealt = [{"source": s, "ends": ends} for (s, _), ends in zip(sources, matrix.cumsum(axis=1).tolist(), strict=True)]
    dealt = F.from_json(F.lit(json.dumps(dealt)), "array<struct<source: int, ends: array<bigint>>>")
    dealt = spark.range(1).select(F.inline(dealt))
    places = F.from_json(F.lit(json.dumps([b[:2] for b in blocks])), "array<array<bigint>>")

    def shuffled(key: str, salt: int):
        return Window.partitionBy(key).orderBy(F.xxhash64(F.lit(seed), F.lit(salt), "number"), "number")

    rows = rows.withColumn("rank", F.row_number().over(shuffled("source", 1))).join(dealt, "source")
    rows = rows.withColumn("block", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
    rows = rows.select("row", "number", "block").withColumn("place", F.row_number().over(shuffled("block", 2)) - 1)
    block = F.element_at(places, F.col("block") + 1)
    return rows.select("row", block[0].cast("int").alias("shard"), (block[1] + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 40 shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = tables.documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffle_into_shards(docs, 40)
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
