"""Mix the documents of several sources so that each source has a chosen share of the words.

1. Words are counted per source, and every source gets a target by its weight.  No
   target passes a set number of repeats of its source; what is over goes to the others.
2. A source's rate is its target over its size.  Each of its documents is taken as often
   as the whole part of the rate says, and once more with a probability equal to the rest.
3. The draw is a hash of the document, so a repeated run takes the same copies.  A source
   with few long documents can miss its target by chance.  So each source is drawn with
   several seeds, and the one that comes nearest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast
from tripyard.llm import tables
from tripyard.session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 64


def count_words(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take the weights in turn, by name, null last.  They share ``share`` times all
    words by weight; a target stops at ``repeats`` times its source, and the excess is
    shared again by weight until none is above.  Targets then equal weight x level up to
    their limit, so one pass over the sources in the order in which they stop finds the level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    rows = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("stops_at", limit / F.col("weight"))
    stopping = Window.orderBy("stops_at", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("limit").over(stopping.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(stopping.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - before) / left)
    level = F.min(F.when(F.col("stops_at") > F.col("level"), F.struct("stops_at", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * level, F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _drawn(seed: Column, fraction: Column) -> Column:
    """Whether the document's hash under a seed falls into the fraction."""
    return F.shiftrightunsigned(F.xxhash64("document", seed), 11) < fraction * float(1 << 53)


def plan_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0
) -> DataFrame:
    """How often the mix takes each document: ``row`` (its columns, whatever their names),
    size, source_size, target (both of its source) and ``copies``.

    ``docs`` has doc_id, source and text.  Null sources are one source, null texts have no
    words and no document is left out; rows with equal id and text share their draw.
    """
    measured = docs.select(
        "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("document"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
    )
    small = tables.saved(measured.select("source", "size", "document"), "mix-sizes")
    targets = source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    targets = tables.saved(targets.withColumnRenamed("source", "name"), "mix-targets")

    # Sources number far fewer than documents; the hint is given only after a count.
    known = bounded_broadcast(targets)
    extra = [F.coalesce(F.sum(F.when(_drawn(F.lit(k), F.col("fraction")), F.col("size"))), F.lit(0)) for k in range(SEEDS)]
    by_seed = small.join(known, F.col("source").eqNullSafe(F.col("name"))).groupBy("name").agg(
        F.array(*extra).alias("extra"), F.first(F.col("fraction") * F.col("source_size")).alias("wanted")
    )
    misses = F.transform("extra", lambda x, k: F.struct(F.abs(x - F.col("wanted")).alias("by"), k.alias("seed")))
    seeds = by_seed.select(F.col("name").alias("of"), F.array_min(misses)["seed"].alias("seed"))
    chosen = tables.saved(targets.join(seeds, F.col("name").eqNullSafe(F.col("of"))).drop("of"), "mix-seeds")

    planned = measured.join(bounded_broadcast(chosen), F.col("source").eqNullSafe(F.col("name")))
    copies = F.col("whole") + _drawn(F.col("seed"), F.col("fraction")).cast("long")
    return planned.select("row", "size", "source_size", "target", copies.alias("copies"))


def take_copies(planned: DataFrame) -> DataFrame:
    """Every document as often as planned, numbered by ``copy`` from 1."""
    taken = planned.where("copies > 0")
    return taken.select("row", "size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the mix of all documents, read it back and count what it took of each."""
    planned = plan_copies(tables.documents(spark, root))
    path = fresh_work_dir(spark, "mix")
    take_copies(planned).select("row.*", "size", "copy").write.parquet(path)
    taken = spark.read.parquet(path).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    rows = planned.select("row.doc_id", "size", "source_size", "target")
    joined = rows.join(taken.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
