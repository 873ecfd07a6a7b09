"""Find the documents that match searches best, by the words they share.

1. One pass over the texts notes which of the searched terms each document holds, how
   often, and its length.  Counts over these notes give every term its weight.
2. For each search, a block of documents gets a bitmap of matched terms, and documents
   with the same bitmap form a group.  The best occurrence of each term in the block
   bounds what a group can score.  Groups are scored from the highest bound down, until
   no group left can reach the best documents found so far, which a task takes along from
   block to block.
3. The best documents of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.llm.words import LOWER, SpanHash, text_parts, word_spans
from tripyard.sources.tables import read_table

_BYTES = np.arange(256)
#: ASCII letters and digits, and every byte of other characters.
_TERM = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_NO_ID = (1 << 63) - 1


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every term, slice by slice."""
    for row, data, offsets in text_parts(batch, ~_TERM):
        data = LOWER[data]
        start, end = word_spans(data, offsets, _TERM)
        yield row[np.searchsorted(offsets, start, "right") - 1], SpanHash(data).of(start, end)


class Searches:
    """Terms of some searches: ``terms`` are sorted hashes, ``wanted`` has the places in
    them and the number of repeats for each search."""

    def __init__(self, texts: list[str | None]):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        found = list(_terms(batch)) or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        row, hashes = map(np.concatenate, zip(*found, strict=True))
        self.terms, place = np.unique(hashes, return_inverse=True)
        self.wanted = [np.unique(place[row == k], return_counts=True) for k in range(len(texts))]


def find_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, length in terms, and which of the ``terms`` (sorted hashes) each document
    holds, how often.  Documents without an id get the highest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.zeros(len(batch), np.int64)
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, hashes in _terms(batch):
                length += np.bincount(row, minlength=len(batch))
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                held = terms[place] == hashes
                for into, new in zip((keys, counts), np.unique(row[held] * len(terms) + place[held], return_counts=True), strict=True):
                    into.append(new)
            # The parts of a long text meet here.
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)
            at = np.searchsorted(key, np.arange(len(batch) + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (key % len(terms), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), *lists], ["doc_id", "length", "terms", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, length long, terms array<long>, times array<long>")


def _groups(rows: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct sets of matched terms in a block of n documents: for each
    document its set's number (0 for none), and for each set its terms, as flags."""
    group, sets = np.zeros(n, np.int64), np.zeros((1, 0), bool)
    for first in range(0, len(rows), 48):
        some = rows[first : first + 48]
        bits = np.zeros(n, np.int64)
        for k, holders in enumerate(some):
            bits[holders] |= 1 << k
        masks, mask = np.unique(bits, return_inverse=True)
        both, group = np.unique(group * len(masks) + mask, return_inverse=True)
        flags = (masks[both % len(masks), None] >> np.arange(len(some)) & 1).astype(bool)
        sets = np.hstack([sets[both // len(masks)], flags])
    return group, sets


def best_in_block(
    ids: np.ndarray, rows: list[np.ndarray], gains: list[np.ndarray], top: int, best: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``top`` documents of a block and of the ``best`` so far.
    ``rows`` and ``gains``: for each term, the documents with it and what it adds to them."""
    group, sets = _groups(rows, len(ids))
    bound = sets @ np.array([g.max(initial=0) for g in gains], np.int64)
    sizes = np.bincount(group, minlength=len(bound))
    order = np.argsort(-bound, kind="stable")
    done, least = 0, 0
    while done < len(order):
        if len(best[0]) >= top:
            least = int(best[0][-1])  # an equal score may still win by its id
        reach = int(np.searchsorted(-bound[order], -max(least, 1), "right"))
        if reach <= done:
            break
        # First as many groups as fill the ranks, then all that can still change them.
        enough = reach if done else min(reach, int(np.searchsorted(np.cumsum(sizes[order]), top)) + 1)
        scored = np.zeros(len(bound), bool)
        scored[order[done:enough]] = True
        chosen = scored[group]
        score = np.zeros(len(ids), np.int64)
        for holders, gain in zip(rows, gains, strict=True):
            now = chosen[holders]
            score[holders[now]] += gain[now]
        hit = np.flatnonzero(score)
        scores, found = np.concatenate([best[0], score[hit]]), np.concatenate([best[1], ids[hit]])
        first = np.lexsort([found, -scores])[:top]
        best, done = (scores[first], found[first]), enough
    return best


def _search_notes(notes: DataFrame, searches: Searches, top: int) -> DataFrame:
    """search (its number), doc_id and score: the best documents of each task."""
    totals = notes.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, n_terms = map(int, totals)
    held = np.zeros(len(searches.terms), np.int64)
    for term, docs in notes.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = docs
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(searches.wanted)
        for batch in batches:
            ids, length = (np.asarray(batch.column(k)) for k in (0, 1))
            terms, times = (np.asarray(batch.column(k).flatten()) for k in (2, 3))
            row = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch.column(2).offsets)))
            # Documents without any term add nothing to the totals and hold no searched one.
            norm = 25 + 75 * length * n_docs // max(n_terms, 1)
            gain = 1_000_000_000 * times // (1000 * times + 8 * norm[row]) * weight[terms]
            order = np.argsort(terms, kind="stable")
            row, gain = row[order], gain[order]
            at = np.searchsorted(terms[order], np.arange(len(weight) + 1))
            for k, (wanted, repeats) in enumerate(searches.wanted):
                spans = [slice(at[t], at[t + 1]) for t in wanted.tolist()]
                gains = [gain[s] * r for s, r in zip(spans, repeats.tolist(), strict=True)]
                best[k] = best_in_block(ids, [row[s] for s in spans], gains, top, best[k])
        number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        columns = [number, *(np.concatenate([nothing, *(b[k] for b in best)]) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["search", "doc_id", "score"])

    return notes.mapInArrow(run, "search long, doc_id long, score long")


def search_documents(docs: DataFrame, searches: DataFrame, top: int = 10, text_at_once: int = 4 << 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents of each search.

    ``docs`` has doc_id and text, ``searches`` item_id and text; other columns don't matter.
    Terms are runs of letters and digits, A-Z lower-cased; null texts have none.  Only
    scores above 0 count; equal ones are ranked by doc_id, null last.  Every row of
    ``searches`` is a search of its own, repeated ones included.

    Searches come to the driver in blocks of about ``text_at_once`` bytes, and each block
    takes a pass over the documents, so their number isn't limited.
    """
    spark = docs.sparkSession
    size = searches.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size) // text_at_once + 1
    results = []
    for block in range(blocks):
        some = searches.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        found = Searches([text for _, text in some])
        if not len(found.terms):
            continue
        notes = tables.saved(find_terms(docs, found.terms), "search-terms")
        names = spark.createDataFrame([(k, row[0]) for k, row in enumerate(some)], searches.select(F.lit(0).cast("long").alias("search"), "item_id").schema)
        order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        ranked = _search_notes(notes, found, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        own_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
        results.append(ranked.join(F.broadcast(names), "search").select("item_id", "rank", own_id, "score"))
    if not results:
        kind = searches.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(tables.documents(spark, root), read_table(spark, root, "benchmark"))
