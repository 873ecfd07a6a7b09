"""Remove long passages that occur more than once in a corpus, with a sparse suffix array.

Sorting the suffixes of every byte of a corpus would move it hundreds of times over.
It is enough to sort those at anchors: each window of 200 bytes names as its anchor
the position in it whose next 32 bytes hash lowest, so equal windows name equal
anchors, wherever they are.

1. Suffixes whose leading bytes occur once in the corpus have no partner and go.
2. The rest, each with the bytes of the windows that name its anchor, are dealt into
   ranges of their leading bytes by sampled splitters and sorted within each range.
   Equal leading bytes never fall on both sides of a splitter.
3. Neighbours with equal leading bytes are compared window by window, and every byte
   in a window that has an equal elsewhere is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.llm.words import SpanHash, mix, text_slices

WINDOW, LEAD = 200, 32
_SPAN = WINDOW - LEAD + 1  # positions in a window at which a lead can begin


def _starts(offsets: np.ndarray) -> np.ndarray:
    """Positions at which a whole window fits into its text."""
    fits = np.ones(offsets[-1], bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        fits[max(begin, end - WINDOW + 1) : end] = False
    return np.flatnonzero(fits)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the leading bytes at each anchor, its position, and the first and last
    start of the windows that name it."""
    starts = _starts(offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - LEAD + 1)
    leads = mix(SpanHash(data).raw(at, at + LEAD))
    # The upper half decides; the position below it makes the leftmost of equals win.
    low = (leads & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (_SPAN - width)], low[_SPAN - width :])
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(new[1:], len(anchor)) - 1
    return leads[anchor[new]], anchor[new], starts[new], starts[last]


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """lead, doc_id, and in one number the anchor's position and how far its windows
    begin before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, _, data, offsets in text_slices(batch):
                lead, anchor, low, high = find_anchors(data, offsets)
                text = np.searchsorted(offsets, anchor, "right") - 1
                place = ((anchor - offsets[text]) << 16) | ((anchor - low) << 8) | (anchor - high)
                columns = [pa.array(lead.view(np.int64)), pa.array(ids[first + text]), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, ["lead", "doc_id", "place"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "lead long, doc_id long, place long")


def _suffix_rows(texts: DataFrame) -> DataFrame:
    """For rows with doc_id, text and places (null for none): the leading bytes of each
    suffix, and the bytes of the windows around it with their position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leads, begins, around = [], [], [], []
            batch = batch.filter(batch.column(2).is_valid())
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                text = text.encode()
                for place in places:
                    anchor = place >> 16
                    low, high = anchor - (place >> 8 & 0xFF), anchor - (place & 0xFF)
                    ids.append(doc_id)
                    leads.append(text[anchor : anchor + LEAD])
                    begins.append(low)
                    around.append(text[low : high + WINDOW])
                if len(ids) > 5000:
                    yield _batch(ids, leads, begins, around)
                    ids, leads, begins, around = [], [], [], []
            yield _batch(ids, leads, begins, around)

    def _batch(ids: list, leads: list, begins: list, around: list) -> pa.RecordBatch:
        columns = [pa.array(leads, pa.binary()), pa.array(ids, pa.int64()), pa.array(begins, pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(around, pa.binary())], ["lead", "doc_id", "begin", "around"])

    return texts.select("doc_id", "text", "places", "row").mapInArrow(run, "lead binary, doc_id long, begin long, around binary")


def _window_hashes(around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window, the row it is in and its position there."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for k in range(0, len(around), 2000):  # the hashes take many times the memory of the bytes
        some = around[k : k + 2000]
        data = np.frombuffer(b"".join(some), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(b) for b in some])])
        starts = _starts(offsets)
        row = np.searchsorted(offsets, starts, "right") - 1
        hashes = mix(SpanHash(data).raw(starts, starts + WINDOW))
        found.append((hashes, (k + row).astype(np.int32), (starts - offsets[row]).astype(np.int32)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def _compare_neighbours(suffixes: DataFrame, at_once: int = 1000) -> DataFrame:
    """doc_id, start and end of the repeated passages among sorted suffixes."""

    def compare(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        hashes, row, at = _window_hashes([r[2] for r in rows])
        again = _repeated(hashes)
        row, at = row[again], at[again]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        ids, begins = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        owner = row[first]
        columns = [ids[owner], begins[owner] + at[first], begins[owner] + at[last] + WINDOW]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, rows = None, []
        for batch in batches:
            for now, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != lead and len(rows) >= at_once:
                    yield compare(rows)
                    rows = []
                lead = now
                rows.append(row)
        if rows:
            yield compare(rows)

    return suffixes.mapInArrow(run, "doc_id long, start long, end long")


def _match_windows(suffixes: DataFrame) -> DataFrame:
    """The same for leading bytes too frequent for one task: windows meet by their hash,
    counted before they are exchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                hashes, row, at = _window_hashes(batch.column(3).to_pylist())
                ids, begins = np.asarray(batch.column(1)), np.asarray(batch.column(2))
                columns = [pa.array(hashes.view(np.int64)), pa.array(ids[row]), pa.array(begins[row] + at)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "start"])

    found = suffixes.mapInArrow(run, "hash long, doc_id long, start long")
    again = found.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    return found.join(again, "hash").select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))


def find_repeated_passages(docs: DataFrame, frequent: int = 50_000) -> DataFrame:
    """doc_id and spans (start, end in UTF-8 bytes; they may overlap) of all windows of
    200 bytes that start anywhere else, too, for rows (doc_id, row, text).  Leading
    bytes that occur more than ``frequent`` times are matched in a distributed way
    instead of in one task.

    The texts are joined to their anchors with the same columns and the same kind of
    join as the caller's join to the spans, so Spark exchanges them once for both.
    """
    anchors = _anchor_rows(docs)
    counts = anchors.groupBy("lead").agg(F.count("*").alias("times")).where("times > 1")
    counts = tables.saved(counts, "suffix-leads")

    def suffixes(leads: DataFrame) -> DataFrame:
        places = anchors.join(leads.select("lead"), "lead").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
        return _suffix_rows(docs.join(places, "doc_id", "left"))

    usual = suffixes(counts.where(F.col("times") <= frequent))
    ranges = usual.repartitionByRange("lead").sortWithinPartitions("lead")
    spans = _compare_neighbours(ranges.select("lead", "doc_id", "begin", "around"))
    if counts.where(F.col("times") > frequent).limit(1).count():
        spans = spans.union(_match_windows(suffixes(counts.where(F.col("times") > frequent))))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, whole_characters: bool = False, frequent: int = 50_000) -> DataFrame:
    """Cut out of every text the bytes covered by a 200-byte string that also starts
    anywhere else in the corpus (its own text included).

    Returns ``row`` (the other columns, whatever their names), ``kept`` (the remaining
    bytes), n_bytes, n_removed and n_spans.  Null texts count as empty.  Ids are
    integers, and rows that share an id share their text; texts without an id are
    neither compared nor cut.  With ``whole_characters``, a character that is only
    partly covered stays, so ``kept`` is valid UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                spans = batch.column(2).slice(first, last - first).to_pylist()
                drop = np.zeros(len(data) + 1, np.int64)
                for begin, own in zip(offsets[:-1].tolist(), spans, strict=True):
                    for span in own or ():
                        drop[begin + span["start"]] += 1
                        drop[begin + span["end"]] -= 1
                drop = np.cumsum(drop)[:-1] > 0
                if whole_characters:
                    character = np.cumsum((data & 0xC0) != 0x80)
                    partly = np.zeros(int(character[-1]) + 1 if len(character) else 1, bool)
                    partly[character[~drop]] = True
                    drop &= ~partly[character]
                before = np.concatenate([[False], drop])[:-1]
                before[offsets[offsets < len(data)]] = False
                totals = np.concatenate([[0], np.cumsum(drop)])
                runs = np.concatenate([[0], np.cumsum(drop & ~before)])
                n_removed, n_bytes = np.diff(totals[offsets]), np.diff(offsets)
                kept_at = np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).astype(np.int32)
                kept = pa.Array.from_buffers(
                    pa.binary(), last - first, [None, pa.py_buffer(kept_at), pa.py_buffer(np.ascontiguousarray(data[~drop]))]
                )
                columns = [batch.column(0).slice(first, last - first), kept]
                columns += [pa.array(c) for c in (n_bytes, n_removed, np.diff(runs[offsets]))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select(F.col("doc_id").cast("long"), others.alias("row"), "text")
    rows = rows.join(find_repeated_passages(rows, frequent), "doc_id", "left").select("row", "text", "spans")
    return rows.mapInArrow(run, tables.schema_with_row(rows, "kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the remaining bytes."""
    cut = remove_repeated_passages(tables.documents(spark, root).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
