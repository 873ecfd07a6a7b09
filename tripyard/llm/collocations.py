"""Find the phrases of each language whose words belong together.

A phrase of up to four words is the beginning of a window of four words.  So only windows
are counted, padded where a piece of text ends, and Spark's ROLLUP adds them up to their
first three words, two, one, and to all words of the language.

Most windows are too rare to matter.  So words and pairs of neighbours are counted first,
then runs of three among those pairs, then runs of four among those, by their hashes; what
reaches the threshold sets a bit in a filter of fixed size.  A window is padded from the
first run outside the filter on: no phrase that holds this run can reach the threshold.
Bits that are set by chance only let more windows through.

The hashes of a task go to the next step sorted and in parts, one for every few kilobytes
of the filter, so each takes four bytes and one for its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast
from tripyard.llm import tables
from tripyard.llm.words import LOWER, SpanHash, mix, text_parts, word_spans

LONGEST = 4
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
_BYTES = np.arange(256)
_STOP = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))  # ends a piece
_WORD = ~(_STOP | np.isin(_BYTES, list(b" \t")))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter: 16 MB, whatever the size of the corpus.
_FILTER_BITS = 1 << 27
#: Bits of one part of the filter, which is filled by itself.
_PART_BITS = 1 << 15
#: Leading bits of a window's hash: windows that share them are added up together.
_WINDOW_PARTS = 12
#: Numbers (rows times columns) that a task adds up before it hands them on.
_AT_ONCE = 2_000_000


class Tally:
    """Adds up counts of 64-bit keys, with further columns that are equal for equal keys."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    @staticmethod
    def _sum(keys: np.ndarray, counts: np.ndarray | None, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return keys, np.bincount(which, counts, len(keys)).astype(np.int64), *(c[first] for c in columns)

    def add(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        self.parts.append(self._sum(keys, None, *columns))
        self.size += self._numbers()
        if self.size > _AT_ONCE and len(self.parts) > 1:
            self._merge()

    def _merge(self) -> None:
        self.parts = [self._sum(*map(np.concatenate, zip(*self.parts, strict=True)))]
        self.size = self._numbers()

    def _numbers(self) -> int:
        return len(self.parts[-1]) * len(self.parts[-1][0])

    def take(self) -> tuple[np.ndarray, ...] | None:
        """Keys, counts and columns added up so far, which are then forgotten."""
        if not self.parts:
            return None
        self._merge()
        (found,), self.parts, self.size = self.parts, [], 0
        return found


def _words(batch: pa.RecordBatch, languages: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of the texts: bytes; start, end, hash and row of every word; its key in its
    language; and whether the next word follows in the same piece."""
    salts = SpanHash.of_strings(languages)
    for row, data, offsets in text_parts(batch, _STOP):
        data = LOWER[data]
        start, end = word_spans(data, offsets, _WORD)
        if not len(start):
            continue
        hashes = SpanHash(data).of(start, end)
        text = row[np.searchsorted(offsets, start, "right") - 1] if len(row) > 1 else np.full(len(start), row[0])
        piece = np.cumsum(_STOP[data], dtype=np.int32)[start]
        joined = np.zeros(len(start), bool)
        joined[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        yield data, start, end, hashes, text, mix(hashes ^ salts[text]), joined


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each key in a filter of so many bits: its leading ones."""
    return keys >> np.uint64(65 - bits.bit_length())


def _marked(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has the keys."""
    place = _place(keys, 8 * len(filled))
    return (filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _runs(keys: np.ndarray, joined: np.ndarray, filled: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two and so on: keys of the runs of so many words that begin at each
    word, and whether they lie in one piece and the filter has all shorter runs in them.
    Without a filter, every run counts as one that it has."""
    run, possible = keys, np.ones(len(keys), bool)
    for size in range(1, LONGEST + 1):
        yield run, possible
        held = possible if filled is None else possible & _marked(filled, run)
        possible = held & np.roll(held, -1) & joined
        run = mix(run * _STEP + np.roll(keys, -size))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _frequent(docs: DataFrame, least: int, sizes: tuple[int, ...], shorter: np.ndarray | None = None) -> np.ndarray:
    """The filter: a bit for every run of so many words found ``least`` times, besides the
    bits of ``shorter``, a filter that has the shorter runs."""
    known = docs.sparkSession.sparkContext.broadcast(shorter)
    bits, part_bits = _FILTER_BITS, _PART_BITS
    # The part, the place in it and further bits, which tell the keys of one place apart.
    behind = np.uint64(65 - bits.bit_length() + part_bits.bit_length() - 1 - 32)
    rest = np.uint64(33 - part_bits.bit_length())
    number = np.min_scalar_type(least)  # higher counts than this say no more

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        parts, first = np.unique(_place(found, bits) // np.uint64(part_bits), return_index=True)
        ends = np.append(first, len(found))
        columns = [(found >> behind).astype(np.uint32), np.minimum(counts, least).astype(number)]
        lists = [
            pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer((ends * c.itemsize).astype(np.int32)), pa.py_buffer(c)])
            for c in columns
        ]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists], ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, size = [], 0
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for *_, words, joined in _words(batch, languages):
                for k, (found, possible) in zip(range(1, max(sizes) + 1), _runs(words, joined, known.value)):
                    if k in sizes:
                        keys.append(found[possible])
                        size += len(keys[-1])
                if size > _AT_ONCE:
                    yield packed(keys)
                    keys, size = [], 0
        if size:
            yield packed(keys)

    def fill(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint32), ("counts", number)))
        keys, which = np.unique(keys, return_inverse=True)
        filled = np.zeros(part_bits, bool)
        filled[keys[np.bincount(which, counts) >= least] >> rest] = True
        return pa.table({"part": table["part"][:1], "bits": [np.packbits(filled, bitorder="little").tobytes()]})

    parts = _texts(docs).mapInArrow(run, "part int, keys binary, counts binary").groupBy("part").applyInArrow(fill, "part int, bits binary")
    found = np.zeros(bits // 8, np.uint8) if shorter is None else shorter.copy()
    # At most 4096 parts of 4 KB.
    for part, filled in parts.collect():
        found[part * len(filled) : (part + 1) * len(filled)] |= np.frombuffer(filled, np.uint8)
    return found


def count_windows(docs: DataFrame, least: int) -> DataFrame:
    """lang, w1 to w4 and n: how often each window of four words begins at a word.  Words
    are padded with '' behind the end of a piece and where nothing frequent can follow;
    other words than frequent ones are counted together as ''."""
    filled = _frequent(docs, least, (1, 2))
    for size in range(3, LONGEST + 1):
        filled = _frequent(docs, least, (size,), filled)
    frequent = docs.sparkSession.sparkContext.broadcast(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, names, known = Tally(), {}, {0: ""}

        def packed() -> pa.RecordBatch:
            keys, counts, lang, *words = tally.take()
            columns = [pa.array(list(names), pa.string()).take(pa.array(lang))]
            for word in words:
                hashes, which = np.unique(word, return_inverse=True)
                columns.append(pa.array([known[h] for h in hashes.tolist()], pa.string()).take(pa.array(which)))
            known.clear()
            known[0] = ""
            parts, first = np.unique(keys >> np.uint64(64 - _WINDOW_PARTS), return_index=True)
            ends = pa.array(np.append(first, len(keys)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, c) for c in (pc.binary_join_element_wise(*columns, " "), pa.array(counts))]
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists], ["part", "windows", "counts"])

        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            salts = SpanHash.of_strings(languages)
            numbers = np.array([names.setdefault(x, len(names)) for x in languages], np.int64)
            for data, start, end, hashes, text, keys, joined in _words(batch, languages):
                runs = _runs(keys, joined, frequent.value)
                words = [np.where(possible & _marked(frequent.value, run), np.roll(hashes, -k), 0) for k, (run, possible) in enumerate(runs)]
                for at in np.unique(words[0], return_index=True)[1].tolist():
                    h = int(words[0][at])
                    if h not in known:
                        known[h] = data[start[at] : end[at]].tobytes().decode()
                window = salts[text]
                for word in words:
                    window = mix(window * _STEP + word)
                tally.add(window, numbers[text], *words)
                if tally.size > 2 * _AT_ONCE:
                    yield packed()
        if tally.size:
            yield packed()

    def add_up(table: pa.Table) -> pa.Table:
        windows, counts = (pc.list_flatten(table[c]) for c in ("windows", "counts"))
        found = pa.table({"window": windows, "n": counts}).group_by("window", use_threads=False).aggregate([("n", "sum")])
        # Words hold no spaces, so the last four belong between them, whatever the language's name is.
        words = pc.split_pattern(found["window"], " ", max_splits=LONGEST, reverse=True)
        return pa.table([*(pc.list_element(words, k) for k in range(LONGEST + 1)), found["n_sum"]], names=["lang", *_WORDS, "n"])

    # Tasks hand on lists of windows, since most of them have few copies in one task.
    lists = _texts(docs).mapInArrow(run, "part int, windows array<string>, counts array<long>")
    return lists.groupBy("part").applyInArrow(add_up, ", ".join(["lang string", *(f"{w} string" for w in _WORDS), "n long"]))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, words (an array) and n: how often each phrase of one to four words occurs, if
    at least ``least`` times, and under no words the number of all words of the language."""
    totals = count_windows(docs, least).rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("open"))
    # A window with its last j words rolled up has the j lowest bits set.
    size = F.lit(LONGEST) - F.bit_count("open")
    words = F.slice(F.array(*_WORDS), F.lit(1), size)
    rows = totals.where("lang IS NOT NULL").select("lang", words.alias("words"), "n", size.alias("size"))
    return rows.where((F.col("size") == 0) | (F.col("n") >= least) & (F.try_element_at("words", F.lit(-1)) != "")).drop("size")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def rank_phrases(docs: DataFrame, least: int = 30, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of each language.

    ``docs`` has lang and text; null texts are empty, and a null language is ``und``.
    A-Z is lower-cased.  Candidates are phrases of two to four words found ``least`` times
    (a).  Cut in two, the parts occur l and r times, which gives 2,000,000 a / (l + r),
    rounded down; the lowest-scoring cut counts, the first one of equals.  A candidate
    goes if a longer one with at least ``inside_percent`` of its count holds it.
    """
    counts = tables.saved(phrase_counts(docs, least), "phrase-counts")
    totals = counts.where(F.size("words") == 0).select(F.col("lang").alias("of"), F.col("n").alias("total"))
    found = counts.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("part"), F.col("n").alias("times"))
    candidates = counts.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))

    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "a", "cut", _phrase(F.col("words")).alias("phrase"),
        _phrase(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        _phrase(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest"),
    )
    first = found.select("lang", F.col("part").alias("first"), F.col("times").alias("l"))
    rest = found.select("lang", F.col("part").alias("rest"), F.col("times").alias("r"))
    score = F.expr("CAST(CAST(a AS DECIMAL(20)) * 2000000 DIV (l + r) AS LONG)").alias("score")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).select("lang", "phrase", "a", F.struct(score, "cut", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    longer = candidates.where(F.size("words") > 2)
    parts = [
        longer.where(F.size("words") > size).select(
            "lang", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"), "words", F.col("a").alias("by")
        ).select("lang", _phrase(F.slice("words", F.col("at"), F.lit(size))).alias("phrase"), "by")
        for size in range(2, LONGEST)
    ]
    inside = parts[0].union(parts[1]).groupBy("lang", "phrase").agg(F.max("by").alias("by"))
    covered = F.expr(f"CAST(by AS DECIMAL(20)) * 100 >= CAST(a AS DECIMAL(20)) * {inside_percent}")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    named = ranked.join(bounded_broadcast(totals), F.col("lang") == F.col("of"))
    return named.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2000 phrases of every language of the documents."""
    return rank_phrases(tables.documents(spark, root))
