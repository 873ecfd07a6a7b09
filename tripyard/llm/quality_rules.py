"""Keep or reject documents by boosted trees over their statistics.

Each document gets counts (words, symbols, repeated lines and phrases, ...).  Two
fixed rules reject very short and very repetitive texts; the rest is judged by
gradient-boosted trees learned from labelled documents.  The trees are held as
flat numpy arrays, so a batch is scored with a few array look-ups per level.
Features that speak against a text whatever the rest looks like (symbols, repeated
lines and phrases) are constrained: more of them never raises the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.llm.words import SPACED_WORD, SpanHash, mix, per_text, text_slices, windows, word_spans
from tripyard.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further counts that only the trees use.
MORE_COUNTS = ("n_lines", "n_upper", "n_marks", "n_digits", "n_distinct_words")

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARK = np.isin(_BYTES, np.frombuffer(b"!?{}[]=_/;:", np.uint8))
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_CHARACTER = (_BYTES & 0xC0) != 0x80

#: Feature name -> +1 (may only raise the score), -1 (may only lower it) or 0.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "words_per_line": 0,
    "upper_share": 0,
    "marks_per_word": -1,
    "digit_share": 0,
    "distinct_words": 0,
}


def _distinct_per_text(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    _, first = np.unique(mix(keys + text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), return_index=True)
    return np.bincount(text[first], minlength=n)


def count_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of COUNTS + MORE_COUNTS per text."""
    n = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    words_at = np.searchsorted(starts, offsets)
    n_words = np.diff(words_at)
    text_of = np.repeat(np.arange(n), n_words)
    hashes = SpanHash(data)
    words = hashes.of(starts, ends)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
    full = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[full], line_end[full]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    n_lines = np.bincount(line_text, minlength=n)
    n_dup_lines = n_lines - _distinct_per_text(hashes.of(line_start, line_end), line_text, n)

    phrases, first = windows(words, words_at, 5)
    keys = mix(phrases + text_of[first].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    cover = np.bincount(again, minlength=len(words) + 6) - np.bincount(again + 5, minlength=len(words) + 6)
    n_repeat_words = per_text(np.cumsum(cover)[: len(words)] > 0, words_at)

    return np.column_stack([
        n_words,
        per_text(_CHARACTER[data] & SPACED_WORD[data], offsets),
        per_text(_SYMBOL[data], offsets),
        n_dup_lines,
        n_repeat_words,
        n_lines,
        per_text(_UPPER[data], offsets),
        per_text(_MARK[data], offsets),
        per_text(_DIGIT[data], offsets),
        _distinct_per_text(words, text_of, n),
    ]).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of each row of counts."""
    words, chars, symbols, dup_lines, repeat, lines, upper, marks, digits, distinct = counts.T.astype(float)
    w, c, k = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack(
        [words, chars / w, symbols / w, dup_lines / k, repeat / w, words / k, upper / c, marks / w, digits / c, distinct / w]
    )


@dataclass
class Trees:
    """Boosted trees of one depth as flat arrays: node i of a tree has children 2i+1 and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; a value above it goes right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that a document is good."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return total


def learn_trees(
    x: np.ndarray, good: np.ndarray, monotone: tuple[int, ...], trees: int = 40, depth: int = 3, rate: float = 0.2, penalty: float = 5.0
) -> Trees:
    """Boost trees on the logistic loss, with up to 31 candidate cuts per feature.

    A cut that would break a feature's direction is not taken, and the two sides
    of a constrained cut may not cross the middle of their values further down,
    so the whole model keeps the direction.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)])
    p = min(max(good.mean(), 0.01), 0.99) if len(good) else 0.5
    start = float(np.log(p / (1 - p)))
    total = np.full(len(x), start)
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = good - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            rows, (low, high) = np.flatnonzero(node == i), bounds[i]
            best = (1e-9, None)
            whole = gradient[rows].sum() ** 2 / (weight[rows].sum() + penalty)
            for f, direction in enumerate(monotone):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(cuts[f]) + 1))
                left, right = g[:-1] / (h[:-1] + penalty), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + penalty)
                gain = g[:-1] * left + (g[-1] - g[:-1]) * right - whole
                if direction:
                    gain = np.where((np.clip(right, low, high) - np.clip(left, low, high)) * direction >= 0, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, np.clip(left[k], low, high), np.clip(right[k], low, high)))
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if best[1] is None:
                node[rows] = 2 * i + 1
                continue
            f, k, left, right = best[1]
            model.feature[t, i], model.cut[t, i] = f, cuts[f][k]
            node[rows] = 2 * i + 1 + (binned[rows, f] > k)
            middle = (left + right) / 2
            if monotone[f]:
                sides = ((low, middle), (middle, high)) if monotone[f] > 0 else ((middle, high), (low, middle))
                bounds[2 * i + 1], bounds[2 * i + 2] = sides
        for k in range(inner + 1):
            rows = node == inner + k
            value = gradient[rows].sum() / (weight[rows].sum() + penalty)
            model.leaf[t, k] = rate * np.clip(value, *bounds[inner + k])
        total += model.leaf[t, node - inner]
    return model


def document_counts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id and the COUNTS + MORE_COUNTS of every text."""
    names = COUNTS + MORE_COUNTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                columns = [batch.column(0).slice(first, last - first), *map(pa.array, count_texts(data, offsets).T)]
                yield pa.RecordBatch.from_arrays(columns, ["id", *names])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{name} long" for name in names)
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Trees:
    """Learn the trees from at most ``max_labels`` labelled documents (those with the
    smallest hashed ids), the only part of the corpus that reaches the driver.
    Labels without a document, and null labels, are left out; without any labels
    every document scores even and is kept."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = document_counts(texts.select(F.struct("doc_id", "quality").alias("doc_id"), "text"))
    rows = counted.select("id.quality", *COUNTS, *MORE_COUNTS).toArrow()
    table = np.column_stack([np.asarray(c, dtype=float) for c in rows.columns]) if len(rows) else np.zeros((0, 11))
    x = features(table[:, 1:])
    if not len(x):
        x = np.zeros((1, len(FEATURES)))
        return learn_trees(x, np.ones(1), tuple(FEATURES.values()), trees=1)
    return learn_trees(x, table[:, 0], tuple(FEATURES.values()))


def judge_documents(docs: DataFrame, model: Trees, keep_above: float = 0.1) -> DataFrame:
    """doc_id, the counts, base_failed, score (chance of a good document) and kept.

    Null and empty texts have no words, so the base rule rejects them.  Repeated
    rows are judged alike.  Documents are only rejected when the trees are fairly
    sure: below a chance of ``keep_above``.
    """
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                counts = count_texts(data, offsets)
                failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
                score = 1 / (1 + np.exp(-model.score(features(counts))))
                columns = [batch.column(0).slice(first, last - first), *map(pa.array, counts[:, :5].T)]
                columns += [pa.array(failed), pa.array(score), pa.array(~failed & (score >= keep_above))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counted, "base_failed", "score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in counted) + ", base_failed boolean, score double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by trees learned from the labels."""
    docs = tables.documents(spark, root)
    return judge_documents(docs, train(docs, read_table(spark, root, "labels")))
