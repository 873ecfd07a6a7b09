"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are compared as words of letters and digits, with A-Z lower-cased.  Every run
of ten consecutive words of an item is a pattern (a shorter item is one pattern).
The automaton holds all patterns and reads each document once; what it finds is
mapped back to byte offsets of the original text.  Only a benchmark too large for the
memory of a task is dealt over several automata.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.llm.words import LOWER, text_slices, word_spans
from tripyard.sources.tables import read_table

_BYTES = np.arange(256)
#: Digits, letters and every byte outside ASCII.
_WORD = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((LOWER >= 0x61) & (LOWER <= 0x7A))
_NORMAL = np.where(_WORD, LOWER, 0x20).astype(np.uint8).tobytes()


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def build_automata(items: list[tuple[str, bytes]], window: int, max_chars: int) -> Iterator[ahocorasick.Automaton | None]:
    """Automata that hold every run of ``window`` words of the items (id, normal words), each
    of ``max_chars`` characters of patterns or little more; None if there is no pattern.

    Patterns start and end with a space, so they match whole words only; bytes are
    written as Latin-1 characters, one each.  Their value is the number of words and the
    ids of the items they occur in.
    """
    automaton, chars, built = ahocorasick.Automaton(), 0, False
    for item, text in items:
        words = text.split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            key = f" {b' '.join(run).decode('latin-1')} "
            known = automaton.get(key, None)
            if known:
                known[1].add(item)
                continue
            automaton.add_word(key, (len(run), {item}))
            chars += len(key)
            if chars >= max_chars:
                automaton.make_automaton()
                yield automaton
                automaton, chars, built = ahocorasick.Automaton(), 0, True
    if chars:
        automaton.make_automaton()
        yield automaton
    elif not built:
        yield None


def find_items(words: list[bytes], automaton: ahocorasick.Automaton | None) -> tuple[np.ndarray, set[str]]:
    """Which words lie in an occurrence of a pattern, and the ids of the items found."""
    hit = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    if automaton and words:
        text = f" {b' '.join(words).decode('latin-1')} "
        found = list(automaton.iter(text))
        if found:
            # The pattern's last space is the one after its last word.
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 0x20)
            for end, (n, ids) in found:
                after = int(np.searchsorted(spaces, end))
                hit[after - n] += 1
                hit[after] -= 1
                items |= ids
    return np.cumsum(hit)[:-1] > 0, items


def _text_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """doc_id and text of consecutive rows, with about ``size`` bytes of text at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for first, last, data, offsets in text_slices(batch):
            whole, ends = data.tobytes(), offsets.tolist()
            ids.append(batch.column(0).slice(first, last - first))
            texts += [whole[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            held += len(whole)
            if held >= size:
                yield pa.concat_arrays(ids), texts
                ids, texts, held = [], [], 0
    if ids:
        yield pa.concat_arrays(ids), texts


def original_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte offsets in the original text of the runs of hit words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data, np.array([0, len(data)]), _WORD)
    edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    runs = zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1, strict=True)
    return [{"start": int(starts[a]), "end": int(ends[b])} for a, b in runs]


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_item_bytes: int = 64 << 20,
    automaton_chars: int = 8_000_000,
    group_bytes: int = 64 << 20,
) -> DataFrame:
    """doc_id, n_words, n_hit (words inside any occurrence), item_ids (sorted as
    strings) and spans (byte offsets in the text) of every document.

    One automaton holds up to ``automaton_chars`` characters of patterns (about 40 bytes of
    memory each).  A larger benchmark is dealt over several automata: a task then holds
    ``group_bytes`` of documents and reads them with one automaton after the other, so
    memory stays the same and only time grows.  The text of ``items`` (item_id, text) goes
    to every task, so its size is checked: above ``max_item_bytes`` this raises an error.
    Null texts have no words; an item without words is never found; repeated items count once.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > max_item_bytes:
        raise ValueError(f"{size} bytes of benchmark text exceed {max_item_bytes}; pass the items in parts")
    rows = [(str(r["item_id"]), b" ".join(normal_words((r["text"] or "").encode()))) for r in items.select("item_id", "text").collect()]
    fits_one = window * sum(len(text) for _, text in rows) <= automaton_chars
    shared = docs.sparkSession.sparkContext.broadcast(rows)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = list(build_automata(shared.value, window, automaton_chars)) if fits_one else None
        for doc_ids, texts in _text_groups(batches, 1 if fits_one else group_bytes):
            hits, found = [np.zeros(0, bool)] * len(texts), [set() for _ in texts]
            for turn, automaton in enumerate(kept or build_automata(shared.value, window, automaton_chars)):
                for k, text in enumerate(texts):
                    hit, ids = find_items(normal_words(text), automaton)
                    hits[k] = hits[k] | hit if turn else hit
                    found[k] |= ids
            columns = [
                doc_ids,
                pa.array(map(len, hits), pa.int64()),
                pa.array([int(hit.sum()) for hit in hits], pa.int64()),
                pa.array(map(sorted, found), pa.list_(pa.string())),
                pa.array([original_spans(text, hit) if ids else [] for text, hit, ids in zip(texts, hits, found, strict=True)], spans),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document, and which items, stem from the benchmark."""
    found = find_benchmark_passages(tables.documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
