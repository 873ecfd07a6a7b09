"""Byte-level byte-pair encoding and decoding of texts.

Language repeats its words, so the work is done once per distinct word: its bytes are
merged pair by pair, lowest rank first, until no pair is in the vocabulary, and the
ids are remembered.  A text is then a look-up per word, and decoding joins the
vocabulary's byte pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables

#: The split pattern published with the vocabulary: its pieces are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one worker process.
MAX_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte piece -> rank, from a file of lines with a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class UnevenSpaces(Exception):
    """A word that begins or ends with white space cannot be looked up by itself."""


class WordCache(dict):
    """Word -> whatever ``encode`` gives for a space and the word, computed when first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str):
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnevenSpaces
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids


SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def encode_by_words(text: str, words: WordCache) -> bytes:
    """Encode a text whose single spaces between words always begin a piece, so that the
    stretches between them can be encoded one by one and looked up."""
    first, *rest = text.split(" ")
    if first and not first[-1].isspace():
        try:
            return words.encode(first) + b"".join(map(words.__getitem__, rest))
        except UnevenSpaces:
            pass
    return _uneven(text, words)


def _uneven(text: str, words: WordCache) -> bytes:
    first, *rest = SINGLE_SPACE.split(text)
    parts = [words.encode(first)] if first else []
    for part in rest:
        parts.append(words.encode(" " + part) if part[-1].isspace() else words[part])
    return b"".join(parts)


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are packed as unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.words = WordCache(self._encode_stretch)

    def merge(self, word: bytes) -> list[int]:
        """Fold the lowest-ranked merge into the word until none applies."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > 200:
            return self._merge_long(word)
        parts = [word[i : i + 1] for i in range(len(word))]
        pairs = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs:
            low = min(pairs)
            if low == 1 << 30:
                break
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
        return [ranks[p] for p in parts]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for very long words: candidate merges wait in a heap, so the time
        grows with the length and not with its square."""
        ranks, n = self.ranks, len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at i
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle == n or middle >= end or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(word[i : ends[end]])) is not None:
                    heappush(heap, (r, i, ends[end]))
            if i and (r := ranks.get(word[before[i] : end])) is not None:
                heappush(heap, (r, before[i], end))
        return [ranks[word[i:end]] for i, end in enumerate(ends) if end]

    def _encode_stretch(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            ids += self.merge(piece.encode())
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return encode_by_words(text, self.words)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per worker process."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(read_ranks(path))
    return _loaded[path]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``row`` (the other columns), tokens (ids as little-endian unsigned 32-bit integers)
    and n_tokens.  Null and empty texts have no tokens.  ``ranks_path`` must be readable
    on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                tokens = [bpe.encode(t) if t else b"" for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(tokens, pa.binary()), pa.array([len(t) // 4 for t in tokens], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "tokens", "n_tokens"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    return rows.mapInArrow(run, tables.schema_with_row(rows, "tokens binary, n_tokens long"))


def token_digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the bytes that they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            tokens = batch.column(2).to_pylist()
            columns = [batch.column(0), batch.column(1), pa.array([digest(t) for t in tokens], pa.string())]
            columns.append(pa.array([digest(bpe.decode(t)) for t in tokens], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = encoded.select("row.doc_id", "n_tokens", "tokens")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = tables.documents(spark, root).select("doc_id", "text")
    return token_digests(encode_texts(docs, default_ranks()), default_ranks())
