"""Tokenized documents as files of length-delimited binary records, with an index.

A record is: length of the data (8 bytes), masked checksum of these 8 bytes (4), the
data, masked checksum of the data (4), and a line feed, which Spark's text writer
adds.  The data is the document's id (8 bytes) and its token ids, 2 bytes each if the
vocabulary fits, else 4.  All numbers are little-endian.

Files are written in ascending order of document ids by Spark's own writer, so a
failed task leaves nothing behind.  The index has the file, position and length of
every record, which lets a trainer read any record by itself.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import tables
from tripyard.llm.byte_bpe import SINGLE_SPACE
from tripyard.session import fresh_work_dir

_HEAD = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")
#: Bytes of words and their ids remembered by one worker process, about two million words.
MAX_BYTES = 64 << 20
#: Bytes of text encoded at once.
SLICE_BYTES = 4 << 20
_SPACE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
#: White space beside a space or at an end of the text.
_UNEVEN = f"^{_SPACE}|{_SPACE}$| {_SPACE}|{_SPACE} "


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data with checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join((length, _CHECKSUM.pack(masked_checksum(length)), data, _CHECKSUM.pack(masked_checksum(data))))


def read_frames(content: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Position and data of every record of a file; raises on a damaged one."""
    at = 0
    while at < len(content):
        length, checksum = _HEAD.unpack_from(content, at)
        if masked_checksum(content[at : at + 8]) != checksum:
            raise ValueError(f"damaged record length at byte {at}")
        data = content[at + 12 : at + 12 + length]
        if masked_checksum(data) != _CHECKSUM.unpack_from(content, at + 12 + length)[0]:
            raise ValueError(f"damaged record data at byte {at}")
        yield at, data
        at += length + 17


def split_texts(texts: pa.Array) -> pa.Array:
    """Cut every text at its single spaces between other characters, where a piece of the
    vocabulary's split pattern always begins, so that the stretches can be encoded one by one."""
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    if not uneven.true_count:
        return pc.split_pattern(texts, " ")
    cut = pa.array([SINGLE_SPACE.split(t) for t in texts.filter(uneven).to_pylist()], pa.list_(texts.type))
    order = np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([pc.split_pattern(texts.filter(pc.invert(uneven)), " "), cut]).take(pa.array(np.argsort(order)))


def binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Vocabulary:
    """A tokenizers file, with the ids of the words met so far.

    Words and ids are Arrow columns: the words of many texts are looked up at once, and
    millions of them take little memory."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token begins with a space, which the vocabulary file writes as this letter.
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.width)

    def encode_words(self, words: list[str]) -> pa.Array:
        """Encode a space and each word, a thousand at a time, and cut the ids where a token
        begins with a space.  Words have no spaces in them and no white space at their ends."""
        runs = [self.encode(f" {' '.join(words[k : k + 1000])}") for k in range(0, len(words), 1000)]
        ids = np.concatenate([np.empty(0, self.width), *runs])
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) != len(words):
            raise ValueError("the vocabulary does not begin a token at every space")
        return binary_array(np.diff(starts, append=len(ids)) * ids.itemsize, ids)

    def encode_stretches(self, stretches: list[str]) -> pa.Array:
        """Encode a space and each stretch, whatever white space it has."""
        ids = [self.encode(f" {s}") for s in stretches]
        return binary_array(np.array([i.nbytes for i in ids], np.int64), np.concatenate([np.empty(0, self.width), *ids]))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Packed ids of a space and each of these distinct words; new ones are encoded and remembered."""
        if self.words.nbytes + self.ids.nbytes > MAX_BYTES:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new = np.flatnonzero(found.is_null())
        if len(new):
            is_spaced = pc.match_substring_regex(words.take(new), f" |{_SPACE}$").to_numpy(zero_copy_only=False)
            single, spaced = new[~is_spaced], new[is_spaced]
            found = found.fill_null(0).to_numpy().copy()
            found[np.concatenate((single, spaced))] = np.arange(len(self.words), len(self.words) + len(new))
            single, spaced = words.take(single), words.take(spaced)
            self.ids = pa.concat_arrays([self.ids, self.encode_words(single.to_pylist()), self.encode_stretches(spaced.to_pylist())])
            self.words = pa.concat_arrays([self.words, single, spaced])
        return self.ids.take(found)

    def encode_all(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Packed ids of every text, each followed by ``end_id``."""
        parts = split_texts(texts.cast(pa.large_string()))
        at, parts = parts.offsets.to_numpy(), parts.flatten()
        is_first = np.zeros(len(parts), bool)
        is_first[at[:-1]] = True
        firsts = [self.encode(t).tobytes() for t in parts.filter(pa.array(is_first)).to_pylist()]
        words = parts.filter(pa.array(~is_first)).dictionary_encode()
        ids = self.look_up(words.dictionary).take(words.indices)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(ids).to_numpy())))[at - np.arange(len(at))].tolist()
        packed, end = memoryview(ids.buffers()[2] or b""), np.array([end_id], self.width).tobytes()
        return [b"".join((first, packed[a:b], end)) for first, a, b in zip(firsts, ends, ends[1:], strict=False)]


@cache
def vocabulary_at(path: str) -> Vocabulary:
    """One vocabulary per worker process: later tasks know the words of earlier ones."""
    return Vocabulary(path)


def write_token_records(docs: DataFrame, tokenizer_path: str, out: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id``, and write the records in ascending doc_id
    order below ``out``.  Null texts count as empty; rows without a doc_id come first,
    as id -1.  ``tokenizer_path`` must be readable on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(tokenizer_path)
        for batch in batches:
            rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for k in range(0, len(batch), rows):
                ids, texts = batch.slice(k, rows).columns
                tokens = vocabulary.encode_all(texts, end_id)
                records = [frame(i.to_bytes(8, "little", signed=True) + t) for i, t in zip(ids.to_pylist(), tokens, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.text(out, lineSep="\n")


def index_token_records(spark: SparkSession, path: str, id_bytes: int = 2) -> DataFrame:
    """file, position and length of every record below ``path``, with its doc_id, n_tokens,
    ids_crc32 (over the ids as unsigned 32-bit integers) and the tokens before it in
    its file.  Every checksum is verified."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, before = [], 0
                for at, data in read_frames(memoryview(content.as_buffer())):
                    ids = np.frombuffer(data[8:], f"<u{id_bytes}")
                    doc_id = int.from_bytes(data[:8], "little", signed=True)
                    rows.append((file, at, len(data), doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    before += len(ids)
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["file", "position", "length", "doc_id", "before", "n_tokens", "ids_crc32"]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, " + ", ".join(f"{n} long" for n in names[1:]))


def with_token_offsets(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens in all records before: files follow one another
    by name, and only one total per file is summed up in order."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    ahead = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    return index.join(files, "file").withColumn("start", F.col("ahead") + F.col("before")).drop("ahead", "before")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records, index the files, and return what they hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = fresh_work_dir(spark, "token-records")
    write_token_records(tables.documents(spark, root), path, f"{out}/records")
    index = tables.saved(index_token_records(spark, f"{out}/records"), "token-index")
    return with_token_offsets(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position", "length")
