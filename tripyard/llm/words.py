"""Words, lines and their hashes, found for many texts at once with numpy.

The texts of an Arrow batch lie end to end in one UTF-8 buffer.  Everything here
works on that buffer and on the offsets of the texts in it, in slices of about a
megabyte, so memory does not depend on the batch and no text is handled word by
word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Everything but ASCII white space belongs to a word.
SPACED_WORD = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text (a longer text is
    a run of its own): first row, row after the last, bytes, offsets of the texts."""
    texts = pc.fill_null(batch.column(column), "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def text_parts(batch: pa.RecordBatch, gap: np.ndarray, column: str = "text") -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same slices, but long texts are cut, too, at bytes that ``gap`` marks: the row
    each part belongs to, bytes, offsets of the parts."""
    for first, last, data, offsets in text_slices(batch, column):
        if len(data) <= 2 * SLICE_BYTES:
            yield np.arange(first, last), data, offsets
            continue
        begin = 0
        while begin < len(data):
            end = begin + SLICE_BYTES
            while end < len(data):
                gaps = np.flatnonzero(gap[data[end : end + SLICE_BYTES]])
                if len(gaps):
                    end += int(gaps[0])
                    break
                end += SLICE_BYTES
            part = data[begin:end]
            yield np.array([first]), part, np.array([0, len(part)])
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word: np.ndarray = SPACED_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes that stays within one text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:-1]
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside[:-1] & ~after) + 1


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or per word, with offsets in words) within each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_of(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:n]


class SpanHash:
    """64-bit hashes of any byte spans of a buffer, equal for equal bytes in any process."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers_of("up", _BASE, n), out=self.sums[1:])
        self.down = _powers_of("down", _INVERSE, n + 1)

    @classmethod
    def of_strings(cls, strings: np.ndarray) -> np.ndarray:
        """Hashes of whole strings."""
        texts = [s.encode() for s in strings]
        ends = np.cumsum([0, *map(len, texts)])
        return cls(np.frombuffer(b"".join(texts), np.uint8)).of(ends[:-1], ends[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))


def windows(values: np.ndarray, words_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive word hashes within one text, with the
    index of each run's first word.  ``words_at``: index of each text's first word."""
    if len(values) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(values) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + values[k : len(values) - size + 1 + k]
    room = np.repeat(words_at[1:], np.diff(words_at))[: len(total)]
    first = np.flatnonzero(np.arange(len(total)) + size <= room)
    return mix(total[first]), first
