"""Vectorised word and shingle fingerprints over Arrow batches of texts.

The text operators of this package work on whole columns of UTF-8 bytes at a
time: a text is cut into words by a byte table, and every word, window or run
of bytes gets a 64-bit fingerprint from running sums, so the cost per byte is
a few array operations and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at once; bounds the memory of a task whatever the batch size.
# A single longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (an invertible finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_table(word_bytes: bytes) -> np.ndarray:
    """A table that is true for the byte values belonging to words."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(word_bytes, dtype=np.uint8)] = True
    return table


# Words are maximal runs of bytes other than the ASCII blanks 0x20, 0x09-0x0D.
NON_BLANK = byte_table(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))

# Byte values with A-Z mapped to a-z; other letters keep their case.
_ASCII_LOWER = np.arange(256)
_ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(direction: str, n: int) -> np.ndarray:
    if len(_powers[direction]) < n:
        steps = np.full(n, _BASE if direction == "up" else _BASE_INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction]


class RunningHash:
    """Fingerprints of any ranges of one sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power("up", len(codes) + 1)[:len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal ranges get equal values wherever they lie."""
        down = _power("down", len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * down[start]
                   + (end - start).astype(np.uint64))

    def runs(self, size: int) -> np.ndarray:
        """A value for the run of ``size`` codes at every place; only its upper bits are well spread."""
        n = max(len(self.sums) - size, 0)
        return (self.sums[size:] - self.sums[:n]) * _power("down", len(self.sums))[:n]


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A code per byte; ``lower`` gives A-Z the codes of a-z."""
    return (_BYTE_VALUES[_ASCII_LOWER] if lower else _BYTE_VALUES)[data]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                table: np.ndarray = NON_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross rows."""
    inside = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = before[1:].copy()
    after = np.append(after[1:], False) if len(after) else after
    edges = offsets[(offsets < len(data))]
    before = before[:-1]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return start, end, row


def windows(codes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and row of every run of ``size`` consecutive words of a row."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + codes[k:n + k]
    whole = rows[:n] == rows[size - 1:]
    return mix(total[whole]), rows[:n][whole]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle fingerprints) for every text.

    Words are runs of non-blank characters with A-Z lower-cased.  A text with
    fewer words than ``size`` has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    for first, data, offsets in text_chunks(texts):
        start, end, row = word_bounds(data, offsets)
        codes = RunningHash(byte_codes(data, lower=True)).of(start, end)
        shingles, owner = windows(codes, row, size)
        rows = np.arange(len(offsets) - 1)
        word_from = np.searchsorted(row, rows)
        n_words = np.searchsorted(row, rows, side="right") - word_from
        low, high = np.searchsorted(owner, rows), np.searchsorted(owner, rows, side="right")
        for r in range(len(rows)):
            if n_words[r] >= size:
                yield first + r, np.unique(shingles[low[r]:high[r]])
            elif n_words[r]:
                own = codes[word_from[r]:word_from[r] + n_words[r]]
                yield first + r, windows(own, np.zeros(len(own)), len(own))[0]
            else:
                yield first + r, np.zeros(0, np.uint64)
