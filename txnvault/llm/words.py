"""Words and word sequences of many texts at once, as numpy arrays of hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return. Words are cut and hashed on the UTF-8 bytes of an Arrow column,
so no Python object is made for a word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled on its own.
RUN_BYTES = 400_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_BASE, _STEP = (int(x) | 1 for x in _random.integers(1, 2**64, 2, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were ever needed."""

    def __init__(self, base: int):
        self.bases = [np.uint64(base), np.uint64(pow(base, -1, 2**64))]
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]))
            self.tables = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b)], dtype=np.uint64) for b in self.bases]
        return [t[:n] for t in self.tables]


_byte_powers, _word_powers = Powers(_BASE), Powers(_STEP)


def _ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A polynomial hash of each range of values, from one running sum."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes."""
    return mix(_ranges_hash(_BYTE[data], starts, ends, _byte_powers))


@dataclass
class Words:
    """The words of consecutive texts, in order."""

    first_text: int
    n_texts: int
    data: np.ndarray  #: the texts' bytes
    starts: np.ndarray  #: where each word starts in data
    ends: np.ndarray
    texts: np.ndarray  #: the text of each word, from 0
    hashes: np.ndarray

    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.texts, np.arange(self.n_texts + 1))

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the sequence of ``length`` words that starts at each word, and the words where one fits in its text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.texts[:n] == self.texts[length - 1 :])
        return mix(_ranges_hash(self.hashes, at, at + length, _word_powers) + np.uint64(length)), at


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive texts of up to ``limit`` bytes together, or a single longer one."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(end, n)
        start = end


def read_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Cut every text of a column into words; with ``lower``, A-Z count as a-z."""
    data, offsets = column_bytes(column)
    for first, last in runs(offsets):
        part, ends_at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        if lower:
            part = LOWER[part]
        solid = np.zeros(len(part) + 2, bool)
        solid[1:-1] = ~SPACE[part]
        start, end = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        inner = ends_at[1:-1]
        inner = inner[(inner > 0) & (inner < len(part))]
        start[inner] = solid[1:-1][inner]
        end[inner - 1] = solid[1:-1][inner - 1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        texts = np.searchsorted(ends_at, starts, "right") - 1
        yield Words(first, last - first, part, starts, ends, texts, hash_ranges(part, starts, ends))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's long."""
    return pa.array(x.view(np.int64))
