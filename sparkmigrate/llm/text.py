"""Vectorised hashing of words and word shingles over Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; bounds the temporary arrays of a task (about 60 bytes per text byte).
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240601)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = _BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each; a longer row is a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def letters_only() -> np.ndarray:
    """Separators that leave words of ASCII letters and of all characters beyond ASCII."""
    table = np.ones(256, bool)
    table[65:91] = table[97:123] = table[128:] = False
    return table


class RangeHashes:
    """Hashes of any ranges of ``data``, each from two of its running sums."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _power_table(_BASE, len(data))[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """One hash per range; equal only for equal bytes, but for chance."""
        scale = _power_table(_INVERSE, len(self._sums))[starts]
        return mix((self._sums[stops] - self._sums[starts]) * scale + (stops - starts).astype(np.uint64))

    def all_of_width(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by its start."""
        differences = self._sums[width:] - self._sums[:-width]
        return mix(differences * _power_table(_INVERSE, len(self._sums))[: len(differences)])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = _SPACE, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word (A-Z lower-cased, split at ``separators``) and the words' row ends.

    For each length in ``beginnings`` another hash per word follows, of its first so many bytes.

    The second array has one entry more than there are rows: words of row i are
    ``hashes[ends[i]:ends[i + 1]]``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    ranges, ends = RangeHashes(data, _CODES), np.searchsorted(starts, offsets)
    hashes = ranges.of(starts, stops)
    if not beginnings:
        return hashes, ends
    every = [hashes] + [ranges.of(starts, np.minimum(starts + n, stops)) ^ np.uint64(n) for n in beginnings]
    return np.stack(every, 1).ravel(), ends * len(every)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted, distinct hashes of its ``width``-word shingles.

    A text of fewer words is one shingle of all its words; a text without words gives an empty set.
    """
    data, offsets = text_bytes(column)
    for a, b in row_blocks(offsets):
        words, ends = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        total = max(len(words) - width + 1, 0)
        shingles = np.zeros(total, np.uint64)
        for place in range(width):
            shingles += words[place : place + total] * _PLACE_CODES[place]
        shingles = mix(shingles)
        for i in range(b - a):
            start, stop = ends[i], ends[i + 1]
            if stop - start >= width:
                yield np.unique(shingles[start : stop - width + 1])
            elif stop > start:
                few = words[start:stop] * _PLACE_CODES[: stop - start]
                yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(stop - start))
            else:
                yield np.zeros(0, np.uint64)
