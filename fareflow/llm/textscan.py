"""Vectorised word scanning of UTF-8 text held in Arrow columns.

Words are hashed for a whole block of texts at once with a polynomial prefix
sum, so the cost per byte is a few numpy passes and no Python object is made per
word. Blocks are a few MB whatever the batch size, which bounds memory; a single
longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A to Z and leaves every other byte as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about max_bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end).

    A word never crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = borders[inside[borders] & inside[borders + 1]]
    starts[joined] = True
    ends[joined - 1] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of data, the empty one first."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data))[:len(data)], out=total[1:])
    return total


def run_hashes(prefixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each run of bytes, from the hashes of all prefixes."""
    return mix((prefixes[starts + sizes] - prefixes[starts]) * _power_table(_INVERSE, len(prefixes))[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return run_hashes(prefix_hashes(data), starts, ends - starts)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of size words.

    ASCII letters are lower-cased. A text with fewer words is one shingle; one
    without words has an empty set.
    """
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    grams = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        grams += words[i:i + len(grams)] * np.uint64((2 * i + 3) * 0xC2B2AE3D27D4EB4F % (1 << 64) | 1)
    grams = mix(grams)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            rest = np.array([b - a], dtype=np.uint64)
            for i in range(a, b):
                rest = mix(rest * np.uint64(31) + words[i])
            sets.append(rest)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
