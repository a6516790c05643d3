"""Vectorised reading of text columns inside Arrow tasks: byte slices, word boundaries and span hashes.

The functions work on slices of a batch of about a megabyte of text, so a task's memory does not follow
the batch size; one longer document is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_PRIME, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; the last table is kept for later slices."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 65536), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


class SpanHashes:
    """Hashes of any spans of a byte array, each in constant time (prefix sums of a polynomial hash)."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * _power_table(_PRIME, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair; equal spans have equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: first row, end row, their bytes, and each row's offsets in them.

    A null text counts as empty. Memory that Arrow took for earlier batches and keeps goes back to the system first,
    since a task's memory is used by others too.
    """
    pa.default_memory_pool().release_unused()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    buffers = column.buffers()
    n = len(column)
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts, ends, and each row's first word.

    The last array has one entry more than there are rows, so ``first[i]:first[i + 1]`` are row i's words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0], before[1:] = True, space
    after = before.copy()
    after[:-1], after[-1] = space, True
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = True
    starts = np.flatnonzero(before[:-1] & ~space)
    after = after[1:]
    after[edges - 1] = True
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words (A-Z as a-z), and their spans as :func:`word_spans` gives them."""
    starts, ends, first = word_spans(data, offsets)
    hashes = SpanHashes(data, CASELESS_VALUES).of(starts, ends) if len(data) else np.zeros(0, np.uint64)
    return hashes, starts, ends, first


_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (n up to 64; the last n - 1 positions have none)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        total += hashes[i : i + len(total)] * _WEIGHTS[i]
    return mix(total)


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    if len(sorted_values) < 2:
        return sorted_values
    keep = np.empty(len(sorted_values), dtype=bool)
    keep[0] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=keep[1:])
    return sorted_values[keep]


def lists(rows: list[np.ndarray], dtype: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(dtype.to_pandas_dtype(), copy=False), dtype))
