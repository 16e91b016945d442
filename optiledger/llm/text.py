"""Vectorised word and shingle hashing over Arrow batches of text.

Words are runs of characters other than the six ASCII blanks; A-Z count as
a-z. A batch is hashed as one byte buffer with numpy, so no Python object is
made per word. Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_is_blank = np.zeros(256, dtype=bool)
_is_blank[list(BLANKS)] = True
_letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_letters[65:91] = _letters[97:123]
_letters[_is_blank] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    if size not in _tables:
        if size > SLICE_BYTES:
            return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets, without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of a column without nulls, in slices of whole rows.

    Yields the slice's first row, the word hashes, and for each row of the
    slice (and one past it) the index of its first word.
    """
    raw, ends = text_buffers(column)
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, rows)
        data = raw[ends[row]:ends[stop]]
        bounds = ends[row:stop + 1] - ends[row]
        yield row, *_hash_slice(data, bounds)
        row = stop


def _hash_slice(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_is_blank[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _power_tables(n + 1)
    sums = _letters[data]
    sums *= powers[:n]
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[stops] - before) * inverse[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted.

    Fewer words than that make one shingle of the whole sequence; no words
    make none.
    """
    if len(words) == 0:
        return words
    width = min(size, len(words))
    factors = _powers(0xC2B2AE3D27D4EB4F, size + 1)
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64) + factors[size:] * np.uint64(width)
    for i in range(width):
        total += words[i:i + count] * factors[i]
    return np.unique(mix(total))


COUNTER_BLOCK = 1 << 14


def hashed_counts(df: DataFrame, slots: int, counter, kind: type = np.int64) -> np.ndarray:
    """Add up, over all rows, counters that ``counter(batches)`` makes in each task.

    ``counter`` turns the Arrow batches of a partition into one array of
    ``slots`` numbers. Blocks of counters are shuffled and summed in a stream,
    so no task holds more than the counters, and ``slots`` bounds what
    reaches the driver.
    """
    width = min(COUNTER_BLOCK, slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = counter(batches).astype(kind).reshape(-1, width)
        full = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), pa.array([found[i].tobytes() for i in full], pa.binary())],
            names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_buffer(), dtype=kind)
                total[block] = total[block] + part if block in total else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            names=["block", "counts"])

    schema = "block long, counts binary"
    parts = df.mapInArrow(count, schema).repartition(max(1, min(16, slots // width)), F.col("block"))
    out = np.zeros((slots // width, width), dtype=kind)
    for row in parts.mapInArrow(add, schema).collect():
        out[row.block] += np.frombuffer(row.counts, dtype=kind)
    return out.ravel()
