"""Vectorized word hashing of Arrow text columns.

A word is a run of bytes other than space, tab, LF, VT, FF and CR, which is the same as a
run of characters other than these. Whole batches are hashed with a few NumPy passes over
their UTF-8 bytes; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Odd multiplier of the polynomial hash, modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time, so that the tables of powers stay in the processor's cache.
_BLOCK = 1 << 18

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT[_SPACES] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

#: Most bytes that Spark hands to Python at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count`` (a longer table may be returned)."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, _BLOCK), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a text column: hashes, byte spans in ``data`` and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(rows):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def hash_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of each text; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(column)
    blank = _SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = ~blank
    first[1:] &= blank[:-1] | edge[1:-1]
    last = ~blank
    last[:-1] &= blank[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    table = _FOLDED if fold_case else _EXACT
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(int(np.searchsorted(starts, starts[at] + _BLOCK)), at + 1)
        origin, stop = starts[at], ends[upto - 1]
        scaled = table[data[origin:stop]] * powers(_BASE, stop - origin)[: stop - origin]
        begin = starts[at:upto] - origin
        hashes[at:upto] = np.add.reduceat(scaled, begin) * powers(_INVERSE, stop - origin)[begin]
        at = upto
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, of which Python gets four megabytes at a time: 10,000 long texts take hundreds, with their copies.

    Spark reads the setting when the frame is computed, so it stays in the session. A value that
    the session already has is kept.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, str(1 << 22))
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``max_bytes`` of text, to bound memory.

    A row is never cut; one longer than the bound comes alone.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1, at + 1)
            yield batch.slice(at, upto - at)
            at = upto


def long_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of an unsigned 64-bit matrix as a column of lists of longs."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().view(np.int64)))


def ragged_lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    """Unsigned 64-bit values as a column of lists of longs with the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
