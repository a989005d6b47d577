"""Near-duplicate lines by MinHash, one line kept per group.

Equal lines count once. A line is the set of its ten-character shingles; 30 minima of their
hashes make ten band keys of three, which bring together lines that share three quarters of
their shingles with a probability above 99%. The low bits of the minima rule out chance
candidates; the rest are confirmed by the exact Jaccard similarity, and union-find joins
them into groups, whose earliest line stays.

Shingles are hashed and reduced inside Arrow batches with NumPy: they never become rows. All
grouping, joining and cutting of texts is done in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.components import bucket_components, signature_estimate
from lexitally.llm.near_duplicates import packed_low_bits
from lexitally.llm.staging import Staging, bound, lookup, sharing
from lexitally.llm.words import in_small_batches, long_lists, mixed, ragged_lists, slices, text_bytes

SHINGLE_CHARS = 10
BANDS, ROWS = 10, 3
#: The estimate from 30 minima has a standard deviation of 0.08; pairs this far below are ruled out.
MARGIN = 0.3

_MINIMA = BANDS * ROWS
#: Bytes of lines hashed at a time.
_SLICE = 1 << 18
_draw = np.random.default_rng(11)
_MASKS = _draw.integers(0, 1 << 63, _MINIMA, dtype=np.uint64) * np.uint64(2) + _draw.integers(0, 2, _MINIMA, dtype=np.uint64)
_PLACES = _draw.integers(1, 1 << 63, SHINGLE_CHARS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _draw.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of the column, and where each line's characters begin."""
    data, offsets = text_bytes(lines)
    leads = (data & 0xC0) != 0x80
    starts = np.flatnonzero(leads)
    value = data[starts].astype(np.uint64)
    wide = np.flatnonzero(value >= 0xC0)
    for more in range(1, 4):
        at = starts[wide] + more
        wide, at = wide[at < len(data)], at[at < len(data)]
        wide, at = wide[~leads[at]], at[~leads[at]]
        value[wide] = (value[wide] << np.uint64(8)) | data[at]
    return value, np.searchsorted(starts, offsets)


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of non-empty lines, repeats included, and where each line's begin.

    A line of under ten characters is one shingle.
    """
    value, first = _characters(lines)
    padded = np.concatenate([mixed(value + np.uint64(1)), np.zeros(SHINGLE_CHARS, np.uint64)])
    rolled = np.zeros(len(value), np.uint64)
    for place, factor in enumerate(_PLACES):
        rolled += padded[place : place + len(value)] * factor
    length = np.diff(first)
    counts = np.maximum(length - SHINGLE_CHARS + 1, 1)
    begins = np.cumsum(counts) - counts
    hashes = rolled[np.arange(counts.sum()) + np.repeat(first[:-1] - begins, counts)]
    short = np.flatnonzero(length < SHINGLE_CHARS)
    inside = np.arange(SHINGLE_CHARS) < length[short, None]
    characters = padded[first[short, None] + np.arange(SHINGLE_CHARS)]
    hashes[begins[short]] = (np.where(inside, characters, np.uint64(0)) * _PLACES).sum(axis=1, dtype=np.uint64)
    return mixed(hashes), begins


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "line", _SLICE):
        hashes, begins = line_shingles(batch.column("line"))
        least = np.stack([np.minimum.reduceat(hashes ^ mask, begins) for mask in _MASKS], axis=1)
        keys = mixed((least.reshape(-1, BANDS, ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        low = np.zeros((len(least), -(-_MINIMA // 16) * 16), np.uint64)
        low[:, :_MINIMA] = least
        sketch = packed_low_bits(low.ravel()).reshape(len(least), -1)
        yield pa.record_batch({"id": batch.column("id"), "keys": long_lists(keys), "sketch": long_lists(sketch)})


def _distinct_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct shingles, made different between lines by the row number, and their rows."""
    hashes, begins = line_shingles(lines)
    rows = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(hashes))))
    values, at = np.unique(mixed(hashes + rows.astype(np.uint64) * _PLACES[0]), return_index=True)
    return values, rows[at]


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "line", _SLICE):
        hashes, begins = line_shingles(batch.column("line"))
        sets = [np.unique(part) for part in np.split(hashes, begins[1:])]
        yield pa.record_batch({"id": batch.column("id"), "shingles": ragged_lists(np.concatenate(sets), [len(s) for s in sets])})


def _confirm(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "line_a", _SLICE):
            n = batch.num_rows
            (a, rows_a), (b, rows_b) = (_distinct_shingles(batch.column(c)) for c in ("line_a", "line_b"))
            _, at, _ = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.bincount(rows_a[at], minlength=n)
            union = np.bincount(rows_a, minlength=n) + np.bincount(rows_b, minlength=n) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    return confirmed


def _confirmed(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    texts = lookup(pairs, lines.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b", "a")
    texts = lookup(texts, lines.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a", "b")
    return texts.select("a", "b", "line_a", "line_b").mapInArrow(_confirm(percent), "a long, b long")


def line_groups(lines: DataFrame, staging: Staging, percent: int = 75) -> DataFrame:
    """``(id, group)`` for distinct non-empty lines ``(id, line)`` that are near another of smaller id."""
    signatures = staging.save(in_small_batches(lines).mapInArrow(_sign, "id long, keys array<long>, sketch array<long>"))
    banded = signatures.select("id", F.explode("keys").alias("bucket"))
    shared = sharing(banded, "bucket", "id", staging)
    met = shared.select("id").distinct()
    texts = staging.save(lines.join(met, "id"))
    sketches = staging.save(signatures.select("id", "sketch").join(met, "id"))

    least = percent / 100 - MARGIN
    likely = signature_estimate("sketch_a", "sketch_b", _MINIMA) >= least
    pairs = shared.where("id <> smallest").select(F.col("id").alias("a"), F.col("smallest").alias("b")).distinct()

    def confirmed(pairs: DataFrame) -> DataFrame:
        sketched = lookup(pairs, sketches.toDF("b", "sketch_b"), "b", "a").join(sketches.toDF("a", "sketch_a"), "a")
        return staging.save(_confirmed(staging.save(sketched.where(likely).select("a", "b")), texts, percent))

    shingles = lambda ids: texts.join(ids, "id").select("id", "line").mapInArrow(_shingles, "id long, shingles array<long>")
    component = bucket_components(shared, confirmed(staging.save(pairs)), sketches, _MINIMA, least, confirmed, staging, shingles, percent)
    return component.toDF("id", "group")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Keep one line of each group of near-duplicate lines, the first by id and line number.

    Returns ``docs`` with all its columns, ``text_col`` without the repeats, and the new
    columns ``lines`` and ``lines_removed`` (which replace columns of these names). Lines end
    at LF; empty ones always stay. Null and empty texts are returned as they are, and so are
    rows without an id. Repeated rows (same id and text) stand at the same place, so neither
    repeats the other. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    text = F.col(text_col).cast("string")
    place = {"_id": F.col(id_col).cast("long"), "_crc": F.crc32(text.cast("binary"))}
    lines = docs.where(F.col(id_col).isNotNull()).select(*[c.alias(n) for n, c in place.items()], F.posexplode(F.split(text, "\n")).alias("_no", "line"))
    lines = lines.where(F.length("line") > 0).withColumn("id", F.xxhash64("line"))
    found = staging.save(lines.select("_id", "_crc", "_no", "id"))
    distinct = staging.save(lines.select("id", "line").distinct())
    groups = line_groups(distinct, staging, percent)

    grouped = lookup(found, groups, "id", "_id", "left").withColumn("group", F.coalesce("group", "id"))
    spot = F.struct("_id", "_crc", "_no")
    first = grouped.groupBy("group").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    repeats = lookup(grouped, first, "group", "_id").where(F.col("first") != spot)
    removed = staging.save(repeats.groupBy("_id", "_crc").agg(F.collect_set("_no").alias("_removed")))

    marked = docs.withColumns(place).join(removed, ["_id", "_crc"], "left")
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_removed"))
    shorter = bound(parts, lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [c for c in docs.columns if c not in ("lines", "lines_removed")]
    marked = marked.withColumns(
        {
            text_col: F.when(F.col("_removed").isNull(), text).otherwise(shorter),
            "lines": F.coalesce(F.size(parts), F.lit(0)),
            "lines_removed": F.coalesce(F.size("_removed"), F.lit(0)),
        }
    )
    return marked.select(*columns, "lines", "lines_removed")
