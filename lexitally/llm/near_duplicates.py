"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its distinct five-word shingles. One pass over the text
keeps 128 minima per set: groups of four make the band keys that bring similar documents
together, and the low four bits of each minimum, packed into eight longs, estimate the
similarity of two documents by counting bits, corrected for chance collisions. Pairs that
the estimate can't rule out are compared on their full shingle sets, and union-find turns
the confirmed links into components.

Few pairs need their texts: documents with equal sets count once; each
document is first compared with one bucket-mate, the smallest of the bucket it shares most
bands with. Documents that are still apart after that are compared with all of their bucket, in
blocks of signatures if it is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.components import LOW_BITS, bucket_components, signature_estimate
from lexitally.llm.staging import Staging, lookup, sharing, with_smallest
from lexitally.llm.words import hash_words, long_lists, mixed, ragged_lists, slices

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
#: The estimate has a standard deviation of about 0.04; pairs this far below are ruled out.
MARGIN = 0.2

_MINIMA = BANDS * ROWS
_draw = np.random.default_rng(71)
_FACTORS = _draw.integers(1, 1 << 63, _MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 1 << 63, _MINIMA, dtype=np.uint64)
_WORD_FACTORS = _draw.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _draw.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = hash_words(texts, fold_case=True)
    count = max(len(words.hashes) - SHINGLE_WORDS + 1, 0)
    joined = np.zeros(count, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        joined += words.hashes[i : i + count] * factor
    joined = mixed(joined)
    for first, stop in zip(words.rows[:-1], words.rows[1:]):
        n = stop - first
        if n >= SHINGLE_WORDS:
            yield np.unique(joined[first : stop - SHINGLE_WORDS + 1])
        elif n:
            yield mixed((words.hashes[first:stop] * _WORD_FACTORS[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield joined[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the random orders."""
    least = np.full(_MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        block = shingles[at : at + 512]
        np.minimum(least, (_FACTORS[:, None] * block + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """Four bits of each minimum, sixteen minima to a 64-bit value."""
    low = (least >> np.uint64(32)) & np.uint64(15)
    places = np.arange(16, dtype=np.uint64) * np.uint64(LOW_BITS)
    return (low.reshape(-1, 16) << places).sum(axis=1, dtype=np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n = batch.num_rows
        counts, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        bands, low = np.zeros((n, BANDS), np.uint64), np.zeros((n, _MINIMA // 16), np.uint64)
        for i, shingles in enumerate(shingle_sets(batch.column("text"))):
            counts[i] = len(shingles)
            if len(shingles):
                keys[i] = shingles.sum(), mixed(shingles + np.uint64(1)).sum()
                least = minima(shingles)
                bands[i] = mixed((least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1))
                low[i] = packed_low_bits(least)
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_shingles": pa.array(counts),
                "set_a": pa.array(keys[:, 0].view(np.int64)),
                "set_b": pa.array(keys[:, 1].view(np.int64)),
                "bands": long_lists(bands),
                "low": long_lists(low),
            }
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.record_batch({"id": batch.column("id"), "shingles": ragged_lists(np.concatenate(sets), [len(s) for s in sets])})


def _confirm(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            sets = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))
            keep = []
            for a, b in sets:
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    low = sketches.select("id", "low")
    pairs = lookup(pairs, low.toDF("b", "low_b"), "b", "a").join(low.toDF("a", "low_a"), "a")
    likely = staging.save(pairs.where(signature_estimate("low_a", "low_b", _MINIMA) >= percent / 100 - MARGIN).select("a", "b"))
    with_texts = lookup(likely, texts.toDF("b", "text_b"), "b", "a").join(texts.toDF("a", "text_a"), "a")
    return staging.save(with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``(id_col, n_shingles, component_id, kept)`` per row of ``docs``:
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the row that
    has it. Null or word-less texts are linked with nothing. A row without an id is linked
    with nothing, has no component and is kept. Rows that share an id are judged each by
    its own text. Other columns are ignored. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>, low array<long>"
    sketches = staging.save(source.mapInArrow(_sketch, schema))
    linkable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = staging.save(with_smallest(linkable.select("id", "set_a", "set_b"), ["set_a", "set_b"], "id").distinct())
    firsts = staging.save(
        linkable.join(classes.where("id = smallest").select("id", "set_a", "set_b"), ["id", "set_a", "set_b"])
        .dropDuplicates(["id"])
        .select("id", "bands", "low")
    )

    banded = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = sharing(banded, "bucket", "id", staging)
    texts = staging.save(source.join(shared.select("id").distinct(), "id").dropDuplicates(["id"]))
    nearest = (
        shared.where("id <> smallest")
        .groupBy("id", "smallest")
        .agg(F.count(F.lit(1)).alias("common"))
        .groupBy("id")
        .agg(F.max(F.struct("common", (-F.col("smallest")).alias("against"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.against")).alias("b"))
    )
    links = _confirmed(staging.save(nearest), firsts, texts, percent, staging)
    compared = firsts.select("id", F.col("low").alias("sketch"))
    confirmed = lambda pairs: _confirmed(pairs, firsts, texts, percent, staging)
    shingles = lambda ids: texts.join(ids, "id").select("id", "text").mapInArrow(_shingles, "id long, shingles array<long>")
    component = bucket_components(shared, links, compared, _MINIMA, percent / 100 - MARGIN, confirmed, staging, shingles, percent)

    placed = lookup(classes, component.toDF("smallest", "component"), "smallest", "id", "left")
    placed = placed.select("id", "set_a", "set_b", F.coalesce("component", "smallest").alias("component_id"))
    result = sketches.select("id", "n_shingles", "set_a", "set_b").join(placed, ["id", "set_a", "set_b"], "left")
    component_id = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )
