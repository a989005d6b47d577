"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features, and those of the lines before and after it, weigh
for good; transition weights tie the labels of neighbouring lines together. The
forward-backward algorithm gives each line's probability of being good, and a document's
score is their mean weighted by line length.

The field is trained by gradient ascent on a bounded sample of labelled documents, whose
lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.main_text import STOP_WORDS
from lexitally.llm.words import hash_words, in_small_batches, mixed, slices, text_bytes

#: Labelled documents the field is trained on; more don't change the result noticeably.
TRAINING_DOCUMENTS = 3000
THRESHOLD = 0.7
#: Text scored at a time; the features take some thirty times its size.
SLICE_BYTES = 1 << 20

_KINDS = np.zeros((256, 6), np.float32)
_KINDS[ord("A") : ord("Z") + 1, 0] = 1
_KINDS[ord("0") : ord("9") + 1, 1] = 1
_KINDS[[ord(c) for c in ".,;:'\"?-()"], 2] = 1
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_KINDS[[9, 32], 4] = 1
_KINDS[192:, 5] = 1
FEATURES = _KINDS.shape[1] + 6


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths in bytes, and each text's first line.

    An empty text is one empty line. The features are shares of kinds of characters and of
    repeated, common and distinct words, and the lengths of the line and of its words.
    """
    data, rows = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([rows[1:], breaks]), kind="stable")
    first = np.searchsorted(breaks, rows) + np.arange(len(rows))
    length = ends - starts
    out = np.zeros((len(starts), FEATURES))
    share = 1 / np.maximum(length, 1)
    for kind in range(_KINDS.shape[1]):
        count = np.append(0, np.cumsum(_KINDS[:, kind][data], dtype=np.float64))
        out[:, kind] = (count[ends] - count[starts]) * share

    words = hash_words(texts, fold_case=True)
    # A word starts in the last line that begins at or before it.
    line = np.searchsorted(starts, words.starts, "right") - 1
    count = np.bincount(line, minlength=len(starts)).astype(float)
    per_word = 1 / np.maximum(count, 1)
    again = np.zeros(len(line), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    common = np.isin(words.hashes, _STOP_HASHES)
    distinct = np.unique(mixed(words.hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    base = _KINDS.shape[1]
    out[:, base] = np.bincount(line[again], minlength=len(starts)) * per_word
    out[:, base + 1] = np.bincount(line[common], minlength=len(starts)) * per_word
    out[:, base + 2] = np.bincount(line[distinct], minlength=len(starts)) * per_word
    out[:, base + 3] = np.log1p(length) / 8
    out[:, base + 4] = np.minimum(length * per_word / 20, 2)
    out[:, base + 5] = 1
    return out, length, first


_STOP_HASHES = hash_words(pa.array([" ".join(sorted(STOP_WORDS))])).hashes


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the lines before and after in its text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([features, before, after])


def _by_step(first: np.ndarray) -> list[np.ndarray]:
    """For each line number, the indices of that line in all texts long enough, longest first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    counts = len(order) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), "right")
    return [first[order[:n]] + step for step, n in enumerate(counts)]


def marginals(emission: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected transition counts.

    ``emission`` is a line's weight for good against bad; ``transition[i, j]`` the weight of
    label j after label i.
    """
    weight = np.exp(np.stack([-emission / 2, emission / 2], axis=1).clip(-30, 30))
    move = np.exp(transition)
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    steps = _by_step(first)
    for step, lines in enumerate(steps):
        now = weight[lines] if step == 0 else weight[lines] * (forward[steps[step - 1][: len(lines)]] @ move)
        forward[lines] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for step in range(len(steps) - 1, 0, -1):
        lines = steps[step]
        earlier = steps[step - 1][: len(lines)]
        ahead = weight[lines] * backward[lines]
        both = forward[earlier][:, :, None] * move * ahead[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = ahead @ move.T
        backward[earlier] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission and transition weights to texts whose lines all have the text's label."""
    lines = np.diff(first)
    target = np.repeat(labels.astype(float), lines)
    seen = np.zeros((2, 2))
    seen[1, 1], seen[0, 0] = (lines - 1)[labels == 1].sum(), (lines - 1)[labels == 0].sum()
    weights = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        good, expected = marginals(features @ weights[:-4], weights[-4:].reshape(2, 2), first)
        slope = np.append(features.T @ (target - good), (seen - expected).ravel()) / len(target) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def text_scores(texts: pa.Array, emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    features, length, first = line_features(texts)
    good, _ = marginals(with_neighbours(features, first) @ emission, transition, first)
    weight = length + 1.0
    return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def _scorer(emission: np.ndarray, transition: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            scores = text_scores(batch.column("text"), emission, transition)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(columns | {"score": pa.array(scores)})

    return score


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        features, _, first = line_features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(features.ravel()))
        yield pa.record_batch({"_id": batch.column("_id"), "quality": batch.column("quality"), "features": lists})


def training_lines(texts: DataFrame) -> DataFrame:
    """``(_id, quality, features)`` per row of ``texts(_id, quality, text)``: the features of all its lines, one after the other."""
    return texts.select("_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        _featured, f"_id {texts.schema['_id'].dataType.simpleString()}, quality int, features array<double>"
    )


def held_out(id_col: str):
    """A fixed quarter of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TRAINING_DOCUMENTS):
    """Train on at most ``limit`` documents with a ``quality`` label, outside the held-out quarter.

    The sample is fixed by a hash of the ids. Labels other than 0 and 1, and ids labelled
    both, are ignored. Returns the emission and transition weights; without labelled
    documents they are zero and every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    known = known.groupBy(id_col).agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    sample = known.orderBy(F.xxhash64(id_col), id_col).limit(limit).select(F.col(id_col).alias("_id"), "quality")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    # The sample has at most ``limit`` rows, whatever the number of documents. Its texts stay on the executors.
    rows = training_lines(texts.join(F.broadcast(sample), "_id").dropDuplicates(["_id"])).orderBy("_id").toArrow()
    if not rows.num_rows:
        return np.zeros(3 * FEATURES), np.zeros((2, 2))
    lines = rows.column("features").combine_chunks()
    features = lines.flatten().to_numpy().reshape(-1, FEATURES)
    first = np.append(0, np.cumsum(lines.value_lengths().to_numpy())) // FEATURES
    return train(with_neighbours(features, first), first, rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` per row: the probability that the document is of good quality.

    Null and empty texts are scored as one empty line. Repeated rows and rows without an id
    are scored like others; other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return in_small_batches(source).mapInArrow(_scorer(*model), "id long, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = slices(iter([pa.record_batch({"text": texts})]), "text", SLICE_BYTES)
            yield pa.array(np.concatenate([text_scores(part.column("text"), *model) for part in parts]))

    return in_small_batches(docs).where(score(F.col(text_col).cast("string")) >= threshold)
