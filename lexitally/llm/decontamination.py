"""Benchmark passages in documents, found with edits.

Every run of as many words as a benchmark item has is a possible copy of it. The CGK random
walk embeds runs and items so that few edits become few differing positions; sampled
positions make hash keys, and repeated samples bring a run within the allowed edits together
with its item at the target recall. A copy with added or dropped words is longer or shorter
than the item, so each candidate is confirmed by aligning the item with the run and the words
around it, ends free; the edits are counted in words.

Runs are embedded only if they hold enough word triples of the items of their length: ``k`` edits
take at most ``3k`` triples from the run that starts with the copy (a replaced or dropped word
three; an added word two, and one by pushing the copy's end out of the run), so this test never
loses a match. Keys that no item has are left out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging
from lexitally.llm.words import hash_words, mixed, slices

#: Share of an item's words that may be inserted, deleted or replaced.
EDIT_SHARE = 0.2
#: Shorter items are ordinary phrases, not evidence of a copy.
LEAST_WORDS = 8
#: Random walks, key samples per walk and positions per sample.
WALKS, SAMPLES, POSITIONS = 8, 5, 2
#: Size of the maps of the benchmark's triples and keys, which don't grow with it.
MAP_BITS = 20

_FACTOR = np.uint64(0xA24BAED4963EE407)


def allowed_edits(n_words: int) -> int:
    return int(EDIT_SHARE * n_words)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in a map."""
    return (mixed(hashes) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _triple_slots(words: np.ndarray) -> np.ndarray:
    return _slots((words[:-2] * _FACTOR + words[1:-1]) * _FACTOR + words[2:])


def _length_bit(n: int) -> int:
    """The bit that stands for items of ``n`` words; lengths 63 apart share one."""
    return 1 << (n % 63)


def embedding_keys(runs: np.ndarray) -> np.ndarray:
    """Sampled keys of word runs of equal length, one row of keys per run.

    In each step the walk notes the current word and moves on or stays, by a random bit drawn
    for the step and the word; two walks over similar runs meet again after an edit.
    """
    count, n = runs.shape
    steps = 2 * n
    padded = np.zeros((count, n + 1), np.uint64)
    padded[:, :n] = runs
    every = np.arange(count)
    keys = np.empty((count, WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        rng = np.random.default_rng([walk, n])
        factors = rng.integers(1, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        noted = np.empty((steps, count), np.uint64)
        at = np.zeros(count, np.int64)
        for step in range(steps):
            word = noted[step] = padded[every, at]
            at = np.minimum(at + ((word * factors[step]) >> np.uint64(63)).astype(np.int64), n)
        for sample in range(SAMPLES):
            key = np.full(count, (walk * SAMPLES + sample) * 100_003 + n, np.uint64)
            for position in rng.choice(steps, POSITIONS, replace=False):
                key = mixed(key * _FACTOR + noted[position])
            keys[:, walk * SAMPLES + sample] = key
    return keys


def closest_parts(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of each row of ``texts`` that is closest to the same row of ``items``.

    Returns its edit distance in words, its start and its end. Of equally close parts, the
    earliest start and then the latest end counts.
    """
    width = texts.shape[1]
    # A cell holds edits and start in one number, in which an edit outweighs any start.
    edit = width + 1
    ramp = np.arange(width + 1, dtype=np.int64)
    row = np.broadcast_to(ramp, (len(items), width + 1))
    for i in range(items.shape[1]):
        step = np.empty((len(items), width + 1), np.int64)
        step[:, 0] = (i + 1) * edit
        step[:, 1:] = np.minimum(row[:, :-1] + (items[:, i, None] != texts) * edit, row[:, 1:] + edit)
        row = np.minimum.accumulate(step - ramp * edit, axis=1) + ramp * edit
    end = width - np.argmin(row[:, ::-1], axis=1)
    edits, start = np.divmod(row[np.arange(len(items)), end], edit)
    # Zeros stand for places outside the document; leaving them out costs no edit.
    inside = texts != 0
    start = np.maximum(start, np.argmax(inside, axis=1))
    return edits, start, np.minimum(end, width - np.argmax(inside[:, ::-1], axis=1))


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel().view(np.int64)))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = hash_words(batch.column("text"), fold_case=True)
        for i, item in enumerate(batch.column("item_id")):
            run = words.hashes[words.rows[i] : words.rows[i + 1]]
            if len(run) >= LEAST_WORDS:
                keys = embedding_keys(run[None, :])
                yield pa.record_batch(
                    {
                        "item_id": pa.array([item.as_py()], pa.int64()),
                        "item": _rows(run[None, :]),
                        "keys": _rows(keys),
                        "triples": pa.array([_triple_slots(run)]),
                        "length_bit": pa.array([_length_bit(len(run))]),
                        "key_slots": pa.array([_slots(keys[0])]),
                    }
                )


def _dense_starts(known: np.ndarray, n: int) -> np.ndarray:
    """Starts of the runs of ``n`` words with enough triples among the ``known`` places."""
    # At least two from eight words on, as a fifth of the words may be edited.
    need = n - 2 - 3 * allowed_edits(n)
    low, high = np.maximum(known[need - 1 :] - (n - 3), 0), known[: max(len(known) - need + 1, 0)]
    low, high = low[low <= high], high[low <= high]
    low[1:] = np.maximum(low[1:], high[:-1] + 1)
    sizes = high - low + 1
    return np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _candidate_runs(triples: np.ndarray, item_keys: np.ndarray, lengths: list[int]):
    """Runs with the allowed edits' words on each side, zeros where the document has none.

    ``triples`` has the lengths of the items that hold each triple, as bits.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), fold_case=True)
            if len(words.hashes) < LEAST_WORDS - allowed_edits(LEAST_WORDS):
                continue
            held = triples[_triple_slots(words.hashes)]
            places = np.flatnonzero(held)
            held = held[places]
            for n in lengths:
                edits = allowed_edits(n)
                found = _dense_starts(places[held & _length_bit(n) != 0], n)
                row_end = words.rows[np.searchsorted(words.rows, found, "right")]
                found = found[found + n - edits <= row_end]
                for at in range(0, len(found), 4096):
                    starts = found[at : at + 4096]
                    row = np.searchsorted(words.rows, starts, "right") - 1
                    around = starts[:, None] + np.arange(-edits, n + edits)
                    inside = (around >= words.rows[row, None]) & (around < words.rows[row + 1, None])
                    texts = np.where(inside, words.hashes[np.where(inside, around, 0)], np.uint64(0))
                    keys = embedding_keys(texts[:, edits : edits + n])
                    run, key = np.nonzero(item_keys[_slots(keys)])
                    row = row[run]
                    yield pa.record_batch(
                        {
                            "id": batch.column("id").take(pa.array(row)),
                            "start": pa.array(starts[run] - edits - words.rows[row]),
                            "run": _rows(texts[run]),
                            "key": pa.array(keys[run, key].view(np.int64)),
                        }
                    )

    return candidates


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("item")).to_numpy()
        for n in np.unique(lengths):
            same = batch.filter(pa.array(lengths == n))
            run, item = (same.column(c).flatten().to_numpy().reshape(same.num_rows, -1).view(np.uint64) for c in ("run", "item"))
            # Several keys bring the same two together, and copies share their runs: each two are compared once.
            both, place = np.unique(np.hstack([item, run]), axis=0, return_inverse=True)
            parts = [closest_parts(part[:, :n], part[:, n:]) for part in np.split(both, range(4096, len(both), 4096))]
            edits, start, end = (np.concatenate(found)[place] for found in zip(*parts))
            out = {c: same.column(c) for c in ("id", "item_id")}
            out |= {"start": pc.add(same.column("start"), pa.array(start)), "n_words": pa.array(end - start), "edits": pa.array(edits)}
            yield pa.record_batch(out).filter(pa.array(edits <= allowed_edits(int(n))))


def _map(slots: DataFrame) -> np.ndarray:
    """The bits of each slot of ``(slot, bits)``; at most one row per slot is collected."""
    held = np.zeros(1 << MAP_BITS, np.int64)
    for slot, bits in slots.groupBy("slot").agg(F.bit_or("bits")).collect():
        held[slot] = bits
    return held


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words edited.

    Returns ``(id_col, item_id, edits, start_word, n_words)``: one row per document and item,
    with its closest run of words. Words are compared without regard to ASCII case. Null
    texts and items hold nothing, and neither do items of under eight words. Rows that share
    an id are reported as one document; rows without an id as one with a null id. Repeated
    items are one item. Other columns are ignored; empty tables give an empty result.
    """
    staging = Staging(docs.sparkSession, "benchmark-matches")
    source = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    schema = "item_id long, item array<long>, keys array<long>, triples array<long>, length_bit long, key_slots array<long>"
    items = staging.save(source.distinct().mapInArrow(_items, schema))
    lengths = sorted(r[0] for r in items.select(F.size("item")).distinct().collect())
    triples = _map(items.select(F.explode("triples").alias("slot"), F.col("length_bit").alias("bits")))
    item_slots = _map(items.select(F.explode("key_slots").alias("slot"), F.lit(1).alias("bits"))) > 0

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = texts.mapInArrow(_candidate_runs(triples, item_slots, lengths), "id long, start long, run array<long>, key long")
    item_keys = items.select("item_id", "item", F.explode("keys").alias("key"))
    found = runs.join(item_keys, "key").select("id", "item_id", "start", "run", "item").mapInArrow(
        _confirm, "id long, item_id long, start long, n_words long, edits long"
    )
    closest = F.struct("edits", "start", (-F.col("n_words")).alias("shorter"))
    best = found.groupBy("id", "item_id").agg(F.min(closest).alias("best"))
    return best.select(
        F.col("id").alias(id_col), "item_id", "best.edits", F.col("best.start").alias("start_word"), (-F.col("best.shorter")).alias("n_words")
    )
