"""Removal of word passages that repeat earlier text of the corpus.

Every window of 20 consecutive words gets a Rabin-Karp rolling hash. Windows are counted in
Spark, grouped by an anchor: the least hash of five consecutive words inside the window.
Equal windows have equal anchors, and neighbouring windows mostly share one, so runs of
windows travel together with a single location. A window that also starts earlier in the
corpus is a repeat; overlapping repeats merge into maximal intervals, which are cut out.

Each task first settles the repeats within its own batch and sends only the first copy of a
window, so that a passage found in a third of all documents never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging
from lexitally.llm.words import hash_words, mixed, powers, slices

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
#: Text bytes whose windows are counted in one group, and the least number of groups.
GROUP_BYTES = 8 << 20
LEAST_GROUPS = 256

_STEP = 0xD1342543DE82EF95
_STEP_BACK = pow(_STEP, -1, 1 << 64)

_RUNS = "part int, covered boolean, ids array<long>, keys array<int>, starts array<int>, lengths array<int>, hashes array<long>"
_SPANS = "id long, key int, start int, length int"


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(_STEP, n)[:n], out=total[1:])
    return mixed((total[size:] - total[:-size]) * powers(_STEP_BACK, n)[: n - size + 1])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values; ``width`` is a power of two."""
    while width > 1:
        width //= 2
        values = np.minimum(values[:-width], values[width:])
    return values


def _earliest(hashes: np.ndarray) -> np.ndarray:
    """For each position, the first position with the same hash."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _runs(*same: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Where runs begin: ``position`` stops rising by one or another column changes."""
    begin = np.ones(len(position), bool)
    begin[1:] = position[1:] != position[:-1] + 1
    for column in same:
        begin[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begin)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _window_runs(parts: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("id", "ascending"), ("key", "ascending")])
            for piece in slices(table.combine_chunks().to_batches(), "text"):
                yield from _of_piece(piece, parts)

    return windows


def _of_piece(piece: pa.RecordBatch, parts: int) -> Iterator[pa.RecordBatch]:
    ids, keys = piece.column("id").to_numpy(), piece.column("key").to_numpy()
    words = hash_words(piece.column("text"))
    hashes = rolling_hashes(words.hashes, WINDOW_WORDS)
    row = words.row_of_word()[: len(hashes)]
    at = np.flatnonzero(words.rows[1:][row] - np.arange(len(hashes)) >= WINDOW_WORDS)
    if not len(at):
        return
    anchors = _sliding_minimum(rolling_hashes(words.hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)[at]
    hashes, row = hashes[at], row[at]
    start = at - words.rows[row]
    first = _earliest(hashes)
    own = first == np.arange(len(first))
    same_place = (ids[row] == ids[row[first]]) & (keys[row] == keys[row[first]]) & (start == start[first])

    for chosen, covered in ((np.flatnonzero(own), False), (np.flatnonzero(~same_place), True)):
        if not len(chosen):
            continue
        anchor = np.zeros(len(chosen), np.uint64) if covered else anchors[chosen]
        begin = _runs(row[chosen], anchor, position=at[chosen])
        length = np.diff(np.append(begin, len(chosen)))
        part = (anchor[begin] % np.uint64(parts)).astype(np.int32)
        if covered:
            part = (ids[row[chosen[begin]]] % parts).astype(np.int32)
        order = np.argsort(part, kind="stable")
        begin, length, part = begin[order], length[order], part[order]
        ends = np.cumsum(length)
        each = np.repeat(begin - (ends - length), length) + np.arange(ends[-1])
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        run_offsets, window_offsets = np.append(heads, len(part)), np.append((ends - length)[heads], ends[-1])
        sent = hashes[chosen][each].view(np.int64)
        if covered:
            sent, window_offsets = sent[:0], np.zeros_like(window_offsets)
        from_row = row[chosen[begin]]
        yield pa.record_batch(
            {
                "part": pa.array(part[heads]),
                "covered": pa.array(np.full(len(heads), covered)),
                "ids": _lists(run_offsets, ids[from_row]),
                "keys": _lists(run_offsets, keys[from_row]),
                "starts": _lists(run_offsets, start[chosen[begin]].astype(np.int32)),
                "lengths": _lists(run_offsets, length.astype(np.int32)),
                "hashes": _lists(window_offsets, sent),
            }
        )


def _spans(ids, keys, starts, lengths) -> pa.Table:
    columns = {"id": ids, "key": keys, "start": starts.astype(np.int32), "length": lengths.astype(np.int32)}
    return pa.table({name: pa.array(values) for name, values in columns.items()})


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table.column(name)).to_numpy()


def _repeats_of_part(table: pa.Table) -> pa.Table:
    """Spans of words covered by windows that also start earlier, for one group of anchors."""
    known = table.filter(table.column("covered"))
    spans = [_spans(*(_flat(known, c) for c in ("ids", "keys", "starts")), _flat(known, "lengths") + WINDOW_WORDS - 1)]
    table = table.filter(pc.invert(table.column("covered")))
    ids, keys, starts, lengths = (_flat(table, c) for c in ("ids", "keys", "starts", "lengths"))
    if len(ids):
        order = np.lexsort((starts, keys, ids))
        offset = (np.cumsum(lengths) - lengths)[order]
        ids, keys, starts, lengths = ids[order], keys[order], starts[order], lengths[order]
        run = np.repeat(np.arange(len(ids)), lengths)
        step = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashes = _flat(table, "hashes")[offset[run] + step]
        first, start = _earliest(hashes), starts[run] + step
        elsewhere = (ids[run] != ids[run[first]]) | (keys[run] != keys[run[first]]) | (start != start[first])
        found = np.flatnonzero(elsewhere)
        begin = _runs(run[found], position=start[found])
        length = np.diff(np.append(begin, len(found)))
        at = found[begin]
        spans.append(_spans(ids[run[at]], keys[run[at]], start[at], length + WINDOW_WORDS - 1))
    return pa.concat_tables(spans)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words inside each row's spans and join the rest with single spaces."""
    for batch in slices(batches, "text"):
        words = hash_words(batch.column("text"))
        spans = batch.column("spans")
        flat, of_row = spans.flatten(), pc.list_parent_indices(spans).to_numpy()
        begin = words.rows[of_row] + flat.field("start").to_numpy()
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + flat.field("length").to_numpy(), -1)
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
        size = words.ends[kept] - words.starts[kept] + 1
        stop = np.cumsum(size)
        total = int(stop[-1]) if len(stop) else 0
        source = np.repeat(words.starts[kept] - (stop - size), size) + np.arange(total)
        text = np.append(words.data, np.uint8(32))[source]
        text[stop - 1] = 32
        text = text.tobytes()
        bounds = np.append(0, stop)[np.searchsorted(kept, words.rows)]
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_words": pa.array(np.diff(words.rows)),
                "n_removed": pa.array(np.diff(words.rows) - np.diff(np.searchsorted(kept, words.rows))),
                "kept_text": pa.array([text[a : max(b - 1, a)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
            }
        )


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a 20-word window whose words also start earlier.

    Earlier means in a document with a smaller id, or before in the same document; windows
    are judged on the input texts. Returns ``(id_col, n_words, n_removed, kept_text)`` per
    row, the kept words joined by one space. Null texts have no words; texts under 20 words
    are never cut. A row without an id has no place in the order: it is returned whole and
    makes nothing else a repeat. Repeated rows (same id and text) stand at the same place, so
    neither repeats the other; of different texts with one id, the order is fixed by their
    checksums. Other columns are ignored; an empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "repeated-windows")
    source = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.crc32(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")).cast("long").alias("crc"),
        F.col(text_col).cast("string").alias("text"),
    ).select("id", F.expr("cast(crc - 2147483648 as int)").alias("key"), "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_GROUPS, -(-size // GROUP_BYTES))
    runs = source.where("id IS NOT NULL").mapInArrow(_window_runs(parts), _RUNS)
    spans = runs.groupBy("part").applyInArrow(_repeats_of_part, _SPANS)
    spans = staging.save(spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "length")).alias("spans")))
    nothing = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    cut = source.join(spans, ["id", "key"], "left").select("id", "text", F.coalesce("spans", nothing).alias("spans"))
    schema = "id long, n_words long, n_removed long, kept_text string"
    return cut.mapInArrow(_cut, schema).withColumnRenamed("id", id_col)
