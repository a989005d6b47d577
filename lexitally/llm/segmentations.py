"""Distinct random segmentations of texts into SentencePiece pieces, and decoding.

The segmentations of a text are the paths through the lattice of pieces that fit it. Gumbel
top-k draws k of them without replacement: each path's log-probability is perturbed by its
own Gumbel noise, and the k largest are the sample. An A-star search finds them without
listing paths. A set of paths is searched through its maximum, which is one ordinary random
path; the other paths of the set split by where they first leave it, and each such part has
its own perturbed maximum, so the largest part yet unopened holds the next path.

Noise comes from the row's key, not from the order of rows, so results don't depend on
partitioning. A piece model file of merge rules has ranks, not probabilities; its pieces
get weights that fall with their rank as word frequencies do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.words import in_small_batches, mixed, powers, slices, text_bytes

#: Segmentations drawn per text.
SAMPLES = 2
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Odd factor that carries a hash into its high bits, which name the slot.
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class Pieces:
    """The pieces of a model as hashes of their bytes, with log-weights."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(count)]
        self.texts = [b"" if special[i] else model.id_to_piece(i).replace("▁", " ").encode() for i in range(count)]
        self.byte_ids = np.zeros(256, np.int32)
        score = np.array([model.get_score(i) for i in range(count)])
        rank = np.empty(count)
        rank[np.argsort(-score, kind="stable")] = np.arange(count)
        for i in range(count):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.texts[i] = i, bytes([value])
        plain = [i for i in range(count) if self.texts[i] and not model.is_byte(i)]
        self.weights = -np.log(rank + 3) - np.log(np.log(count))
        self.byte_weight = float(-2 * np.log(count))
        self.lengths = sorted({len(self.texts[i]) for i in plain})
        # A quarter full: small enough for the processor's cache, and few pieces meet.
        slot_bits = (4 * count).bit_length()
        self.shift, self.mask = np.uint64(64 - slot_bits), (1 << slot_bits) - 1
        self.keys, self.ids = np.zeros(1 << slot_bits, np.uint64), np.full(1 << slot_bits, -1, np.int32)
        for i in plain:
            data = np.frombuffer(self.texts[i], np.uint8)
            key = (((data + np.uint64(1)) * powers(_BASE, len(data))[: len(data)]).sum(keepdims=True) * _SPREAD)[0]
            slot = int(key >> self.shift)
            while self.ids[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.ids[slot] = key, i

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        slot = (keys >> self.shift).astype(np.int64)
        piece = self.ids[slot]
        on = np.flatnonzero((self.keys[slot] != keys) & (piece >= 0))
        while len(on):
            after = slot[on] = (slot[on] + 1) & self.mask
            piece[on] = self.ids[after]
            on = on[(self.keys[after] != keys[on]) & (piece[on] >= 0)]
        return piece


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


class Lattice:
    """The piece lattices of many short byte strings, laid end to end.

    Node i is the place before byte i; every string ends in a node of its own. ``low`` and
    ``high`` bound each node's arcs. ``chance`` is the probability that a random path at the
    arc's start takes it.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, pieces: Pieces):
        # One closing byte after each string keeps their nodes apart.
        size = np.diff(starts)
        string = np.repeat(np.arange(len(size)), size)
        node = np.arange(len(data)) + string
        total = len(data) + len(size)
        self.first = starts[:-1] + np.arange(len(size))
        end = np.repeat(self.first + size, size)
        hashes = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data))[: len(data)]))
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        room = end - node
        back = powers(_INVERSE, len(data))[: len(data)] * _SPREAD
        begins, spans, ids = [], [], []
        for length in pieces.lengths:
            heads = heads[room[heads] >= length]
            found = pieces.find((hashes[heads + length] - hashes[heads]) * back[heads])
            hit = found >= 0
            begins.append(heads[hit])
            spans.append(np.full(hit.sum(), length))
            ids.append(found[hit])
        # A character that no piece covers alone is spelled in bytes.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(data)))
        alone = np.zeros(len(data) + 1, np.int64)
        for begin, span in zip(begins, spans):
            if len(span):
                alone[begin[alone[begin] == 0]] = span[0]
        spelled = alone[heads] != width
        begins.append(heads[spelled])
        spans.append(width[spelled])
        ids.append(np.full(spelled.sum(), -1, np.int32))

        # Arcs are laid out by node, the longest first: it is the likeliest.
        count = np.zeros(len(data) + 1, np.int64)
        for begin in begins:
            count[begin + 1] += 1
        free = np.cumsum(count)
        begin, self.span, self.piece = np.empty(free[-1], np.int64), np.empty(free[-1], np.int64), np.empty(free[-1], np.int32)
        for heads, span, piece in zip(reversed(begins), reversed(spans), reversed(ids)):
            at = free[heads]
            free[heads] += 1
            begin[at], self.span[at], self.piece[at] = heads, span, piece
        self.byte, self.data = begin, data
        self.start = node[begin]
        self.stop = self.start + self.span
        weight = np.where(self.piece >= 0, pieces.weights[self.piece], pieces.byte_weight * self.span)
        self.low = np.append(0, np.cumsum(np.bincount(self.start, minlength=total)))
        self.done = np.ones(total, bool)
        self.done[node] = False

        # Log-weight of all paths from each node to its string's end, nearest nodes first.
        rest = np.zeros(total)
        left = room[begin]
        # Short integers are sorted in linear time.
        far = np.argsort(left.astype(np.uint16) if size.max(initial=0) < 1 << 16 else left, kind="stable")
        bounds = np.flatnonzero(np.diff(left[far], prepend=0, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            arcs = far[a:b]
            value = weight[arcs] + rest[self.stop[arcs]]
            group = np.flatnonzero(np.diff(self.start[arcs], prepend=-1))
            most = np.maximum.reduceat(value, group)
            repeats = np.diff(np.append(group, len(arcs)))
            rest[self.start[arcs[group]]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, repeats)), group))
        self.log_chance = np.minimum(weight + rest[self.stop] - rest[self.start], 0)
        self.chance = np.exp(self.log_chance)
        upto = np.append(0, np.cumsum(self.chance))
        self.edge = upto[1:] - upto[self.low[self.start]]
        self.edge[self.low[1:][~self.done] - 1] = 1
        # The chance to leave a path at an arc; there is none where the node has no other arc.
        self.others = 1 - self.chance
        self.others[self.low[:-1][np.diff(self.low) == 1]] = 0

    def ids(self, path: np.ndarray, pieces: Pieces) -> np.ndarray:
        """The piece ids along a path."""
        ids = self.piece[path]
        spelled = np.flatnonzero(ids < 0)
        if not len(spelled):
            return ids
        out, last = [], 0
        for i in spelled:
            at = self.byte[path[i]]
            out += [ids[last:i], pieces.byte_ids[self.data[at : at + self.span[path[i]]]]]
            last = i + 1
        return np.concatenate([*out, ids[last:]])

    def take(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The arc that a number between 0 and 1 picks at each node."""
        arc = self.low[node]
        on = np.flatnonzero(chance >= self.edge[arc])
        while len(on):
            arc[on] += 1
            on = on[chance[on] >= self.edge[arc[on]]]
        return arc

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from ``nodes`` to their strings' ends: arcs path by path, and path sizes."""
        paths, arcs, left = [], [], np.flatnonzero(~self.done[nodes])
        now, step = nodes[left], 0
        while len(left):
            arc = self.take(now, uniform(seeds[left] + np.uint64(step)))
            paths.append(left)
            arcs.append(arc)
            now = self.stop[arc]
            on = ~self.done[now]
            left, now, step = left[on], now[on], step + 1
        sizes = np.zeros(len(nodes), np.int64)
        for path in paths:
            sizes[path] += 1
        out = np.empty(sizes.sum(), np.int64)
        at = np.cumsum(sizes) - sizes
        for step, (path, arc) in enumerate(zip(paths, arcs)):
            out[at[path] + step] = arc
        return out, sizes


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each seed."""
    return ((mixed(seeds * np.uint64(_BASE)) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes after one leading space each, unit starts, and each row's first unit.

    A unit is a run of spaces and what follows up to the next space; line feeds stand alone,
    as no piece holds one.
    """
    data, rows = text_bytes(column)
    data = np.insert(data, rows[:-1], 32)
    rows = rows + np.arange(len(rows))
    begin = np.zeros(len(data), bool)
    space, feed = data == 32, data == 10
    begin[1:] = (space[1:] & ~space[:-1]) | feed[1:] | feed[:-1]
    begin[rows[:-1]] = True
    starts = np.flatnonzero(begin)
    return data, np.append(starts, len(data)), np.searchsorted(starts, rows)


def _distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and starts of the distinct units, and the place of each unit among them."""
    hashes = np.empty(len(starts) - 1, np.uint64)
    at = 0
    while at < len(hashes):
        upto = max(int(np.searchsorted(starts, starts[at] + (1 << 18))) - 1, at + 1)
        upto = min(upto, len(hashes))
        a, b = starts[at], starts[upto]
        scaled = (data[a:b] + np.uint64(1)) * powers(_BASE, b - a)[: b - a]
        begin = starts[at:upto] - a
        hashes[at:upto] = np.add.reduceat(scaled, begin) * powers(_INVERSE, b - a)[begin]
        at = upto
    _, first, place = np.unique(mixed(hashes), return_index=True, return_inverse=True)
    size = (starts[1:] - starts[:-1])[first]
    stop = np.cumsum(size)
    source = np.repeat(starts[first] - (stop - size), size) + np.arange(stop[-1])
    return data[source], np.append(0, stop), place


def sample_segmentations(column: pa.Array, keys: np.ndarray, pieces: Pieces, samples: int) -> Iterator[tuple]:
    """``(row, rank, ids, log_probability, perturbed, inclusion)`` for each row and sample.

    A row has fewer samples than asked for if it has fewer segmentations.
    """
    data, starts, rows = _units(column)
    lattice = Lattice(*(found := _distinct(data, starts))[:2], pieces)
    heads = lattice.first[found[2]]
    count = len(rows) - 1
    salt = mixed(keys.astype(np.uint64) + np.uint64(0x51ED270B))
    unit_row = np.repeat(np.arange(count), np.diff(rows))
    in_row = np.arange(len(heads)) - rows[unit_row]
    seeds = lambda draw, units: mixed(salt[unit_row[units]] + np.uint64(draw) * np.uint64(_INVERSE)) + (in_row[units].astype(np.uint64) << np.uint64(24))

    # Times are exp(-perturbed log-probability): a set's first arrival is exponential in its mass.
    arcs, sizes = lattice.walk(heads, seeds(0, np.arange(len(heads))))
    unit_end = np.append(0, np.cumsum(sizes))
    bounds = unit_end[rows]
    whole = [(arcs[a:b], np.repeat(np.arange(u, v), sizes[u:v])) for a, b, u, v in zip(bounds[:-1], bounds[1:], rows[:-1], rows[1:])]
    now = [(path, unit, -np.log(uniform(salt[row : row + 1]))[0], 0, ()) for row, (path, unit) in enumerate(whole)]
    kept: list[list] = [[] for _ in range(count)]
    parts: list[list] = [[] for _ in range(count)]
    live = list(range(count))
    for rank in range(samples):
        for row in live:
            path, unit, time, at, barred = now[row]
            kept[row].append((path, time))
            parts[row].append((_part_times(lattice, path, time, at, barred, salt[row], rank), path, unit, at, barred))
        if rank + 1 == samples:
            break
        moves, live = _next_parts(lattice, live, parts, salt, rank), []
        tails = [np.arange(unit + 1, rows[row + 1]) for row, _, unit, _, _, _, _ in moves]
        if not moves:
            break
        # Finish the unit that was left, then draw all later units anew.
        units = np.concatenate([np.append(m[2], tail) for m, tail in zip(moves, tails)])
        nodes = heads[units]
        lead = np.cumsum([0] + [len(t) + 1 for t in tails])
        nodes[lead[:-1]] = [lattice.stop[m[3]] for m in moves]
        arcs, sizes = lattice.walk(nodes, seeds(rank + 1, units))
        ends = np.append(0, np.cumsum(sizes))
        owner = np.repeat(units, sizes)
        for (row, before, unit, arc, at, barred, time), a, b in zip(moves, ends[lead[:-1]], ends[lead[1:]]):
            path = np.concatenate([before[0], [arc], arcs[a:b]])
            now[row] = (path, np.concatenate([before[1], [unit], owner[a:b]]), time, at, barred)
            live.append(row)
    for row in range(count):
        # The time of the best path left out turns each drawn path's mass into its inclusion.
        limit = min((times.min(initial=np.inf) for times, *_ in parts[row]), default=np.inf)
        for rank, (path, time) in enumerate(kept[row]):
            log_probability = float(lattice.log_chance[path].sum())
            inclusion = float(-np.expm1(-np.exp(log_probability) * limit)) if np.isfinite(limit) else 1.0
            yield row, rank, path, log_probability, float(-np.log(time)), inclusion, lattice


def _part_times(lattice, path, time, at, barred, salt, rank) -> np.ndarray:
    """Arrival times of the paths that first leave ``path`` at each arc from ``at`` on; infinite if there are none."""
    log = lattice.log_chance[path]
    before = (np.cumsum(log) - log)[at:]
    rest = lattice.others[path[at:]]
    if barred:
        rest[0] -= lattice.chance[list(barred)].sum()
        node = lattice.start[path[at]]
        if lattice.low[node + 1] - lattice.low[node] == len(barred) + 1:
            rest[0] = 0
    places = np.arange(at, len(path)).astype(np.uint64)
    noise = -np.log(uniform(salt + (np.uint64(rank + 1) << np.uint64(40)) + places))
    with np.errstate(divide="ignore", over="ignore"):
        return time + noise / np.maximum(rest, 0) * np.exp(-before)


def _next_parts(lattice, live, parts, salt, rank) -> list[tuple]:
    """Open each row's earliest part: where it leaves its path, and the arc it takes there."""
    moves = []
    for row in live:
        best = min(range(len(parts[row])), key=lambda i: parts[row][i][0].min(initial=np.inf))
        times, path, unit, at, barred = parts[row][best]
        first = int(times.argmin()) if len(times) else 0
        if not len(times) or not np.isfinite(times[first]):
            continue
        time, times[first] = times[first], np.inf
        leave = at + first
        barred = (*barred, int(path[leave])) if leave == at else (int(path[leave]),)
        node = lattice.start[path[leave]]
        options = [arc for arc in range(lattice.low[node], lattice.low[node + 1]) if arc not in barred]
        chance = np.cumsum(lattice.chance[options])
        draw = uniform(salt[row : row + 1] + np.uint64(rank + 1) * np.uint64(_INVERSE))[0] * chance[-1]
        arc = options[min(int(np.searchsorted(chance, draw, "right")), len(options) - 1)]
        moves.append((row, (path[:leave], unit[:leave]), int(unit[leave]), arc, leave, barred, time))
    return moves


def _sampler(model_file: str, samples: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in slices(batches, "text", 1 << 17):
            found = list(sample_segmentations(batch.column("text"), batch.column("key").to_numpy(), pieces, samples))
            rows, ranks, paths, logs, perturbed, inclusions, lattices = zip(*found)
            empty = batch.column("n_bytes").to_numpy()[list(rows)] == 0
            ids = [np.zeros(0, np.int32) if e else lattice.ids(path, pieces) for path, lattice, e in zip(paths, lattices, empty)]
            offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(rows)),
                    "rank": pa.array(ranks, pa.int32()),
                    "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    "log_probability": pa.array(logs),
                    "perturbed": pa.array(perturbed),
                    "inclusion": pa.array(inclusions),
                }
            )

    return sample


def segment_texts(
    docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each text, most favoured by the noise first.

    Returns ``(id_col, rank, pieces, log_probability, perturbed, inclusion)``: ``pieces`` are
    the model's ids, ``perturbed`` is the log-probability with its noise, and ``inclusion``
    the chance of a segmentation to be drawn, given the first one left out. A text with fewer
    segmentations has fewer rows; null and empty texts have one, without pieces. The noise
    depends on the id alone, so repeated rows get equal results and rows without an id share
    their noise. Other columns are ignored; an empty table gives an empty result.

    ``model_file`` must be readable on every executor; by default it is the piece model in
    the folder ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(F.col(id_col).cast("long")).alias("key"),
        F.octet_length(text).alias("n_bytes"),
        text.alias("text"),
    )
    schema = "id long, rank int, pieces array<int>, log_probability double, perturbed double, inclusion double"
    return in_small_batches(source).mapInArrow(_sampler(model_file, samples), schema).withColumnRenamed("id", id_col)


def _decoder(model_file: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = load_pieces(model_file).texts
        for batch in batches:
            column = [None if p is None else b"".join([texts[i] for i in p])[1:].decode("utf-8", "replace") for p in batch.column("pieces").to_pylist()]
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(column, pa.string())})

    return decode


def decode_pieces(segmented: DataFrame, model_file: str | None = None, pieces_col: str = "pieces") -> DataFrame:
    """Add ``text``, the text that the piece ids spell; it equals the text that was segmented.

    Null ids give a null text. A ``text`` column that is there already is replaced.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    columns = [c for c in segmented.columns if c != "text"]
    source = segmented.select(F.struct(*columns).alias("row"), F.col(pieces_col).cast("array<int>").alias("pieces"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, text string"
    return source.mapInArrow(_decoder(model_file), schema).select("row.*", "text")
