"""Running counts on a stream: one output row per occurrence, numbered 1, 2, 3, ...

Totals are kept in Spark's state store, a few hundred keys to an entry, because reading or
writing an entry costs far more than the keys in it. Entries are split as keys are added, so
they stay small; a micro-batch reads and writes only the entries of its own keys, and a restart
finds the totals in the checkpoint.

Before the state step each Arrow batch is counted per key, so a hot word arrives as a few
rows, not one per occurrence, and costs one read and one write. No watermark is involved: a
restart on a host whose clock is behind counts every row. The state step emits ranges
``first..last`` of new counts, cut into chunks, and the chunks are expanded to rows in the JVM
after a round-robin exchange.

Rows that should not be counted (side outputs of a routing) take the same single pass:
they keep count 1 per occurrence and never enter the state.

Keys are hashed into a fixed number of groups, because Spark calls Python once per group. The
number is part of the state's layout: keep it fixed for the life of a checkpoint, at a few
times the number of state partitions.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from lexitally.operators.counts import DEFAULT_CHUNK

DEFAULT_BUCKETS = 64
#: Keys in an entry of the state store, on average at most.
ENTRY_KEYS = 500

_FLAG = "_running"
_BUCKET = "_bucket"


def _partial_counter(keys: Sequence[str]):
    group_cols = [_BUCKET, *keys, _FLAG]

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                counts = pdf.groupby(group_cols, sort=False, dropna=False).size()
                out = counts.reset_index(name="_n")
                out["_n"] = out["_n"].astype("int64")
                yield out

    return count_batches


def _spans(first: np.ndarray, n: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges ``first .. first+n-1`` into pieces of at most ``chunk_size``; returns
    (row index, piece start, piece end)."""
    pieces = (n + chunk_size - 1) // chunk_size
    rows = np.repeat(np.arange(len(n)), pieces)
    offset = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = first[rows] + offset * chunk_size
    ends = np.minimum(starts + chunk_size - 1, first[rows] + n[rows] - 1)
    return rows, starts, ends


class _Counter(StatefulProcessor):
    """Turns a group's new occurrences into ranges of counts.

    A key's total is in the entry that a hash of the key, modulo the number of entries, names. The
    number of entries doubles when they get too full.
    """

    def __init__(self, names: Sequence[str], chunk_size: int):
        self.names, self.chunk_size = list(names), chunk_size

    def init(self, handle) -> None:
        self.entries = handle.getMapState("entries", "entry bigint", "totals string")
        self.size = handle.getValueState("size", "keys bigint, entries bigint")

    def _read(self, entry: int) -> dict[tuple, int]:
        stored = self.entries.getValue((entry,))
        return {tuple(key): total for *key, total in json.loads(stored[0])} if stored else {}

    def _write(self, entry: int, totals: dict[tuple, int]) -> None:
        rows = [[*key, total] for key, total in totals.items()]
        self.entries.updateValue((entry,), (json.dumps(rows, ensure_ascii=False),))

    def _split(self, entries: int, more: int) -> None:
        """Deal the keys of ``entries`` entries to ``more``, a multiple, one old entry at a time."""
        for entry in range(entries):
            parts = defaultdict(dict, {entry: {}})
            for key, total in self._read(entry).items():
                parts[_place(key) % more][key] = total
            for part, totals in parts.items():
                self._write(part, totals)

    def _add(self, keys: list[tuple], n: list[int]) -> list[int]:
        """Add ``n`` to the totals of distinct ``keys``; returns the totals before."""
        stored, entries = self.size.get() or (0, 1)
        more = entries
        while more * ENTRY_KEYS < stored + len(keys):
            more *= 2
        if stored and more > entries:
            self._split(entries, more)
        members = defaultdict(list)
        for i, key in enumerate(keys):
            members[_place(key) % more].append(i)
        before = [0] * len(keys)
        for entry, rows in members.items():
            totals = self._read(entry)
            stored -= len(totals)
            for i in rows:
                before[i] = totals.get(keys[i], 0)
                totals[keys[i]] = before[i] + n[i]
            stored += len(totals)
            self._write(entry, totals)
        self.size.update((stored, more))
        return before

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = self.names
        batch = pd.concat(list(rows), ignore_index=True)
        # This step renames columns that begin with an underscore, so they are named by position.
        batch.columns = [_BUCKET, *names, _FLAG, "_n"]
        counts = batch.groupby([*names, _FLAG], sort=False, dropna=False)["_n"].sum().reset_index()
        running, n = counts[_FLAG].to_numpy(dtype=bool), counts["_n"].to_numpy(dtype="int64")
        before = np.zeros(len(counts), dtype="int64")
        if running.any():
            counted = counts.loc[running, names].astype(object)
            keys = counted.where(counted.notna(), None).itertuples(index=False, name=None)
            before[running] = self._add(list(keys), n[running].tolist())
        pieces, starts, ends = _spans(before + 1, n, self.chunk_size)
        out = counts[names].iloc[pieces].reset_index(drop=True)
        # Where nothing is counted, each occurrence has count 1.
        counted = running[pieces]
        out["_first"], out["_last"] = np.where(counted, starts, 1), np.where(counted, ends, 1)
        out["_times"] = np.where(counted, 1, ends - starts + 1)
        yield out


def _place(key: tuple) -> int:
    return crc32("\0".join(map(str, key)).encode())


def counted_stream(
    df: DataFrame,
    keys: Sequence[str] = ("word",),
    running: Column | None = None,
    count: str = "count",
    chunk_size: int = DEFAULT_CHUNK,
    buckets: int = DEFAULT_BUCKETS,
    partitions: int | None = None,
) -> DataFrame:
    """One row per input row: ``keys`` (strings) and ``count``.

    Where ``running`` is true (default: every row) the count is the running number of
    occurrences of the key so far; elsewhere it is 1.
    """
    keys = list(keys)
    flag = F.lit(True) if running is None else running
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(int(buckets))).cast("int")
    flagged = df.select(bucket.alias(_BUCKET), *[F.col(k).cast("string") for k in keys], flag.alias(_FLAG))
    key_ddl = ", ".join(f"`{k}` string" for k in keys)
    out_ddl = f"{key_ddl}, _first bigint, _last bigint, _times bigint"
    partial = flagged.mapInPandas(_partial_counter(keys), f"{_BUCKET} int, {key_ddl}, {_FLAG} boolean, _n bigint")
    counter = _Counter(keys, chunk_size)
    spans = partial.groupBy(_BUCKET).transformWithStateInPandas(counter, out_ddl, "append", "none")
    # The expansion is stateless, so its width follows the cluster's cores rather than
    # the state partitions fixed in the checkpoint.
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    numbered = spans.repartition(n).select(
        *keys, F.explode(F.sequence("_first", "_last")).alias("_c"), "_times"
    )
    return numbered.select(*keys, F.explode(F.array_repeat("_c", F.col("_times").cast("int"))).alias(count))


def running_counts_stream(words: DataFrame, key: str = "word", **kwargs) -> DataFrame:
    """``key, count``: the running count of every occurrence of ``key``."""
    return counted_stream(words, (key,), None, **kwargs)
