"""Reducing a stream with the user's own combining function, row by row or per window.

In a running reduce, the record that the function builds for a key is one entry of Spark's state
store. A micro-batch reads and writes the entries of its own keys only, however many are
stored, and a restart finds them in the checkpoint.

In a windowed reduce, the function first combines the rows of a window within each batch of a
task, so that the state holds a few partial results per window; it combines these when the window closes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

#: Rows in a frame that goes back to Spark.
_FRAME = 10_000


class _Reducer(StatefulProcessor):
    def __init__(self, combine, keys: Sequence[str], order: Sequence[str], values: Sequence[str], record: StructType):
        self.combine, self.keys, self.order, self.values, self.schema = combine, list(keys), list(order), list(values), record

    def init(self, handle) -> None:
        self.record = handle.getValueState("record", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self.order:
            batch = batch.sort_values(self.order, kind="stable")
        record = self.record.get() if self.record.exists() else None
        made = []
        for row in zip(*(batch[c].tolist() for c in self.values)):
            record = tuple(self.combine(record, *row))
            made.append((*key, *record))
            if len(made) == _FRAME:
                yield self._frame(made)
                made = []
        self.record.update(record)
        if made:
            yield self._frame(made)

    def _frame(self, rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=self.keys + self.schema.names)


def running_reduce_stream(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    combine: Callable[..., tuple],
    record: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """One row per input row: its ``keys`` and the record that ``combine`` has built for them so far.

    ``combine(record, *values)`` gets the key's record before a row (``None`` at its first) and
    the row's ``values``, and returns the next record, a tuple of the types in the DDL string
    ``record``. Within a micro-batch, rows of a key are combined by ascending ``order``; across
    micro-batches, in the order in which these arrive.

    A combining function of this kind needs a key's rows one after the other, so the ``order``
    and ``values`` of one key in one micro-batch have to fit in a task; limit what a trigger reads.
    Results can't be null in columns of numbers.
    """
    fields = StructType.fromDDL(record)
    output = StructType([rows.schema[k] for k in keys] + fields.fields)
    needed = rows.select(*dict.fromkeys([*keys, *order, *values]))
    return needed.groupBy(*keys).transformWithStateInPandas(_Reducer(combine, keys, order, values, fields), output, "append", "none")


def windowed_reduce(
    rows: DataFrame,
    time: str,
    size: str,
    keys: Sequence[str],
    values: Sequence[str],
    combine: Callable[[tuple, tuple], tuple],
    delay: str = "0 seconds",
) -> DataFrame:
    """``window_start, window_end``, ``keys`` and ``values`` per tumbling window of ``time`` and key.

    ``combine`` takes two tuples of ``values`` and returns one; it must be associative and
    commutative, because rows are combined in any order. On a stream a window is emitted once, when
    a row arrives that is later than its end by ``delay``. Works on batches, too.
    """
    keys, values = list(keys), list(values)
    columns = ["_start", *keys, *values, time]
    timed = rows.where(F.col(time).isNotNull()).select(F.window(time, size)["start"].alias("_start"), *keys, *values, time)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: dict[tuple, tuple] = {}
            latest: dict[tuple, object] = {}
            plain = [batch.column(i).to_pylist() for i in range(len(columns) - 1)]
            # Times stay numbers, which are exact and quick to compare.
            times = batch.column(len(columns) - 1).cast(pa.int64()).to_pylist()
            for row, at in zip(zip(*plain), times):
                key, value = row[: len(keys) + 1], row[len(keys) + 1 :]
                kept[key] = combine(kept[key], value) if key in kept else value
                latest[key] = max(latest.get(key, at), at)
            made = [(*key, *value, latest[key]) for key, value in kept.items()]
            arrays = [pa.array([m[i] for m in made], field.type) if i < len(columns) - 1 else pa.array([m[i] for m in made], pa.int64()).cast(field.type) for i, field in enumerate(batch.schema)]
            yield pa.record_batch(arrays, schema=batch.schema)

    record = F.struct(*values)

    @F.arrow_udf(timed.select(record).schema[0].dataType)
    def folded(parts: pa.Array) -> pa.Array:
        results = [reduce(combine, (tuple(p.values()) for p in held)) for held in parts.to_pylist()]
        return pa.array([dict(zip(values, r)) for r in results], parts.type.value_type)

    parts = timed.mapInArrow(partial, timed.schema).withWatermark(time, delay)
    closed = parts.groupBy(F.window(time, size).alias("_window"), *keys).agg(F.collect_list(record).alias("_parts"))
    result = closed.select("_window", *keys, folded("_parts").alias("_kept"))
    return result.select(F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"), *keys, *[F.col(f"_kept.{v}").alias(v) for v in values])
