"""Dropping repeated records while a topic is read as a stream.

Spark's ``dropDuplicates`` keeps the ids it has seen in the state store, but of several copies
in one micro-batch it keeps any. So each micro-batch first brings the copies of an id together
and keeps the one with the lowest offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep_first(ids: Sequence[str], order: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).sort_by(order)
            numbered = rows.select(list(ids)).append_column("_row", pa.array(range(len(rows)), pa.int64()))
            yield from rows.take(numbered.group_by(list(ids)).aggregate([("_row", "min")])["_row_min"]).to_batches()

    return keep


def first_copies_stream(records: DataFrame, ids: Sequence[str], within: Sequence[str] = ("partition",), order: str = "offset") -> DataFrame:
    """The records of a stream without those whose ``ids`` came before on the same ``within``.

    The copy with the lowest ``order`` stays, given that this rises from one micro-batch to the
    next. Records that lack any part of the id are never repeats. Seen ids are kept for the life
    of the checkpoint, also across restarts; payloads are not. A task holds its share of one micro-batch.
    """
    lacking = F.greatest(*[F.col(c).isNull() for c in ids])
    # Records without an id are told apart by their place.
    keys = [*within, *ids, "_place"]
    placed = records.withColumn("_place", F.when(lacking, F.col(order)))
    together = placed.repartition(*keys).mapInArrow(_keep_first(keys, order), placed.schema)
    return together.dropDuplicates(keys).drop("_place")
