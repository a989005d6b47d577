"""Starting streaming queries with a sink, a checkpoint and a trigger.

A trigger is given as keyword arguments of ``DataStreamWriter.trigger``: for example
``{"processingTime": "1 second"}`` for a live job, or ``{"availableNow": True}`` to
process everything available and stop (a replay, or a job run on a schedule).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.streaming.workspace import setting

AVAILABLE_NOW = {"availableNow": True}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its partition count at its first start and keeps it in the
    checkpoint; restarts use the stored count. The session setting is restored when the
    block ends, so other jobs of the session are unaffected.
    """
    if not partitions:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(partitions))):
        yield


def _look_files_up_in_few_tasks(spark: SparkSession) -> None:
    """Keep Spark from looking up each new file of a stream in a task of its own.

    A file source reads this setting of the session in every micro-batch, long after the query
    was started, so it stays set. A value that the session already has is kept.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def _print_batch(batch: DataFrame, batch_id: int) -> None:
    from lexitally.sinks.text import print_lines  # the sinks package imports this module

    print_lines(batch.select(F.concat_ws("\t", *batch.columns).alias("line")), "line")


def start(
    df: DataFrame,
    checkpoint: str,
    sink: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
    options: dict | None = None,
    for_each_batch: Callable[[DataFrame, int], None] | None = None,
    rocksdb: bool = True,
) -> StreamingQuery:
    """Start ``df`` on a sink; the checkpoint keeps source positions and state.

    ``sink`` is a file format (``parquet``, ``text``, ...) written to ``path`` with
    exactly-once commits, ``console`` for printing every row from the
    tasks, or ``foreachBatch`` with a function that receives every micro-batch and its id.
    State is kept on the RocksDB store, off the heap, unless ``rocksdb`` is false; then the
    session's own store is used. The session is also set to look up new files in few tasks.
    """
    _look_files_up_in_few_tasks(df.sparkSession)
    if rocksdb:
        with rocksdb_state(df.sparkSession):
            return start(
                df, checkpoint, sink, path, output_mode, trigger, partition_by,
                query_name, options, for_each_batch, rocksdb=False,
            )
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if sink == "foreachBatch":
        return writer.foreachBatch(for_each_batch).start()
    if sink == "console":
        return writer.foreachBatch(_print_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(sink).start(path)


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` to finish.

    Raises if the query failed, or if it left out records that came after their watermark.
    """
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise error
    late = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    if late:
        raise RuntimeError(f"{late} rows came later than the watermark delay allows and were left out")


def stop_when_idle(query: StreamingQuery, idle_s: float, timeout_s: float = 600) -> None:
    """Stop a live query that has read something, then nothing in the batches of ``idle_s`` seconds.

    With ``idle_s`` above the length of its windows, all windows on the machine's clock are closed.
    """
    give_up = time.monotonic() + timeout_s
    last_read, done = None, False
    while query.isActive and not done:
        if time.monotonic() > give_up:
            query.stop()
            raise TimeoutError(f"streaming query {query.name or query.id} was not idle within {timeout_s} s")
        time.sleep(0.2)
        for progress in query.recentProgress:
            began = datetime.fromisoformat(progress["timestamp"])
            if progress["numInputRows"]:
                last_read = began
            done = last_read is not None and (began - last_read).total_seconds() >= idle_s
    query.stop()
    if query.exception() is not None:
        raise query.exception()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries inside this block on the RocksDB state store.

    The provider is recorded in the checkpoint at the first start; the session setting
    is restored when the block ends.
    """
    with setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER):
        yield
