"""Latest total per word over a stream, emitted as changes after every micro-batch.

The running totals live in Spark's state store behind a streaming aggregation (partial
aggregation before the exchange, one state row per word). In update mode each
micro-batch yields the words whose totals changed; each batch of changes is written to
its own folder ``batch_id=<n>``, replaced whole if the batch is replayed after a
failure, so a restart never leaves a batch half written or written twice. The current
totals are the latest change per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.operators.counts import word_totals
from lexitally.streaming.runner import start

CHANGES_SCHEMA = "word string, count bigint, batch_id bigint"


class ChangeWriter:
    """``foreachBatch`` function writing each micro-batch's changed rows to
    ``<folder>/batch_id=<id>``; a replayed batch overwrites its own folder."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/batch_id={int(batch_id)}")


def start_word_totals(
    words: DataFrame,
    changes: str,
    checkpoint: str,
    key: str = "word",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep ``word, count`` totals of a stream of words; write changes per batch."""
    totals = word_totals(words, key)
    return start(
        totals,
        checkpoint,
        sink="foreachBatch",
        output_mode="update",
        trigger=trigger,
        query_name=query_name,
        for_each_batch=ChangeWriter(changes),
    )


def start_changes(
    aggregated: DataFrame,
    changes: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's changed rows."""
    return start(
        aggregated,
        checkpoint,
        sink="foreachBatch",
        output_mode="update",
        trigger=trigger,
        query_name=query_name,
        for_each_batch=ChangeWriter(changes),
    )


def latest_rows(spark: SparkSession, changes: str, key: str, schema: str) -> DataFrame:
    """The latest change of every ``key`` among the written batches; ``schema`` names
    the changed rows' columns."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(changes)
    columns = [c for c in rows.columns if c not in (key, "batch_id")]
    latest = F.max_by(F.struct(*columns), "batch_id").alias("_latest")
    return rows.groupBy(key).agg(latest).select(key, "_latest.*")


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """All written changes: ``word, count, batch_id``."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(changes)


def latest_totals(spark: SparkSession, changes: str, key: str = "word") -> DataFrame:
    """The current total per word: its change from the latest batch."""
    return (
        read_changes(spark, changes)
        .groupBy(key)
        .agg(F.max_by("count", "batch_id").cast("long").alias("count"))
    )
