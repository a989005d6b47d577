"""Publishing messages to a topic.

A message has ``key`` (binary, here always null), ``value`` (binary) and ``headers``.
With brokers given, messages go to Kafka through Spark's connector, which delivers at
least once: a batch replayed after a failure is sent again. Every publisher therefore
can stamp a stable record id into a header (``record_id_header``), and readers keep one
message per id. Without brokers, messages go to a topic folder of Parquet files through
the file sink, whose commit log makes delivery exactly once; each message is stamped
with its publish time (``timestamp``, type 1 as for log-append time), so windowed jobs
can read the folder as a topic. A folder written by a streaming publisher is listed
through that publisher's commit log, so give each folder one kind of writer: one
streaming publisher, or batch publishes only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.streaming.runner import start

MESSAGE_COLUMNS = ("key", "value", "headers")


def record_id_header(record_id: Column | str, name: str) -> Column:
    """A one-element header array carrying ``record_id`` as ASCII decimal digits."""
    record_id = F.col(record_id) if isinstance(record_id, str) else record_id
    value = record_id.cast("string").cast("binary")
    return F.array(F.struct(F.lit(name).alias("key"), value.alias("value")))


def to_messages(
    df: DataFrame,
    value: Column,
    headers: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Shape rows as messages: null key, binary ``value``, ``headers``, plus ``keep``."""
    empty = F.array().cast("array<struct<key:string,value:binary>>")
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        (headers if headers is not None else empty).alias("headers"),
        *[F.col(c) for c in keep],
    )


def publish_stream(
    messages: DataFrame,
    checkpoint: str,
    topic: str,
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Publish a stream of messages to ``topic`` on Kafka, or to the folder ``path``."""
    if brokers:
        out = messages.select(*MESSAGE_COLUMNS)
        return start(
            out,
            checkpoint,
            sink="kafka",
            trigger=trigger,
            query_name=query_name,
            options={"kafka.bootstrap.servers": brokers, "topic": topic},
        )
    out = _stamped(messages, topic)
    return start(out, checkpoint, sink="parquet", path=path, trigger=trigger, query_name=query_name)


def publish_batch(
    messages: DataFrame, topic: str, brokers: str | None = None, path: str | None = None
) -> None:
    """Publish a batch of messages to ``topic`` on Kafka, or append them to ``path``."""
    if brokers:
        messages.select(*MESSAGE_COLUMNS).write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        ).option("topic", topic).save()
    else:
        _stamped(messages, topic).write.mode("append").parquet(path)


def _stamped(messages: DataFrame, topic: str) -> DataFrame:
    return messages.withColumns(
        {
            "topic": F.lit(topic),
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(1).cast("int"),
        }
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a topic folder."""
    return spark.read.parquet(path)
