"""Message topics.

``read_topic`` subscribes to a Kafka topic through Spark's Kafka connector, given
brokers and a consumer group prefix. ``read_topic_files`` reads a folder of Parquet
files in the connector's schema, the form in which topics are archived and replayed;
every job in the library takes either frame. ``topic_text`` decodes payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.payload import payload_text

# The Kafka source's record schema.
TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, "
    "headers array<struct<key: string, value: binary>>"
)


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group_id_prefix: str | None = None,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of one Kafka topic, with headers, as a stream (or a batch)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def read_topic_files(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of an archived topic folder, optionally only those of one ``topic``.

    The topic filter is pushed into the Parquet scan.
    """
    if streaming:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        records = reader.parquet(path)
    else:
        records = spark.read.parquet(path)
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records


def topic_text(records: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text``: the payload decoded as UTF-8 with malformed bytes replaced."""
    return records.withColumn(text, payload_text("value"))
