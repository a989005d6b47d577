"""Jobs over topic records (the Kafka source's schema), read as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.payload import payload_text
from lexitally.operators.counts import word_totals
from lexitally.operators.dedup import first_copy_per_id, header_record_id, header_value
from lexitally.operators.gaps import missing_ranges
from lexitally.operators.partitioning import spread
from lexitally.operators.running import running_values
from lexitally.operators.tokenize import normalized_tokens
from lexitally.sources.tables import table_path
from lexitally.sources.topic import read_topic_files, topic_text

LINES_TOPIC = "lines-in"
GENERATED_TOPIC = "gen-strings"


def topic_records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    return read_topic_files(spark, table_path(tables_dir, "topic_records"), topic)


def topic_word_totals(
    spark: SparkSession, tables_dir: str, topic: str = LINES_TOPIC, partitions: int | None = None
) -> DataFrame:
    """Normalized word totals over the decoded messages of one topic."""
    records = spread(topic_records(spark, tables_dir, topic).select("value"), partitions)
    return word_totals(normalized_tokens(topic_text(records), line="text"))


def topic_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload decoded as text: ``topic, partition, offset, text``."""
    records = topic_records(spark, tables_dir).select("topic", "partition", "offset", "value")
    return topic_text(records).select("topic", "partition", "offset", "text")


def published_dedup(
    spark: SparkSession, tables_dir: str, topic: str = GENERATED_TOPIC, id_header: str = "gen_id"
) -> DataFrame:
    """One row per record id of a topic written at least once: ``gen_id, value, copies``.

    The kept value is that of the earliest copy by (timestamp, partition, offset).
    """
    records = topic_records(spark, tables_dir, topic).withColumn(
        "gen_id", header_record_id("headers", id_header)
    )
    return first_copy_per_id(records, "gen_id").select(
        "gen_id", "value", F.col("copies")
    )


def topic_running_bytes(spark: SparkSession, tables_dir: str, topic: str = LINES_TOPIC) -> DataFrame:
    """How many payload bytes each producer had sent at every message: ``partition, offset, key, bytes, total``.

    Messages without a key count together, per partition.
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    sent = topic_records(spark, tables_dir, topic).select("partition", "offset", "key", size.alias("bytes"))
    return running_values(sent, ["partition", "key"], ["offset"], {"total": "bytes"})


def topic_missing_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message numbers that never arrived, per sender and as ranges to request again:
    ``src, first_seq, last_seq, missing``.

    A sender numbers its messages one by one in the header ``seq``. Messages without a sender or
    a number of up to 18 digits are left out.
    """
    number = header_value("seq").cast("string")
    sent = read_topic_files(spark, table_path(tables_dir, "resent_records")).select(
        payload_text(header_value("src")).alias("src"), F.when(number.rlike(r"\A[0-9]{1,18}\z"), number.try_cast("long")).alias("seq")
    )
    return missing_ranges(sent, "src", "seq").withColumnsRenamed({"first": "first_seq", "last": "last_seq"})


def topic_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far message times run behind on each partition:
    ``topic, partition, records, late_records, max_lateness_us``.

    Windows that wait for the greatest lateness lose no message.
    """
    records = topic_records(spark, tables_dir).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"))
    timed = running_values(records, ["topic", "partition"], ["offset"], {"latest": "time"}, how="max", earlier=True)
    lateness = F.greatest(F.col("latest") - F.col("time"), F.lit(0))
    return timed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lateness > 0).alias("late_records"), F.max(lateness).alias("max_lateness_us")
    )
