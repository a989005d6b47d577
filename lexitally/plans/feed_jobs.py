"""Batch jobs over a captured live line feed (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.partitioning import spread
from lexitally.operators.tokenize import whitespace_tokens
from lexitally.operators.windows import windowed_word_counts
from lexitally.sources.tables import read_table


def hourly_window_word_counts(
    spark: SparkSession, tables_dir: str, size: str = "1 hour", partitions: int | None = None
) -> DataFrame:
    """Whitespace word counts per tumbling window of ``size`` on the receive time."""
    feed = spread(read_table(spark, tables_dir, "feed_lines").select("recv_ts", "value"), partitions)
    words = whitespace_tokens(feed, line="value", keep=("recv_ts",))
    return windowed_word_counts(words, "recv_ts", size)
