"""Tumbling-window word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_word_counts(
    words: DataFrame, time: str, size: str, word: str = "word"
) -> DataFrame:
    """One row per (window, word) with at least one occurrence.

    Windows are tumbling, aligned to the Unix epoch and half-open ``[start, start+size)``.
    Columns ``window_start, window_end, word, count``. On a stream with a watermark on
    ``time`` this emits each window once it closes (append mode).
    """
    return (
        words.groupBy(F.window(F.col(time), size).alias("w"), F.col(word))
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col(word),
            F.col("count"),
        )
    )
