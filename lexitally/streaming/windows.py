"""Tumbling-window word counts on a stream, each window emitted once when it closes.

``windowed_counts_stream`` takes time from a column of the records (their receive or create
time). The watermark is set on the records, before tokenizing, so every record, even one that
yields no words, moves time forward; a window closes once the watermark passes its end.
``delay`` is how far records may run behind the newest one and still count.

``live_windowed_counts`` takes time from the machine's clock when a record is read. Timers close
its windows, also while nothing arrives, and no record is ever late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from lexitally.functions.text import whitespace_split
from lexitally.operators.tokenize import explode_words
from lexitally.operators.windows import windowed_word_counts

#: Words are dealt to so many groups, each with its own open windows and timers.
CLOCK_GROUPS = 64


class _ClockWindows(StatefulProcessor):
    """Keeps the counts of each micro-batch until their window ends, then adds them up.

    A window that has closed is never opened again: if the clock steps back, records join the
    window after the last closed one, and come out when the clock has passed its end.
    """

    def __init__(self, size_ms: int):
        self.size = size_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "start bigint, words array<string>, counts array<bigint>")
        self.closed = handle.getValueState("closed", "upto bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        counts = pd.concat(list(rows), ignore_index=True).groupby("word")["n"].sum()
        now = timerValues.getCurrentProcessingTimeInMs()
        start = max(now - now % self.size, self.closed.get()[0] if self.closed.exists() else 0)
        self.open.appendValue((start, counts.index.tolist(), counts.tolist()))
        self.handle.registerTimer(start + self.size)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        held = list(self.open.get())
        later = [part for part in held if part[0] >= end]
        if later:
            self.open.put(later)
        else:
            self.open.clear()
        self.closed.update((end,))
        due = [pd.DataFrame({"start": start, "word": list(words), "count": list(counts)}) for start, words, counts in held if start < end]
        if due:
            yield pd.concat(due).groupby(["start", "word"], as_index=False)["count"].sum()


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby(["bucket", "word"]).size().reset_index(name="n")


def live_windowed_counts(
    records: DataFrame,
    size: str,
    text: str = "value",
    tokenizer: Callable[[Column | str], Column] = whitespace_split,
) -> DataFrame:
    """``window_start, window_end, word, count`` per window of the machine's clock.

    ``size`` is a fixed length such as ``"5 seconds"``; windows start at its multiples since the
    epoch. Each is emitted once, by the first trigger after its end.
    """
    spark = records.sparkSession
    length = spark.range(1).select(F.expr(f"unix_millis(timestamp_seconds(0) + INTERVAL {size})")).first()[0]
    words = explode_words(records, tokenizer(text))
    dealt = words.select(F.pmod(F.xxhash64("word"), F.lit(CLOCK_GROUPS)).cast("int").alias("bucket"), "word")
    counted = dealt.mapInPandas(_count_batches, "bucket int, word string, n bigint").groupBy("bucket")
    closed = counted.transformWithStateInPandas(_ClockWindows(length), "start bigint, word string, count bigint", "append", "ProcessingTime")
    return closed.select(
        F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + length).alias("window_end"), "word", "count"
    )


def windowed_counts_stream(
    records: DataFrame,
    time: str,
    size: str,
    text: str = "value",
    tokenizer: Callable[[Column | str], Column] = whitespace_split,
    delay: str = "0 seconds",
) -> DataFrame:
    """``window_start, window_end, word, count`` per closed window, append mode."""
    marked = records.withWatermark(time, delay)
    words = explode_words(marked, tokenizer(text), keep=(time,))
    return windowed_word_counts(words, time, size)
