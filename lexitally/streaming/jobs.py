"""The streaming jobs, each a function from a source stream to a started query.

Sources come from ``lexitally.sources`` (a feed folder or socket, a topic, the rate
generator, a watched folder); each job shapes the stream and starts it on its sink with
a checkpoint, so positions, counts and open windows survive a stop and restart. Every
job also has a ``*_frame`` function returning the unstarted streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.generator import generated_string
from lexitally.functions.payload import payload_text
from lexitally.functions.render import console_line, message_line
from lexitally.functions.text import normalized_words, utf16_units, whitespace_split
from lexitally.operators.dedup import first_copy_per_id, header_record_id, header_value
from lexitally.operators.routing import MAIN, route_by_length
from lexitally.operators.tokenize import explode_words
from lexitally.sinks.text import printed
from lexitally.sinks.topic import publish_stream, record_id_header, to_messages
from lexitally.streaming.first_copies import first_copies_stream
from lexitally.streaming.reduce import running_reduce_stream, windowed_reduce
from lexitally.streaming.running import counted_stream, running_counts_stream
from lexitally.streaming.runner import start
from lexitally.streaming.totals import ChangeWriter, start_changes, start_word_totals
from lexitally.streaming.windows import live_windowed_counts, windowed_counts_stream

#: How far a record's time may lie behind the newest one and still count in its window.
FEED_DELAY, TOPIC_DELAY = "1 minute", "45 minutes"


# Totals: the latest count per word, emitted as changes after each micro-batch.


def feed_word_totals(
    feed: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Whitespace-word totals of a line feed (``value`` column)."""
    words = explode_words(feed, whitespace_split("value"))
    return start_word_totals(words, changes, checkpoint, trigger=trigger)


def generated_string_totals(
    ticks: DataFrame, changes: str, checkpoint: str, seed: int = 42, trigger: dict | None = None
) -> StreamingQuery:
    """Totals per generated string of a stream of generator row ids (``value``)."""
    words = ticks.select(generated_string("value", seed).alias("word"))
    return start_word_totals(words, changes, checkpoint, trigger=trigger)


def file_word_totals(
    lines: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Normalized-word totals of lines from files landing in a watched folder."""
    words = explode_words(lines, normalized_words("line"))
    return start_word_totals(words, changes, checkpoint, trigger=trigger)


# Running counts: one row per occurrence.


def generated_running_count_frame(ticks: DataFrame, seed: int = 42) -> DataFrame:
    """``word, count, rendered`` for every tick: the running count of its string.

    A generated string holds no whitespace, so the whitespace split keeps it whole.
    """
    strings = ticks.select(generated_string("value", seed).alias("text"))
    words = explode_words(strings, whitespace_split("text"))
    return running_counts_stream(words).withColumn("rendered", console_line())


def generated_string_running_count(
    ticks: DataFrame,
    checkpoint: str,
    path: str | None = None,
    seed: int = 42,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print running counts of generated strings; given ``path``, also store them."""
    frame = generated_running_count_frame(ticks, seed)
    if path is None:
        return start(frame.select("rendered"), checkpoint, sink="console", trigger=trigger)
    return start(printed(frame, "rendered"), checkpoint, sink="parquet", path=path, trigger=trigger)


def feed_running_count_frame(feed: DataFrame) -> DataFrame:
    """``word, count`` for every whitespace word of a feed: its running count."""
    return running_counts_stream(explode_words(feed, whitespace_split("value")))


def feed_running_word_counts(
    feed: DataFrame, checkpoint: str, path: str, trigger: dict | None = None
) -> StreamingQuery:
    return start(
        feed_running_count_frame(feed), checkpoint, sink="parquet", path=path, trigger=trigger
    )


# Running reduce with a user's own function.


def _next_pause(record: tuple | None, seq: int, received: int) -> tuple:
    """``lines, seq, longest_pause_us, received`` after one more line."""
    if record is None:
        return 1, seq, 0, received
    lines, _, longest, before = record
    return lines + 1, seq, max(longest, received - before), received


def longest_pause_frame(feed: DataFrame) -> DataFrame:
    """``feed, lines, seq, longest_pause_us`` for every line of every feed: its number, and the
    longest time without a line so far. Lines count in ``seq`` order."""
    timed = feed.select("feed", "seq", F.unix_micros("recv_ts").alias("received"))
    record = "lines bigint, seq bigint, longest_pause_us bigint, received bigint"
    return running_reduce_stream(timed, ["feed"], ["seq", "received"], _next_pause, record, ["seq"]).drop("received")


def feed_running_longest_pause(feed: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Report at every line how long its feed has been silent at most."""
    return start(longest_pause_frame(feed), checkpoint, sink="parquet", path=path, trigger=trigger)


# Length routing with running counts on the main output.


def routed_count_frame(feed: DataFrame, text: str = "value") -> DataFrame:
    """``route, word, count``: side outputs with count 1, running counts on main.

    One read of the source feeds all three outputs.
    """
    routed = route_by_length(explode_words(feed, whitespace_split(text)))
    counted = counted_stream(routed, ("route", "word"), F.col("route") == MAIN)
    return counted.select("route", "word", "count")


def feed_routed_word_count(
    feed: DataFrame,
    checkpoint: str,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route a feed's words and print all outputs; given ``path``, also store them split by route."""
    frame = routed_count_frame(feed)
    if path is None:
        lines = frame.select("route", console_line().alias("rendered"))
        return start(lines, checkpoint, sink="console", trigger=trigger)
    shown = printed(frame, console_line())
    return start(shown, checkpoint, sink="parquet", path=path, trigger=trigger, partition_by=("route",))


# Windowed counts, each window emitted once when it closes.


def window_count_frame(
    records: DataFrame, time: str, size: str, text: str = "value", delay: str = FEED_DELAY
) -> DataFrame:
    """``window_start, window_end, word, count, rendered`` per closed window."""
    counts = windowed_counts_stream(records, time, size, text=text, delay=delay)
    return counts.withColumn("rendered", console_line())


def feed_window_word_count(
    feed: DataFrame,
    checkpoint: str,
    time: str = "recv_ts",
    size: str = "5 seconds",
    path: str | None = None,
    delay: str = FEED_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-window whitespace word counts of a feed, printed and, given ``path``, stored."""
    frame = window_count_frame(feed, time, size, delay=delay)
    if path is None:
        return start(frame.select("rendered"), checkpoint, sink="console", trigger=trigger)
    return start(printed(frame, "rendered"), checkpoint, sink="parquet", path=path, trigger=trigger)


def _longer_line(a: tuple, b: tuple) -> tuple:
    """The longer of two lines ``(units, seq, value)``, or the earlier one if equally long."""
    return max(a, b, key=lambda line: (line[0], -line[1]))


def longest_line_frame(feed: DataFrame, size: str = "5 seconds", delay: str = FEED_DELAY) -> DataFrame:
    """``window_start, window_end, feed, seq, value``: each feed's longest line per window, in UTF-16 units."""
    lines = feed.select("feed", "recv_ts", utf16_units("value").cast("long").alias("units"), "seq", "value")
    kept = windowed_reduce(lines, "recv_ts", size, ["feed"], ["units", "seq", "value"], _longer_line, delay)
    return kept.drop("units")


def feed_window_longest_line(feed: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the longest line of each feed per 5-second window once the window closes."""
    return start(longest_line_frame(feed), checkpoint, sink="parquet", path=path, trigger=trigger)


def live_feed_window_word_count(
    feed: DataFrame,
    checkpoint: str,
    size: str = "5 seconds",
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-window word counts of a live feed on processing time, closed on the clock
    even while the feed is idle; printed and, given ``path``, stored."""
    counts = live_windowed_counts(feed.select("value"), size).withColumn("rendered", console_line())
    if path is None:
        return start(counts.select("rendered"), checkpoint, sink="console", trigger=trigger)
    return start(printed(counts, "rendered"), checkpoint, sink="parquet", path=path, trigger=trigger)


def live_topic_window_word_count(
    records: DataFrame,
    checkpoint: str,
    topic: str = "lines-in",
    size: str = "5 seconds",
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-window word counts of a live topic on processing time, closed on the clock even
    while the topic is idle; printed and, given ``path``, stored."""
    return live_feed_window_word_count(_payloads(records, topic), checkpoint, size, path, trigger)


def live_topic_window_relay(
    records: DataFrame,
    checkpoint: str,
    source_topic: str = "gen-strings",
    sink_topic: str = "window-counts",
    size: str = "1 second",
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a live topic's word counts per processing-time window, as ``word: n``."""
    counts = live_windowed_counts(_payloads(records, source_topic), size)
    return publish_stream(_count_messages(counts), checkpoint, sink_topic, brokers, path, trigger)


def _payloads(records: DataFrame, topic: str) -> DataFrame:
    return topic_text_frame(records, topic).select(F.col("text").alias("value"))


def _count_messages(counts: DataFrame) -> DataFrame:
    return to_messages(counts, message_line(), keep=("window_start", "window_end", "word", "count"))


def topic_text_frame(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of ``topic`` with ``text``, the decoded payload."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.withColumn("text", payload_text("value"))


def topic_window_word_count(
    records: DataFrame,
    checkpoint: str,
    topic: str = "lines-in",
    size: str = "5 seconds",
    time: str = "timestamp",
    path: str | None = None,
    delay: str = TOPIC_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-window whitespace word counts of one topic's messages, printed and, given ``path``, stored."""
    frame = window_count_frame(topic_text_frame(records, topic), time, size, "text", delay)
    if path is None:
        return start(frame.select("rendered"), checkpoint, sink="console", trigger=trigger)
    return start(printed(frame, "rendered"), checkpoint, sink="parquet", path=path, trigger=trigger)


def trending_words(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` most frequent words of each window: ``window_start, window_end, rank, word, count``.

    Equally frequent words rank in ASCII order. Each task ranks its own words first, so only
    ``top`` rows per task and window are compared in one place.
    """
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("count"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("window_start", "window_end", "rank", "word", "count")


def topic_trending_words(
    records: DataFrame,
    checkpoint: str,
    path: str,
    topic: str = "lines-in",
    size: str = "5 minutes",
    top: int = 10,
    time: str = "timestamp",
    delay: str = TOPIC_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank the most frequent normalized words of every window of a topic's messages.

    A window closes as a whole, so its ranks are final and are written once, to the folder of
    the micro-batch that closed it.
    """
    texts = topic_text_frame(records, topic)
    counts = windowed_counts_stream(texts, time, size, "text", normalized_words, delay)
    store = ChangeWriter(path)
    return start(
        counts, checkpoint, sink="foreachBatch", trigger=trigger, for_each_batch=lambda batch, batch_id: store(trending_words(batch, top), batch_id)
    )


def window_relay_frame(
    records: DataFrame, topic: str, size: str = "1 second", time: str = "timestamp",
    delay: str = TOPIC_DELAY,
) -> DataFrame:
    """Per-window counts of a source topic as messages ``word: n`` with no key."""
    counts = windowed_counts_stream(topic_text_frame(records, topic), time, size, "text", delay=delay)
    return _count_messages(counts)


def topic_window_relay(
    records: DataFrame,
    checkpoint: str,
    source_topic: str = "gen-strings",
    sink_topic: str = "window-counts",
    size: str = "1 second",
    brokers: str | None = None,
    path: str | None = None,
    delay: str = TOPIC_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish per-window word counts of a source topic to a sink topic."""
    frame = window_relay_frame(records, source_topic, size, delay=delay)
    return publish_stream(frame, checkpoint, sink_topic, brokers, path, trigger)


# Relays and publishers.


def relay_frame(records: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` as a message with its payload unchanged and no key."""
    return to_messages(records.where(F.col("topic") == topic), F.col("value"))


def topic_relay(
    records: DataFrame,
    checkpoint: str,
    source_topic: str = "gen-strings",
    sink_topic: str = "relayed",
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Copy every message of a source topic to a sink topic."""
    return publish_stream(relay_frame(records, source_topic), checkpoint, sink_topic, brokers, path, trigger)


def _each_once(records: DataFrame, id_col: str, watermark: str | None, delay: str) -> DataFrame:
    """One record per id. Without ``watermark`` the ids seen are kept for the life of the
    query; with a watermark column they are forgotten once it passes them by ``delay``."""
    if watermark is None:
        return records.dropDuplicates([id_col])
    return records.withWatermark(watermark, delay).dropDuplicatesWithinWatermark([id_col])


def generated_messages_frame(
    ticks: DataFrame, seed: int = 42, id_header: str = "gen_id", watermark: str | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """One message per generator row: the generated string, with the row id as header.

    A row sent twice (equal ``value``) is published once, and a row without an id not at
    all. ``watermark`` and ``delay`` bound the set of ids kept, as in ``feed_messages_frame``.
    """
    unique = _each_once(ticks.where(F.col("value").isNotNull()), "value", watermark, delay)
    return to_messages(unique, generated_string("value", seed), record_id_header("value", id_header))


def generated_topic_fill(
    ticks: DataFrame,
    checkpoint: str,
    sink_topic: str = "gen-strings",
    seed: int = 42,
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    watermark: str | None = None,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Publish a generated string once per generator row, each carrying its row id."""
    messages = generated_messages_frame(ticks, seed, watermark=watermark, delay=delay)
    return publish_stream(messages, checkpoint, sink_topic, brokers, path, trigger)


def feed_messages_frame(
    feed: DataFrame, id_col: str = "seq", watermark: str | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """One message per receipt of a feed: the line's bytes, with ``seq`` as header.

    A receipt logged twice (equal ``seq``) is published once. Without ``watermark`` the
    set of seen ids is kept for the life of the query; with a watermark column, ids are
    forgotten once the watermark passes them by ``delay``.
    """
    unique = _each_once(feed, id_col, watermark, delay)
    return to_messages(unique, F.col("value").cast("binary"), record_id_header(id_col, id_col))


def feed_topic_publish(
    feed: DataFrame,
    checkpoint: str,
    sink_topic: str = "lines-in",
    brokers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    watermark: str | None = None,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Publish every receipt of a live feed once, with its ``seq`` as record id."""
    messages = feed_messages_frame(feed, watermark=watermark, delay=delay)
    return publish_stream(messages, checkpoint, sink_topic, brokers, path, trigger)


def resent_dedup_frame(records: DataFrame, topic: str = "lines-in") -> DataFrame:
    """``partition, offset, src, seq, value`` of a topic's messages without re-sent ones.

    A message's id is its sender and the sender's own number, in the headers ``src`` and ``seq``.
    """
    sent = records.where(F.col("topic") == topic).select(
        "partition", "offset", header_value("src").alias("src"), header_value("seq").alias("seq"), "value"
    )
    return first_copies_stream(sent, ["src", "seq"])


def topic_dedup(records: DataFrame, checkpoint: str, path: str, topic: str = "lines-in", trigger: dict | None = None) -> StreamingQuery:
    """Store a topic's messages, each once however often its sender sent it."""
    return start(resent_dedup_frame(records, topic), checkpoint, sink="parquet", path=path, trigger=trigger)


def dedup_published_frame(records: DataFrame, id_header: str = "gen_id") -> DataFrame:
    """Drop every record whose header id was seen before (reader-side duplicate removal)."""
    with_id = records.withColumn(id_header, header_record_id("headers", id_header))
    return with_id.where(F.col(id_header).isNotNull()).dropDuplicates([id_header])


def first_copies_frame(records: DataFrame, topic: str = "gen-strings", id_header: str = "gen_id") -> DataFrame:
    """Per record id of ``topic``: the value of its earliest copy by (timestamp,
    partition, offset) and the number of copies, kept in the state store."""
    with_id = records.where(F.col("topic") == topic).withColumn(
        id_header, header_record_id("headers", id_header)
    )
    return first_copy_per_id(with_id, id_header)


def published_first_copies(
    records: DataFrame,
    changes: str,
    checkpoint: str,
    topic: str = "gen-strings",
    id_header: str = "gen_id",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Read a topic written at least once as a stream and keep one copy per record id;
    each batch writes the ids whose first copy or count changed."""
    return start_changes(first_copies_frame(records, topic, id_header), changes, checkpoint, trigger)
