"""Streaming jobs on small inputs written here: batches, stops and restarts."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from lexitally.operators import whitespace_tokens
from lexitally.sinks import publish_batch, read_published, record_id_header, to_messages
from lexitally.sources import read_line_feed, read_text_files
from lexitally.streaming import AVAILABLE_NOW, latest_totals, read_changes, run_until_done, start
from lexitally.streaming import jobs
from lexitally.streaming.running import running_counts_stream
from tests.conftest import assert_same_multiset

FEED = "seq bigint, feed string, recv_ts timestamp, value string"


def land_lines(spark, folder, rows):
    """Append one feed capture file: rows of (seconds after 2024-01-01 UTC, line)."""
    df = spark.createDataFrame(
        [(i, "f", float(1704067200 + t), v) for i, (t, v) in enumerate(rows)], "seq bigint, feed string, t double, value string"
    ).selectExpr("seq", "feed", "timestamp_seconds(t) AS recv_ts", "value")
    df.coalesce(1).write.mode("append").parquet(folder)


def feed_stream(spark, folder):
    return read_line_feed(spark, folder, schema=FEED, max_files_per_trigger=1)


def test_running_counts_continue_after_restart(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")

    def run():
        words = whitespace_tokens(feed_stream(spark, folder), line="value")
        run_until_done(start(running_counts_stream(words), cp, path=out, trigger=AVAILABLE_NOW, rocksdb=True))

    land_lines(spark, folder, [(0, "a a b")])
    land_lines(spark, folder, [(1, "a c")])
    run()
    land_lines(spark, folder, [(2, "a b")])
    run()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [("a", 1), ("a", 2), ("b", 1), ("a", 3), ("c", 1), ("a", 4), ("b", 2)]
    assert_same_multiset(got, expected)


def test_running_counts_hot_word_in_one_batch(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    land_lines(spark, folder, [(i, "hot hot x") for i in range(300)])
    words = whitespace_tokens(feed_stream(spark, folder), line="value")
    counted = jobs.counted_stream(words, ("word",), None, chunk_size=7)
    run_until_done(start(counted, cp, path=out, trigger=AVAILABLE_NOW, rocksdb=True))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [("hot", i) for i in range(1, 601)] + [("x", i) for i in range(1, 301)]
    assert_same_multiset(got, expected)


def test_totals_emit_changes_per_batch_and_survive_restart(spark, tmp_path):
    folder, cp, changes = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "changes")

    def run():
        run_until_done(jobs.feed_word_totals(feed_stream(spark, folder), changes, cp, AVAILABLE_NOW))

    land_lines(spark, folder, [(0, "a a b")])
    land_lines(spark, folder, [(1, "a c")])
    run()
    land_lines(spark, folder, [(2, "a b")])
    run()
    per_batch = {}
    for r in read_changes(spark, changes).collect():
        per_batch.setdefault(r.batch_id, set()).add((r.word, r["count"]))
    assert [per_batch[b] for b in sorted(per_batch)] == [{("a", 2), ("b", 1)}, {("a", 3), ("c", 1)}, {("a", 4), ("b", 2)}]
    assert sorted(tuple(r) for r in latest_totals(spark, changes).collect()) == [("a", 4), ("b", 2), ("c", 1)]


def test_routed_stream_single_pass(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    land_lines(spark, folder, [(0, "go spark stream go"), (1, "stream  spark data")])
    run_until_done(jobs.feed_routed_word_count(feed_stream(spark, folder), cp, out, AVAILABLE_NOW))
    got = [tuple(r) for r in spark.read.parquet(out).select("route", "word", "count").collect()]
    expected = [
        ("overFive", "stream>5", 1), ("overFive", "stream>5", 1),
        ("equalFive", "spark=5", 1), ("equalFive", "spark=5", 1),
        ("main", "go", 1), ("main", "go", 2), ("main", "data", 1), ("main", "", 1),
    ]
    assert_same_multiset(got, expected)
    assert sorted(os.listdir(out)) == ["_spark_metadata", "route=equalFive", "route=main", "route=overFive"]


def test_windows_close_once_and_idle_windows_stay_empty(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    land_lines(spark, folder, [(0.0, "a b a"), (0.999, "a"), (4.999, "b")])
    land_lines(spark, folder, [(5.0, "a")])
    land_lines(spark, folder, [(16.0, "A a")])
    land_lines(spark, folder, [(86400.0, None)])
    run_until_done(jobs.feed_window_word_count(feed_stream(spark, folder), cp, path=out, trigger=AVAILABLE_NOW))
    got = sorted(
        (int(r.window_start.timestamp()) - 1704067200, r.word, r["count"], r.rendered)
        for r in spark.read.parquet(out).collect()
    )
    assert got == [
        (0, "a", 3, "a : 3"), (0, "b", 2, "b : 2"), (5, "a", 1, "a : 1"), (15, "A", 1, "A : 1"), (15, "a", 1, "a : 1"),
    ]


def test_text_files_repeated_path_read_twice(spark, tmp_path):
    f = tmp_path / "a.txt"
    f.write_bytes(b"one\r\ntwo\x0bthree\n\n")
    got = [r.line for r in read_text_files(spark, [str(f), str(f)]).collect()]
    assert sorted(got) == sorted(["one", "two\x0bthree", ""] * 2)


def test_published_ids_survive_a_resent_batch(spark, tmp_path):
    # Made-up generator rows; the second publish re-sends the first batch.
    topic = str(tmp_path / "topic")
    rows = spark.createDataFrame([(i, f"s{i}") for i in range(5)], "id bigint, text string")
    messages = to_messages(rows, F.col("text").cast("binary"), record_id_header("id", "gen_id"))
    publish_batch(messages, "gen", path=topic)
    publish_batch(messages.where("id < 3"), "gen", path=topic)
    published = read_published(spark, topic)
    assert published.count() == 8
    kept = jobs.dedup_published_frame(published, "gen_id").select("gen_id", F.col("value").cast("string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(i, f"s{i}") for i in range(5)]


def test_feed_publish_drops_receipts_logged_twice(spark, tmp_path):
    folder, cp, topic = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "topic")
    spark.createDataFrame(
        [(1, "f", "x "), (2, "f", "y"), (1, "f", "x "), (3, "f", "y")], "seq bigint, feed string, value string"
    ).withColumn("recv_ts", F.current_timestamp()).select("seq", "feed", "recv_ts", "value").coalesce(1).write.parquet(folder)
    run_until_done(jobs.feed_topic_publish(feed_stream(spark, folder), cp, path=topic, trigger=AVAILABLE_NOW))
    got = sorted((r.value.decode(), r.headers[0].value.decode()) for r in read_published(spark, topic).collect())
    assert got == [("x ", "1"), ("y", "2"), ("y", "3")]


def test_first_copies_stream_equals_batch(spark, tmp_path):
    # Made-up topic records: id 7 is re-sent in a later batch with a later time.
    from lexitally.operators.dedup import first_copy_per_id, header_record_id
    from lexitally.sources.topic import read_topic_files
    from lexitally.streaming.totals import latest_rows

    folder, cp, changes = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "changes")

    def records(rows):
        return spark.createDataFrame(
            [(None, v.encode(), "gen-strings", p, o, float(t), 0, [("gen_id", i.encode())]) for v, p, o, t, i in rows],
            "key binary, value binary, topic string, partition int, offset bigint, t double, timestampType int, "
            "headers array<struct<key:string,value:binary>>",
        ).selectExpr("key", "value", "topic", "partition", "offset", "timestamp_seconds(t) AS timestamp", "timestampType", "headers")

    first = [("a", 0, 1, 10.0, "7"), ("b", 1, 1, 11.0, "8"), ("x", 2, 5, 12.0, "nine")]
    second = [("a-again", 2, 9, 20.0, "7"), ("c", 0, 2, 21.0, "10")]
    records(first).coalesce(1).write.parquet(folder)

    def run():
        stream = read_topic_files(spark, folder, streaming=True, max_files_per_trigger=1)
        run_until_done(jobs.published_first_copies(stream, changes, cp, trigger=AVAILABLE_NOW))

    run()
    records(second).coalesce(1).write.mode("append").parquet(folder)
    run()
    got = latest_rows(spark, changes, "gen_id", "gen_id bigint, value binary, copies bigint")
    batch = records(first + second).withColumn("gen_id", header_record_id())
    expected = first_copy_per_id(batch, "gen_id")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert sorted((r.gen_id, bytes(r.value), r.copies) for r in got.collect()) == [(7, b"a", 2), (8, b"b", 1), (10, b"c", 1)]


def test_console_prints_every_row(tmp_path):
    """30 words of one window, more than Spark's own console sink would show."""
    words = " ".join(f"word{i:02d}" for i in range(30))
    script = f"""
from pyspark.sql import SparkSession
from lexitally.streaming.runner import AVAILABLE_NOW, run_until_done, start
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.createDataFrame([("{words}",)], "value string").write.parquet(r"{tmp_path}/in")
stream = spark.readStream.schema("value string").parquet(r"{tmp_path}/in").selectExpr("explode(split(value, ' '))")
run_until_done(start(stream, r"{tmp_path}/checkpoint", sink="console", trigger=AVAILABLE_NOW))
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
    printed = (done.stdout + done.stderr).splitlines()
    assert [w for w in words.split() if w not in printed] == []


def test_live_windows_close_while_feed_is_idle(spark, tmp_path):
    import time as clock

    from lexitally.streaming import live_windowed_counts

    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    land_lines(spark, folder, [(0, "a b a")])
    counts = live_windowed_counts(feed_stream(spark, folder).select("value"), "2 seconds")
    query = start(counts, cp, path=out, trigger={"processingTime": "1 second"})
    try:
        deadline = clock.time() + 40
        rows = []
        while clock.time() < deadline and not rows:
            clock.sleep(2)
            try:
                rows = spark.read.parquet(out).collect()
            except Exception:
                rows = []
    finally:
        query.stop()
    assert sorted((r.word, r["count"]) for r in rows) == [("a", 2), ("b", 1)]


def test_topic_windows_close_while_topic_is_idle(spark, tmp_path):
    import time as clock

    folder, schema = str(tmp_path / "in"), "topic string, value binary"
    records = [("lines-in", bytearray(b"a b a")), ("other", bytearray(b"c"))]
    spark.createDataFrame(records, schema).write.parquet(folder)
    live = {"size": "2 seconds", "trigger": {"processingTime": "1 second"}}
    read = lambda: spark.readStream.schema(schema).parquet(folder)
    paths = [str(tmp_path / name) for name in ("counts", "relayed")]
    queries = [
        jobs.live_topic_window_word_count(read(), str(tmp_path / "cp1"), path=paths[0], **live),
        jobs.live_topic_window_relay(read(), str(tmp_path / "cp2"), "lines-in", path=paths[1], **live),
    ]
    try:
        deadline, found = clock.time() + 60, [[], []]
        while clock.time() < deadline and not all(found):
            clock.sleep(2)
            try:
                found = [spark.read.parquet(path).collect() for path in paths]
            except Exception:
                found = [[], []]
    finally:
        for query in queries:
            query.stop()
    assert sorted((r.word, r["count"]) for r in found[0]) == [("a", 2), ("b", 1)]
    assert sorted(bytes(r.value) for r in found[1]) == [b"a: 2", b"b: 1"]


def test_ticks_sent_twice_are_published_once(spark, tmp_path):
    folder, schema = str(tmp_path / "in"), "timestamp timestamp, value long"
    for _ in range(2):
        ticks = spark.range(5).selectExpr("timestamp'2024-01-01 00:00:00' AS timestamp", "id AS value").coalesce(1)
        ticks.write.mode("append").parquet(folder)
    for name, bound in (("all", {}), ("recent", {"watermark": "timestamp"})):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        out = str(tmp_path / name)
        run_until_done(jobs.generated_topic_fill(stream, f"{out}-cp", path=out, trigger=AVAILABLE_NOW, **bound))
        published = spark.read.parquet(out).selectExpr("CAST(headers[0].value AS string) AS id")
        assert sorted(r.id for r in published.collect()) == ["0", "1", "2", "3", "4"]


def test_generator_running_count_on_a_live_rate_source(spark, tmp_path):
    import hashlib
    import time as clock

    from lexitally.sources import rate_stream

    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    ticks = rate_stream(spark, rows_per_second=40, seed=42, partitions=2).select("timestamp", "value")
    query = jobs.generated_string_running_count(ticks, cp, out, seed=42, trigger={"processingTime": "1 second"})
    try:
        deadline = clock.time() + 60
        rows = []
        while clock.time() < deadline and len(rows) < 40:
            clock.sleep(2)
            try:
                rows = spark.read.parquet(out).collect()
            except Exception:
                rows = []
    finally:
        query.stop()
    assert len(rows) >= 40
    by_word = {}
    for r in rows:
        by_word.setdefault(r.word, []).append(r["count"])
        assert r.rendered == f"{r.word} : {r['count']}"
    for counts in by_word.values():
        assert sorted(counts) == list(range(1, len(counts) + 1))
    known = {hashlib.md5(f"42:{i}".encode()).hexdigest()[:10] for i in range(100000)}
    assert set(by_word) <= known


def test_python_combine_path_continues_after_restart(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")

    def run():
        words = whitespace_tokens(feed_stream(spark, folder), line="value")
        counted = jobs.counted_stream(words, ("word",), F.col("word") != "x", chunk_size=2)
        run_until_done(start(counted, cp, path=out, trigger=AVAILABLE_NOW))

    land_lines(spark, folder, [(0, "a a b x")])
    run()
    land_lines(spark, folder, [(1, "a x b b")])
    run()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3), ("x", 1), ("x", 1)]
    assert_same_multiset(got, expected)
