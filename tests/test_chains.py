"""Jobs chained through topic folders: a generator fills a topic that a relay and a
window relay read; a feed publisher fills a topic that a windowed count reads."""

from __future__ import annotations

import hashlib
import re


from lexitally.sinks import read_published
from lexitally.sources import read_line_feed, read_topic_files
from lexitally.streaming import AVAILABLE_NOW, run_until_done
from lexitally.streaming import jobs


def heartbeat(spark, folder, topic):
    """One message with no payload, a day after now, in the published-message layout."""
    spark.createDataFrame([(None,)], "value binary").selectExpr(
        "CAST(NULL AS binary) AS key", "value", "array() :: array<struct<key:string,value:binary>> AS headers",
        f"'{topic}' AS topic", "current_timestamp() + INTERVAL 1 DAY AS timestamp", "1 AS timestampType",
    ).write.parquet(folder)


def test_generator_to_topic_to_relays(spark, tmp_path):
    ticks_dir, filled, relayed, windowed = (str(tmp_path / n) for n in ("ticks", "filled", "relayed", "windowed"))
    spark.range(0, 40).selectExpr("current_timestamp() AS timestamp", "id AS value").write.parquet(ticks_dir)
    ticks = spark.readStream.schema("timestamp timestamp, value bigint").parquet(ticks_dir)
    run_until_done(jobs.generated_topic_fill(ticks, str(tmp_path / "cp1"), "gen", path=filled, trigger=AVAILABLE_NOW))

    source = read_topic_files(spark, filled, streaming=True)
    run_until_done(jobs.topic_relay(source, str(tmp_path / "cp2"), "gen", "copy", path=relayed, trigger=AVAILABLE_NOW))
    expected = [hashlib.md5(f"42:{i}".encode()).hexdigest()[:10].encode() for i in range(40)]
    got = [bytes(r.value) for r in read_published(spark, relayed).collect()]
    assert sorted(got) == sorted(expected)

    # A later heartbeat message, in a folder of its own, closes the last window of this
    # bounded run; the glob reads both folders.
    heartbeat(spark, str(tmp_path / "beat"), "gen")
    source = read_topic_files(spark, f"{tmp_path}/{{filled,beat}}", streaming=True)
    run_until_done(jobs.topic_window_relay(source, str(tmp_path / "cp3"), "gen", "counts", path=windowed, trigger=AVAILABLE_NOW))
    rows = read_published(spark, windowed).collect()
    assert sum(r["count"] for r in rows) == 40
    assert all(bytes(r.value) == f"{r.word}: {r['count']}".encode() for r in rows)


def test_feed_to_topic_to_window_counts(spark, tmp_path):
    # Made-up feed capture: receipt 1 is logged twice.
    feed_dir, topic, counted = (str(tmp_path / n) for n in ("feed", "topic", "counted"))
    rows = [(1, "go  go"), (2, "Stop go"), (1, "go  go"), (3, "")]
    spark.createDataFrame(rows, "seq bigint, value string").selectExpr(
        "seq", "'f' AS feed", "current_timestamp() AS recv_ts", "value"
    ).write.parquet(feed_dir)
    feed = read_line_feed(spark, feed_dir)
    run_until_done(jobs.feed_topic_publish(feed, str(tmp_path / "cp1"), "lines", path=topic, trigger=AVAILABLE_NOW))
    heartbeat(spark, str(tmp_path / "beat"), "lines")
    source = read_topic_files(spark, f"{tmp_path}/{{topic,beat}}", streaming=True)
    run_until_done(jobs.topic_window_word_count(source, str(tmp_path / "cp2"), "lines", "1 hour", path=counted, trigger=AVAILABLE_NOW))
    totals = {}
    for r in spark.read.parquet(counted).collect():
        totals[r.word] = totals.get(r.word, 0) + r["count"]
    words = [w for _, line in {1: "go  go", 2: "Stop go", 3: ""}.items() for w in (re.split(" ", line) if line else [""])]
    expected = {}
    for w in words:
        expected[w] = expected.get(w, 0) + 1
    assert totals == expected
