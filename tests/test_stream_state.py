"""Streaming jobs that keep records, windows on the machine's clock, or ids in the state store."""

from __future__ import annotations

import random
import time

import pandas as pd

from lexitally.sources import read_line_feed
from lexitally.streaming import AVAILABLE_NOW, jobs, live_windowed_counts, run_until_done, running_reduce_stream, start, stop_when_idle, windowed_reduce
from lexitally.streaming.windows import _ClockWindows

FEED = "seq bigint, feed string, recv_ts timestamp, value string"


def land(spark, folder, rows):
    """Rows of (seq, feed, seconds after 2024-01-01 UTC)."""
    df = spark.createDataFrame([(s, f, 1704067200 + t) for s, f, t in rows], "seq bigint, feed string, t double")
    df.selectExpr("seq", "feed", "timestamp_seconds(t) AS recv_ts", "'' AS value").coalesce(1).write.mode("append").parquet(folder)


def feed_stream(spark, folder):
    return read_line_feed(spark, folder, schema=FEED, max_files_per_trigger=1)


def test_longest_pause_across_batches_and_restart(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    rng = random.Random(4)
    rows = [(i // 2, rng.choice("aaab"), i * 0.5 + rng.choice([0, 0, 3, -2])) for i in range(60)]
    for i, part in enumerate((rows[:20], rows[20:30], rows[30:])):
        land(spark, folder, rng.sample(part, len(part)))
        if i:
            run_until_done(jobs.feed_running_longest_pause(feed_stream(spark, folder), cp, out, AVAILABLE_NOW))
    got = [tuple(r) for r in spark.read.parquet(out).orderBy("feed", "lines").collect()]
    for feed in "ab":
        mine = [r[1:] for r in got if r[0] == feed]
        assert [r[0] for r in mine] == list(range(1, len(mine) + 1))
        assert [r[1] for r in mine] == sorted(s for s, f, _ in rows if f == feed)
        assert [r[2] for r in mine] == sorted(r[2] for r in mine) and mine[0][2] == 0
    # A feed of its own, whose pauses are known.
    land(spark, folder, [(100, "c", 0.0), (101, "c", 2.5), (102, "c", 1.0), (103, "c", 2.0)])
    run_until_done(jobs.feed_running_longest_pause(feed_stream(spark, folder), cp, out, AVAILABLE_NOW))
    pauses = [r[0] for r in spark.read.parquet(out).where("feed = 'c'").orderBy("lines").select("longest_pause_us").collect()]
    assert pauses == [0, 2_500_000, 2_500_000, 2_500_000]


def test_running_reduce_with_text_record(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, folder, [(3, "a", 0.0), (1, "a", 0.0), (2, None, 0.0)])
    joined = running_reduce_stream(feed_stream(spark, folder), ["feed"], ["seq"], lambda r, seq: ((r[0] if r else "") + str(seq),), "seen string", ["seq"])
    run_until_done(start(joined, str(tmp_path / "cp"), path=out, trigger=AVAILABLE_NOW))
    assert sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr) == [("a", "1"), ("a", "13"), (None, "2")]


def test_clock_windows_close_while_idle_and_after_restart(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")

    def run(idle_s):
        counts = live_windowed_counts(spark.readStream.schema("value string").parquet(folder), "3 seconds")
        stop_when_idle(start(counts, cp, path=out, trigger={"processingTime": "500 milliseconds"}), idle_s)

    began = time.time()
    for text, idle_s in (("a b a", 0), ("a  c", 4)):
        spark.createDataFrame([(text,), (None,)], "value string").coalesce(1).write.mode("append").parquet(folder)
        run(idle_s)
    rows = spark.read.parquet(out).collect()
    totals = {}
    for r in rows:
        totals[r.word] = totals.get(r.word, 0) + r["count"]
        assert (r.window_end - r.window_start).total_seconds() == 3 and r.window_start.timestamp() % 3 == 0
        assert began - 3 <= r.window_start.timestamp() <= time.time()
    assert totals == {"a": 3, "b": 1, "": 1, "c": 1}
    assert len({(r.window_start, r.word) for r in rows}) == len(rows)


class Stub:
    """State and timers of one key, kept in memory."""

    def __init__(self):
        self.rows, self.timers, self.value = [], set(), None
        self.getListState = self.getValueState = lambda name, schema: self if name == "open" else self.closed
        self.registerTimer = self.timers.add
        self.appendValue, self.clear = self.rows.append, self.rows.clear

    def get(self):
        return self.value or list(self.rows)

    def put(self, rows):
        self.rows[:] = rows

    def exists(self):
        return self.value is not None

    def update(self, value):
        self.value = value


class Clock:
    def __init__(self, ms):
        self.getCurrentProcessingTimeInMs = self.getExpiryTimeInMs = lambda: ms


def test_no_count_is_lost_when_the_clock_steps_back():
    state, windows, out = Stub(), _ClockWindows(1000), []
    state.closed = Stub()
    windows.init(state)
    for now in (60_500, 61_500, 1_200, 2_700, 61_900, 62_300, 64_000):
        assert not list(windows.handleInputRows((0,), iter([pd.DataFrame({"word": ["a", "b"], "n": [1, 2]})]), Clock(now)))
        for end in sorted(t for t in state.timers if t <= now):
            state.timers.remove(end)
            out += [r for frame in windows.handleExpiredTimer((0,), Clock(now), Clock(end)) for r in frame.itertuples(index=False, name=None)]
    for end in sorted(state.timers):
        out += [r for frame in windows.handleExpiredTimer((0,), Clock(end), Clock(end)) for r in frame.itertuples(index=False, name=None)]
    assert sum(n for _, word, n in out if word == "a") == 7 and sum(n for _, word, n in out if word == "b") == 14
    assert len({r[:2] for r in out}) == len(out)


def test_windowed_reduce_batch_and_stream(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(i, "ab"[i % 2], float(i % 13)) for i in range(60)]
    for part in (rows[:30], rows[30:], [(60, "a", 99.0)]):
        land(spark, folder, part)

    def spread(a, b):
        return min(a[0], b[0]), max(a[1], b[1])

    expected = {}
    for seq, feed, at in rows:
        low, high = expected.get((at // 5 * 5, feed), (seq, seq))
        expected[at // 5 * 5, feed] = min(low, seq), max(high, seq)

    def reduced(frame):
        return windowed_reduce(frame.selectExpr("feed", "recv_ts", "seq AS low", "seq AS high"), "recv_ts", "5 seconds", ["feed"], ["low", "high"], spread, "20 seconds")

    def found(frame):
        return {(r.window_start.timestamp() - 1704067200, r.feed): (r.low, r.high) for r in frame.collect()}

    batch = found(reduced(spark.read.schema(FEED).parquet(folder)))
    assert batch.pop((95.0, "a")) == (60, 60) and batch == expected
    run_until_done(start(reduced(feed_stream(spark, folder)), str(tmp_path / "cp"), path=out, trigger=AVAILABLE_NOW))
    assert found(spark.read.parquet(out)) == expected


def test_text_feed_loses_its_carriage_returns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "capture.txt").write_bytes(b"one\r\n\r\ntwo\r\r\nthree")
    out = str(tmp_path / "out")
    run_until_done(start(read_line_feed(spark, str(tmp_path / "in"), fmt="text"), str(tmp_path / "cp"), path=out, trigger=AVAILABLE_NOW))
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["", "one", "three", "two\r"]
