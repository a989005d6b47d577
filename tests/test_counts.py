"""Running counts, totals and routing on small frames built here, against brute force."""

from __future__ import annotations

from collections import Counter

from lexitally.operators import (
    expand_ranges,
    route_by_length,
    route_totals,
    routed_counts,
    running_counts,
    whitespace_tokens,
    windowed_word_counts,
    word_totals,
)
from tests.conftest import assert_same_multiset


def brute_running(words):
    seen = Counter()
    out = []
    for w in words:
        seen[w] += 1
        out.append((w, seen[w]))
    return out


def test_running_counts_small_chunks_and_skew(spark):
    # One hot word holding most rows, a few rare words, an empty word.
    words = ["hot"] * 5000 + ["a", "b", "a", "", "c"] * 7
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = running_counts(df, chunk_size=37, partitions=5).collect()
    assert_same_multiset([tuple(r) for r in got], brute_running(words))


def test_expand_ranges_bounds(spark):
    df = spark.createDataFrame(
        [("x", 5, 9), ("y", 1, 1), ("z", 3, 2), ("w", 1, 100)], "word string, first long, last long"
    )
    got = [tuple(r) for r in expand_ranges(df, chunk_size=7, partitions=3).collect()]
    expected = [("x", i) for i in range(5, 10)] + [("y", 1)] + [("w", i) for i in range(1, 101)]
    assert_same_multiset(got, expected)


def test_word_totals_is_histogram(spark):
    words = ["a", "b", "a", "", "a"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert sorted(tuple(r) for r in word_totals(df).collect()) == sorted(Counter(words).items())


def test_routing_example(spark):
    lines = ["go spark stream go", "stream  spark data"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    routed = route_by_length(whitespace_tokens(df))
    got = [tuple(r) for r in routed_counts(routed).collect()]
    expected = [
        ("overFive", "stream>5", 1),
        ("overFive", "stream>5", 1),
        ("equalFive", "spark=5", 1),
        ("equalFive", "spark=5", 1),
        ("main", "go", 1),
        ("main", "go", 2),
        ("main", "data", 1),
        ("main", "", 1),
    ]
    assert_same_multiset(got, expected)


def test_routing_counts_utf16_units(spark):
    df = spark.createDataFrame([("😀😀😀",), ("a😀😀",), ("abcd",)], "word string")
    got = {r.route: r.word for r in route_by_length(df).collect()}
    assert got == {"overFive": "😀😀😀>5", "equalFive": "a😀😀=5", "main": "abcd"}


def test_route_totals_zero_fill(spark):
    df = spark.createDataFrame([("ab",), ("abc",)], "word string")
    got = {r.route: r.tokens for r in route_totals(route_by_length(df)).collect()}
    assert got == {"overFive": 0, "equalFive": 0, "main": 2}


def test_five_second_windows(spark):
    # Seconds after 2024-01-01 00:00:00 UTC and the line received then.
    rows = [(0.0, "a b a"), (0.999, "a"), (4.999, "b"), (5.0, "a"), (16.0, "A a")]
    df = spark.createDataFrame(
        [(1704067200 + s, line) for s, line in rows], "t double, line string"
    ).selectExpr("timestamp_seconds(t) AS ts", "line")
    counts = windowed_word_counts(whitespace_tokens(df, keep=("ts",)), "ts", "5 seconds")
    got = sorted(
        (int(r.window_start.timestamp()) - 1704067200, r.word, r["count"]) for r in counts.collect()
    )
    assert got == [(0, "a", 3), (0, "b", 2), (5, "a", 1), (15, "A", 1), (15, "a", 1)]


def test_expand_ranges_two_levels(spark):
    # 3 groups of 4 chunks of 4 counts, plus a remainder: every level is exercised.
    df = spark.createDataFrame([("big", 1, 203), ("one", 7, 7)], "word string, first long, last long")
    got = [tuple(r) for r in expand_ranges(df, chunk_size=4, partitions=3).collect()]
    assert_same_multiset(got, [("big", i) for i in range(1, 204)] + [("one", 7)])
