"""User-function operators: Python fallbacks equal the built-in forms."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.functions import normalized_words
from lexitally.operators.custom import flat_map, map_values, reduce_by_key, route
from lexitally.plans.text_jobs import python_normalized_words


@pytest.fixture
def small_arrow_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, old)


LINES = ["Don't STOP_2-go", "a a  b", "", "Café Über İx", None, "x" * 50 + " y"]


def test_flat_map_python_equals_column(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    py = sorted(r.word for r in flat_map(df, python_normalized_words).collect())
    jvm = sorted(r.word for r in flat_map(df, normalized_words("line")).collect())
    assert py == jvm


def test_map_values_python_and_column(spark):
    df = spark.createDataFrame([("a",), ("bc",)], "word string")
    py = [r.n for r in map_values(df, len, "word", "n", "int").orderBy("word").collect()]
    jvm = [r.n for r in map_values(df, F.length("word"), "word", "n").orderBy("word").collect()]
    assert py == jvm == [1, 2]


def test_reduce_by_key_python_combiner_across_batches(spark, small_arrow_batches):
    rows = [(f"k{i % 5}", i) for i in range(200)] + [("hot", 1)] * 300
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(3)
    got = dict(tuple(r) for r in reduce_by_key(df, "k", "v", lambda a, b: max(a, b)).collect())
    expected = {}
    for k, v in rows:
        expected[k] = max(expected.get(k, v), v)
    assert got == expected
    summed = dict(tuple(r) for r in reduce_by_key(df, "k", "v", lambda a, b: a + b).collect())
    builtin = dict(tuple(r) for r in reduce_by_key(df, "k", "v", "sum").collect())
    sums = Counter()
    for k, v in rows:
        sums[k] += v
    assert summed == builtin == dict(sums)


def test_route_first_matching_rule_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "n int").withColumn("word", F.col("n").cast("string"))
    rules = [("big", F.col("n") > 4, F.concat("word", F.lit("!"))), ("bigger", F.col("n") > 8, None)]
    got = sorted((r.route, r.word) for r in route(df, rules, "small").collect())
    assert got == [("big", "5!"), ("big", "9!"), ("small", "1")]


def test_route_by_function_with_several_outputs(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "abcdef"), (3, "")], "n int, word string")
    fn = lambda w: [(None, w), ("long", w + ">5")] if len(w) > 5 else [(None, w)] if w else []
    got = sorted((r.n, r.route, r.word) for r in route(df, fn, "main").collect())
    assert got == [(1, "main", "ab"), (2, "long", "abcdef>5"), (2, "main", "abcdef")]


def test_route_by_function_equals_rules(spark):
    df = spark.createDataFrame([(w,) for w in ["a", "fives", "longer", "x" * 9]], "word string")
    rules = [("over", F.length("word") > 5, F.concat("word", F.lit("!")))]
    fn = lambda w: [("over", w + "!")] if len(w) > 5 else [("rest", w)]
    assert sorted(route(df, fn, "rest").collect()) == sorted(route(df, rules, "rest").select("word", "route").collect())
