"""Ordered running counts against brute force; file jobs and the generator stream."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from lexitally.operators.ordered import ordered_running_counts
from lexitally.plans.file_jobs import running_word_count
from lexitally.sinks import write_text
from lexitally.sources import generated_rows, rate_stream
from tests.conftest import assert_same_multiset


def test_ordered_running_counts_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for path in ["b", "a", "c"]:
        for line_no in range(1, 120):
            for pos in range(rng.randint(0, 4)):
                word = "hot" if rng.random() < 0.6 else rng.choice(["x", "y", ""])
                rows.append((path, line_no, pos, word))
    df = spark.createDataFrame(rows, "path string, line_no bigint, pos int, word string")
    blocks = [F.col("path"), F.floor(F.col("line_no") / 8)]
    got = ordered_running_counts(df, "word", ("path", "line_no", "pos"), blocks, partitions=5)
    seen = {}
    expected = []
    for r in sorted(rows):
        seen[r[3]] = seen.get(r[3], 0) + 1
        expected.append((*r, seen[r[3]]))
    assert_same_multiset([tuple(r) for r in got.select("path", "line_no", "pos", "word", "count").collect()], expected)


def test_running_word_count_falls_back_to_default_text(spark, tmp_path):
    default = spark.createDataFrame([("Keeper's lamp",), ("",), ("the LAMP",)], "line string")
    out = str(tmp_path / "out")
    running_word_count(spark, None, out, default_text=default)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(["(keeper,1)", "(s,1)", "(lamp,1)", "(the,1)", "(lamp,2)"])
    with pytest.raises(Exception):
        write_text(default, "line", out)


def test_running_word_count_reads_listed_files(spark, tmp_path):
    f = tmp_path / "in.txt"
    f.write_bytes(b"A a\r\nb\n")
    out = str(tmp_path / "out")
    counts = running_word_count(spark, [str(f), str(f)], out)
    expected = [("a", i) for i in range(1, 5)] + [("b", 1), ("b", 2)]
    assert_same_multiset([(r.word, r["count"]) for r in counts.collect()], expected)


def test_generated_rows_match_digest(spark):
    got = [tuple(r) for r in generated_rows(spark, 20, seed=3, partitions=4).orderBy("id").collect()]
    assert got == [(i, hashlib.md5(f"3:{i}".encode()).hexdigest()[:10]) for i in range(20)]


def test_rate_stream_generates_strings(spark, tmp_path):
    stream = rate_stream(spark, rows_per_second=50, seed=42, partitions=2)
    query = stream.writeStream.format("memory").queryName("rate_check").option(
        "checkpointLocation", str(tmp_path / "cp")
    ).start()
    try:
        time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.sql("SELECT value, word FROM rate_check").collect()
    assert rows
    assert all(r.word == hashlib.md5(f"42:{r.value}".encode()).hexdigest()[:10] for r in rows)
