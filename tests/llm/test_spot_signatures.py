"""Spots against a plain loop over words."""

import re

from pyspark.sql import functions as F

from lexitally.llm.spot_signatures import ANCHORS, likeness, printed, spots
from tests.conftest import tables


def plain_spots(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [i for i, w in enumerate(words) if w not in ANCHORS]
    found = {(words[i - 1], *[words[j] for j in content[k : k + 3]]) for k, i in enumerate(content) if i and words[i - 1] in ANCHORS}
    return found or ({tuple(words), "all"} - {"all"} if words else set())


def test_spots_and_likeness(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " !"), (-4, "the"), (-5, "The the"), (-6, "at a bus stop"), (-7, "at a bus stop"), (-8, "x"), (-9, "the end " * 9000)]
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = docs.select("doc_id", "text", spots(F.col("text")).alias("s")).orderBy("doc_id").collect()
    plain = [plain_spots(r.text) for r in rows]
    assert [len(r.s) for r in rows] == [len(p) for p in plain]
    pairs = spark.createDataFrame([(i, a.s, b.s) for i, (a, b) in enumerate(zip(rows, rows[1:]))], "i int, a array<long>, b array<long>")
    got = pairs.select("i", likeness(F.col("a"), F.col("b")).alias("v"), likeness(F.col("a"), F.col("b"), 0.5).alias("w"), (printed(F.col("a")) == printed(F.col("b"))).alias("same")).collect()
    for r in got:
        a, b = plain[r.i], plain[r.i + 1]
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.v - want) < 1e-12 and r.w == (r.v if r.v >= 0.5 else 0) and r.same == (a == b)
