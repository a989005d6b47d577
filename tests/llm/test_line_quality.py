"""The line field: exact marginals by enumeration, and accuracy on documents kept from training."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lexitally.llm.line_quality import FEATURES, fit_quality, held_out, keep_good, line_features, marginals, score_quality
from tests.conftest import tables


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    first = np.array([0, 1, 5, 8])
    emission, transition = rng.normal(size=8), rng.normal(size=(2, 2))
    good, expected = marginals(emission, transition, first)
    moves = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        weights, marginal, pairs = 0, np.zeros(b - a), np.zeros((2, 2))
        for labels in product((0, 1), repeat=b - a):
            w = np.exp(sum(e * y for e, y in zip(emission[a:b], labels)) + sum(transition[x, y] for x, y in zip(labels, labels[1:])))
            weights += w
            marginal += w * np.array(labels)
            for x, y in zip(labels, labels[1:]):
                pairs[x, y] += w
        assert np.allclose(good[a:b], marginal / weights)
        moves += pairs / weights
    assert np.allclose(expected, moves)


def test_lines_of_texts():
    features, length, first = line_features(pa.array(["AB c\n\nA A A", None, "", "x\n", "9"]))
    assert first.tolist() == [0, 3, 4, 5, 7, 8] and length.tolist() == [4, 0, 5, 0, 0, 1, 0, 1]
    assert features[0, 0] == 0.5 and features[7, 1] == 1 and features[2, 6] == 2 / 3


def test_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{tables('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels)
    rows = score_quality(docs, model).join(labels, "doc_id").where(held_out("doc_id")).select("score", "quality").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.97
    assert (good >= 0.7).mean() > 0.97 and (bad < 0.7).mean() > 0.9


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "x\n" * 5000, "c"), (2, "", "b")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 0), (None, 1), (5, 7)], "doc_id long, quality int")
    model = fit_quality(df, labels)
    assert [r.score for r in score_quality(df, model).collect()] == [0.5] * 4
    assert sorted(keep_good(df, model, threshold=0.5).collect()[0].asDict()) == ["doc_id", "score", "text"]
    assert keep_good(df, model, threshold=0.5).count() == 4 and score_quality(df.limit(0), model).count() == 0


def test_training_texts_stay_on_the_executors(spark, monkeypatch):
    driver = os.getpid()

    def elsewhere(texts):
        assert os.getpid() != driver, "the sample's texts are read on the driver"
        return line_features(texts)

    docs = spark.createDataFrame([(i, "a b c\n" * i if i % 2 else "x ! y\n" * i) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    monkeypatch.setattr("lexitally.llm.line_quality.line_features", elsewhere)
    emission, _ = fit_quality(docs, labels)
    assert emission.any()


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    keep_good(docs, ([0.0] * 3 * FEATURES, [[0.0] * 2] * 2))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes])})

    assert docs.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] < 5_000_000
