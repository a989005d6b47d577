"""Sampled segmentations: exact round trip, distinctness, and the distribution of draws."""

import os
from collections import Counter
from math import exp, sqrt

import numpy as np
import pyarrow as pa

from lexitally.llm.segmentations import decode_pieces, load_pieces, sample_segmentations, segment_texts
from tests.conftest import tables

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_paths(text, pieces):
    known = {t: i for i, t in enumerate(pieces.texts) if t and i not in set(pieces.byte_ids)}
    paths = [([], 0, 0.0)]
    done = []
    while paths:
        ids, at, weight = paths.pop()
        if at == len(text):
            done.append((tuple(ids), weight))
        for end in range(at + 1, len(text) + 1):
            if (i := known.get(text[at:end])) is not None:
                paths.append(([*ids, i], end, weight + pieces.weights[i]))
    total = sum(exp(w) for _, w in done)
    return {ids: exp(w) / total for ids, w in done}


def test_draws_are_without_replacement_in_proportion_to_mass():
    pieces, n = load_pieces(MODEL), 30_000
    chance = all_paths(b" the in", pieces)
    drawn = [[] for _ in range(n)]
    for row, rank, path, log, _, inclusion, lattice in sample_segmentations(pa.array(["the in"] * n), np.arange(n), pieces, 3):
        ids = tuple(lattice.ids(path, pieces).tolist())
        assert abs(exp(log) - chance[ids]) < 1e-9 and 0 < inclusion <= 1
        drawn[row].append(ids)
    assert all(len(set(d)) == 3 for d in drawn)
    close = lambda seen, p: abs(seen / n - p) < 5 * sqrt(p / n) + 1e-3
    first, second, third = (Counter(d[k] for d in drawn) for k in range(3))
    for x, p in chance.items():
        after = {y: q * p / (1 - q) for y, q in chance.items() if y != x}
        assert close(first[x], p) and close(second[x], sum(after.values()))
        last = sum(q * r / (1 - q) * p / (1 - q - r) for y, q in chance.items() for z, r in chance.items() if len({x, y, z}) == 3)
        assert close(third[x], last)


def test_few_segmentations():
    pieces = load_pieces(MODEL)
    text = "ab"
    chance = all_paths(b" ab", pieces)
    drawn = list(sample_segmentations(pa.array([text]), np.arange(1), pieces, 50))
    assert {tuple(d[6].ids(d[2], pieces).tolist()) for d in drawn} == set(chance) and len(drawn) == len(chance)
    assert all(d[5] == 1 for d in drawn)


def test_round_trip_of_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = decode_pieces(segment_texts(docs, samples=3)).collect()
    assert {r.doc_id for r in got} == set(texts) and all(r.text == texts[r.doc_id] for r in got)
    assert len({(r.doc_id, tuple(r.pieces)) for r in got}) == len(got)
    again = segment_texts(docs.repartition(5, "text"), samples=3).collect()
    assert {(r.doc_id, r["rank"]): tuple(r.pieces) for r in again} == {(r.doc_id, r["rank"]): tuple(r.pieces) for r in got}


def test_odd_rows(spark):
    texts = [None, "", " ", "\n\n", "  a  \t▁b ", "\U0001f600é\x00漢字𝔘", "x" * 70_000, "a"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "ab", 2), (None, "ab", 2)], "doc_id long, text string, rank int")
    got = decode_pieces(segment_texts(df)).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, t or "") for i, t in enumerate(texts)} | {(None, "ab")}
    assert [list(r.pieces) for r in got if r.doc_id in (0, 1)] == [[], []]
    assert segment_texts(df.limit(0)).count() == 0
