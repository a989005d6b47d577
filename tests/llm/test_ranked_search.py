"""Ranked search against scores of all documents computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np

from lexitally.llm import ranked_search
from lexitally.llm.ranked_search import Shard, search_documents
from tests.conftest import tables

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in queries:
        scores = []
        for (doc_id, c), size in zip(counts, sizes):
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * size * n // total)))
                for t in terms_of(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def search(spark, docs, queries, **settings):
    # The extra columns clash with names of the result.
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    queries = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, rank string")
    return sorted((tuple(r) for r in search_documents(docs.repartition(3), queries, **settings).collect()), key=repr)


def test_equals_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_PAIRS", 20_000)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(-1, None), (-2, ""), (-3, "..."), (-4, "a_b Ä ä 1"), (-5, "Ä the" * 3), (None, "the of"), (None, "the of"), (-6, "the of"), (-7, "long the " * 150_000)]
    queries = [tuple(r) for r in spark.read.parquet(f"{tables('sf0.001')}/benchmark.parquet").select("item_id", "text").collect()]
    queries += [(-1, None), (-2, "?"), (-3, "the THE of"), (-3, "ä b"), (None, "1"), (-4, "nowhereatall")]
    want = sorted(plain_ranking(docs, queries, 10), key=repr)
    assert search(spark, docs, queries) == want
    monkeypatch.setattr(ranked_search, "query_blocks", lambda q, f=ranked_search.query_blocks: f(q, 60))
    assert search(spark, docs, queries) == want


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == search(spark, [(1, "a")], []) == search(spark, [(1, None)], [(1, "a")]) == []


def test_search_keeps_ties_and_stops_early(monkeypatch):
    rng = random.Random(5)
    n_terms, n_docs = 6, 4000
    table = np.array([[rng.choice([0, 0, 1, 2, 3, 50 * (d % 97 == 0)]) for _ in range(n_terms)] for d in range(n_docs)])
    docs, terms = np.nonzero(table)
    shard = Shard(np.arange(n_docs)[::-1].copy(), docs, terms, table[docs, terms], n_terms)
    weights = np.array([3, 1, 2, 0, 5, 1])
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores, ids = shard.search(np.arange(n_terms), weights, 10, nothing)
    want = sorted((-int(row @ weights), n_docs - 1 - d) for d, row in enumerate(table))[:10]
    assert [(-s, i) for s, i in zip(scores, ids)] == want

    merged = []
    monkeypatch.setattr(ranked_search, "_merged", lambda best, found, k, f=ranked_search._merged: merged.append(len(found[0])) or f(best, found, k))
    shard.search(np.arange(n_terms), weights, 10, nothing)
    assert sum(merged) < n_docs / 2
