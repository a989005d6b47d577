"""Benchmark matches against a direct edit-distance search."""

import random

from lexitally.llm.decontamination import allowed_edits, benchmark_matches
from tests.conftest import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1))
    return row[-1]


def test_edited_passages_are_found(spark):
    # Invented words; items are pasted with replaced, dropped and added words.
    rng = random.Random(8)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, make(rng.randrange(12, 60))) for i in range(40)]
    docs, wanted = [], {}
    for doc_id in range(400):
        item_id, words = rng.choice(items)
        words = list(words)
        for _ in range(allowed_edits(len(words))):
            at = rng.randrange(1, len(words) - 1)
            words[at : at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
        if doc_id % 4:
            wanted[doc_id] = item_id
            docs.append((doc_id, " ".join(make(rng.randrange(80)) + words + make(rng.randrange(80))).upper()))
        else:
            docs.append((doc_id, " ".join(make(200))))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_matches(df, bench).collect()}
    missing = set(wanted.items()) - set(got)
    assert set(got) <= set(wanted.items()) and len(missing) <= len(wanted) // 100
    texts, by_id = dict(docs), dict(items)
    for (doc_id, item_id), r in got.items():
        run = texts[doc_id].lower().split()[r.start_word : r.start_word + r.n_words]
        assert r.edits == edits(run, by_id[item_id]) <= allowed_edits(len(by_id[item_id]))


def test_dropped_and_added_words(spark):
    # Invented words; the item has 20 of them, so four may be edited.
    item = [f"w{i}" for i in range(20)]
    dropped = [w for i, w in enumerate(item) if i not in (3, 8, 12, 16)]
    added = [x for i, w in enumerate(item) for x in ([w, f"new{i}"] if i in (3, 8, 12, 16) else [w])]
    other = [f"x{i}" for i in range(30)]
    texts = [dropped, other + dropped, dropped + other, other + added + other, added, dropped[1:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    found = sorted((r.doc_id, r.edits, r.start_word, r.n_words) for r in got.collect())
    assert found == [(0, 4, 0, 16), (1, 4, 30, 16), (2, 4, 0, 16), (3, 4, 30, 24), (4, 4, 0, 24)]


def test_exact_copies_in_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    bench = spark.read.parquet(f"{tables('sf0.01')}/benchmark.parquet")
    items = {r.item_id: r.text for r in bench.collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    exact = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()}
    assert exact <= got


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "one two"), (None, "z " * 9)], "item_id long, text string")
    docs = spark.createDataFrame([(5, "x " + item, 1), (5, item, 1), (None, item, 2), (6, None, 3), (7, "one two", 4)], "doc_id long, text string, start int")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, bench).collect()}
    assert got == {(5, 1, 0), (None, 1, 0)}
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert benchmark_matches(docs, bench.limit(0)).count() == 0
