"""Repeated 20-word windows against a direct search."""

import random

from lexitally.llm.repeated_windows import remove_repeated_windows
from tests.conftest import tables
from tests.llm.brute import WORD


def expected(rows):
    first = {}
    split = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    out = {}
    for doc_id in sorted(split):
        words = split[doc_id]
        gone = set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + 20))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_planted_passages(spark):
    # Invented words; passages of 15 to 60 words are pasted into several texts.
    rng = random.Random(3)
    make = lambda n: [rng.choice("ab cd é f GH ij k l".split(" ")) + str(rng.randrange(60)) for _ in range(n)]
    passages = [make(n) for n in (15, 19, 20, 21, 40, 60)]
    rows = []
    for doc_id in range(150):
        words = make(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages) + make(rng.randrange(3))
        rows.append((doc_id * 7 % 150, rng.choice(["\n", " ", "\t "]).join(words)))
    rows += [(900, "ha " * 70), (901, "ha " * 30), (902, " "), (903, None), (904, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(remove_repeated_windows(df)) == expected(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    rows = [(None, text, 1), (1, text, 2), (1, text, 3), (2, text + " x", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_windows(df).collect())
    assert got == [(0, 25, 0, text), (1, 25, 0, text), (1, 25, 0, text), (2, 26, 25, "x")]
    assert remove_repeated_windows(df.limit(0)).count() == 0


def test_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(remove_repeated_windows(docs)) == expected(rows)
