"""MinHash near-duplicates against brute force, on odd rows and on a folder of documents."""

import random

import pytest

from lexitally.llm.near_duplicates import near_duplicate_groups
from tests.conftest import tables
from tests.llm.brute import components, similar_pairs, word_shingles


def expected(rows):
    sets = {i: word_shingles(t) for i, t in rows}
    component = components(sets, similar_pairs(sets, 75))
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_chains_copies_and_borderline_pairs(spark):
    # Invented words; each family holds copies with more and more edits.
    rng = random.Random(5)
    rows, doc_id = [], 100
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(30, 220))]
        for copy in range(14):
            rows.append((doc_id, edited(rng, base, copy % 7)))
            doc_id += 1
        chain = base
        for _ in range(6):
            chain = edited(rng, chain, 3).split(" ")
            rows.append((doc_id, " ".join(chain)))
            doc_id += 1
    rng.shuffle(rows)
    assert found(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_odd_rows(spark):
    long_text = " ".join(str(i) for i in range(60_000))
    rows = [
        (1, "a b c", "x", 1), (2, "A\tB\x0bC ", "y", 2), (3, "", None, 3), (4, None, None, 4), (5, " \n ", "", 5),
        (6, long_text, "", 6), (7, long_text + " end", "", 7), (None, "a b c", "", 8), (9, "É b c", "", 9),
        (10, "é b c", "", 10), (10, "é b c", "", 10),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string, smallest int")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df).collect())
    assert got == [
        (0, 1, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True),
        (6, 59_996, 6, True), (7, 59_997, 6, False), (9, 1, 9, True), (10, 1, 10, True), (10, 1, 10, True),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_documents_match_brute_force(spark, scale):
    docs = spark.read.parquet(f"{tables(scale)}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicate_groups(docs)) == expected(rows)


def test_links_with_a_low_estimate(spark):
    # Invented words; each two texts share three quarters of their shingles, but only 0.57 to 0.59 by the estimate.
    rows = []
    for n in (33559, 65527, 69227, 129573):
        words = [f"w{n}x{i}" for i in range(84)]
        rows += [(2 * n, " ".join(words[:74])), (2 * n + 1, " ".join(words[:64] + words[74:]))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_large_bucket_of_apart_texts(spark):
    # Invented words; 300 texts of one family share much of their wording, and most are no near-duplicates of each other.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(160)]
    rows = [(i, edited(rng, base, rng.choice([1, 2, 5, 6, 7, 8]))) for i in range(300)]
    got, want = found(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))), expected(rows)
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
