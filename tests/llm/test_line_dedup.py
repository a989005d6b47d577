"""Near-duplicate lines against brute force over all pairs of lines."""

import random

from lexitally.llm.line_dedup import drop_repeated_lines
from tests.conftest import tables
from tests.llm.brute import components, similar_pairs


def shingles(line):
    return frozenset(line[i : i + 10] for i in range(max(len(line) - 9, 1)))


def expected(rows):
    lines = {}
    for doc_id, text in rows:
        for no, line in enumerate((text or "").split("\n")):
            if line:
                lines.setdefault(line, []).append((doc_id, no))
    names = sorted(lines, key=lambda line: min(lines[line]))
    group = components(range(len(names)), similar_pairs({i: shingles(n) for i, n in enumerate(names)}, 75))
    first = {}
    for i, name in enumerate(names):
        first[group[i]] = min(first.get(group[i], (10**9, 0)), min(lines[name]))
    gone = {place for i, name in enumerate(names) for place in lines[name] if place != first[group[i]]}
    return {d: text and "\n".join(line for no, line in enumerate(text.split("\n")) if (d, no) not in gone) for d, text in rows}


def test_edited_lines(spark):
    # Invented words; lines are repeated with a few words changed.
    rng = random.Random(6)
    make = lambda n: [rng.choice(["stone", "river", "é", "lamp", "of", "green"]) + str(rng.randrange(900)) for _ in range(n)]
    bases = [make(rng.randrange(8, 60)) for _ in range(15)]
    rows = []
    for doc_id in range(120):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(bases)) if rng.random() < 0.7 else make(12)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = make(1)[0]
            lines += [" ".join(words), rng.choice(["", "short line", "short line"])]
        rows.append((doc_id, "\n".join(lines)))
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = expected(rows)
    wrong = [d for d in want if got[d] != want[d]]
    # Banding misses under one in a hundred pairs at the threshold.
    assert len(wrong) <= 1


def test_odd_rows(spark):
    line = "this line is long enough to be compared with others"
    rows = [(1, line, "a"), (1, line, "a"), (2, line + "\nx\n" + line, "b"), (None, line, "c"), (3, None, "d"), (4, "", "e"), (5, "ha " * 30_000, "f"), (6, "ha " * 90, "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = sorted(((r.doc_id or 0), r.text or "", r.lines, r.lines_removed) for r in drop_repeated_lines(df).collect())
    assert got == [(0, line, 1, 0), (1, line, 1, 0), (1, line, 1, 0), (2, "x", 3, 2), (3, "", 0, 0), (4, "", 1, 0), (5, "ha " * 30_000, 1, 0), (6, "", 1, 1)]
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_short_lines(spark):
    rows = [(1, "All rights reserved.\n\nred"), (2, "red\n\nAll rights reserved.\nblue"), (3, "All rights reserved!\nRed")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nblue", 3: "Red"}


def test_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == expected(rows)
