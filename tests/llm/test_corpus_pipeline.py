"""Stages of the corpus pipeline on small tables."""

from corpus_pipeline import distinct_lines


def test_short_lines_outlive_a_shared_footer(spark):
    # Invented texts.
    footer = "Printed by the river press, all copies may be shared freely."
    rows = [(1, "red lamp\n" + footer), (2, "green stone\n" + footer), (3, footer), (4, ""), (5, footer + "\n \n")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars int")
    got = sorted(tuple(r) for r in distinct_lines(spark, docs, "").collect())
    assert got == [(1, rows[0][1], len(rows[0][1])), (2, "green stone", 11), (4, "", 0)]
