"""Topic jobs without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lexitally.plans import topic_jobs
from tests.conftest import spark_rows, tables


def python_normalized(text: str) -> list[str]:
    return re.findall(r"[a-z0-9_]+", text.lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_word_totals_brute_force(spark, scale):
    folder = tables(scale)
    records = pq.read_table(f"{folder}/topic_records.parquet", columns=["topic", "value"]).to_pylist()
    expected = Counter()
    for r in records:
        if r["topic"] == "lines-in" and r["value"] is not None:
            expected.update(python_normalized(r["value"].decode("utf-8", "replace")))
    got = dict(spark_rows(topic_jobs.topic_word_totals(spark, folder)))
    assert got == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_payload_text_brute_force(spark, scale):
    folder = tables(scale)
    records = pq.read_table(
        f"{folder}/topic_records.parquet", columns=["topic", "partition", "offset", "value"]
    ).to_pylist()
    expected = Counter(
        (r["topic"], r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        for r in records
    )
    got = Counter(spark_rows(topic_jobs.topic_payload_text(spark, folder)))
    assert got == expected
    valid = [r["value"] for r in records if r["value"] is not None]
    assert any(b"\xff" in v or b"\xef\xbf\xbd" not in v for v in valid)
