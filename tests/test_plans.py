"""Physical plans: no Python in the hot path, pruned scans, pushed filters, partial
aggregation before the exchange."""

from __future__ import annotations

import pytest

from lexitally.plans import feed_jobs, text_jobs, topic_jobs
from tests.conftest import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        text_jobs.word_totals,
        text_jobs.whitespace_word_totals,
        text_jobs.running_word_counts,
        text_jobs.routed_tokens,
        text_jobs.route_token_totals,
        topic_jobs.topic_word_totals,
        feed_jobs.hourly_window_word_counts,
    ],
    ids=lambda j: j.__name__,
)
def test_hot_path_has_no_python(spark, job):
    plan = plan_of(job(spark, tables("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_the_line_text(spark):
    plan = plan_of(text_jobs.word_totals(spark, tables("sf0.01")))
    assert "ReadSchema: struct<value:string>" in plan


def test_topic_filter_reaches_the_scan(spark):
    plan = plan_of(topic_jobs.topic_word_totals(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lines-in)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_totals_aggregate_before_the_exchange(spark):
    plan = plan_of(text_jobs.word_totals(spark, tables("sf0.01")))
    assert "partial_count" in plan
