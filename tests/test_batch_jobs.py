"""Batch jobs against their reference SQL, on a scale-factor folder and on the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from lexitally.plans import (
    default_text_jobs,
    feed_jobs,
    generator_jobs,
    reference_sql as sql,
    text_jobs,
    topic_jobs,
)
from tests.conftest import assert_matches_sql, duck_for, tables

JOBS = [
    (text_jobs.word_totals, sql.WORD_TOTALS_SQL),
    (text_jobs.whitespace_word_totals, sql.WHITESPACE_WORD_TOTALS_SQL),
    (text_jobs.running_word_counts, sql.RUNNING_WORD_COUNTS_SQL),
    (text_jobs.running_reduce_counts, sql.MAIN_ROUTE_RUNNING_COUNTS_SQL),
    (text_jobs.rendered_word_totals, sql.RENDERED_WORD_TOTALS_SQL),
    (text_jobs.whitespace_tokens, sql.WHITESPACE_TOKENS_SQL),
    (text_jobs.normalized_tokens, sql.NORMALIZED_TOKENS_SQL),
    (text_jobs.token_utf16_lengths, sql.TOKEN_UTF16_LENGTHS_SQL),
    (text_jobs.routed_tokens, sql.ROUTED_TOKENS_SQL),
    (text_jobs.side_branch_tokens, sql.OVER_FIVE_BRANCH_SQL),
    (text_jobs.route_token_totals, sql.ROUTE_TOKEN_TOTALS_SQL),
    (default_text_jobs.default_text_word_totals, sql.DEFAULT_TEXT_WORD_TOTALS_SQL),
    (default_text_jobs.default_text_running_word_count, sql.DEFAULT_TEXT_RUNNING_WORD_COUNT_SQL),
    (topic_jobs.published_dedup, sql.PUBLISHED_DEDUP_SQL),
    (feed_jobs.hourly_window_word_counts, sql.HOURLY_WINDOW_WORD_COUNTS_SQL),
    (generator_jobs.generated_strings, sql.GENERATED_STRINGS_SQL),
    (text_jobs.custom_functions, sql.WORD_TOTALS_SQL),
    (text_jobs.ordered_running_word_counts, sql.ORDERED_RUNNING_WORD_COUNTS_SQL),
    (text_jobs.distinct_file_word_totals, sql.DISTINCT_FILE_WORD_TOTALS_SQL),
    (topic_jobs.topic_running_bytes, sql.TOPIC_RUNNING_BYTES_SQL),
    (topic_jobs.topic_missing_ranges, sql.TOPIC_MISSING_RANGES_SQL),
    (topic_jobs.topic_lateness_profile, sql.TOPIC_LATENESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, scale, job, query):
    folder = tables(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), query)


def test_route_totals_sum_to_all_tokens(spark):
    folder = tables("sf0.01")
    totals = {r.route: r.tokens for r in text_jobs.route_token_totals(spark, folder).collect()}
    assert set(totals) == {"overFive", "equalFive", "main"}
    all_tokens = text_jobs.whitespace_tokens(spark, folder).count()
    assert sum(totals.values()) == all_tokens
