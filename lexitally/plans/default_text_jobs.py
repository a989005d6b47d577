"""Jobs over the built-in text, the input used when a job is given no path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counts import word_totals
from lexitally.operators.tokenize import normalized_tokens
from lexitally.plans.common import default_lines
from lexitally.plans.file_jobs import running_word_count


def default_text_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word histogram of the built-in text: ``word, count``."""
    return word_totals(normalized_tokens(default_lines(spark, tables_dir)))


def default_text_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file word count run with no input path: it falls back to the built-in text,
    prints the rendered running counts ``(word,n)`` and returns ``word, count,
    rendered``."""
    return running_word_count(spark, None, None, default_text=default_lines(spark, tables_dir))
