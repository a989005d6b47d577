"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.partitioning import spread
from lexitally.operators.tokenize import lines_of
from lexitally.sources.tables import read_table


def text_lines(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = (), partitions: int | None = None
) -> DataFrame:
    """The ``text_lines`` table with ``line`` = value minus one final CR.

    Only ``columns`` and ``value`` are read from the file. ``partitions`` spreads the lines of few large files.
    """
    raw = read_table(spark, tables_dir, "text_lines").select(*columns, "value")
    return lines_of(spread(raw, partitions)).drop("value")


def default_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built-in text: ``line_no`` and ``line``."""
    raw = read_table(spark, tables_dir, "default_lines")
    return lines_of(raw).select("line_no", "line")
