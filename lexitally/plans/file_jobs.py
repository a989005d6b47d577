"""Jobs that read text files by path and write their results to folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.render import tuple_line
from lexitally.operators.counts import running_counts
from lexitally.operators.partitioning import spread
from lexitally.operators.routing import route_by_length, routed_counts
from lexitally.operators.tokenize import normalized_tokens, whitespace_tokens
from lexitally.plans.common import text_lines
from lexitally.sinks.text import print_lines, write_text
from lexitally.sources.text_files import read_text_files
from lexitally.streaming.workspace import work_dir


def running_word_count(
    spark: SparkSession,
    paths: Sequence[str] | None = None,
    output: str | None = None,
    default_text: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running counts of normalized words of text files, rendered ``(word,n)``.

    Reads every listed path (a path listed twice is read twice); with no path, counts
    ``default_text`` (a frame with a ``line`` column). Writes the rendered lines to the
    new folder ``output``, or prints them when no folder is given. ``partitions`` spreads
    the lines of few large files. Returns the counted
    frame ``word, count, rendered``.
    """
    if paths:
        lines = spread(read_text_files(spark, paths), partitions)
    elif default_text is not None:
        lines = default_text
    else:
        raise ValueError("give input paths or a default text")
    counts = running_counts(normalized_tokens(lines)).withColumn("rendered", tuple_line())
    if output is None:
        print_lines(counts, "rendered")
    else:
        write_text(counts, "rendered", output)
    return counts


def write_routed_branches(routed: DataFrame, output: str) -> None:
    """Write ``route, word, count`` rows into ``output`` with a sub-folder per route."""
    routed.write.mode("errorifexists").partitionBy("route").parquet(output)


def read_routed_branches(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("route", "word", "count")


def routed_branches_written(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Route the words of all text lines in one pass, count the main route, write all
    three branches split by route, and return what was written."""
    output = output or work_dir(spark, "routed_branches")
    routed = route_by_length(whitespace_tokens(text_lines(spark, tables_dir)))
    write_routed_branches(routed_counts(routed), output)
    return read_routed_branches(spark, output)
