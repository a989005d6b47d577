"""Word counts, tokens and length routing over the lines of text files.

The input is the ``text_lines`` table: one row per line of an input file (path,
line_no, value). Every job reads whole lines; a line is its value with one final CR
removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.render import console_line, message_line, tuple_line
from lexitally.functions.text import utf16_units
from lexitally.operators.counts import running_counts, word_totals as count_words
from lexitally.operators.custom import flat_map, map_values, reduce_by_key
from lexitally.operators.ordered import ordered_running_counts
from lexitally.operators.routing import (
    MAIN,
    OVER_FIVE,
    route_by_length,
    route_totals,
    side_branch,
)
from lexitally.operators.tokenize import normalized_tokens as normalize, whitespace_tokens as split_ws
from lexitally.plans.common import text_lines


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each normalized word occurs across all lines: ``word, count``."""
    return count_words(normalize(text_lines(spark, tables_dir)))


def whitespace_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each whitespace-split word occurs, case, punctuation and empty words kept."""
    return count_words(split_ws(text_lines(spark, tables_dir)))


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running count for every normalized word occurrence: ``word, count``."""
    return running_counts(normalize(text_lines(spark, tables_dir)))


def running_reduce_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of the main route: whitespace words shorter than 5 UTF-16 units."""
    routed = route_by_length(split_ws(text_lines(spark, tables_dir)))
    return running_counts(routed.where(F.col("route") == MAIN).select("word"))


def rendered_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized word totals with their console, message and tuple renderings."""
    totals = count_words(normalize(text_lines(spark, tables_dir)))
    return totals.select(
        "word",
        "count",
        console_line().alias("console"),
        message_line().alias("message"),
        tuple_line().alias("tuple"),
    )


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whitespace-split word with its position: ``path, line_no, pos, word``."""
    lines = text_lines(spark, tables_dir, ("path", "line_no"))
    return split_ws(lines, keep=("path", "line_no"), pos="pos")


def normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized word with its position: ``path, line_no, pos, word``."""
    lines = text_lines(spark, tables_dir, ("path", "line_no"))
    return normalize(lines, keep=("path", "line_no"), pos="pos")


def token_utf16_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whitespace-split word with its length in UTF-16 code units (``units``)."""
    return whitespace_tokens(spark, tables_dir).withColumn("units", utf16_units("word"))


def routed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whitespace-split word with its length route and (suffixed) word."""
    tokens = whitespace_tokens(spark, tables_dir)
    return route_by_length(tokens).select("path", "line_no", "pos", "route", "word")


def side_branch_tokens(
    spark: SparkSession, tables_dir: str, route: str = OVER_FIVE
) -> DataFrame:
    """The rows of one side output of the length routing, one per occurrence."""
    routed = route_by_length(split_ws(text_lines(spark, tables_dir)))
    return side_branch(routed, route)


def route_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many word occurrences fall on each of the three routes: ``route, tokens``."""
    return route_totals(route_by_length(split_ws(text_lines(spark, tables_dir))))


def custom_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized word totals computed through the Python fallbacks of the user-function
    operators: a Python tokenizer, a Python key selector and a Python combiner. The
    result equals ``word_totals``; the job shows the fallbacks keep the semantics."""
    lines = text_lines(spark, tables_dir)
    words = flat_map(lines, python_normalized_words, source="line", out="word")
    keyed = map_values(words, _identity, source="word", out="word").withColumn("one", F.lit(1).cast("long"))
    return reduce_by_key(keyed, "word", "one", _add, key_name="word").withColumnRenamed("one", "count")


_PY_WORD = re.compile("[a-z0-9_]+")


def python_normalized_words(line: str) -> list[str]:
    """The normalizing tokenizer in Python: lower-case, then ASCII word runs."""
    return _PY_WORD.findall(line.lower())


def _identity(value):
    return value


def _add(a, b):
    return a + b


def ordered_running_word_counts(
    spark: SparkSession, tables_dir: str, lines_per_block: int = 256
) -> DataFrame:
    """Running count of every normalized word occurrence in file order: ``path,
    line_no, pos, word, count``, where count numbers a word's occurrences by (path,
    line_no, pos). This is the per-record running sum, attached to its record."""
    tokens = normalize(text_lines(spark, tables_dir, ("path", "line_no")), keep=("path", "line_no"), pos="pos")
    blocks = ["path", F.floor(F.col("line_no") / F.lit(lines_per_block))]
    counted = ordered_running_counts(tokens, "word", ("path", "line_no", "pos"), blocks)
    return counted.select("path", "line_no", "pos", "word", "count")


def distinct_file_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals over files that were partly copied under other paths: ``word, count, texts``.

    Files with the same lines in the same order are one text and count once; ``texts`` is the
    number of texts that hold the word. A file's digest combines those of its numbered lines in
    any order, so a large file is read by many tasks.
    """
    lines = text_lines(spark, tables_dir, ("path", "line_no"))
    digest = F.sha2(F.concat(F.col("line_no").cast("string"), F.lit(":"), "line"), 256)
    parts = [F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for at in (1, 17, 33, 49)]
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), *[F.bit_xor(part).alias(f"digest{i}") for i, part in enumerate(parts)])
    texts = files.groupBy("lines", *[f"digest{i}" for i in range(len(parts))]).agg(F.min("path").alias("path"))
    words = normalize(lines.join(texts.select("path"), "path", "left_semi"), keep=("path",))
    per_text = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("count"))
    return per_text.groupBy("word").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("texts"))
