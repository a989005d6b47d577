"""Lines to words: one output row per word occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import normalized_words, strip_final_cr, whitespace_split


def lines_of(df: DataFrame, value: str = "value", line: str = "line") -> DataFrame:
    """Add ``line``: the text of ``value`` with one final CR removed."""
    return df.withColumn(line, strip_final_cr(value))


def explode_words(
    df: DataFrame,
    words: Column,
    keep: Sequence[str] = (),
    word: str = "word",
    pos: str | None = None,
) -> DataFrame:
    """One row per element of the array ``words``; ``pos`` names an optional 0-based
    position column. Rows whose array is null or empty produce nothing."""
    keep_cols = [F.col(c) for c in keep]
    if pos is None:
        return df.select(*keep_cols, F.explode(words).alias(word))
    exploded = df.select(*keep_cols, F.posexplode(words).alias(pos, word))
    return exploded.withColumn(pos, F.col(pos).cast("int"))


def whitespace_tokens(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    word: str = "word",
    pos: str | None = None,
) -> DataFrame:
    """Words of ``line`` split at single whitespace characters (see ``whitespace_split``)."""
    return explode_words(df, whitespace_split(line), keep, word, pos)


def normalized_tokens(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    word: str = "word",
    pos: str | None = None,
) -> DataFrame:
    """Lower-cased ASCII word runs of ``line`` (see ``normalized_words``)."""
    return explode_words(df, normalized_words(line), keep, word, pos)
