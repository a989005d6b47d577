"""Routing of words into three outputs by UTF-16 length.

A word longer than 5 units goes to ``overFive`` with ``>5`` appended; exactly 5 goes to
``equalFive`` with ``=5`` appended; shorter words, the empty word included, stay on the
``main`` output unchanged. The length is taken before the suffix. All three outputs are
one frame with a ``route`` column, so one read of the input serves every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import utf16_units
from lexitally.operators.counts import expand_ranges, word_totals
from lexitally.operators.custom import route as route_rows

# Route tags: the two side outputs and the main output.
OVER_FIVE = "overFive"
EQUAL_FIVE = "equalFive"
MAIN = "main"
ROUTES = (OVER_FIVE, EQUAL_FIVE, MAIN)


def route_by_length(words: DataFrame, word: str = "word", route: str = "route") -> DataFrame:
    """Add ``route`` and suffix ``word`` on the side routes; other columns are kept."""
    units = utf16_units(word)
    w = F.col(word)
    rules = [
        (OVER_FIVE, units > 5, F.concat(w, F.lit(">5"))),
        (EQUAL_FIVE, units == 5, F.concat(w, F.lit("=5"))),
    ]
    return route_rows(words, rules, MAIN, value=word, tag=route)


def side_branch(routed: DataFrame, tag: str, word: str = "word", route: str = "route") -> DataFrame:
    """Rows of one tagged output, unaggregated: ``word`` and ``count`` = 1 per occurrence."""
    return routed.where(F.col(route) == tag).select(
        F.col(word), F.lit(1).cast("long").alias("count")
    )


def route_totals(routed: DataFrame, route: str = "route") -> DataFrame:
    """Exactly three rows ``(route, tokens)``, zero for an empty route.

    One global aggregate with a conditional count per route: each task sends three
    numbers to the final aggregate, whatever the input size.
    """
    r = F.col(route)
    sums = routed.agg(*[F.count_if(r == tag).cast("long").alias(tag) for tag in ROUTES])
    pairs = ", ".join(f"'{tag}', `{tag}`" for tag in ROUTES)
    return sums.selectExpr(f"stack({len(ROUTES)}, {pairs}) as (route, tokens)")


def routed_counts(routed: DataFrame, word: str = "word", route: str = "route") -> DataFrame:
    """The three outputs together, from one pass over the input: side rows with count 1,
    and running counts on main. Columns ``route, word, count``; one row per occurrence.

    Occurrences are counted per (route, word) with a map-side combined aggregate; a main
    word seen n times expands to counts 1..n and a side word to n rows of count 1, both
    through the chunked expansion that spreads a hot word over many tasks.
    """
    totals = word_totals(routed, [route, word], "_n")
    spans = totals.select(route, word, F.lit(1).cast("long").alias("_first"), F.col("_n").alias("_last"))
    expanded = expand_ranges(spans, [route, word], "_first", "_last", "_c")
    on_main = F.col(route) == MAIN
    return expanded.select(
        F.col(route), F.col(word), F.when(on_main, F.col("_c")).otherwise(F.lit(1).cast("long")).alias("count")
    )
