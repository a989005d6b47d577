"""DataFrame -> DataFrame operators. All of them run on batch frames; the stateless
ones (tokenizing, routing) and the windowed count also run on streaming frames."""

from lexitally.operators.counts import expand_ranges, running_counts, word_totals
from lexitally.operators.dedup import first_copy_per_id, header_record_id
from lexitally.operators.partitioning import spread
from lexitally.operators.routing import (
    EQUAL_FIVE,
    MAIN,
    OVER_FIVE,
    ROUTES,
    route_by_length,
    route_totals,
    routed_counts,
    side_branch,
)
from lexitally.operators.tokenize import (
    explode_words,
    lines_of,
    normalized_tokens,
    whitespace_tokens,
)
from lexitally.operators.windows import windowed_word_counts

__all__ = [
    "EQUAL_FIVE",
    "MAIN",
    "OVER_FIVE",
    "ROUTES",
    "expand_ranges",
    "explode_words",
    "first_copy_per_id",
    "header_record_id",
    "lines_of",
    "normalized_tokens",
    "route_by_length",
    "route_totals",
    "routed_counts",
    "running_counts",
    "side_branch",
    "spread",
    "whitespace_tokens",
    "windowed_word_counts",
    "word_totals",
]
