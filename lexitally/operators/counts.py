"""Word totals and running counts.

A running count gives every occurrence of a word the number of occurrences of that word
so far, so a word seen n times yields exactly the counts 1..n. When only the multiset of
(word, count) rows matters, no sort and no per-occurrence shuffle is needed: count each
word with a map-side combined aggregate, then expand every total into its range of
counts. The expansion is cut into chunks that are spread over partitions, so a word that
holds a third of all occurrences is expanded by many tasks, never by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts produced per expansion row; a chunk is one array of this many longs.
DEFAULT_CHUNK = 1 << 16


def word_totals(
    words: DataFrame, key: str | Sequence[str] = "word", count: str = "count"
) -> DataFrame:
    """One row per distinct ``key`` with its number of occurrences (bigint).

    Plans as partial aggregate -> exchange on the key -> final aggregate, so each task
    ships one row per distinct word rather than one per occurrence.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return words.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(count))


def expand_ranges(
    ranges: DataFrame,
    key: str | Sequence[str] = "word",
    first: str = "first",
    last: str = "last",
    count: str = "count",
    chunk_size: int = DEFAULT_CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """Expand rows ``(key..., first, last)`` into rows ``(key..., count)`` for every
    count in ``first..last``.

    Ranges are cut in two levels: groups of ``chunk_size`` chunks, then chunks of
    ``chunk_size`` counts, so no row ever holds an array longer than ``chunk_size``.
    After each cut the rows are hash-distributed on (key, piece) over a fixed number
    of partitions, so a range of trillions is generated by many tasks in parallel. The
    partition count is fixed (not coalesced by adaptive execution), because the tiny
    piece rows expand into the full output after the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_cols = [F.col(k) for k in keys]
    spark = ranges.sparkSession
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    size = F.lit(chunk_size).cast("long")
    lo, hi = F.col(first).cast("long"), F.col(last).cast("long")
    chunks_total = F.floor((hi - lo) / size).cast("long") + 1
    groups = ranges.where(hi >= lo).select(
        *key_cols,
        lo.alias("_lo"),
        hi.alias("_hi"),
        chunks_total.alias("_chunks"),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((chunks_total - 1) / size).cast("long"))
        ).alias("_group"),
    ).repartition(n, *keys, "_group")
    group_start = F.col("_group") * size
    chunks = groups.select(
        *key_cols,
        "_lo",
        "_hi",
        F.explode(
            F.sequence(group_start, F.least(group_start + size - 1, F.col("_chunks") - 1))
        ).alias("_chunk"),
    ).repartition(n, *keys, "_chunk")
    start = F.col("_lo") + F.col("_chunk") * size
    end = F.least(start + size - 1, F.col("_hi"))
    return chunks.select(*key_cols, F.explode(F.sequence(start, end)).alias(count))


def running_counts(
    words: DataFrame,
    key: str = "word",
    count: str = "count",
    chunk_size: int = DEFAULT_CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """For every occurrence of ``key``, its running count: n occurrences give 1..n.

    Which occurrence receives which number is not tied to any input order; the result
    is the multiset a running sum over the occurrences would emit, in any order.
    """
    totals = word_totals(words, key, "_n").select(
        key, F.lit(1).cast("long").alias("_first"), F.col("_n").alias("_last")
    )
    return expand_ranges(totals, key, "_first", "_last", count, chunk_size, partitions)
