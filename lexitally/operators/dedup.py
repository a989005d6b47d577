"""Record ids carried in message headers, and one kept copy per id.

A sink that publishes at least once can deliver a record twice. When each record carries
a stable id in a header, a reader keeps one copy per id: the earliest by (timestamp,
partition, offset), and counts the copies it folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header_value(name: str, headers: Column | str = "headers") -> Column:
    """The bytes of the first header named ``name``; null if there is none."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    return F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)["value"]


def header_record_id(headers: Column | str = "headers", key: str = "gen_id") -> Column:
    """The first header named ``key``, read as ASCII decimal digits, as a bigint.

    Null when there is no such header, when its value is not all digits, or when the
    number does not fit in a bigint.
    """
    text = header_value(key, headers).cast("string")
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def first_copy_per_id(
    records: DataFrame,
    record_id: str,
    value: str = "value",
    order: Sequence[str] = ("timestamp", "partition", "offset"),
    copies: str = "copies",
) -> DataFrame:
    """One row per non-null ``record_id``: the ``value`` of its first copy by ``order``
    and the number of copies.

    Both aggregates combine map-side, so a record id repeated a billion times costs one
    partial row per task before the exchange.
    """
    first_key = F.struct(*[F.col(c) for c in order])
    return (
        records.where(F.col(record_id).isNotNull())
        .groupBy(record_id)
        .agg(
            F.min_by(F.col(value), first_key).alias(value),
            F.count(F.lit(1)).cast("long").alias(copies),
        )
    )
