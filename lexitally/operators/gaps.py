"""Missing numbers in numbered sequences, as ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.running import running_values


def missing_ranges(rows: DataFrame, key: str, number: str) -> DataFrame:
    """The maximal runs of numbers between a key's lowest and highest ``number`` that no row has.

    Returns ``key, first, last, missing``. Repeated rows and their order don't matter. Each number is compared with
    the largest one below it, which may lie in an earlier range of the table, so a key with most
    of the rows is spread over many tasks. Rows without a key or number are left out.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(number).isNotNull()).select(key, F.col(number).cast("long").alias("_number"))
    below = running_values(known, [key], ["_number"], {"_below": "_number"}, how="max", earlier=True)
    first, last = F.col("_below") + 1, F.col("_number") - 1
    return below.where(last >= first).select(key, first.alias("first"), last.alias("last"), (last - first + 1).alias("missing"))
