"""The seeded string generator as a table or a rate-limited stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.generator import generated_string


def generated_strings_of(
    ids: DataFrame, id_col: str = "value", seed: int = 42, out: str = "word"
) -> DataFrame:
    """Add ``out``: the generated string of each row id in ``id_col``."""
    return ids.withColumn(out, generated_string(id_col, seed))


def generated_rows(
    spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """``n`` generated rows ``(id, value)``, computed on the executors from ``range``."""
    ids = spark.range(0, int(n), 1, partitions)
    return ids.select(F.col("id"), generated_string("id", seed).alias("value"))


def rate_stream(
    spark: SparkSession, rows_per_second: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """An unbounded stream of generated rows at a set pace.

    Columns ``timestamp, value`` (the row id, as the rate source names it) and ``word``,
    the generated string of the id.
    """
    reader = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", int(partitions))
    return generated_strings_of(reader.load(), "value", seed)
