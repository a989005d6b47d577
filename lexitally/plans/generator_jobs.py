"""Batch jobs over generator row ids (``rate_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.generator import generated_string
from lexitally.sources.tables import read_table


def generated_strings(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The generated string of every generator row: ``id, value``."""
    ticks = read_table(spark, tables_dir, "rate_ticks").select("value")
    return ticks.select(F.col("value").alias("id"), generated_string("value", seed).alias("value"))
