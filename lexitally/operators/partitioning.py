"""Partition control for scans that come in fewer splits than a job can use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` round-robin over ``partitions`` partitions.

    A compressed text file, or a Parquet file of one row group, is scanned by one task, so
    tokenizing it uses one core unless it is dealt out first. This shuffles the raw rows;
    without a number ``df`` is returned as it is, which suits inputs of many splits.
    """
    return df.repartition(partitions) if partitions else df
