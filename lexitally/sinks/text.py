"""Text output: one rendered record per line, to files or to the console."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write ``column`` as text lines (LF-terminated) into a new folder ``path``.

    Fails if ``path`` already exists, so earlier output is never overwritten. Each task
    writes its own part file; no row passes through the driver.
    """
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def _print_partition(rows) -> None:
    for row in rows:
        sys.stdout.write(f"{row[0]}\n")
    sys.stdout.flush()


def print_lines(df: DataFrame, column: str) -> None:
    """Print ``column`` of every row to standard output, from the tasks that hold them.

    As with a parallel print, each task prints its own rows to its own output, so
    printing never funnels the result through the driver. PySpark's worker processes
    send standard output to the executor's error log, where the lines appear.
    """
    df.select(F.col(column).cast("string")).foreachPartition(_print_partition)


def printed(df: DataFrame, line: Column | str) -> DataFrame:
    """Pass all rows on unchanged and print ``line`` of each on the way, as ``print_lines`` does.

    So one pass over a stream can print its rows and store them. Rows of a task that runs again
    are printed again.
    """
    columns = df.columns

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sys.stdout.write("".join(f"{text}\n" for text in batch.column("_line").to_pylist()))
            sys.stdout.flush()
            yield batch.select(columns)

    line = F.col(line) if isinstance(line, str) else line
    return df.withColumn("_line", line.cast("string")).mapInArrow(show, df.schema)
