"""Plain text files, one record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import strip_final_cr
from lexitally.sources.files import file_path_of_row


def read_text_files(
    spark: SparkSession, paths: Sequence[str], path: str = "path", line: str = "line"
) -> DataFrame:
    """Lines of every listed file or folder: columns ``path`` and ``line``.

    Files split only at LF; a lone CR, VT or FF inside a line stays, and one CR at the
    end of a line (a CRLF file) is removed. A path listed k times is read k times, as a
    union of the inputs would. Large files are split across tasks by the reader.
    """
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], f"{path} string, {line} string")
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(file_path_of_row().alias(path), strip_final_cr("value").alias(line))
