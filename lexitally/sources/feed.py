"""Live newline-delimited line feeds.

A feed is read as a stream of lines. The scalable, replayable form is a folder that
receivers append files to: either plain text (one line per LF) or Parquet capture files
with a ``value`` column and receipt metadata. A TCP socket is accepted for development;
it cannot be replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import strip_final_cr

# Schema of feed capture files: receipt sequence number, sending connection, receive
# time and the line without its LF.
FEED_SCHEMA = "seq bigint, feed string, recv_ts timestamp, value string"


def read_line_feed(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    schema: str = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
    host: str | None = None,
    port: int | None = None,
) -> DataFrame:
    """A streaming frame of feed lines.

    ``path`` with ``fmt="parquet"`` reads capture files of ``schema``; ``fmt="text"``
    reads plain text files into a ``value`` column, split at LF only. ``host``/``port``
    read a socket instead. The lines of both lose one final CR; those of capture files
    have lost it already.
    """
    if host is not None:
        lines = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
        return lines.withColumn("value", strip_final_cr("value"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.option("lineSep", "\n").text(path).withColumn("value", strip_final_cr("value"))
    return reader.schema(schema).format(fmt).load(path)
