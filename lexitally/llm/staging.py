"""Intermediate tables in the cluster's shared checkpoint folder, and joins on skewed keys.

A staged table cuts the lineage: when an executor is lost, later steps read the table
again instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.streaming.workspace import setting, work_dir

#: Lets Spark delete a query's shuffle files when it ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A frequent key is dealt to up to this many tasks; the bits of one long name them.
SALTS = 64


class Staging:
    """Parquet tables of one run under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a frame that reads it back. The shuffle files that this took are deleted."""
        self._tables += 1
        path = f"{self.root}/table-{self._tables}"
        with setting(self.spark, SHUFFLE_CLEANUP, "true"):
            df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int")


def _bits() -> Column:
    """The salts a group of rows uses, as the bits of a long; it combines map-side."""
    return F.bit_or(F.expr("shiftleft(1L, _salt)"))


def _each_bit(mask: str) -> Column:
    return F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), i -> getbit({mask}, i) = 1)"))


def _shared_keys(salted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The ``keys`` of several rows, with their least ``value``, number of rows and salts."""
    groups = salted.groupBy(*keys).agg(F.min(value).alias("smallest"), F.count(F.lit(1)).alias("members"), _bits().alias("_mask"))
    return groups.where("members > 1")


def with_smallest(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``smallest`` (the least ``value`` among rows with equal ``keys``) and ``members``.

    The rows of a frequent key are spread over up to 64 tasks: the per-key minimum combines
    before the shuffle, and is then sent only to the tasks that hold rows of that key.
    Rows with a null key get their own value and one member.
    """
    salted = df.withColumn("_salt", _salt(value))
    groups = _shared_keys(salted, keys, value).select(*keys, "smallest", "members", _each_bit("_mask").alias("_salt"))
    return (
        salted.join(groups, [*keys, "_salt"], "left")
        .withColumn("smallest", F.coalesce("smallest", value))
        .withColumn("members", F.coalesce("members", F.lit(1).cast("long")))
        .drop("_salt")
    )


def sharing(df: DataFrame, key: str, value: str, staging: Staging) -> DataFrame:
    """The rows of ``df`` whose ``key`` other rows share, with ``smallest`` as in ``with_smallest``.

    For tables in which few rows share a key: the shared ones are staged first, so that the
    shuffle that finds them is off the disk before the rows themselves are shuffled.
    """
    salted = df.withColumn("_salt", _salt(value))
    groups = staging.save(_shared_keys(salted, [key], value).select(key, "smallest", "_mask"))
    dealt = groups.select(key, "smallest", _each_bit("_mask").alias("_salt"))
    return staging.save(salted.join(dealt, [key, "_salt"]).drop("_salt"))


def lookup(rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``table`` that holds each ``key`` once, however often rows repeat it.

    ``spread`` is a column of ``rows`` that varies within a key. Each table row is sent to
    the tasks that hold rows of its key, at most 64 of them.
    """
    salted = rows.withColumn("_salt", _salt(spread))
    wanted = salted.groupBy(key).agg(_bits().alias("_mask"))
    dealt = table.join(wanted, key).withColumn("_salt", _each_bit("_mask")).drop("_mask")
    return salted.join(dealt, [key, "_salt"], how).drop("_salt")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although a lambda in ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
