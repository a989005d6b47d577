"""Running values of a chosen column: sums, largest and smallest values so far.

``sum(...) OVER (PARTITION BY key ORDER BY ...)`` sorts all rows of a key in one task, which
a key with a third of the rows does not survive. Here the rows are dealt by ranges of (key,
order), so such a key is spread over many tasks. Each task computes the values within its range,
and what earlier ranges of the same key add up to is carried into it. Only the key at the
start of a range can have earlier ranges, so there is at most one carried value per range.

The dealt rows are checkpointed in the shared checkpoint folder, because both steps must see
the same ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.streaming.workspace import checkpoint_root

_COMBINE = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column | str],
    how: str = "sum",
    earlier: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add a column for each of ``values``: its sum (or max, min) over the rows with the same ``keys`` up to each row.

    ``order`` names the columns that put the rows of a key in order, nulls first; rows that are
    equal in all of them follow each other in any order. With ``earlier`` the row itself is left
    out. Rows whose keys are null form a group of their own, null values are passed over, and
    a result is null where there is no value yet. Columns that have a result's name already are
    replaced. The input may be empty, but must not be a stream.
    """
    aggregate, combine = _COMBINE[how]
    spark = rows.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    checkpoint_root(spark)
    placed = {f"_key{i}": F.col(k) for i, k in enumerate(keys)} | {f"_order{i}": F.col(o) for i, o in enumerate(order)}
    names, places = [c for c in placed if c.startswith("_key")], [c for c in placed if c.startswith("_order")]
    own = {f"_value{i}": F.col(v) if isinstance(v, str) else v for i, v in enumerate(values.values())}
    kept = rows.select(*[c for c in rows.columns if c not in values], *[c.alias(name) for name, c in (placed | own).items()])
    dealt = kept.repartitionByRange(n, *placed).withColumn("_range", F.spark_partition_id()).checkpoint()

    # One row per key and range; a key's rows here are at most as many as there are ranges.
    before = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*names, "_range").agg(*[aggregate(v).alias(v) for v in own])
    carried = sums.select(
        *[F.col(c).alias(f"{c}_of") for c in names],
        F.col("_range").alias("_range_of"),
        *[aggregate(v).over(before).alias(f"{v}_carried") for v in own],
    ).where(F.coalesce(*[F.col(f"{v}_carried") for v in own]).isNotNull())

    inside = Window.partitionBy(*names, "_range").orderBy(*places).rowsBetween(Window.unboundedPreceding, -1 if earlier else 0)
    same = F.col("_range") == F.col("_range_of")
    for c in names:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_of"))
    within = dealt.withColumns({f"{v}_within": aggregate(v).over(inside) for v in own})
    results = []
    for out, v in zip(values, own):
        a, b = F.col(f"{v}_within"), F.col(f"{v}_carried")
        results.append(F.coalesce(combine(a, b), a, b).alias(out))
    # At most one row per range is carried.
    return within.join(F.broadcast(carried), same, "left").select(*[c for c in rows.columns if c not in values], *results)
