"""Running counts in a fixed order, attached to each occurrence.

``row_number() OVER (PARTITION BY word ORDER BY ...)`` gives the exact per-record running
count, but it sorts all occurrences of a word in one task: a word holding a third of
the input would be sorted by a single task. This operator computes the same numbers
with every window group bounded in size:

1. Occurrences are grouped into blocks, contiguous runs of the order (for lines of
   files: path and a run of ``lines_per_block`` line numbers), and counted per
   (word, block) with a map-side combined aggregate.
2. The block counts are range-partitioned on (word, block), so a hot word's blocks
   spread over many partitions. Within each (word, partition) a window sums the
   earlier blocks; per (word, partition) totals, at most one row per partition for a
   word, give the counts of earlier partitions.
3. Each block's offset enters the occurrences as a leading row of its block; a running
   sum over (word, block), ordered offset first and then by ``order``, numbers every
   occurrence (at most one block of rows per group), and the offset rows are dropped.
   This takes one exchange of the occurrences and no join.

The range-partitioned block counts are checkpointed to the shared checkpoint folder:
both uses must see the same partition of every block, and a range exchange planned
twice could sample different bounds. The table holds one row per (word, block), far
fewer than the occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.streaming.workspace import checkpoint_root


def ordered_running_counts(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    blocks: Sequence[Column | str],
    count: str = "count",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``count``: the number of rows with the same ``key`` at or before each row in
    ``order``. ``blocks`` (column names or expressions) are constant over contiguous runs
    of ``order`` (a coarsening of it) and ordered the same way."""
    block_names = []
    computed = {}
    for i, b in enumerate(blocks):
        if isinstance(b, str):
            block_names.append(b)
        else:
            block_names.append(f"_blk{i}")
            computed[f"_blk{i}"] = b
    blocked = rows.withColumns(computed) if computed else rows
    per_block = blocked.groupBy(key, *block_names).agg(F.count(F.lit(1)).alias("_n"))
    spark = rows.sparkSession
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    checkpoint_root(spark)
    ranged = (
        per_block.repartitionByRange(n, key, *block_names)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy(key, "_part").orderBy(*block_names)
    within = ranged.select(
        key,
        *block_names,
        "_part",
        F.coalesce(
            F.sum("_n").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before_in_part"),
        F.sum("_n").over(Window.partitionBy(key, "_part")).alias("_part_total"),
    )
    parts = within.select(key, "_part", "_part_total").dropDuplicates([key, "_part"])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = parts.select(
        key, "_part", F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_before_part")
    )
    offsets = within.join(part_offsets, [key, "_part"]).select(
        key, *block_names, (F.col("_before_in_part") + F.col("_before_part")).alias("_step")
    )
    occurrences = blocked.withColumns({"_step": F.lit(1).cast("long"), "_lead": F.lit(False)})
    leads = offsets.select(
        *[F.col(c) if c in offsets.columns else F.lit(None).cast(blocked.schema[c].dataType).alias(c)
          for c in blocked.columns],
        F.col("_step").cast("long"),
        F.lit(True).alias("_lead"),
    )
    in_block = (
        Window.partitionBy(key, *block_names)
        .orderBy(F.col("_lead").desc(), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = occurrences.unionByName(leads).withColumn(count, F.sum("_step").over(in_block).cast("long"))
    return numbered.where(~F.col("_lead")).drop("_step", "_lead", *computed)
