"""Running values against a plain loop."""

import random

import pytest
from pyspark.sql import functions as F

from lexitally.operators.running import running_values


def plain(rows, how, earlier):
    seen, out = {}, []
    for key, place, value in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        old = seen.get(key)
        new = old if value is None else value if old is None else {"sum": old + value, "max": max(old, value), "min": min(old, value)}[how]
        seen[key] = new
        out.append((key, place, value, old if earlier else new))
    return sorted(out, key=repr)


@pytest.mark.parametrize("how, earlier", [("sum", False), ("sum", True), ("max", True), ("min", False)])
def test_hot_and_missing_keys(spark, how, earlier):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 6 + [None, None, "a", "b", "c"]), i, rng.choice([None, *range(-5, 50)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, place long, total long").repartition(5)
    got = running_values(df, ["key"], ["place"], {"so_far": "total"}, how, earlier, partitions=7)
    assert got.columns == ["key", "place", "total", "so_far"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(rows, how, earlier)


def test_a_hot_key_is_spread(spark):
    df = spark.range(4000).withColumn("key", F.lit("one"))
    got = running_values(df, ["key"], ["id"], {"total": F.lit(1)}, partitions=8)
    sizes = [r[0] for r in got.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert got.where("total != id + 1").count() == 0 and sum(sizes) == 4000 and max(sizes) < 2500


def test_empty_and_replaced_column(spark):
    df = spark.createDataFrame([], "key string, place long, total long")
    assert running_values(df, ["key"], ["place"], {"total": "total"}).columns == ["key", "place", "total"]
    assert running_values(df, ["key"], ["place"], {"total": "total"}).count() == 0
    one = spark.createDataFrame([("a", 1, 5), ("a", 2, 6)], "key string, place long, total long")
    assert sorted(r.total for r in running_values(one, ["key"], ["place"], {"total": "total"}).collect()) == [5, 11]


def test_several_values(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    got = running_values(df, ["key"], ["id"], {"rows": F.lit(1), "sum": "id"}, partitions=5)
    assert got.where("rows != id div 2 + 1 or sum != (id div 2) * (id div 2 + 1) + key * rows").count() == 0
