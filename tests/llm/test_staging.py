"""Staged tables leave no shuffle files behind; rows are found that share a key."""

import time

from lexitally.llm.staging import Staging, sharing


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffle_files_go_when_a_table_is_staged(spark):
    before = shuffle_files(spark)
    saved = Staging(spark, "test").save(spark.range(10_000).repartition(3, "id"))
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert saved.count() == 10_000


def test_rows_that_share_a_key(spark):
    rows = [(i, i % 7 if i < 20 else i) for i in range(40)] + [(50, None), (51, None)]
    df = spark.createDataFrame(rows, "id long, bucket long")
    got = {(r.id, r.bucket, r.smallest) for r in sharing(df, "bucket", "id", Staging(spark, "test")).collect()}
    assert got == {(i, i % 7, i % 7) for i in range(20)}
