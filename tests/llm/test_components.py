"""Components over the links inside buckets."""

import numpy as np
import pytest

from lexitally.llm.components import bucket_components
from lexitally.llm.near_duplicates import packed_low_bits
from lexitally.llm.staging import Staging
from lexitally.llm.words import mixed


@pytest.mark.parametrize("minima, equal", [(128, 97), (30, 23)])
def test_every_link_of_a_large_bucket_is_found(spark, minima, equal):
    # Made-up signatures: one bucket of 4000 members, each linked with one other that has three quarters of its minima.
    rng = np.random.default_rng(3)
    n, width = 2000, -(-minima // 16) * 16
    least = np.zeros((2 * n, width), np.uint64)
    least[:, :minima] = rng.integers(0, 1 << 40, (2 * n, minima), dtype=np.uint64)
    for i in range(n):
        same = rng.permutation(minima)[:equal]
        least[n + i, same] = least[i, same]
    packed = packed_low_bits(least.ravel()).view(np.int64).reshape(2 * n, -1)
    sketches = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(packed)], "id long, sketch array<long>")
    shared = spark.range(2 * n).selectExpr("id", "7L AS bucket", "0L AS smallest")
    staging = Staging(spark, "components")
    confirmed = lambda pairs: staging.save(pairs.where(f"a = b + {n}"))
    links = spark.createDataFrame([], "a long, b long")
    found = bucket_components(shared, links, sketches, minima, 0.5, confirmed, staging)
    assert sorted(tuple(r) for r in found.collect()) == [(n + i, i) for i in range(n)]


def test_members_that_share_too_little_never_become_pairs(spark):
    # Made-up sets in one bucket: 300 members that all share 60 of their 100 shingles, and two near-duplicates of members.
    n = 300
    sets = [np.append(np.arange(60), 1000 * (i + 1) + np.arange(40)) for i in range(n)]
    sets += [np.append(sets[i][:-1], 7 + i) for i in (5, 290)]
    rng = np.random.default_rng(5)
    factors, shifts = (rng.integers(1, 1 << 63, (128, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    least = np.stack([(factors * mixed(np.unique(s).astype(np.uint64)) + shifts).min(axis=1) for s in sets])
    packed = packed_low_bits(least.ravel()).view(np.int64).reshape(len(sets), -1)
    sketches = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(packed)], "id long, sketch array<long>")
    shingles = spark.createDataFrame([(i, np.unique(s).tolist()) for i, s in enumerate(sets)], "id long, shingles array<long>")
    staging, proposed = Staging(spark, "components"), []

    def confirmed(pairs):
        proposed.append(pairs.count())
        return staging.save(pairs.where(f"(a = {n} AND b = 5) OR (a = {n + 1} AND b = 290)"))

    links = spark.createDataFrame([], "a long, b long")
    found = bucket_components(
        spark.range(len(sets)).selectExpr("id", "7L AS bucket"), links, sketches, 128, 0.2, confirmed, staging,
        lambda ids: shingles.join(ids, "id"), 75,
    )
    assert sorted(tuple(r) for r in found.collect()) == [(n, 5), (n + 1, 290)]
    assert sum(proposed) <= 2 * len(sets)


def test_shingles_are_joined_to_members_once(spark):
    # Made-up signatures: one bucket of 200 members that look alike, and sets that have nothing in common.
    n = 200
    sketches = spark.range(n).selectExpr("id", "array(1L, 2L, 3L, 4L, 5L, 6L, 7L, 8L) AS sketch")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def shingles(ids):
        return ids.selectExpr("id", "array(id) AS shingles").mapInArrow(counted, "id long, shingles array<long>")

    staging = Staging(spark, "components")
    none = spark.createDataFrame([], "a long, b long")
    shared = spark.range(n).selectExpr("id", "7L AS bucket")
    found = bucket_components(shared, none, sketches, 128, 0.5, lambda pairs: staging.save(pairs.where("false")), staging, shingles, 75)
    assert found.count() == 0
    assert read.value == n
