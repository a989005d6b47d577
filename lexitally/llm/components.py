"""Connected components of a graph held as a DataFrame of links.

Distributed union-find: each round hooks every node onto the smallest node it can see,
first from the larger side of its links, then from the smaller side, until the links form
stars around the smallest node of each component. Rounds grow with the logarithm of a
component's width, and no node's neighbours are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging, lookup, with_smallest

#: Bits kept of each minimum in a packed MinHash signature; 16 minima fill a long.
LOW_BITS = 4
#: Pairs of a bucket with more members than this are weighed in blocks and not one by one.
SMALL = 32
#: Members in a block. Two blocks are compared at a time, which bounds a task's memory.
BLOCK = 512
#: Shingles in a block. Members with many shingles make blocks of fewer members.
BLOCK_SHINGLES = 1 << 20


def signature_estimate(a: str, b: str, minima: int) -> Column:
    """Similarity of two packed signatures: the share of equal minima, less chance matches."""
    differ = f"zip_with({a}, {b}, (x, y) -> x ^ y)"
    pairs = f"transform({differ}, x -> x | shiftrightunsigned(x, 1))"
    marks = f"transform({pairs}, x -> bit_count((x | shiftrightunsigned(x, 2)) & 1229782938247303441L))"
    equal = F.expr(f"1 - aggregate({marks}, 0, (s, x) -> s + x) / {minima}.0D")
    chance = 1 / 2**LOW_BITS
    return (equal - chance) / (1 - chance)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    low = F.xxhash64("node", "other").bitwiseAND(F.lit((1 << 31) - 1))
    return tuple(links.agg(F.count(F.lit(1)), F.sum(low)).first())


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that isn't the smallest of its own.

    ``component`` is the smallest node reachable. Nodes that are their own component's
    smallest, and nodes without links, have no row. Self-links and repeats are ignored.
    """
    links = staging.save(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select(F.col("other"), F.col("node")))
        seen = with_smallest(both, ["node"], "other").withColumn("smallest", F.least("smallest", "node"))
        up = seen.where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        up = staging.save(up.distinct())
        seen = with_smallest(up, ["node"], "other")
        down = seen.select("node", F.col("smallest").alias("other")).union(
            seen.where("other > smallest").select(F.col("other"), F.col("smallest"))
        )
        links = staging.save(down.distinct())
        before, state = state, _fingerprint(links)
        if before == state:
            break
    return links.select("node", F.col("other").alias("component"))


def _mixed(members: DataFrame) -> DataFrame:
    """Buckets that hold several components: their largest one, their members and those outside it."""
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    top = F.max(F.struct("size", "component")).alias("top")
    mixed = parts.groupBy("bucket").agg(top, F.count(F.lit(1)).alias("parts"), F.sum("size").alias("size")).where("parts > 1")
    return mixed.select("bucket", F.col("top.component").alias("largest"), "size", (F.col("size") - F.col("top.size")).alias("apart"))


def _pairs_of_small(members: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of different components in buckets of at most ``SMALL`` members."""
    small = members.where(F.col("size") <= SMALL)
    mates = small.groupBy("bucket").agg(F.collect_list(F.struct("id", "component")).alias("mates"))
    apart = small.where("component <> largest").join(mates, "bucket")
    each = apart.select("id", "component", F.explode("mates").alias("mate")).where("component <> mate.component")
    return each.select(F.greatest("id", "mate.id").alias("a"), F.least("id", "mate.id").alias("b"))


class _Block:
    """Members of a bucket as arrays."""

    def __init__(self, members: pa.StructArray):
        self.id, self.component = (members.field(c).to_numpy(zero_copy_only=False) for c in ("id", "component"))
        self.sketch = members.field("sketch").flatten().to_numpy().view(np.uint64).reshape(len(members), -1)
        shingles = members.field("shingles") if members.type.get_field_index("shingles") >= 0 else None
        self.shingles = None if shingles is None else shingles.flatten().to_numpy()
        self.first = None if shingles is None else np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))

    def estimates(self, sketch: np.ndarray, minima: int) -> np.ndarray:
        """``signature_estimate`` of each member against one sketch."""
        differ = self.sketch ^ sketch
        differ |= differ >> np.uint64(1)
        differ |= differ >> np.uint64(2)
        unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
        chance = 1 / 2**LOW_BITS
        return (1 - unequal / minima - chance) / (1 - chance)


def _pair_batch(a: list, b: list) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (a, b))
    return pa.record_batch({"a": pa.array(np.maximum(a, b)), "b": pa.array(np.minimum(a, b))})


def _tree(block: _Block, minima: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a spanning tree that joins the components of a block by their most similar members."""
    n = len(block.id)
    reached, by, outside, at = np.full(n, -np.inf), np.zeros(n, np.int64), np.ones(n, bool), 0
    pairs = []
    for _ in range(n - 1):
        outside[at] = False
        similar = block.estimates(block.sketch[at], minima)
        similar[block.component == block.component[at]] = np.inf
        nearer = similar > reached
        reached[nearer], by[nearer] = similar[nearer], at
        at = int(np.argmax(np.where(outside, reached, -np.inf)))
        if least <= reached[at] < np.inf:
            pairs.append((at, by[at]))
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return block.id[a], block.id[b]


def _trees(members: DataFrame, minima: int, least: float) -> DataFrame:
    """Pairs ``(a, b)`` that probably connect what belongs together in large buckets: at most one per member."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("members"):
                a, b = _tree(_Block(row.values), minima, least)
                yield _pair_batch([a], [b])

    block = F.pmod(F.xxhash64("bucket", "id"), F.ceil(F.col("size") / BLOCK))
    blocks = members.groupBy("bucket", block.alias("block")).agg(F.collect_list(F.struct("id", "component", "sketch")).alias("members"))
    return blocks.select("members").mapInArrow(connect, "a long, b long")


class _Overlap:
    """The shingles that members of one block share with those of another."""

    def __init__(self, ours: _Block, theirs: _Block):
        values, codes = np.unique(np.concatenate([ours.shingles, theirs.shingles]), return_inverse=True)
        self.ours, self.theirs = np.split(codes, [len(ours.shingles)])
        self.first, self.starts, self.sizes = ours.first, theirs.first[:-1], np.diff(theirs.first)
        self.marked = np.zeros(len(values), bool)

    def similar(self, i: int, percent: int) -> np.ndarray:
        """Which of their members share ``percent`` of the union with our member ``i``."""
        mine = self.ours[self.first[i] : self.first[i + 1]]
        self.marked[mine] = True
        shared = np.add.reduceat(self.marked[self.theirs], self.starts, dtype=np.int64)
        self.marked[mine] = False
        return 100 * shared >= percent * (len(mine) + self.sizes - shared)


def _joining_links(ours: _Block, theirs: _Block, minima: int, least: float, percent: int) -> tuple[list, list]:
    """True links that join all components of two blocks that any link joins: fewer than there are members."""
    overlap, a, b = None, [], []
    for i, sketch in enumerate(ours.sketch):
        likely = (theirs.estimates(sketch, minima) >= least) & (theirs.component != ours.component[i])
        if not likely.any():
            continue
        overlap = overlap or _Overlap(ours, theirs)
        linked = np.flatnonzero(likely & overlap.similar(i, percent))
        joined, at = np.unique(theirs.component[linked], return_index=True)
        a.append(np.full(len(at), ours.id[i]))
        b.append(theirs.id[linked[at]])
        for block in (ours, theirs):
            block.component = np.where(np.isin(block.component, joined), ours.component[i], block.component)
    return a, b


def _all_pairs(members: DataFrame, minima: int, least: float, percent: int, staging: Staging) -> DataFrame:
    """Pairs ``(a, b)`` of different components in large buckets, each member compared with the whole bucket.

    The members outside the largest component, in blocks, meet all members, in blocks. Each
    two blocks are a row of their own, so that a very large bucket is spread over many tasks.
    With ``shingles``, the pairs are links, and just enough of them to join what any link joins;
    without, they are all pairs whose estimate is at least ``least``.
    """
    exact = "shingles" in members.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ours, theirs in zip(batch.column("ours"), batch.column("theirs")):
                ours, theirs = _Block(ours.values), _Block(theirs.values)
                if exact:
                    yield _pair_batch(*_joining_links(ours, theirs, minima, least, percent))
                    continue
                a, b = [], []
                for i, sketch in enumerate(ours.sketch):
                    likely = (theirs.estimates(sketch, minima) >= least) & (theirs.component != ours.component[i])
                    b.append(theirs.id[likely])
                    a.append(np.full(len(b[-1]), ours.id[i]))
                yield _pair_batch(a, b)

    fields = ["id", "component", "sketch", *(["shingles"] if exact else [])]
    room = F.lit(BLOCK_SHINGLES // BLOCK) + (F.size("shingles") if exact else F.lit(0))
    apart = F.col("component") != F.col("largest")
    rooms = members.groupBy("bucket").agg(F.sum(room).alias("all"), F.sum(F.when(apart, room)).alias("apart"))
    counts = rooms.where("apart > 0").select("bucket", *[F.ceil(F.col(c) / BLOCK_SHINGLES).alias(f"{c}_blocks") for c in ("all", "apart")])
    members = staging.save(lookup(members, counts, "bucket", "id"))

    def blocks(rows: DataFrame, name: str, mine: str, count: str, other: str, others: str) -> DataFrame:
        block = F.pmod(F.xxhash64("bucket", "id"), F.col(count))
        packed = rows.groupBy("bucket", block.alias(mine), others).agg(F.collect_list(F.struct(*fields)).alias(name))
        return packed.select("bucket", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(other), name)

    left = blocks(members.where(apart), "ours", "i", "apart_blocks", "j", "all_blocks")
    right = blocks(members, "theirs", "j", "all_blocks", "i", "apart_blocks")
    return left.join(right, ["bucket", "i", "j"]).select("ours", "theirs").mapInArrow(compare, "a long, b long")


def bucket_components(
    shared: DataFrame,
    links: DataFrame,
    sketches: DataFrame,
    minima: int,
    least: float,
    confirmed: Callable[[DataFrame], DataFrame],
    staging: Staging,
    shingles: Callable[[DataFrame], DataFrame] | None = None,
    percent: int = 75,
) -> DataFrame:
    """Components, as ``connected_components`` returns them, over the links inside buckets.

    ``shared(id, bucket)`` holds the members of buckets, ``links(a, b)`` the links known so
    far, ``sketches(id, sketch)`` the packed low bits of ``minima`` minima; ``confirmed``
    keeps the true links of a table of pairs and stages them. Pairs whose estimated similarity is
    below ``least`` are taken as not linked. ``shingles`` gives the distinct ``(id, shingles)`` of a
    table of ids; with it, members that share less than ``percent`` of their union never become pairs.

    No other pair of a bucket is left out, unless its members are known to be connected. To keep
    these many, the members of a large bucket are first connected by a tree of their most similar
    pairs. Only what is still apart then is compared with the whole bucket.
    """
    component = connected_components(links, staging)
    shared = shared.select("id", "bucket")
    for last in (False, True):
        members = lookup(shared, component.toDF("id", "component"), "id", "bucket", "left")
        members = staging.save(members.withColumn("component", F.coalesce("component", "id")))
        members = staging.save(lookup(members, _mixed(members), "bucket", "id"))
        if last:
            large = members
            if shingles:
                # Staged, as it is read several times and has a row for each bucket of a member.
                large = staging.save(lookup(large, shingles(large.select("id").distinct()), "id", "bucket"))
            pairs = _all_pairs(large, minima, least, percent, staging)
        else:
            large = staging.save(lookup(members.where(F.col("size") > SMALL), sketches, "id", "bucket"))
            pairs = _pairs_of_small(members).union(_trees(large, minima, least))
        more = confirmed(staging.save(pairs.distinct()))
        if not more.isEmpty():
            component = connected_components(component.toDF("a", "b").union(more), staging)
        if large.isEmpty():
            break
        shared = large.select("id", "bucket", "sketch")
    return component
