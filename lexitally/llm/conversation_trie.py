"""The tree of shared beginnings of conversations, some of which borrow their first turns.

Conversations that begin with the same turns can share the work done for that beginning. A
rebuilt conversation is the head of a base conversation followed by its own later turns; this
module finds all distinct beginnings of such conversations without building their texts.

* A turn is stored once, under the SHA-256 digest of its role and text. All further steps
  carry this reference and never the text.
* The fingerprint of a run of turns is a pair of its length and a polynomial over its turns. The
  fingerprint of two runs in a row is the product ``(n, v) * (m, w) = (n + m, v + B**n * w)``.
  So one fingerprint per base head and one per own turn give that of every rebuilt beginning.
* Beginnings with equal fingerprints form a node. All its members must refer to the same last
  turn. Taking that turn off equal fingerprints leaves equal fingerprints, so the same holds
  for every earlier turn, and equality is proven, not assumed.

Sums over subtrees need no walk through the tree. Each node is charged to its smallest member,
which adds up what it is charged on its own way from the last turn to the first; a node's
subtree is the sum of these over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging, lookup
from lexitally.operators.running import running_values

#: Fingerprints are polynomials modulo this prime, so that products fit in a long.
PRIME = (1 << 31) - 1
BASE = 1_103_515_245
#: Polynomials over independent hashes of the turns: 124 bits.
VALUES = [f"f{i}" for i in range(4)]
#: A turn's reference, as four longs.
REFERENCE = [f"r{i}" for i in range(4)]
#: Numbers of conversations that are joined to one text before they are hashed.
LISTED = 1 << 12


def _power(exponent: Column) -> Column:
    """``BASE ** exponent`` modulo ``PRIME``, for exponents below 2**32."""
    result = F.lit(1).cast("long")
    for byte in range(4):
        table = F.lit([pow(BASE, i << 8 * byte, PRIME) for i in range(256)])
        digit = F.shiftright(exponent.cast("long"), 8 * byte).bitwiseAND(F.lit(255)).cast("int")
        result = result * F.get(table, digit).cast("long") % PRIME
    return result


def _stored_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, position`` (from 1), reference and length of every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.substring(text, 1, 40).alias("start"),
        F.length(text).cast("long").alias("chars"),
        *[F.conv(F.substring(digest, 16 * i + 1, 16), 16, -10).cast("long").alias(r) for i, r in enumerate(REFERENCE)],
    )
    order = ["turn", "role", "start", *REFERENCE]
    return running_values(rows, ["conv"], order, {"position": F.lit(1).cast("long")}).select("conv", "position", "chars", *REFERENCE)


def _beginnings(turns: DataFrame, base: Column, head: Column, staging: Staging) -> DataFrame:
    """``conv, depth, length``, fingerprint, and the last turn's reference, length and own share
    of the fingerprint, for every beginning of every rebuilt conversation."""
    hashes = [F.pmod(F.xxhash64(F.lit(i), *REFERENCE), F.lit(PRIME)) for i in range(len(VALUES))]
    convs = turns.groupBy("conv").agg(F.max("position").alias("own")).select("conv", "own", base.alias("base"), head.cast("long").alias("head"))

    # Heads: at most ``head`` rows for each conversation, one of them with the whole head.
    longest = convs.groupBy(F.col("base").alias("conv")).agg(F.max("head").alias("wanted"))
    lent = running_values(
        turns.join(longest, "conv").where("position <= wanted").withColumns({f"s{i}": h * _power(F.col("position") - 1) % PRIME for i, h in enumerate(hashes)}),
        ["conv"], ["position"], {f: f"s{i}" for i, f in enumerate(VALUES)},
    )
    lent = lent.select(F.col("conv").alias("base"), F.col("position").alias("depth"), "chars", *REFERENCE, *[f"s{i}" for i in range(len(VALUES))], *[(F.col(f) % PRIME).alias(f) for f in VALUES])
    heads = staging.save(convs.join(lent, "base").where("depth <= head").drop("base"))
    whole = heads.groupBy("conv").agg(F.max_by(F.struct("depth", *VALUES), "depth").alias("whole")).select("conv", "whole.*")
    convs = convs.join(whole.select("conv", F.col("depth").alias("lent"), *[F.col(f).alias(f"head_{f}") for f in VALUES]), "conv", "left")
    zero = F.lit(0).cast("long")
    convs = convs.fillna(0, ["lent", *[f"head_{f}" for f in VALUES]]).withColumn("length", F.col("lent") + F.greatest(F.col("own") - F.col("head"), zero))
    convs = staging.save(convs)

    # Own turns: their running polynomial starts after the conversation's own head.
    own = lookup(turns, convs.drop("own", "base"), "conv", "position").where("position > head")
    after = F.col("position") - F.col("head") - 1
    own = running_values(
        own.withColumns({f"s{i}": h * _power(after) % PRIME for i, h in enumerate(hashes)}), ["conv"], ["position"], {f: f"s{i}" for i, f in enumerate(VALUES)}
    )
    shift = _power(F.col("lent"))
    joined = [((F.col(f"head_{f}") + shift * (F.col(f) % PRIME)) % PRIME).alias(f) for f in VALUES]
    shares = [(shift * F.col(f"s{i}") % PRIME).alias(f"s{i}") for i in range(len(VALUES))]
    columns = ["conv", "depth", "length", "chars", *REFERENCE, *VALUES, *[f"s{i}" for i in range(len(VALUES))]]
    own = own.select("conv", (F.col("lent") + after + 1).alias("depth"), "length", "chars", *REFERENCE, *joined, *shares)
    heads = heads.join(convs.select("conv", "length"), "conv")
    empty = convs.select("conv", "length", *[zero.alias(c) for c in columns if c not in ("conv", "length")])
    return own.select(columns).unionByName(heads.select(columns)).unionByName(empty.select(columns))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node; a node's list may span many batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *row, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if row == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = row, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _ends(rows: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256`` of the nodes at which conversations end."""
    block = F.floor(F.col("conv") / LISTED)
    lists = rows.where("depth = length").groupBy("conv_id", "depth", block.alias("block"))
    lists = lists.agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    dealt = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return dealt.mapInArrow(_hash_lists, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    base: Column,
    head: Column,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """All distinct beginnings of the rebuilt conversations, as nodes of a tree.

    A conversation's turns are ordered by ``turn_col``, nulls first; equal ones follow each other
    by role, by the first 40 characters of the text, and by digest. Each is rebuilt as the first
    ``head`` turns of conversation ``base`` (all if it has fewer, none if it is absent), then its own turns after
    its first ``head``. Both are expressions of the column ``conv``, the id as a long; ``head`` is small.

    Returns one row per node: ``conv_id``, its smallest member; ``depth``, its number of turns,
    0 at the root; ``parent_conv_id``, null at the root; ``n_convs``, its members; ``n_children``;
    ``n_leaves`` and ``saved_chars``, summed over its subtree: nodes without children, and the
    characters of the last turns that members after the first repeat; ``ends_sha256``, the digest of the
    members that have no further turns, in ascending order with commas between.

    A null role or text is empty. Repeated rows are repeated turns. Rows without an id belong to
    no conversation; an empty table has no nodes. Other columns are ignored.
    """
    staging = Staging(turns.sparkSession, "conversation-trie")
    stored = staging.save(_stored_turns(turns, id_col, turn_col, role_col, text_col))
    shares = [F.pmod(F.col(f) - F.col(f"s{i}"), F.lit(PRIME)).alias(f) for i, f in enumerate(VALUES)]
    node, parent = F.struct("depth", *VALUES), F.struct((F.col("depth") - 1).alias("depth"), *shares)
    rows = staging.save(
        _beginnings(stored, base, head, staging).select("conv", "depth", "length", "chars", *REFERENCE, node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"))
    )

    agree = F.lit(True)
    for r in REFERENCE:
        agree &= F.bit_and(r) == F.bit_or(r)
    nodes = rows.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("deepest"), F.assert_true(agree, F.lit("different beginnings share a fingerprint")).alias("proof")
    )
    nodes = staging.save(nodes.where("proof is null").drop("proof"))
    rows = staging.save(lookup(rows.drop(*REFERENCE), nodes, "node", "conv").drop("node"))

    mine = F.col("conv") == F.col("conv_id")
    charged = {
        "saved_chars": F.when(mine, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0),
        "n_leaves": F.when(mine & (F.col("deepest") == F.col("depth")), 1).otherwise(0),
    }
    below = running_values(rows.withColumn("from_end", -F.col("depth")), ["conv"], ["from_end"], charged)
    sums = below.groupBy("conv_id", "depth").agg(F.sum("saved_chars").alias("saved_chars"), F.sum("n_leaves").alias("n_leaves"))

    tops = rows.where(mine).select("conv_id", "depth", "n_convs", "parent")
    known = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = staging.save(lookup(tops, known, "parent", "conv_id", "left").drop("parent"))
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    keys = ["conv_id", "depth"]
    return (
        tree.join(sums, keys)
        .join(children, keys, "left")
        .join(_ends(rows), keys, "left")
        .select(
            *keys, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_chars",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
