"""The tree of conversation beginnings against one built from whole texts."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from lexitally.llm import conversation_trie as module
from lexitally.llm.conversation_trie import conversation_trie
from lexitally.llm.jobs import conversation_prefixes
from tests.conftest import tables

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_tree(turns):
    own = {}
    ordered = sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
    for conv, _, role, text in ordered:
        if conv is not None:
            own.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, mine in own.items():
        head = zlib.crc32(str(conv).encode()) % 6
        whole = own.get(conv - conv % 100, [])[:head] + mine[head:]
        for depth in range(len(whole) + 1):
            nodes.setdefault(tuple(whole[:depth]), []).append((conv, len(whole)))
    rows = {}
    for prefix in sorted(nodes, key=len, reverse=True):
        members = sorted(nodes[prefix])
        below = [rows[p] for p in nodes if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        ends = ",".join(str(c) for c, length in members if length == len(prefix))
        rows[prefix] = {
            "conv_id": members[0][0], "depth": len(prefix), "parent_conv_id": min(nodes[prefix[:-1]])[0] if prefix else None,
            "n_convs": len(members), "n_children": len(below), "n_leaves": sum(b["n_leaves"] for b in below) or 1,
            "saved_tokens": sum(b["saved_tokens"] for b in below) + (len(members) - 1) * (len(prefix[-1][1]) if prefix else 0),
            "ends_sha256": hashlib.sha256(ends.encode()).hexdigest(),
        }
    return sorted(rows.values(), key=lambda r: (r["conv_id"], r["depth"]))


def prefixes(spark, turns, tmp_path, monkeypatch=None):
    frame = spark.createDataFrame([(*t, "x") for t in turns], COLUMNS + ", depth string")
    frame.write.mode("overwrite").parquet(f"{tmp_path}/conversations.parquet")
    return sorted((r.asDict() for r in conversation_prefixes(spark, str(tmp_path)).collect()), key=lambda r: (r["conv_id"], r["depth"]))


def test_equals_plain_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "LISTED", 3)
    rng = random.Random(11)
    # Invented turns from a small stock, so that beginnings are often shared.
    turns = [(c, t, "user" if t % 2 else None, rng.choice(["hi", "hi", "ok é😀", None])) for c in range(90, 320) for t in range(rng.choice([1, 2, 3, 7]))]
    turns += [(400, t, "user", "again") for t in range(300)] + [(401, None, "user", "again"), (402, None, "b", ""), (402, None, "a", ""), (402, 0, "a", "")]
    turns += turns[:40] + [(None, 1, "user", "nobody's"), (-5, 1, "user", "hi"), (500, 0, "user", "long " * 50_000)]
    # One of the conversations that others borrow from is absent.
    turns = [t for t in turns if t[0] != 100]
    assert prefixes(spark, turns, tmp_path) == plain_tree(turns)


def test_given_table_and_empty_table(spark, tmp_path):
    turns = [tuple(r) for r in spark.read.parquet(f"{tables('sf0.001')}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert prefixes(spark, turns, tmp_path) == plain_tree(turns)
    empty = spark.createDataFrame([], COLUMNS)
    assert conversation_trie(empty, F.col("conv"), F.lit(0)).count() == 0
