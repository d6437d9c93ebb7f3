"""The trie against one built turn by turn in plain Python. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from threadlens.llm.conversation_trie import build_trie, member_digests


def plain_trie(conversations):
    """{(smallest member, depth): (parent, members, children, leaves, saved, digest of those ending here)}"""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    out = {}
    for p, own in members.items():
        below, leaves, saved = [p], 0, 0
        while below:
            q = below.pop()
            below += children[q]
            leaves += not children[q]
            saved += (len(members[q]) - 1) * len(q[-1][1]) if q else 0
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(p))
        out[min(own), len(p)] = (min(members[p[:-1]]) if p else None, len(own), len(children[p]), leaves, saved,
                                 hashlib.sha256(ends.encode()).hexdigest())
    return out


def spark_trie(turns, ids=None):
    trie = build_trie(turns, ids)
    digests = {(r.conv_id, r.depth): r.sha256 for r in member_digests(trie.ends).collect()}
    rows = trie.nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
                                    digests.pop((r.conv_id, r.depth), hashlib.sha256(b"").hexdigest())) for r in rows}
    assert len(found) == len(rows) and not digests
    return found


def test_random_tries(spark):
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "hello"])) for _ in range(rng.randrange(5))]
                     for c in range(0, 90000, 300)}
    for c in range(7, 60000, 700):  # long ones that leave another one somewhere, or are its copy
        base = conversations[rng.choice(list(conversations))]
        conversations[c] = base[:rng.randrange(len(base) + 1)] + [("user", f"w{rng.randrange(3)}")] * rng.randrange(12)
    rows = [(c, k * 10 if k else None, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert spark_trie(turns, ids) == plain_trie(conversations)


def test_one_conversation_with_most_turns(spark):
    long = [("user" if k % 2 else "assistant", f"t{k % 50}") for k in range(3000)]
    turns = spark.createDataFrame([(c, k, *t) for c, n in ((5, 3000), (2, 1001), (9, 1)) for k, t in enumerate(long[:n])],
                                  "conv_id long, turn long, role string, text string")
    nodes = {(r.conv_id, r.depth): r for r in build_trie(turns).nodes.collect()}
    assert len(nodes) == 3001
    total = sum(len(t) for _, t in long[:1001])
    assert (nodes[2, 0].n_convs, nodes[2, 0].saved_chars, nodes[2, 0].n_leaves) == (3, total + 2, 1)
    assert nodes[5, 1002].parent_conv_id == 2 and nodes[5, 3000].n_children == 0


def test_nulls_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, None, None), (2, 1, "", ""), (2, 0, "user", "hi"), (None, 0, "user", "lost")],
                                  "conv_id long, turn long, role string, text string")
    assert spark_trie(turns) == plain_trie({1: [("", "")], 2: [("user", "hi"), ("", "")]})
    assert spark_trie(turns.limit(0)) == {}
    assert spark_trie(turns.limit(0), spark.range(2).select(F.col("id").alias("conv_id"))) == plain_trie({0: [], 1: []})
