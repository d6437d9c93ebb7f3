"""Trie of conversations that begin alike, to share the work on common beginnings.

Turns are hashed with their place, and a prefix's digest is the XOR of its
turns' hashes, so prefixes of any length come from running totals.

1. Every ``BLOCK`` turns of a conversation make a block, named by the digest of
   the conversation up to its end. Conversations are grouped by these blocks
   first: however many share a beginning, one row a block is left of them.
2. Where a block has siblings, which go on differently from the same turn, the
   turns inside are grouped too, to find where they part. A block without
   siblings needs no refinement; all its turns belong to the same conversations.

Sums over subtrees take no walk over the tree. Each conversation owns the nodes
of which it is the smallest member: the end of its path. What it adds to the sum
of a node depends only on the text before that end, so sums over subtrees are
sums over members, and these are again taken by blocks first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import checkpointed
from threadlens.llm.sequences import placed, running

BLOCK = 4
NODE = ["depth", "a", "b"]  # a prefix: its length and the two halves of its digest
ID_SPAN = 1 << 16


@dataclass(frozen=True)
class Trie:
    nodes: DataFrame  # one row per node, see build_trie
    ends: DataFrame   # per conversation (member) its last node (depth, conv_id)


def _turn_prefixes(turns: DataFrame, order: list[str]) -> DataFrame:
    """Per turn: its prefix (``depth``, ``a``, ``b``), the prefix before it (``ua``, ``ub``) and characters.

    ``turns`` has ``member``, ``role``, ``text`` and the columns of ``order``;
    ``before`` counts the characters of earlier turns.
    """
    keyed = turns.select("member", *[F.col(name).alias(f"_o{k}") for k, name in enumerate(order)],
                         F.xxhash64(F.lit("a"), "role", "text").alias("_a"), F.xxhash64("text", F.lit("b"), "role").alias("_b"),
                         F.length("text").cast("long").alias("chars"))
    own_order = [f"_o{k}" for k in range(len(order))] + ["_a", "_b"]
    rows = placed(keyed, "member", own_order, keep=True)
    salted = rows.withColumns({"_a": F.xxhash64("place", "_a", "_b"), "_b": F.xxhash64("_b", "place", "_a")})
    summed = running(checkpointed(salted), "member", ["place"],
                     a=(F.bit_xor, "_a"), b=(F.bit_xor, "_b"), through=(F.sum, "chars"))
    return summed.select("member", (F.col("place") + 1).alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("_a")).alias("ua"),
                         F.col("b").bitwiseXOR(F.col("_b")).alias("ub"), "chars", (F.col("through") - F.col("chars")).alias("before"))


def _blocks(prefixes: DataFrame) -> DataFrame:
    """Per conversation and block: its turns, named by the prefix at its end."""
    number = F.floor((F.col("depth") - 1) / BLOCK)
    turn = F.struct("depth", "a", "b", "ua", "ub", "chars", "before")
    return (prefixes.groupBy("member", number.alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("member", "turns", *[F.element_at("turns", -1)[name].alias(name) for name in NODE]))


def _with_siblings(blocks: DataFrame) -> DataFrame:
    """Distinct blocks with ``parted``: whether other blocks begin at the same turn."""
    start = [(F.get("turns", F.lit(0))["depth"] - 1).alias("_at"), F.get("turns", F.lit(0))["ua"].alias("_ua"),
             F.get("turns", F.lit(0))["ub"].alias("_ub")]
    own = checkpointed(blocks.select("*", *start))
    # All first blocks have the same parent, the root, and are siblings without looking.
    lone = checkpointed(own.where("_at > 0").groupBy("_at", "_ua", "_ub").agg(F.count("*").alias("_n")).where("_n = 1").drop("_n"))
    later = own.where("_at > 0").join(lone.withColumn("_lone", F.lit(True)), ["_at", "_ua", "_ub"], "left")
    return (own.where("_at = 0").withColumn("parted", F.lit(True))
            .unionByName(later.withColumn("parted", F.col("_lone").isNull()).drop("_lone")).drop("_at", "_ua", "_ub"))


def _per_turn(blocks: DataFrame, values: list[Column], merged: list[Column]) -> DataFrame:
    """One row per node: turns of parted blocks are grouped by prefix, the others are nodes as they are."""
    turns = blocks.select("*", F.explode("turns").alias("turn")).drop(*NODE).select(
        "parted", *[F.col("turn")[name].alias(name) for name in NODE], *values)
    parted = turns.where("parted").drop("parted").groupBy(*NODE).agg(*merged)
    return parted.unionByName(turns.where("NOT parted").drop("parted"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
               order: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all prefixes of the conversations in ``turns``.

    A node is a distinct sequence of first turns (role and text); the root is the
    empty one. ``nodes`` has ``conv_id`` (the smallest conversation that begins so;
    with ``depth`` it names the node and its last turn), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here on) and ``saved_chars``: characters
    that need not be processed again from here on if each node is computed once.
    ``ends`` has, for each conversation ``member``, its last node.

    ``conversations`` may name further ones without turns (same id column); they
    end at the root. Turns are taken by ``order``, nulls first, equal ones by role
    and text digests. Null roles and texts are empty. Rows without an id are left
    out. Without any conversation there is no node. Other columns are ignored.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("member"), F.col(order).alias("_order"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    prefixes = _turn_prefixes(said, ["_order"])
    blocks = checkpointed(_blocks(prefixes))
    last = blocks.groupBy("member").agg(F.max_by(F.struct(*NODE, F.element_at("turns", -1)["before"].alias("before"),
                                                          F.element_at("turns", -1)["chars"].alias("chars")), "depth").alias("end"))
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("member")).where("member IS NOT NULL").distinct()
        last = ids.join(last, "member", "full")
    nowhere = [F.coalesce(F.col("end")[name], F.lit(0)).cast("long").alias(name) for name in NODE]
    last = checkpointed(last.select("member", *nowhere, F.coalesce(F.col("end")["before"] + F.col("end")["chars"], F.lit(0))
                                    .cast("long").alias("total")))

    # Nodes with their members, by distinct blocks.
    shared = checkpointed(_with_siblings(blocks.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("member").alias("conv_id"), F.first("turns").alias("turns"))))
    facts = [F.col("turn")[name].alias(name) for name in ("ua", "ub", "before")]
    nodes = _per_turn(shared, ["n_convs", "conv_id", *facts],
                      [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                       *[F.first(name).alias(name) for name in ("ua", "ub", "before")]])
    zero = F.lit(0).cast("long")
    root = (last.agg(F.count("*").alias("n_convs"), F.min("member").alias("conv_id")).where("n_convs > 0")
            .select(*[zero.alias(name) for name in NODE], "n_convs", "conv_id", *[zero.alias(n) for n in ("ua", "ub", "before")]))
    nodes = checkpointed(nodes.unionByName(root))
    children = checkpointed(nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("ua").alias("a"), F.col("ub").alias("b"))
                            .agg(F.count("*").alias("n_children")))
    nodes = checkpointed(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    # Per conversation: characters before the nodes it owns, and whether its end is a leaf of its own.
    owned = nodes.groupBy(F.col("conv_id").alias("member")).agg(
        F.min("before").alias("apart"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    weights = checkpointed(last.join(owned, "member", "left").select(
        "member", F.coalesce("apart", "total").alias("apart"), F.coalesce("leaf", F.lit(0)).cast("long").alias("leaf")))

    # Sums over members, by distinct blocks again. Of a block's members only the smallest may own nodes in it;
    # the others add their characters up to where they part, less those before the node.
    by_block = blocks.select("member", *NODE).join(weights, "member").groupBy(*NODE).agg(
        F.sum("leaf").alias("leaves"), F.sum("apart").alias("apart"), F.min_by("apart", "member").alias("smallest"))
    before = F.col("turn")["before"]
    saved = (F.col("apart") - F.col("smallest") - (F.col("n_convs") - 1) * before + F.greatest(F.col("smallest") - before, zero))
    sums = _per_turn(shared.join(by_block, NODE), [F.col("leaves").alias("n_leaves"), saved.alias("saved_chars")],
                     [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars")])
    sums = sums.unionByName(weights.agg(F.sum("leaf").alias("n_leaves"), F.sum("apart").alias("saved_chars")).where("n_leaves > 0")
                            .select(*[zero.alias(name) for name in NODE], "n_leaves", "saved_chars"))
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("ua"), F.col("b").alias("ub"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    full = (nodes.join(sums, NODE).join(checkpointed(parents), ["depth", "ua", "ub"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"))
    ends = last.select("member", *NODE).join(nodes.select(*NODE, "conv_id"), NODE).select("member", "depth", "conv_id")
    return Trie(full, ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """Per node of ``ends`` with members: ``sha256`` of their ids, ascending, joined by commas.

    Ids are joined in spans of numbers first, so a node at which very many
    conversations end is put together by many tasks and hashed as a stream.
    """
    keys = ["depth", "conv_id"]
    spans = ends.groupBy(*keys, F.floor(F.col("member") / ID_SPAN).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for depth, conv_id, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (depth, conv_id) != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = (depth, conv_id), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
            done = []
        if current is not None:
            yield rows([(*current, state.hexdigest())])

    def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        depth, conv_id, digest = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(conv_id, pa.int64()), pa.array(digest, pa.string())],
                                          names=[*keys, "sha256"])

    return (spans.repartition(*keys).sortWithinPartitions(*keys, "span")
            .mapInArrow(digests, "depth long, conv_id long, sha256 string"))
