"""Join documents whose sets of word shingles are alike.

1. Texts with the same words are one node; each node gets MinHash values of
   its set of five-word shingles.
2. Nodes that share a band of MinHash values are candidates. Their values are
   compared step by step, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below ``TOLERANCE``.
3. What is left is held together as links of stars, and each connected group
   is verified exactly, all its pairs by their whole shingle sets.

A group of many copies is never expanded into rows of pairs: tasks compare
tiles of a bounded number of members as arrays and return one row per
member, so groups of any size are spread over tasks and lose no link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks, mix, span_hashes, words
from threadlens.llm.common import checkpointed, free_names, small_batches, table, without_rows
from threadlens.llm.graph import components, star_links

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 32, 4  # a pair at 0.8 shares no band with a chance of 5e-8
TOLERANCE = 1e-4
STEP = 16  # MinHash values compared at a time
SKETCH_TILE, TEXT_TILE = 4096, 256
PAIRS_AT_ONCE = 1 << 18

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the hashes of its words in order and of its distinct shingles (sorted).

    Texts of fewer words, but not none, have one shingle of all their words.
    """
    data, starts, ends, firsts = words(column)
    hashes = span_hashes(data, starts, ends)

    def shingles(own: np.ndarray, width: int) -> np.ndarray:
        mixed = np.zeros(max(0, len(own) - width + 1), np.uint64)
        for k in range(width):
            mixed = mix(mixed + own[k:k + len(mixed)])
        return mixed

    whole = shingles(hashes, size)
    out = []
    for first, last in zip(firsts[:-1], firsts[1:]):
        own = hashes[first:last]
        mixed = whole[first:last - size + 1] if len(own) >= size else shingles(own, len(own)) if len(own) else own
        out.append((own, np.unique(mixed)))
    return out


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of the fixed hash functions."""
    low = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 4096):
        np.minimum(low, (folded[at:at + 4096] * (_SEEDS[0] | np.uint32(1)) + _SEEDS[1]).min(axis=1), out=low)
    return low


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the fewest equal values that keep a pair.

    With m of n values equal and a uniform prior the similarity follows
    Beta(m + 1, n - m + 1); its chance to be at least ``threshold`` is that of
    at most m successes in n + 1 trials at ``threshold``.
    """
    out = []
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _features(docs: DataFrame) -> DataFrame:
    """Per document: a digest of its words, its band keys and one byte of each MinHash value."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b)):
            same, bands, sketches = [], [], []
            for own, shingles in shingle_sets(batch.column("text")):
                low = min_hashes(shingles)
                grouped = low.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    key = mix(key + grouped[:, k])
                same.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                bands.append(key.view(np.int64) if len(own) else key[:0].view(np.int64))
                sketches.append(low.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "row", "same", "bands", "sketch"])

    return docs.mapInArrow(features, "doc_id long, row long, same binary, bands array<long>, sketch binary")


def _tiled(members: DataFrame, group: str, tile: int) -> DataFrame:
    """Members of groups of two or more, once for each tile of pairs they take part in.

    Adds ``tile_a``, ``tile_b`` and ``part``. A group of up to ``tile`` members is one
    tile; a larger one is dealt into parts by hash, and every two parts meet in a tile.
    """
    parts = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").select(
        group, F.ceil(F.col("_n") / tile).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int")
    return (members.join(parts, group).withColumn("part", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("tile_a", F.least("part", "_other")).withColumn("tile_b", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups, several small ones together; rows come sorted by the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]])
        cuts = np.flatnonzero((now[:, 1:] != now[:, :-1]).any(axis=0)) + 1
        goes_on = held and all(held[-1].column(k)[-1].as_py() == now[k, 0] for k in range(keys))
        if held and not goes_on:
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def _bounds(whole: pa.Table, keys: int) -> np.ndarray:
    now = np.stack([whole.column(k).to_numpy() for k in range(keys)])
    return np.concatenate([[0], np.flatnonzero((now[:, 1:] != now[:, :-1]).any(axis=0)) + 1, [whole.num_rows]])


def _pairs(bounds: np.ndarray, part: np.ndarray, same_tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs in each group: within one part, or between two, in blocks."""
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    before = np.arange(bounds[-1]) - bounds[group]  # earlier rows of the same group
    total = np.cumsum(before)
    start = 0
    while start < len(before):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        n = before[start:stop]
        right = np.repeat(np.arange(start, stop), n)
        left = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[group[start:stop]], n)
        keep = same_tile[right] | (part[left] != part[right])
        yield left[keep], right[keep]
        start = stop


def likely_links(nodes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links (``a``, ``b``) that connect all pairs of ``nodes`` not ruled out by their MinHash values."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    tiles = _tiled(buckets, "bucket", SKETCH_TILE).join(nodes.select("node", "sketch"), "node")
    keys = ["bucket", "tile_a", "tile_b"]
    least = fewest_matches(threshold)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _groups(batches, 3):
            node, part = whole.column("node").to_numpy(), whole.column("part").to_numpy()
            same_tile = whole.column("tile_a").to_numpy() == whole.column("tile_b").to_numpy()
            sketch = np.frombuffer(b"".join(whole.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
            links = [(node[:0], node[:0])]
            for left, right in _pairs(_bounds(whole, 3), part, same_tile):
                equal = np.zeros(len(left), np.int32)
                for step, fewest in enumerate(least):
                    at = slice(step * STEP, (step + 1) * STEP)
                    equal += (sketch[left, at] == sketch[right, at]).sum(axis=1, dtype=np.int32)
                    stay = equal >= fewest
                    left, right, equal = left[stay], right[stay], equal[stay]
                links.append(star_links(node[left], node[right]))
            a, b = star_links(*(np.concatenate(x) for x in zip(*links)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (tiles.select(*keys, "node", "part", "sketch").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compared, "a long, b long"))


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], (np.cumsum(uses > 1) - 1)[column[common]]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 1 << 13
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        shared += block @ block.T
    return shared


def verified_links(members: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Exact comparison within groups: ``node``, ``root`` and ``n_links``, a row per node and tile.

    ``members`` has ``component`` and ``node``, ``texts`` has ``node`` and ``text``.
    ``root`` is the smallest node reached over links of that tile, ``n_links`` the
    node's links in it.
    """
    keys = ["component", "tile_a", "tile_b"]
    tiles = _tiled(members, "component", TEXT_TILE).join(texts, "node")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(batches):
            for batch in (c for b in batches for c in chunks(b)):
                shingles = [s.tobytes() for _, s in shingle_sets(batch.column("text"))]
                yield batch.drop_columns(["text"]).append_column("shingles", pa.array(shingles, pa.large_binary()))

        for whole in _groups(sets(batches), 3):
            node, part = whole.column("node").to_numpy(), whole.column("part").to_numpy()
            single = whole.column("tile_a").to_numpy() == whole.column("tile_b").to_numpy()
            bounds = _bounds(whole, 3)
            for low, high in zip(bounds[:-1], bounds[1:]):
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in whole.column("shingles")[low:high]]
                n = np.array([len(s) for s in own])
                shared = _shared_shingles(own)
                linked = shared >= threshold * (n[:, None] + n[None, :] - shared) - 1e-9
                np.fill_diagonal(linked, False)
                if not single[low]:
                    linked &= part[low:high, None] != part[None, low:high]
                a, b = np.nonzero(np.triu(linked))
                ids = node[low:high]
                leaf, top = star_links(ids[a], ids[b])
                root = ids.copy()
                order = np.argsort(ids)
                root[order[np.searchsorted(ids[order], leaf)]] = top
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(root), pa.array(linked.sum(axis=1, dtype=np.int64))],
                    names=["node", "root", "n_links"])

    return (tiles.select(*keys, "node", "part", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(verified, "node long, root long, n_links long"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate classes of ``docs`` (``doc_id``, ``text``), one row per document row.

    Returns ``doc_id``, ``row`` (hash of the text), ``class_id``, ``n_links``
    and ``is_first``. Two texts are linked if the Jaccard similarity of their
    sets of five-word shingles is at least ``threshold``; a class is what links
    connect, named by its smallest ``doc_id``, and ``n_links`` counts the other
    different texts a text is linked to. Texts with the same words are copies
    of each other and share a class; so are all texts without words, null
    included. Exactly one row of each class is first: the smallest id, rows
    without an id last. Rows that repeat an id and a text count as one
    document and are all first or none.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    features = checkpointed(_features(rows))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = checkpointed(features.groupBy("same").agg(
        F.min(order).alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()))
    groups = components(likely_links(nodes, threshold))
    wanted = groups.select("node").join(nodes, "node").select(
        "node", F.col("first.doc_id").alias("_id"), F.col("first.row").alias("_row"))
    texts = (rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")))
             .select("node", "text").dropDuplicates(["node"]))
    found = checkpointed(verified_links(groups, texts, threshold))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classed = (nodes.select("same", "node", "first").join(links, "node", "left").join(linked, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    tops = classed.groupBy("component").agg(F.min("first").alias("top"))
    classed = classed.join(tops, "component").select("same", "top", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return features.select("doc_id", "row", "same").join(classed, "same").select(
        "doc_id", "row", F.col("top.doc_id").alias("class_id"), "n_links",
        (F.col("doc_id").eqNullSafe(F.col("top.doc_id")) & (F.col("row") == F.col("top.row"))).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, all columns kept, with one document of each near-duplicate class.

    Of rows that repeat an id and a text, one stays.
    """
    classes = checkpointed(similar_documents(docs.select("doc_id", "text"), threshold).select("doc_id", "row", "is_first"))
    others = classes.where(~F.col("is_first"))
    repeated = checkpointed(classes.where("is_first").groupBy("doc_id", "row").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    if repeated.isEmpty():
        return without_rows(docs, others)
    ids, hashes = free_names(docs, "_id", "_row")
    again = repeated.select(F.col("doc_id").alias(ids), F.col("row").alias(hashes))
    once = docs.join(again, docs["doc_id"].eqNullSafe(again[ids]) & (F.xxhash64(docs["text"]) == again[hashes]),
                     "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(docs, others.select("doc_id", "row").union(repeated)).unionByName(once)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its near-duplicate class and its links to other texts."""
    return similar_documents(table(spark, folder, "documents").select("doc_id", "text")).drop("row")
