"""Pack documents into training sequences of fixed length, similar texts together.

Documents become token ids. Stretches that fill a sequence alone are done;
what is left of each document is packed by lexical retrieval. The remainders
are dealt into shards of similar vocabulary, and each shard gets a BM25
inverted index over its token ids, with document frequencies counted over all
remainders. A seed's window is filled greedily with its best unused
neighbours; the one that overflows is cut and its rest seeds the next window,
so only the last window of a shard needs padding.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks
from threadlens.llm.common import checkpointed, small_batches, table

WINDOW = 1024
END_ID = 0
VOCABULARY = 1 << 16
SHARD_PIECES = 4096
# Tokens in more than this part of a shard's pieces are scored for all pairs at once, others by lists.
COMMON = 1 / 32
K1, B = 1.2, 0.75

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
# The pattern's search runs out of stack on about a million white-space characters in a row.
LONG_SPACE = 100_000
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_SPACE},}}")
_encodings: dict[int, object] = {}

PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary"


def _encoding(ranks: bytes):
    """The byte-pair encoder of a rank file's content, built once per Python process."""
    if hash(ranks) not in _encodings:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[hash(ranks)] = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merges,
                                                    special_tokens=END_OF_TEXT)
    return _encodings[hash(ranks)]


def token_ids(encoding, text: str) -> np.ndarray:
    """Ids of a text of any kind.

    The pattern takes a run of white space as one part, but leaves its last
    character to a word that follows. Long runs are cut out by that rule and
    merged directly, which gives the same ids.
    """
    parts, at = [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= LONG_SPACE else ():
        last = run.end() == len(text) or text.startswith(tuple(END_OF_TEXT), run.end())
        end = run.end() if last else run.end() - 1
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                  encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.int64)


def token_pieces(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Documents as token ids, each with an end id, cut into pieces of at most ``window`` ids.

    Ids are 16-bit numbers. ``near`` is a MinHash of a piece's token set: pieces
    with much vocabulary in common often share it.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    order = np.random.default_rng(1).permutation(VOCABULARY).astype(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in (c for b in batches for c in chunks(b)):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(token_ids(encoding, text or ""), END_ID).astype("<u2")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    near = int(order[piece].min()) if len(piece) < window else -1
                    rows.append((doc, start, len(piece), len(ids), piece.tobytes(), near))
            columns = zip(*rows)
            types = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "start", "length", "doc_tokens", "ids", "near"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, f"{PIECE}, near long")


def token_rarity(pieces: DataFrame) -> np.ndarray:
    """BM25's inverse document frequency of each token id over all ``pieces``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(VOCABULARY, np.int64)
        total = 0
        for batch in batches:
            for ids in batch.column("ids"):
                uses[np.unique(np.frombuffer(ids.as_buffer(), "<u2"))] += 1
            total += batch.num_rows
        found = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(uses[found], total))],
                                         names=["token", "uses"])

    rows = pieces.select("ids").mapInArrow(count, "token long, uses long").groupBy("token").agg(F.sum("uses"))
    uses = np.zeros(VOCABULARY + 1)
    for token, n in rows.collect():  # at most one row for each token of the vocabulary
        uses[token] = n
    return np.log1p((uses[-1] - uses[:-1] + 0.5) / (uses[:-1] + 0.5))


class ShardIndex:
    """BM25 inverted index over the token ids of one shard's pieces."""

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray):
        lengths = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces), dtype=np.int64), lengths)
        pairs, uses = np.unique(owner * VOCABULARY + np.concatenate(pieces), return_counts=True)
        piece, token = pairs // VOCABULARY, pairs % VOCABULARY
        weight = rarity[token] * uses * (K1 + 1) / (uses + K1 * (1 - B + B * lengths[piece] / lengths.mean()))
        uses = np.bincount(token, minlength=VOCABULARY)
        common = uses > COMMON * len(pieces)
        full = common[token]
        row = (np.cumsum(common) - 1)[token[full]]
        rows = np.zeros((common.sum(), len(pieces)), np.float32)
        rows[row, piece[full]] = weight[full]
        holds = np.zeros((len(pieces), len(rows)), np.float32)
        holds[piece[full], row] = 1
        self.pairs = holds @ rows
        order = np.flatnonzero(~full)[np.argsort(token[~full], kind="stable")]
        self.piece, self.weight = piece[order], weight[order]
        self.first = np.searchsorted(token[order], np.arange(VOCABULARY + 1))
        self.rare = np.split(token[~full], np.searchsorted(piece[~full], np.arange(1, len(pieces))))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every piece for all distinct tokens of the seed."""
        score = self.pairs[seed]
        spans = [slice(a, b) for a, b in zip(self.first[self.rare[seed]], self.first[self.rare[seed] + 1])]
        if spans:
            score = score + np.bincount(np.concatenate([self.piece[s] for s in spans]),
                                        np.concatenate([self.weight[s] for s in spans]), len(score))
        return score

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused pieces that share a token with the seed, best first."""
        score = np.where(unused, self.scores(seed), 0)
        n = 16  # sorted a few at a time, since a window takes few
        while len(found := np.flatnonzero(score)):
            if len(found) > n:
                found = found[score[found] >= np.partition(score[found], -n)[-n]]
            yield from found[np.argsort(-score[found], kind="stable")]
            score[found] = 0
            n *= 8


def fill_windows(pieces: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place pieces into windows: yields (piece, first id, ids, window number, offset)."""
    index = ShardIndex(pieces, rarity)
    unused = np.ones(len(pieces), bool)
    number, room, following, queue = 0, window, 0, iter(())
    seed = None
    while True:
        piece = next((p for p in queue if unused[p]), None)
        if piece is None:  # a new window, or no neighbour is left: go on with the next piece
            while following < len(pieces) and not unused[following]:
                following += 1
            if following == len(pieces):
                return
            piece = following
            seed = None
        unused[piece] = False
        done = 0
        while done < len(pieces[piece]):
            if room == 0:
                number, room, seed = number + 1, window, None
            n = min(room, len(pieces[piece]) - done)
            yield piece, done, n, number, window - room
            done, room = done + n, room - n
        if seed is None and room:
            seed = piece
            queue = index.neighbours(seed, unused)
        elif room == 0:
            number, room, seed, queue = number + 1, window, None, iter(())


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Training sequences from ``docs`` (``doc_id``, ``text``), one row per piece.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in the sequence. Pieces of a sequence follow
    each other without gaps. Each document ends with id 0; a null or empty
    text is that id alone. Every id lies in exactly one piece.
    """
    spark = docs.sparkSession
    small_batches(spark)
    pieces = checkpointed(token_pieces(docs, ranks_file, window))
    rest = pieces.where(F.col("length") < window)
    rarity = spark.sparkContext.broadcast(token_rarity(rest))
    shards = max(1, math.ceil(rest.count() / SHARD_PIECES))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for whole in _shards(batches):
            ids = [np.frombuffer(x.as_buffer(), "<u2") for x in whole.column("ids")]
            piece, first, n, at, offset = map(np.array, zip(*fill_windows(ids, rarity.value, window)))
            own = whole.take(pa.array(piece))
            cut = [ids[p][f:f + k].astype("<u4").tobytes() for p, f, k in zip(piece, first, n)]
            out = pa.table({"doc_id": own.column("doc_id"), "start": pa.array(own.column("start").to_numpy() + first),
                            "length": pa.array(n, pa.int64()), "doc_tokens": own.column("doc_tokens"),
                            "ids": pa.array(cut, pa.binary()), "sequence_id": pa.array(2 * (number + at), pa.int64()),
                            "offset": pa.array(offset, pa.int64())})
            number += int(at[-1]) + 1
            yield from out.combine_chunks().to_batches(max_chunksize=1000)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes() for x in batch.column("ids")]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    packed = (rest.repartitionByRange(shards, "near", "doc_id", "start").sortWithinPartitions("near", "doc_id", "start")
              .mapInArrow(fill, schema))
    full = (pieces.where(F.col("length") == window)
            .select("doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "ids",
                    (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
            .mapInArrow(widen, schema))
    return packed.unionByName(full)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables of about ``SHARD_PIECES``, so that an index has a bounded size."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 2 * SHARD_PIECES:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def ranks_path(folder: str | None = None) -> str:
    """The 50k byte-pair rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed: per piece its place, length and the checksum of its ids."""
    pieces = pack(table(spark, folder, "documents").select("doc_id", "text"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
