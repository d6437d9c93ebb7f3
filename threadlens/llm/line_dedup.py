"""Drop lines that other documents hold too, all but the first document's.

Two Bloom filters find the suspects. Every line is put into a filter of lines
seen once; what is already there goes into a filter of lines seen twice. A
line in two documents is always in the second filter. Only lines found there
leave the map side, as digests, and are counted exactly; false alarms of the
filter end at that count, so the result does not depend on the filter's size.

Each task sends only the places its lines set. They are merged in segments,
and the finished second filter, of at most ``MAX_BITS`` bits, is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks, lines, mix, span_hashes, utf8
from threadlens.llm.common import checkpointed, free_names, small_batches, table

MIN_CHARS = 10
SEGMENT_BITS = 1 << 20
MAX_BITS = 1 << 29  # 64 MB
NO_ID = (1 << 63) - 1


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two places of each hash in a filter of ``bits`` (a power of two), as two rows."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)])


def _keys(batch: pa.RecordBatch, min_chars: int):
    """Document, line number, key and hash of each line that is long enough."""
    firsts, keys = lines(batch.column("text"))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    keys = keys.take(pa.array(long))
    data, offsets = utf8(keys)
    doc = np.searchsorted(firsts, long, side="right") - 1
    return doc, long - firsts[doc], keys, span_hashes(data, offsets[:-1], offsets[1:])


def repeated_line_filter(docs: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bloom filter, one bit a place, that holds every long line of at least two documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_bits, 1 << max(20, (int(size) // 8).bit_length()))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per segment, the places set once or more and twice or more by this task's documents."""
        own = []
        for batch in (c for b in batches for c in chunks(b)):
            doc, _, _, hashes = _keys(batch, min_chars)
            _, first = np.unique(mix(hashes) + doc.astype(np.uint64), return_index=True)  # once a document
            own.append(_places(hashes[first], bits).ravel().astype(np.uint32))
        places, n = np.unique(np.concatenate(own) if own else np.zeros(0, np.uint32), return_counts=True)
        segments = places // SEGMENT_BITS
        for s in np.unique(segments):
            here = segments == s
            once, twice = places[here] % SEGMENT_BITS, places[here & (n > 1)] % SEGMENT_BITS
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([int(s)], pa.int32()), "once": pa.array([once.astype("<u4").tobytes()], pa.binary()),
                "twice": pa.array([twice.astype("<u4").tobytes()], pa.binary())})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The second filter of each segment; rows come sorted by segment."""
        current, once, twice = None, None, None

        def done():
            return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()),
                                               "bits": pa.array([np.packbits(twice).tobytes()], pa.binary())})

        for batch in batches:
            for s, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if s != current:
                    if current is not None:
                        yield done()
                    current, once, twice = s, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                a = np.frombuffer(a, "<u4")
                twice[a[once[a]]] = True
                once[a] = True
                twice[np.frombuffer(b, "<u4")] = True
        if current is not None:
            yield done()

    places = docs.select("text").mapInArrow(seen, "segment int, once binary, twice binary")
    filled = (places.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(merged, "segment int, bits binary").collect())
    out = np.zeros((bits // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for row in filled:
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS) -> DataFrame:
    """Lines to drop: ``doc_id``, ``row`` (hash of the text) and the line numbers ``dropped``.

    ``doc_id`` is ``NO_ID`` for rows without one; together they count as one
    document that comes after all others.
    """
    spark = docs.sparkSession
    small_batches(spark)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.xxhash64("text").alias("row"), "text")
    held = spark.sparkContext.broadcast(repeated_line_filter(keyed, min_chars, max_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = held.value
        for batch in (c for b in batches for c in chunks(b)):
            doc, number, keys, hashes = _keys(batch, min_chars)
            at = _places(hashes, len(twice) * 8)
            bit = (twice[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
            found = np.flatnonzero(bit.all(axis=0))
            digests = [hashlib.blake2b(k.as_buffer(), digest_size=16).digest() for k in keys.take(pa.array(found))]
            rows = pa.array(doc[found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("row").take(rows),
                 pa.array(number[found], pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "row", "line", "digest"])

    found = checkpointed(keyed.mapInArrow(suspects, "doc_id long, row long, line int, digest binary"))
    shared = checkpointed(found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where(F.col("first") < F.col("last")).drop("last"))
    return (found.join(shared, "digest").where(F.col("doc_id") > F.col("first"))
            .groupBy("doc_id", "row").agg(F.collect_set("line").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the counts ``n_lines`` and ``n_dropped``.

    A line counts without white space at its ends and with A-Z lower-cased.
    One of at least ``min_chars`` characters that several documents hold stays
    only in the document with the smallest id, there as often as it occurs.
    Null and empty texts are one empty line. Rows without an id count as one
    document after all others. All columns of ``docs`` are kept, but for ones
    named like the counts.
    """
    docs = docs.drop("n_lines", "n_dropped")
    id_, row, dropped, kept_text = free_names(docs, "_id", "_row", "_dropped", "_kept")
    drops = repeated_lines(docs, min_chars, max_bits).select(
        F.col("doc_id").alias(id_), F.col("row").alias(row), F.col("dropped").alias(dropped))
    same = (F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(row))
    text = F.coalesce(docs["text"], F.lit(""))
    split = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(dropped))
    joined = docs.join(drops, same, "left").withColumns({
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
        kept_text: F.when(F.col(dropped).isNull(), text).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))})
    return joined.withColumn("text", F.col(kept_text)).drop(id_, row, dropped, kept_text)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many go, and the digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
