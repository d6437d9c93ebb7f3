"""Find benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words. A document
that holds all words of a window in order is contaminated there. The search
is a prefix-filtered set join on containment:

1. words of the items are ordered by how rare they are over all documents;
2. containment of a whole window needs its rarest word, so that one word (the
   necessary prefix) is joined to the words of the documents;
3. the word's place in the window fixes where the window would start, which
   must lie inside the document (positional and length bounds);
4. the document's words at that place are compared with the window exactly.

All steps are DataFrame functions. Documents are never shuffled: their words
stream past a broadcast table of windows, and only real occurrences leave the
map side. The broadcast side is bounded by ``BLOCK_BYTES``: larger benchmarks
are searched for in several blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.common import ascii_words, table, without_rows

WINDOW_WORDS = 10
# Most bytes of window text broadcast at once.
BLOCK_BYTES = 32 << 20
# Stands after a document's last word. No word is empty, so it only matches
# its own row of the window table, which brings out every document once.
END = ""


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window`` (words) and ``items`` (ids as strings).

    An item shorter than ``size`` is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"),
                         ascii_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item", F.explode(starts).alias("start"), "words")
            .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def window_prefixes(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each window its rarest word over all documents (``key``) and that word's ``place``."""
    places = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    keyed = places.withColumn("key", F.xxhash64("word"))
    vocabulary = keyed.select("key").distinct()
    counts = (words.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("key"))
              .join(F.broadcast(vocabulary), "key").groupBy("key").agg(F.count("*").alias("uses")))
    rank = F.struct(F.coalesce("uses", F.lit(0)), F.col("key"), F.col("place"))
    return (keyed.join(counts, "key", "left").groupBy("window")
            .agg(F.min(rank).alias("first"), F.first("items").alias("items"))
            .select(F.col("first.key").alias("key"), F.col("first.place").alias("place"),
                    "window", "items"))


def covered_words(spans: Column) -> Column:
    """Number of positions covered by spans ``(start, end)``, overlaps counted once."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.sort_array(spans), state,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], x["end"]).alias("end")),
        lambda s: s["n"])


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in ``docs`` (``doc_id``, ``text``) by ``items`` (``item_id``, ``text``).

    Returns one row per distinct document row: ``doc_id``, ``row`` (hash of
    the text), ``n_words``, ``spans`` (start and end word of each occurring window) and ``item_ids``
    (sorted as strings). Documents without words or hits have empty arrays.
    Rows repeated with the same id and text come out once; rows that share
    only the id stay apart. An empty benchmark hits nothing.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("row"), ascii_words(F.col("text")).alias("words"))
    windows = item_windows(items, size)
    n_bytes = windows.agg(F.sum(F.length(F.array_join("window", " ")) * 4 + 200)).first()[0] or 0
    blocks = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    ended = words.withColumn("words", F.concat("words", F.array(F.lit(END))))
    tokens = ended.select("doc_id", "row", "words", F.posexplode("words").alias("at", "word"))
    end_row = docs.sparkSession.range(1).select(
        F.xxhash64(F.lit(END)).alias("key"), F.lit(0).alias("place"),
        F.array(F.lit(END)).alias("window"), F.array().cast("array<string>").alias("items"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        needles = window_prefixes(words, part)
        needles = needles.unionByName(end_row) if block == 0 else needles
        start = F.col("at") - F.col("place")
        hits = tokens.join(
            F.broadcast(needles),
            (F.xxhash64("word") == F.col("key")) & (start >= 0)
            & (start + F.size("window") <= F.size("words"))
            & (F.slice("words", start + 1, F.size("window")) == F.col("window")))
        hits = hits.select("doc_id", "row", "at", "items", start.alias("start"),
                           (start + F.size("window")).alias("end"), (F.col("word") == END).alias("is_end"))
        found = hits if found is None else found.unionByName(hits)
    span = F.when(~F.col("is_end"), F.struct("start", "end"))
    return (found.groupBy("doc_id", "row")
            .agg(F.max(F.when(F.col("is_end"), F.col("at"))).cast("long").alias("n_words"),
                 F.collect_set(span).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents, all columns kept, in which no benchmark window occurs."""
    hit = find_passages(docs.select("doc_id", "text"), items, size).where(F.size("spans") > 0)
    return without_rows(docs, hit)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: words, words inside benchmark windows, and the items found."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
