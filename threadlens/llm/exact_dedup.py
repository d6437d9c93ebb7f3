"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A delivery of new
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that reads the index without shuffling it, and the digests not
seen before are appended. Texts never move: only digests and ids do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.llm.common import checkpointed, table

# A single space needs no change, so only other runs of white space match.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Spark's own limit for a bucketed table.
MOST_BUCKETS = 100_000


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with each run of ASCII white space made one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " "), 256)


def buckets_for(digests: int) -> int:
    """Buckets for an index of so many digests: about 100 MB each, and enough to keep many tasks busy."""
    return min(MOST_BUCKETS, max(64, -(-digests // (1 << 20))))


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Name of the index table at ``path``, created there if it does not exist.

    A later session opens the same folder with the same number of ``buckets``
    (:func:`buckets_for` the digests it will come to hold).
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def add_delivery(digests: DataFrame, index: str) -> None:
    """Append to ``index`` the digests of a delivery (``doc_id``, ``digest``) that it lacks.

    The smallest id of a digest in its first delivery is the one that stays.
    """
    spark = digests.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
    fresh = firsts.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    fresh.repartition(buckets, "digest").select("digest", "keep_id").write.insertInto(index)


def memberships(digests: DataFrame, index: str) -> DataFrame:
    """For each row of ``digests`` (``doc_id``, ``row``, ``digest``): its class in the index.

    Adds ``keep_id``, ``group_size`` (rows here with that digest) and ``kept``.
    ``row`` is a unique number that decides between rows that repeat an id, so
    one row of a class stays.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    classes = (sizes.join(digests.sparkSession.table(index), "digest")
               .select("digest", "keep_id", "group_size", F.col("first.row").alias("first_row")))
    return (digests.join(classes, "digest")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("first_row")))
            .drop("first_row"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``documents``: which copy of its text stays.

    The table reaches a new index in two deliveries, smaller ids first, as a
    growing corpus would; rows without an id come last. Null texts count as
    empty, and empty texts are copies of each other.
    """
    docs = table(spark, folder, "documents")
    digests = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                       F.monotonically_increasing_id().alias("row"),
                                       text_digest(F.col("text")).alias("digest")))
    rows, middle = digests.agg(F.count("*"), F.percentile_approx("doc_id", 0.5)).first()
    index = open_index(spark, new_run_dir(spark, "digest-index"), buckets_for(rows))
    earlier = F.coalesce(F.col("doc_id") <= (middle or 0), F.lit(False))
    add_delivery(digests.where(earlier), index)
    add_delivery(digests.where(~earlier), index)
    return memberships(digests, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
