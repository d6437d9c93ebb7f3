"""Store maintenance: append, de-duplicate and validate comment stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.timestamps import parse_published_at
from threadlens.schemas import COMMENT_FIELDS

REQUIRED = ["videoId", "comment", "author"]


def append_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL by column name: earlier rows unchanged, repeats kept."""
    return old.select(*old.columns).unionByName(new.select(*old.columns))


def dedup_store(store: DataFrame) -> DataFrame:
    """One row per distinct record (nulls equal) with ``copies``.

    A plain group-by on all seven fields: partial aggregation collapses
    repeats before the shuffle, so rerun copies cost little network.
    """
    return store.groupBy(*COMMENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def split_valid(store: DataFrame):
    """(typed rows with required fields, quarantined rows as they were)."""
    ok = F.col("videoId").isNotNull() & F.col("comment").isNotNull() & F.col("author").isNotNull()
    typed = store.where(ok).select(
        "videoId", "comment", "author", "authorChannelId", "publishedAt",
        parse_published_at(F.col("publishedAt")).alias("published_ts"),
        F.coalesce("likeCount", F.lit(0).cast("long")).alias("likeCount"),
        F.coalesce("replyCount", F.lit(0).cast("long")).alias("replyCount"))
    quarantined = store.where(~ok)
    return typed, quarantined
