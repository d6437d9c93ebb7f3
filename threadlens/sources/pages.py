"""Scans of landed API pages: one row per item with its position.

Landed pages are JSON Lines or Parquet, one stored API response per row plus
the request envelope (crawl, key, ``page_no``, token, fetch time, error).
``posexplode`` gives every item its 0-based position in the page, which with
``page_no`` is the arrival order the caps depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.schemas import SEARCH_PAGES, THREAD_PAGES


def read_pages(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read landed ``search`` or ``thread`` pages with the fixed schema (no inference)."""
    schema = {"search": SEARCH_PAGES, "thread": THREAD_PAGES}[kind]
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def search_hits(pages: DataFrame) -> DataFrame:
    """Every item of every search page: crawl_id, topic, page_no, item_pos, videoId.

    Pages without a response or items give no rows; no chain cut is applied.
    """
    return (pages
            .select("crawl_id", "topic", "page_no",
                    F.posexplode("response.items").alias("item_pos", "item"))
            .select("crawl_id", "topic", "page_no", "item_pos",
                    F.col("item.id.videoId").alias("videoId")))


def thread_items(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every top-level comment item of every thread page, fields copied as landed."""
    snippet = "item.snippet.topLevelComment.snippet"
    return (pages
            .select("crawl_id", "videoId", "page_no", *keep,
                    F.posexplode("response.items").alias("item_pos", "item"))
            .select("crawl_id", "videoId", "page_no", "item_pos", *keep,
                    F.col(f"{snippet}.textDisplay").alias("textDisplay"),
                    F.col(f"{snippet}.authorDisplayName").alias("authorDisplayName"),
                    F.col(f"{snippet}.authorChannelId.value").alias("authorChannelId"),
                    F.col(f"{snippet}.publishedAt").alias("publishedAt"),
                    F.col(f"{snippet}.likeCount").alias("likeCount"),
                    F.col("item.snippet.totalReplyCount").alias("totalReplyCount")))
