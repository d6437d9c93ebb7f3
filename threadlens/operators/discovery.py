"""Discovery: search phrases and landed search pages -> distinct video IDs.

The steps mirror how discovery works: choose one category's phrases, walk
each phrase's result pages in order, remember where each video was first
seen, keep the first N distinct videos per phrase, then merge the phrases'
lists into one distinct ID list per crawl. Repeats removed by the merge do
not free places in a phrase's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.chains import page_flags, reached_keys, reached_pages
from threadlens.operators.util import broadcast_if_small
from threadlens.sources.pages import search_hits

SEARCH_KEY = ["crawl_id", "topic"]


def select_topics(topics: DataFrame, category: str = "News") -> DataFrame:
    """The category's distinct phrases (exact match) with their first position."""
    return (topics.where(F.col("category") == F.lit(category))
            .groupBy("topic").agg(F.min("topic_pos").alias("topic_pos")))


def reached_search_pages(pages: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """Reached search pages, restricted first to ``topics`` when given.

    The phrase list is a small lookup table, so it is broadcast (after a size
    check) and the restriction is applied before any page is shuffled.
    """
    if topics is not None:
        pages = pages.join(broadcast_if_small(topics.select("topic")), "topic", "left_semi")
    return reached_pages(pages, SEARCH_KEY)


def reached_hits(pages: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """Items of reached pages with a non-null videoId, in rank order."""
    hits = search_hits(reached_search_pages(pages, topics))
    return hits.where(F.col("videoId").isNotNull())


def first_seen(hits: DataFrame) -> DataFrame:
    """Per (crawl, topic, video): first (page_no, item_pos) and number of hits."""
    return (hits.groupBy("crawl_id", "topic", "videoId")
            .agg(F.min(F.struct("page_no", "item_pos")).alias("first"),
                 F.count(F.lit(1)).alias("hits"))
            .select("crawl_id", "topic", "videoId",
                    F.col("first.page_no").alias("first_page_no"),
                    F.col("first.item_pos").alias("first_item_pos"), "hits"))


def cap_per_topic(seen: DataFrame, cap: int = 100) -> DataFrame:
    """The first ``cap`` distinct videos per (crawl, topic) by first position.

    A rank filter over a row_number window: Spark plans it with a per-task
    group limit, so at most ``cap`` rows per phrase leave each task.
    """
    w = Window.partitionBy("crawl_id", "topic").orderBy("first_page_no", "first_item_pos")
    return (seen.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= cap)
            .select("crawl_id", "topic", "videoId", F.col("rank").cast("int")))


def topic_lists(pages: DataFrame, topics: DataFrame, category: str = "News",
                cap: int = 100) -> DataFrame:
    """Capped per-topic lists of one category: (crawl_id, topic, videoId, rank)."""
    chosen = select_topics(topics, category)
    return cap_per_topic(first_seen(reached_hits(pages, chosen)), cap)


def discovered_ids(lists: DataFrame) -> DataFrame:
    """Distinct (crawl_id, videoId) over the capped lists."""
    return lists.select("crawl_id", "videoId").distinct()


def search_errors(pages: DataFrame) -> DataFrame:
    """Per (crawl, topic) whose reached chain ends on an error: page_no, reason."""
    keys = reached_keys(page_flags(pages, SEARCH_KEY), SEARCH_KEY)
    return keys.where(F.col("ends") == "error").select("crawl_id", "topic", "page_no", "reason")
