"""Discovery jobs: landed search pages -> capped, distinct video-ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.operators import discovery as disc
from threadlens.operators.chains import chain_order
from threadlens.sources.pages import search_hits
from threadlens.sources.stores import read_video_ids, write_video_ids
from threadlens.sources.tables import Tables
from threadlens.plans.landed_sql import (
    TOKEN_CHAIN_ORDER_SQL, ERROR_REASON_SQL, FIRST_SEEN_SQL, NEWS_TOPICS_SQL, NEWS_TOPIC_LISTS_SQL,
    REACHED_SEARCH_HITS_SQL, SEARCH_REACHED_SQL, TOPIC_CAP_100_SQL)

DEFAULT_CATEGORY = "News"
DEFAULT_TOPIC_CAP = 100


# Checking SQL (DuckDB): the rows topic_select returns, over the input tables as views.
TOPIC_SELECT_SQL = """
        SELECT topic, min(topic_pos) AS topic_pos FROM topics
        WHERE category = 'News' GROUP BY topic"""


def topic_select(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The category's search phrases, each once, with the first position it has."""
    return disc.select_topics(Tables(spark, root).topics, category).select("topic", "topic_pos")


# Checking SQL (DuckDB): the rows search_page_scan returns, over the input tables as views.
SEARCH_PAGE_SCAN_SQL = """
        SELECT crawl_id, topic, page_no, CAST(u.pos - 1 AS INTEGER) AS item_pos,
               u.item.id.videoId AS videoId
        FROM search_pages, LATERAL (SELECT unnest(response.items) AS item,
                                           generate_subscripts(response.items, 1) AS pos) u"""


def search_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every landed search page with its rank position (no cut)."""
    return search_hits(Tables(spark, root).search_pages)


# Checking SQL (DuckDB): the rows topic_hits_join returns, over the input tables as views.
TOPIC_HITS_JOIN_SQL = f"SELECT * FROM ({REACHED_SEARCH_HITS_SQL}) h WHERE topic IN {NEWS_TOPICS_SQL}"


def topic_hits_join(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The category's phrases joined to the hits of their reached search pages."""
    t = Tables(spark, root)
    chosen = disc.select_topics(t.topics, category)
    return disc.reached_hits(t.search_pages, chosen).select(
        "crawl_id", "topic", "page_no", "item_pos", "videoId")


# Checking SQL (DuckDB): the rows topic_first_seen returns, over the input tables as views.
TOPIC_FIRST_SEEN_SQL = FIRST_SEEN_SQL


def topic_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, topic and video: first rank position and hit count (all topics)."""
    return disc.first_seen(disc.reached_hits(Tables(spark, root).search_pages))


# Checking SQL (DuckDB): the rows topic_cap returns, over the input tables as views.
TOPIC_CAP_SQL = TOPIC_CAP_100_SQL


def topic_cap(spark: SparkSession, root: str, cap: int = DEFAULT_TOPIC_CAP) -> DataFrame:
    """First ``cap`` distinct videos per crawl and topic, with their rank (all topics)."""
    seen = disc.first_seen(disc.reached_hits(Tables(spark, root).search_pages))
    return disc.cap_per_topic(seen, cap)


# Checking SQL (DuckDB): the rows topic_union returns, over the input tables as views.
TOPIC_UNION_SQL = NEWS_TOPIC_LISTS_SQL


def topic_union(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY,
                cap: int = DEFAULT_TOPIC_CAP) -> DataFrame:
    """The category's capped per-topic lists, concatenated (cross-topic repeats kept)."""
    t = Tables(spark, root)
    return disc.topic_lists(t.search_pages, t.topics, category, cap)


# Checking SQL (DuckDB): the rows distinct_video_ids returns, over the input tables as views.
DISTINCT_VIDEO_IDS_SQL = f"""
        SELECT crawl_id, videoId, count(DISTINCT topic) AS n_topics
        FROM ({REACHED_SEARCH_HITS_SQL}) h GROUP BY crawl_id, videoId"""


def distinct_video_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, each video found on any reached search page and how many topics found it."""
    hits = disc.reached_hits(Tables(spark, root).search_pages)
    return hits.groupBy("crawl_id", "videoId").agg(
        F.countDistinct("topic").alias("n_topics"))


def discovered(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY,
               cap: int = DEFAULT_TOPIC_CAP) -> DataFrame:
    t = Tables(spark, root)
    return disc.discovered_ids(disc.topic_lists(t.search_pages, t.topics, category, cap))


# Checking SQL (DuckDB): the rows discover_video_ids returns, over the input tables as views.
DISCOVER_VIDEO_IDS_SQL = f"SELECT DISTINCT crawl_id, videoId FROM ({NEWS_TOPIC_LISTS_SQL}) u"


def discover_video_ids(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY,
                       cap: int = DEFAULT_TOPIC_CAP, out_dir: str | None = None) -> DataFrame:
    """Discovery end to end: write each crawl's ID list, report counts, return the IDs.

    The IDs are written as one text folder per crawl under ``out_dir`` (a new
    folder in the shared checkpoint folder by default); the number saved per
    crawl is logged. The returned rows are the written lists read back.
    """
    out_dir = out_dir or new_run_dir(spark, "discover_video_ids")
    ids = discovered(spark, root, category, cap)
    write_video_ids(ids, f"{out_dir}/video_ids", Tables(spark, root).search_pages.select("crawl_id"))
    saved = read_video_ids(spark, f"{out_dir}/video_ids")
    counts = saved.groupBy("crawl_id").count().orderBy("crawl_id")
    counts.write.mode("overwrite").parquet(f"{out_dir}/ids_saved")
    return saved


# Checking SQL (DuckDB): the rows video_id_sink returns, over the input tables as views.
VIDEO_ID_SINK_SQL = f"SELECT DISTINCT crawl_id, videoId FROM ({NEWS_TOPIC_LISTS_SQL}) u"


def video_id_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each crawl's discovered IDs as its own text folder and read them back."""
    out_dir = out_dir or new_run_dir(spark, "video_id_sink")
    write_video_ids(discovered(spark, root), out_dir, Tables(spark, root).search_pages.select("crawl_id"))
    return read_video_ids(spark, out_dir)


def approx_distinct_videos_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos each phrase found across all crawls.

    Videos are first made distinct per phrase, combined before the shuffle and
    spread over tasks by video, then counted, so that every count is exact.
    """
    hits = disc.reached_hits(Tables(spark, root).search_pages)
    return (hits.where(F.col("videoId").isNotNull()).select("topic", "videoId").distinct()
            .groupBy("topic").agg(F.count("*").alias("videos_est")))


# Checking SQL (DuckDB): the rows search_error_report returns, over the input tables as views.
SEARCH_ERROR_REPORT_SQL = f"""
        SELECT crawl_id, topic, page_no, {ERROR_REASON_SQL} AS reason
        FROM ({SEARCH_REACHED_SQL}) r WHERE ends = 'error'"""


def search_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, phrases whose reached result chain ended on an error: page and reason."""
    return disc.search_errors(Tables(spark, root).search_pages).select(
        "crawl_id", "topic", "page_no", "reason")


# Checking SQL (DuckDB): the rows search_chain_order returns, over the input tables as views.
SEARCH_CHAIN_ORDER_SQL = (TOKEN_CHAIN_ORDER_SQL.replace("videoId", "topic")
                           .replace("thread_pages", "search_pages"))


def search_chain_order(spark: SparkSession, root: str) -> DataFrame:
    """Search result chains rebuilt by following next-page tokens, per crawl and topic."""
    return chain_order(Tables(spark, root).search_pages, ["crawl_id", "topic"])
