"""End-to-end crawl jobs: discover -> ingest -> label, and reports across stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.functions.text import demojize
from threadlens.operators import discovery as disc
from threadlens.operators import ingest as ing
from threadlens.operators import labeling as lab
from threadlens.operators.chains import page_flags, reached_keys
from threadlens.plans import discover as discover_jobs
from threadlens.plans import ingest as ingest_jobs
from threadlens.plans import label as label_jobs
from threadlens.schemas import COMMENT_FIELDS
from threadlens.sources.stores import read_comment_store, read_id_lines, write_json_lines, write_video_ids
from threadlens.sources.tables import Tables

ITEM_OUT = ["crawl_id", "videoId", "page_no", "item_pos"]


def _share(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*group)))


def crawl_examination(spark: SparkSession, root: str, category: str = "News",
                      topic_cap: int = 100, video_cap: int = 1000):
    """Discovered lists (per topic and distinct) and the examination of those videos."""
    t = Tables(spark, root)
    lists = disc.topic_lists(t.search_pages, t.topics, category, topic_cap)
    ids = disc.discovered_ids(lists)
    exam = ing.examine(t.thread_pages, ingest_jobs.language_model(spark, root), ids, video_cap)
    return lists, ids, exam


def labelled_crawl(spark: SparkSession, root: str, category: str = "News",
                   topic_cap: int = 100, video_cap: int = 1000):
    lists, ids, exam = crawl_examination(spark, root, category, topic_cap, video_cap)
    t = Tables(spark, root)
    kept = exam.items.where("kept").select(*ing.FLAT_COLUMNS)
    model = label_jobs.weight_model(spark, root)
    labelled = label_jobs.label_rows(kept.select(*ITEM_OUT, "comment"), model, t.emoji_names)
    return lists, ids, exam, kept, labelled


def crawl_to_labels(spark: SparkSession, root: str, category: str = "News",
                    topic_cap: int = 100, video_cap: int = 1000,
                    out_dir: str | None = None) -> DataFrame:
    """Per crawl: discover a category's videos, ingest their English comments, label them.

    Writes the ID lists, the kept comments, the results and the language
    report under ``out_dir``; returns the labelled rows as written.
    """
    out_dir = out_dir or new_run_dir(spark, "crawl_to_labels")
    lists, ids, exam, kept, labelled = labelled_crawl(spark, root, category, topic_cap, video_cap)
    write_video_ids(ids, f"{out_dir}/video_ids", ids)
    kept.select("crawl_id", *COMMENT_FIELDS).write.partitionBy("crawl_id").parquet(f"{out_dir}/comments")
    ones = ids.withColumn("line_no", F.lit(0).cast("long"))
    report = ing.language_report(ing.examined_language_counts(exam.judged, ones), ["crawl_id"])
    report.write.parquet(f"{out_dir}/language_report")
    labelled.write.parquet(f"{out_dir}/labelled")
    written = spark.read.parquet(f"{out_dir}/labelled")
    write_json_lines(written.select("comment", *lab.TASKS), f"{out_dir}/results")
    return written.select(*ITEM_OUT, "comment", *lab.TASKS)


def sentiment_by_topic(spark: SparkSession, root: str, category: str = "News",
                       topic_cap: int = 100, video_cap: int = 1000) -> DataFrame:
    """Per crawl and topic: sentiment mix of the kept comments of the topic's videos."""
    lists, _, _, _, labelled = labelled_crawl(spark, root, category, topic_cap, video_cap)
    per_video = labelled.groupBy("crawl_id", "videoId", "sentiment").agg(
        F.count(F.lit(1)).alias("n_video"))
    counts = (lists.select("crawl_id", "topic", "videoId").join(per_video, ["crawl_id", "videoId"])
              .groupBy("crawl_id", "topic", "sentiment").agg(F.sum("n_video").cast("long").alias("n")))
    return _share(counts, ["crawl_id", "topic"])


def language_share_per_topic(spark: SparkSession, root: str, category: str = "News",
                             topic_cap: int = 100, video_cap: int = 1000) -> DataFrame:
    """Per crawl and topic: detected languages of the items examined on the topic's videos."""
    lists, _, exam = crawl_examination(spark, root, category, topic_cap, video_cap)
    per_video = (exam.judged.where("examined").groupBy("crawl_id", "videoId", "lang")
                 .agg(F.count(F.lit(1)).alias("n_video")))
    counts = (lists.select("crawl_id", "topic", "videoId").join(per_video, ["crawl_id", "videoId"])
              .groupBy("crawl_id", "topic", "lang").agg(F.sum("n_video").cast("long").alias("n")))
    return _share(counts, ["crawl_id", "topic"])


def theme_share_per_video(spark: SparkSession, root: str, video_cap: int = 1000) -> DataFrame:
    """Per crawl and listed video: the theme mix of its kept English comments."""
    t = Tables(spark, root)
    lines, exam = ingest_jobs.examination(spark, root, video_cap)
    kept = exam.items.where("kept").select(*ITEM_OUT, "comment")
    model = label_jobs.weight_model(spark, root)
    norm = demojize(kept, "comment", t.emoji_names)
    themed = lab.score(norm, model, "comment", columns=[lab.theme_name(lab.theme_prob_idx(model)).alias("theme")])
    per_video = themed.groupBy("crawl_id", "videoId", "theme").agg(F.count(F.lit(1)).alias("n_once"))
    counts = (per_video.join(ing.listed_videos(lines), ["crawl_id", "videoId"])
              .select("crawl_id", "videoId", "theme",
                      (F.col("n_once") * F.col("listed")).cast("long").alias("n")))
    return _share(counts, ["crawl_id", "videoId"])


def stage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows each stage saves: IDs and comments per crawl, texts to label, results."""
    t = Tables(spark, root)
    ids = discover_jobs.discovered(spark, root).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("ids_saved").alias("stage"), "crawl_id", "n")
    lines, exam = ingest_jobs.examination(spark, root)
    comments = (ingest_jobs.kept_counts(exam.judged, lines).where("kept > 0").groupBy("crawl_id")
                .agg(F.sum("kept").alias("n"))
                .select(F.lit("comments_saved").alias("stage"), "crawl_id", "n"))
    to_label = t.comment_store.where(F.col("comment").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"))
    earlier = t.label_results.agg(F.count(F.lit(1)).alias("n"))
    null_crawl = F.lit(None).cast("long").alias("crawl_id")
    to_label_row = to_label.select(F.lit("comments_to_label").alias("stage"), null_crawl, "n")
    results_row = to_label.unionByName(earlier).agg(F.sum("n").cast("long").alias("n")).select(
        F.lit("results_saved").alias("stage"), null_crawl, "n")
    return ids.unionByName(comments).unionByName(to_label_row).unionByName(results_row)


def three_stage_run(spark: SparkSession, root: str, category: str = "News", topic_cap: int = 100,
                    video_cap: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Discovery, ingest and labelling as three jobs, each reading the files of the one before.

    Under ``out_dir``: the ID lists as text, the ingest's outputs, all stored comments
    (``comments``) and the new results as JSON Lines. Returns earlier and new results.
    """
    out_dir = out_dir or new_run_dir(spark, "three_stage_run")
    discover_jobs.discover_video_ids(spark, root, category, topic_cap, out_dir)
    listed = Tables(spark, root, id_lines=read_id_lines(spark, f"{out_dir}/video_ids"))
    write_json_lines(ingest_jobs.comment_append(spark, listed, video_cap, out_dir), f"{out_dir}/comments")
    stored = Tables(spark, root, comment_store=read_comment_store(spark, f"{out_dir}/comments", "json"))
    return label_jobs.label_comments(spark, stored, out_dir)


def topic_yield(spark: SparkSession, root: str, category: str = "News",
                topic_cap: int = 100, video_cap: int = 1000) -> DataFrame:
    """What each search phrase brought per crawl, and the requests it cost.

    Counts its videos and their English comments, those on no other phrase's list
    (``own_``), and the search and comment pages fetched until the caps were reached.
    """
    t = Tables(spark, root)
    lists, _, exam = crawl_examination(spark, root, category, topic_cap, video_cap)
    # A page is fetched when fewer than video_cap English comments came before it.
    per_video = exam.page_table.where(F.col("en_before") < video_cap).groupBy(*ing.THREAD_KEY).agg(
        F.count("*").alias("pages"),
        F.sum(F.least("en_in_page", F.lit(video_cap) - F.col("en_before"))).alias("english"))
    own = F.count("*").over(Window.partitionBy(*ing.THREAD_KEY)) == 1
    brought = (lists.withColumn("own", own).join(per_video, ing.THREAD_KEY, "left")
               .groupBy(*disc.SEARCH_KEY)
               .agg(F.sum("pages").alias("thread_requests"), F.count("*").alias("videos"),
                    F.count_if("own").alias("own_videos"), F.sum("english").alias("comments"),
                    F.sum(F.when(F.col("own"), F.col("english"))).alias("own_comments")))
    chosen = disc.select_topics(t.topics, category)
    full = (lists.where(F.col("rank") == topic_cap)
            .join(disc.first_seen(disc.reached_hits(t.search_pages, chosen)), [*disc.SEARCH_KEY, "videoId"])
            .select(*disc.SEARCH_KEY, F.col("first_page_no").alias("full_at")))
    searched = (reached_keys(page_flags(t.search_pages, disc.SEARCH_KEY), disc.SEARCH_KEY)
                .join(full, disc.SEARCH_KEY, "left")
                .where(F.col("full_at").isNull() | (F.col("page_no") <= F.col("full_at")))
                .groupBy(*disc.SEARCH_KEY).agg(F.count("*").alias("search_requests")))
    phrases = F.array(*[F.lit(row["topic"]) for row in chosen.collect()]).cast("array<string>")
    counts = ["search_requests", "thread_requests", "videos", "own_videos", "comments", "own_comments"]
    return (t.search_pages.select("crawl_id").distinct().withColumn("topic", F.explode(phrases))
            .join(searched, disc.SEARCH_KEY, "left").join(brought, disc.SEARCH_KEY, "left")
            .fillna(0, counts).select(*disc.SEARCH_KEY, *counts))
