"""Ingest jobs: ID lists and landed comment-thread pages -> English comment corpus."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.functions.scores import percent_text
from threadlens.functions.timestamps import parse_published_at
from threadlens.operators import ingest as ing
from threadlens.operators.chains import chain_order, dedup_pages
from threadlens.operators.language import (clean_code, detect_language, doubtful_samples, fit_language_model,
                                           save_language_model)
from threadlens.operators.stores import append_rows
from threadlens.operators.util import materialize, prefix_sum
from threadlens.schemas import COMMENT_FIELDS, COMMENTS, PLACED_COMMENTS
from threadlens.sources.pages import thread_items
from threadlens.sources.runs import Run
from threadlens.sources.tables import Tables, content_key
from threadlens.plans.landed_sql import (
    TOKEN_CHAIN_ORDER_SQL, ERROR_REASON_SQL, ID_LINES_SQL, REACHED_THREAD_ITEMS_SQL, THREAD_REACHED_SQL,
    TS_PLAIN_PATTERN, TS_ZONED_PATTERN)

CAP = ing.DEFAULT_CAP
log = logging.getLogger(__name__)


_FITTED: dict[tuple, object] = {}


def language_model(spark: SparkSession, root: str):
    """Language model fitted on the folder's labelled samples.

    The fit depends only on the samples, so within one application it is done
    once and reused by later jobs, until the files change.
    """
    samples = Tables(spark, root).lang_samples
    key = content_key(samples)
    if key not in _FITTED:
        model = fit_language_model(samples)
        model.weights = materialize(model.weights)
        _FITTED[key] = model
    return _FITTED[key]


# ---- scans -------------------------------------------------------------------


# Checking SQL (DuckDB): the rows thread_page_scan returns, over the input tables as views.
THREAD_PAGE_SCAN_SQL = """
        SELECT crawl_id, videoId, page_no, CAST(u.pos - 1 AS INTEGER) AS item_pos,
               u.item.snippet.topLevelComment.snippet.textDisplay AS textDisplay,
               u.item.snippet.topLevelComment.snippet.authorDisplayName AS authorDisplayName,
               u.item.snippet.topLevelComment.snippet.authorChannelId.value AS authorChannelId,
               u.item.snippet.topLevelComment.snippet.publishedAt AS publishedAt,
               u.item.snippet.topLevelComment.snippet.likeCount AS likeCount,
               u.item.snippet.totalReplyCount AS totalReplyCount
        FROM thread_pages, LATERAL (SELECT unnest(response.items) AS item,
                                           generate_subscripts(response.items, 1) AS pos) u"""


def thread_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level comment item of every landed thread page, as landed (no cut)."""
    return thread_items(Tables(spark, root).thread_pages)


# Checking SQL (DuckDB): the rows video_id_scan returns, over the input tables as views.
VIDEO_ID_SCAN_SQL = ID_LINES_SQL


def video_id_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl's list lines, stripped of Unicode white space, blanks dropped."""
    return ing.listed_lines(Tables(spark, root).id_lines)


# ---- chains and flattening ---------------------------------------------------


# Checking SQL (DuckDB): the rows page_chain_cut returns, over the input tables as views.
PAGE_CHAIN_CUT_SQL = f"""
        SELECT crawl_id, videoId, page_no,
               CAST(coalesce(len(response.items), 0) AS INTEGER) AS n_items, ends
        FROM ({THREAD_REACHED_SQL}) r"""


def page_chain_cut(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and video, the pages a sequential fetch reaches and how the chain ends."""
    reached, _ = ing.thread_reach(Tables(spark, root).thread_pages)
    return reached.select("crawl_id", "videoId", "page_no",
                          F.when(F.col("response.items").isNull(), F.lit(0))
                          .otherwise(F.size("response.items")).cast("int").alias("n_items"),
                          "ends")


# Checking SQL (DuckDB): the rows page_chain_order returns, over the input tables as views.
PAGE_CHAIN_ORDER_SQL = TOKEN_CHAIN_ORDER_SQL


def page_chain_order(spark: SparkSession, root: str) -> DataFrame:
    """Comment page chains rebuilt by following next-page tokens."""
    return chain_order(Tables(spark, root).thread_pages, ing.THREAD_KEY)


# Checking SQL (DuckDB): the rows thread_flatten returns, over the input tables as views.
THREAD_FLATTEN_SQL = REACHED_THREAD_ITEMS_SQL


def thread_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Items of reached pages flattened to the stored fields (null counts as 0)."""
    return ing.flattened(Tables(spark, root).thread_pages).select(*ing.FLAT_COLUMNS)


# Checking SQL (DuckDB): the rows comment_quarantine returns, over the input tables as views.
COMMENT_QUARANTINE_SQL = f"""
        SELECT crawl_id, videoId, page_no, item_pos,
               CASE WHEN comment IS NULL THEN 'no_text' ELSE 'no_author' END AS reason
        FROM ({REACHED_THREAD_ITEMS_SQL}) i WHERE comment IS NULL OR author IS NULL"""


def comment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Items of reached pages without text ('no_text') or else without author ('no_author')."""
    return ing.quarantined(ing.flattened(Tables(spark, root).thread_pages))


# Checking SQL (DuckDB): the rows crawl_error_summary returns, over the input tables as views.
CRAWL_ERROR_SUMMARY_SQL = f"""
        SELECT crawl_id, {ERROR_REASON_SQL} AS reason, count(*) AS n_videos
        FROM ({THREAD_REACHED_SQL}) r WHERE ends = 'error' GROUP BY ALL"""


def crawl_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and reason, how many videos' chains ended on an error (no list, no cap)."""
    _, keys = ing.thread_reach(Tables(spark, root).thread_pages)
    errors = keys.where(F.col("ends") == "error").select("crawl_id", "videoId", "reason")
    return errors.groupBy("crawl_id", "reason").agg(F.count(F.lit(1)).alias("n_videos"))


# Checking SQL (DuckDB): the rows published_at_typed returns, over the input tables as views.
PUBLISHED_AT_TYPED_SQL = f"""
        SELECT crawl_id, videoId, page_no, item_pos, publishedAt,
               CASE WHEN regexp_matches(publishedAt, '{TS_ZONED_PATTERN}')
                      THEN TRY_CAST(publishedAt AS TIMESTAMPTZ)
                    WHEN regexp_matches(publishedAt, '{TS_PLAIN_PATTERN}')
                      THEN TRY_CAST(publishedAt || '+00:00' AS TIMESTAMPTZ) END AS published_ts
        FROM ({REACHED_THREAD_ITEMS_SQL}) i"""


def published_at_typed(spark: SparkSession, root: str) -> DataFrame:
    """Publication strings of reached items with their UTC instant (null if unparseable)."""
    items = ing.flattened(Tables(spark, root).thread_pages)
    return items.select(*ing.ITEM_KEY, "publishedAt",
                        parse_published_at(F.col("publishedAt")).alias("published_ts"))


# Checking SQL (DuckDB): the rows video_comments_join returns, over the input tables as views.
VIDEO_COMMENTS_JOIN_SQL = f"""
        SELECT l.crawl_id, l.line_no, l.videoId, i.page_no, i.item_pos, i.comment
        FROM ({ID_LINES_SQL}) l JOIN ({REACHED_THREAD_ITEMS_SQL}) i USING (crawl_id, videoId)"""


def video_comments_join(spark: SparkSession, root: str) -> DataFrame:
    """Each list line paired with the items of its video's reached pages in that crawl."""
    t = Tables(spark, root)
    lines = ing.listed_lines(t.id_lines)
    items = ing.flattened(t.thread_pages, lines)
    return lines.join(items, ing.THREAD_KEY, "inner").select(
        "crawl_id", "line_no", "videoId", "page_no", "item_pos", "comment")


def approx_distinct_authors_per_video(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commenting channels per crawl and video.

    Channels are first made distinct per video, spread over tasks by channel and
    combined before the shuffle, then counted. Most videos have fewer channels
    than a sketch has bytes, so this moves less and the counts are exact.
    """
    items = ing.flattened(Tables(spark, root).thread_pages).where(
        F.col("authorChannelId").isNotNull())
    return (items.select("crawl_id", "videoId", "authorChannelId").distinct()
            .groupBy("crawl_id", "videoId").agg(F.count("*").alias("authors_est")))


# ---- language identification -------------------------------------------------

def language_id_fit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the language model on the labelled samples and keep it as a table.

    Returns the model's weight table (feature, lang, w) as written.
    """
    out_dir = out_dir or new_run_dir(spark, "language_id_fit")
    save_language_model(fit_language_model(Tables(spark, root).lang_samples), out_dir)
    return spark.read.parquet(f"{out_dir}/weights")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Detected language of every text item of reached thread pages."""
    t = Tables(spark, root)
    items = ing.with_language(ing.flattened(t.thread_pages), language_model(spark, root))
    return items.where(F.col("lang").isNotNull())


def language_id_eval(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy per language: fit on sample_id mod 5 != 0, test on the rest."""
    samples = Tables(spark, root).lang_samples.select(
        "sample_id", clean_code(F.col("lang")).alias("lang"), "text").where(
        F.col("lang").isNotNull())
    train = samples.where(F.col("sample_id") % 5 != 0)
    test = samples.where(F.col("sample_id") % 5 == 0)
    model = fit_language_model(train)
    predicted = detect_language(test.withColumnRenamed("lang", "label"), model, "text",
                                ["sample_id"], "predicted")
    return (predicted.groupBy(F.col("label").alias("lang"))
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def language_sample_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Labelled samples whose label is probably wrong, with the language they seem to be in.

    The samples that are fit for fitting (labelled and not listed) are written to
    ``out_dir/samples``; ``Tables(spark, root, lang_samples=...)`` lets jobs use them.
    """
    out_dir = out_dir or new_run_dir(spark, "language_sample_audit")
    samples = Tables(spark, root).lang_samples
    doubtful = materialize(doubtful_samples(samples))
    (samples.where(clean_code(F.col("lang")).isNotNull()).join(doubtful.select("sample_id"), "sample_id", "left_anti")
     .select(samples.columns).write.parquet(f"{out_dir}/samples"))
    return doubtful


def english_filter_short_texts(spark: SparkSession, root: str) -> DataFrame:
    """How well labelled texts of one, two, and three or more words are told apart.

    Every sample is judged once, by a model fitted on the other four fifths
    (``sample_id`` mod 5). Per number of words and labelled language: samples,
    those judged English, and those judged as labelled.
    """
    samples = Tables(spark, root).lang_samples.select(
        "sample_id", clean_code(F.col("lang")).alias("label"), F.coalesce("text", F.lit("")).alias("text")).where(
        F.col("label").isNotNull())
    fifth = F.pmod(F.col("sample_id"), F.lit(5))
    judged = [detect_language(samples.where(fifth == i),
                              fit_language_model(samples.where(fifth != i).withColumnRenamed("label", "lang")),
                              "text", ["sample_id"], "judged") for i in range(5)]
    n_words = F.regexp_count("text", F.lit(r"[\p{L}\p{M}]+"))
    return (reduce(DataFrame.unionByName, judged)
            .groupBy(F.least(n_words, F.lit(3)).alias("words"), F.col("label").alias("lang"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("judged") == "en").alias("n_english"),
                 F.count_if(F.col("judged") == F.col("label")).alias("n_correct")))


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Census of detected languages over every text item of reached pages, per crawl."""
    t = Tables(spark, root)
    items = ing.with_language(ing.flattened(t.thread_pages), language_model(spark, root))
    return items.where(F.col("lang").isNotNull()).groupBy("crawl_id", "lang").agg(F.count(F.lit(1)).alias("n"))


def english_filter(spark: SparkSession, root: str) -> DataFrame:
    """Flattened text items of reached pages whose detected language is English."""
    t = Tables(spark, root)
    texts = ing.flattened(t.thread_pages).where(F.col("comment").isNotNull())
    items = detect_language(texts, language_model(spark, root), "comment", ing.ITEM_KEY)
    return items.where(F.col("lang") == "en").select(*ing.FLAT_COLUMNS)


# ---- the ingest proper -------------------------------------------------------

def examination(spark: SparkSession, root: str, cap: int | None = CAP, ids: bool = False):
    t = Tables(spark, root)
    lines = ing.listed_lines(t.id_lines)
    exam = ing.examine(t.thread_pages, language_model(spark, root), lines, cap, ids)
    return lines, exam


def examined_prefix(spark: SparkSession, root: str, cap: int | None = CAP) -> DataFrame:
    """Per list line, the items examined up to and including the cap-th English one."""
    lines, exam = examination(spark, root, cap)
    items = exam.judged.where("examined")
    return lines.join(items, ing.THREAD_KEY, "inner").select(
        "crawl_id", "line_no", "videoId", "page_no", "item_pos", "lang",
        F.col("is_en").alias("is_en"))


def video_cap(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """First ``cap`` English comments per list line, with their 1-based arrival."""
    lines, exam = examination(spark, root, cap)
    kept = ing.kept_per_line(exam.items, lines)
    return kept.select("crawl_id", "line_no", "videoId", "page_no", "item_pos",
                       (F.col("en_before") + 1).cast("int").alias("arrival"), "comment")


def write_stage_count(run: Run, stage: str, observed: Observation) -> None:
    """Save an observed row count as a one-row (stage, n) table and log it."""
    n = int(observed.get.get("rows", 0))
    log.info("%s: %d rows", stage, n)
    run.write(run.spark.createDataFrame([(stage, n)], "stage string, n long"), "stage_counts")


def run_ingest(spark: SparkSession, root: str, out_dir: str, cap: int = CAP, run: str | None = None) -> DataFrame:
    """The ingest with all its outputs, written under ``out_dir`` from one examination.

    * ``comment_store``: kept comments;
    * ``language_report``: examined items per crawl and language, with shares;
    * ``quarantine``: items of reached pages lacking text or author;
    * ``fetch_errors``: the error that stopped a listed video's fetch;
    * ``kept_per_video``: kept comments per crawl and listed video, zeros included.

    They are published together (:mod:`threadlens.sources.runs`), beside those of
    earlier runs. A retry under the name of a ``run`` that was published adds
    nothing. Returns the kept rows of this run.
    """
    job = Run(spark, out_dir, run)
    if not job.is_published():
        lines, exam = examination(spark, root, cap)
        exam.items = materialize(exam.items.where("kept OR comment IS NULL OR author IS NULL"))  # two outputs read it
        # Counted while the rows are written: no separate counting job.
        saved = Observation("comments_saved")
        kept = ing.kept_per_line(exam.items, lines).select(*ing.FLAT_COLUMNS)
        job.write(kept.observe(saved, F.count(F.lit(1)).alias("rows")), "comment_store")
        write_stage_count(job, "comments_saved", saved)
        job.write(ing.language_report(ing.examined_language_counts(exam.judged, lines), ["crawl_id"]), "language_report")
        job.write(ing.quarantined(exam.items), "quarantine")
        job.write(ing.fetch_errors(exam.page_table, cap), "fetch_errors")
        job.write(kept_counts(exam.judged, lines), "kept_per_video")
        job.publish()
    return job.read("comment_store", PLACED_COMMENTS)


def ingest_english_comments(spark: SparkSession, root: str, cap: int = CAP,
                            out_dir: str | None = None) -> DataFrame:
    """Kept English comments, once per list line naming the video.

    Runs the full ingest (:func:`run_ingest`), writing its outputs under
    ``out_dir`` (a new folder in the shared checkpoint folder by default).
    """
    return run_ingest(spark, root, out_dir or new_run_dir(spark, "ingest"), cap)


def ingest_language_report(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per crawl: examined items by language with share, total and rank."""
    lines, exam = examination(spark, root, cap)
    return ing.language_report(ing.examined_language_counts(exam.judged, lines), ["crawl_id"])


def language_ranking(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per crawl: languages ranked by examined count (ties by code)."""
    return ingest_language_report(spark, root, cap).select("crawl_id", "lang", "n", "rank")


def percent_format(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """The report's shares as two-decimal percentage strings (half up)."""
    report = ingest_language_report(spark, root, cap)
    return report.select("crawl_id", "lang", "n", "total",
                         percent_text(F.col("n"), F.col("total")).alias("pct"))


def kept_counts(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Per crawl and listed video: lines naming it and comments kept for them (0 included)."""
    kept = items.where("kept").groupBy(*ing.THREAD_KEY).agg(F.count(F.lit(1)).alias("kept_once"))
    return (ing.listed_videos(lines).join(kept, ing.THREAD_KEY, "left")
            .select("crawl_id", "videoId", "listed",
                    (F.col("listed") * F.coalesce("kept_once", F.lit(0))).cast("long").alias("kept")))


def comments_per_video(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per crawl and listed video: lines naming it and comments kept (0 included)."""
    lines, exam = examination(spark, root, cap)
    return kept_counts(exam.judged, lines)


def video_language_mix(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per crawl and listed video: text items landed, examined, and English among them."""
    lines, exam = examination(spark, root, cap)
    per_video = exam.judged.groupBy(*ing.THREAD_KEY).agg(
        F.count("lang").alias("items"),
        F.sum(F.col("examined").cast("long")).alias("examined"),
        F.sum(F.col("kept").cast("long")).alias("english"))
    zero = F.lit(0).cast("long")
    return (ing.listed_videos(lines).join(per_video, ing.THREAD_KEY, "left")
            .select("crawl_id", "videoId", F.coalesce("items", zero).alias("items"),
                    F.coalesce("examined", zero).alias("examined"),
                    F.coalesce("english", zero).alias("english")))


def fetch_error_report(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per crawl and listed video, the error that stopped its fetch before the cap."""
    _, exam = examination(spark, root, cap)
    return ing.fetch_errors(exam.page_table, cap)


def kept_comments(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """The kept English comments, once per list line, without writing anything."""
    lines, exam = examination(spark, root, cap)
    return ing.kept_per_line(exam.items, lines).select(*ing.FLAT_COLUMNS)


def comment_append(spark: SparkSession, root: str, cap: int = CAP,
                   out_dir: str | None = None) -> DataFrame:
    """The comment store plus this ingest's kept comments, UNION ALL.

    The new rows are appended as a new part of the store under ``out_dir``;
    the earlier rows are read where they are and never rewritten.
    """
    new = run_ingest(spark, root, out_dir or new_run_dir(spark, "comment_append"), cap)
    return append_rows(Tables(spark, root).comment_store, new.select(*COMMENT_FIELDS))


def comment_store_merge(spark: SparkSession, root: str, cap: int = CAP,
                        out_dir: str | None = None) -> DataFrame:
    """The comment store with this ingest merged in: one row per comment, as fetched last.

    A comment is told by its video, channel, time and text. Its author and counts
    come from the page fetched last; stored rows are older than any page. The merged
    store is written to a new folder and read back.
    """
    out_dir = out_dir or new_run_dir(spark, "comment_store_merge")
    t = Tables(spark, root)
    _, exam = examination(spark, root, cap, ids=True)
    merged = ing.merged_store(t.comment_store, t.thread_pages, exam, cap)
    merged.write.parquet(f"{out_dir}/comment_store")
    return spark.read.schema(COMMENTS).parquet(f"{out_dir}/comment_store")


def refetch_plan(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Listed videos that no crawl fetched to the end, with the page and token to go on from.

    A fetch is finished by a last page without a next token or by ``cap`` English
    comments. Of several broken fetches the one that came furthest counts.
    """
    lines, exam = examination(spark, root, cap)
    last = exam.page_table.where(F.col("ends").isNotNull())
    failed = F.coalesce(F.col("ends") == "error", F.lit(False))
    chains = ing.listed_videos(lines).join(last, ing.THREAD_KEY, "left").select(
        *ing.THREAD_KEY,
        F.coalesce((F.col("ends") == "no_token") | (F.col("en_before") + F.col("en_in_page") >= cap),
                   F.lit(False)).alias("finished"),
        F.when(failed, F.col("page_no")).otherwise(F.coalesce(F.col("page_no") + 1, F.lit(0))).alias("next_page"),
        F.when(failed, "error").otherwise("missing").alias("ends"), F.when(failed, F.col("reason")).alias("reason"))
    broken = (chains.groupBy("videoId")
              .agg(F.max("finished").alias("finished"),
                   F.max(F.struct("next_page", "crawl_id", "ends", "reason")).alias("at"))
              .where(~F.col("finished")).select("videoId", "at.*"))
    tokens = exam.reached.select(*ing.THREAD_KEY, (F.col("page_no") + 1).alias("next_page"),
                                 F.col("response.nextPageToken").alias("page_token"))
    return broken.join(tokens, [*ing.THREAD_KEY, "next_page"], "left").select(
        "videoId", "crawl_id", "next_page", "page_token", "ends", "reason")


# ---- the shared-documents smoke slice ---------------------------------------


# Checking SQL (DuckDB): the rows entry_language_slice returns, over the input tables as views.
ENTRY_LANGUAGE_SLICE_SQL = """
        WITH docs AS (
          SELECT doc_id, source,
                 CASE WHEN lang IS NULL OR lower(trim(lang)) = '' THEN 'unknown'
                      ELSE lower(trim(lang)) END AS lang
          FROM documents WHERE source IS NOT NULL AND text IS NOT NULL
        ), ordered AS (
          SELECT *, coalesce(sum(CASE WHEN lang = 'en' THEN 1 ELSE 0 END) OVER (
                   PARTITION BY source ORDER BY doc_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS en_before
          FROM docs
        ), counts AS (
          SELECT lang, count(*) AS n FROM ordered WHERE en_before < 20 GROUP BY lang
        )
        SELECT lang, n, n / sum(n) OVER () AS share, CAST(sum(n) OVER () AS BIGINT) AS total,
               CAST(row_number() OVER (ORDER BY n DESC, lang) AS INTEGER) AS rank
        FROM counts"""


def entry_language_slice(spark: SparkSession, root: str, cap: int = 20) -> DataFrame:
    """Documents as comments of their source: examine up to the cap-th English row
    per source in doc_id order, and report the examined languages with shares."""
    docs = Tables(spark, root).documents.where(
        F.col("source").isNotNull() & F.col("text").isNotNull())
    lang = F.lower(F.trim(F.col("lang")))
    docs = docs.select("doc_id", "source", F.when(
        lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang).alias("lang"))
    docs = docs.withColumn("is_en", (F.col("lang") == "en").cast("long"))
    ordered = prefix_sum(docs, ["source"], "doc_id", "is_en", "en_before", block=4096)
    examined = ordered.where(F.col("en_before") < cap)
    counts = examined.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    ranked = Window.orderBy(F.desc("n"), "lang")
    return (counts.withColumn("total", F.sum("n").over(total).cast("long"))
            .withColumn("share", F.col("n") / F.col("total"))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .select("lang", "n", "share", "total", "rank"))



# ---- landing and drift reports -----------------------------------------------

def landing_delay_report(spark: SparkSession, root: str, late_days: int = 5) -> DataFrame:
    """Per crawl: how late thread pages landed after the first page of their chain.

    Delay is a page's fetch time minus the earliest fetch time in its chain.
    ``n_late`` counts pages at least ``late_days`` late, ``n_late_reached``
    those of them a sequential fetch reaches; ``max_delay_hours`` sizes the
    wait before a crawl can be treated as complete (or a stream watermark).
    """
    pages = Tables(spark, root).thread_pages
    landed = dedup_pages(pages, ing.THREAD_KEY).select(*ing.PAGE_KEY, "fetched_at")
    first = landed.groupBy(*ing.THREAD_KEY).agg(F.min("fetched_at").alias("_first"))
    _, keys = ing.thread_reach(pages)
    delays = (landed.join(first, ing.THREAD_KEY, "inner")
              .join(keys.select(*ing.PAGE_KEY, F.lit(True).alias("_reached")), ing.PAGE_KEY, "left")
              .select("crawl_id", F.coalesce("_reached", F.lit(False)).alias("reached"),
                      ((F.unix_micros("fetched_at") - F.unix_micros("_first")) / 3.6e9).alias("hours")))
    late = F.col("hours") >= F.lit(24.0 * late_days)
    return delays.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(late.cast("long")).alias("n_late"),
        F.sum((late & F.col("reached")).cast("long")).alias("n_late_reached"),
        F.max("hours").alias("max_delay_hours"))


def crawl_language_drift(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Each language's examined share per crawl against the crawl before it.

    Crawls are ordered by their first landed thread page. ``prev_share`` is
    the language's share in the previous crawl (0 if it was absent there,
    null for the first crawl) and ``change`` is share - prev_share.
    """
    report = ingest_language_report(spark, root, cap).select("crawl_id", "lang", "share")
    starts = (Tables(spark, root).thread_pages.groupBy("crawl_id")
              .agg(F.min("fetched_at").alias("_start")))
    # One row per crawl: a short list, ordered in one place.
    order = starts.select("crawl_id", F.row_number().over(
        Window.orderBy("_start", "crawl_id")).alias("_pos"))
    ranked = report.join(order, "crawl_id", "inner")
    prev = ranked.select("lang", (F.col("_pos") + 1).alias("_pos"), F.col("share").alias("_prev"))
    drift = ranked.join(prev, ["lang", "_pos"], "left").select(
        "crawl_id", "lang", "share",
        F.when(F.col("_pos") > 1, F.coalesce("_prev", F.lit(0.0))).alias("prev_share"))
    return drift.withColumn("change", F.col("share") - F.col("prev_share"))
