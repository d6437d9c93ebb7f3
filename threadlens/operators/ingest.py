"""Ingest: ID lists and landed comment-thread pages -> kept English comments.

For each listed video a sequential fetch walks the video's reached pages in
order, detects each comment's language and stops right after the N-th
English comment. What it *examined* (every language, up to that point) feeds
the language report; the English comments among them are *kept*.

Shuffle plan. Languages need only the texts, so a first pass moves nothing else
of the pages. They are shuffled once, by their full page key (crawl, video,
page_no), to drop pages that landed twice, and scored where they are. The
result is one small row per page with the languages of its items in order. Caps
and reports read only those rows. A job that needs the comments' fields joins them
to the landed pages, whole pages at a time. Running English counts across pages are
blocked so that a video with a large share of all pages never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import strip_ws
from threadlens.operators.chains import dedup_pages, page_flags, reached_keys, reached_pages
from threadlens.operators.language import LanguageModel, text_languages
from threadlens.operators.util import broadcast_if_small, materialize, prefix_sum
from threadlens.sources.pages import thread_items

THREAD_KEY = ["crawl_id", "videoId"]
PAGE_KEY = THREAD_KEY + ["page_no"]
ITEM_KEY = PAGE_KEY + ["item_pos"]
STORED = ["videoId", "comment", "author", "authorChannelId", "publishedAt",
          "likeCount", "replyCount"]
FLAT_COLUMNS = ["crawl_id", "videoId", "page_no", "item_pos", "comment", "author",
                "authorChannelId", "publishedAt", "likeCount", "replyCount"]
DEFAULT_CAP = 1000


def listed_lines(id_lines: DataFrame) -> DataFrame:
    """(crawl_id, line_no, videoId): lines stripped of Unicode white space, blanks dropped.

    Rows repeating a (crawl_id, line_no) are copies of one line and count once.
    """
    lines = id_lines.dropDuplicates(["crawl_id", "line_no"])
    stripped = lines.select("crawl_id", "line_no", strip_ws(F.col("line")).alias("videoId"))
    return stripped.where(F.col("videoId").isNotNull() & (F.col("videoId") != ""))


def listed_videos(lines: DataFrame) -> DataFrame:
    """(crawl_id, videoId, listed): distinct listed videos with their line count."""
    return lines.groupBy(*THREAD_KEY).agg(F.count(F.lit(1)).alias("listed"))


def thread_reach(pages: DataFrame, videos: DataFrame | None = None):
    """De-duplicated reached pages and their key rows (``ends``, ``reason``).

    ``videos`` (crawl_id, videoId), when given, restricts the pages first,
    so unlisted videos are never shuffled or scored.
    """
    if videos is not None:
        pages = pages.join(broadcast_if_small(videos.select(*THREAD_KEY).distinct()),
                           THREAD_KEY, "left_semi")
    keys = reached_keys(page_flags(pages, THREAD_KEY), THREAD_KEY)
    return reached_pages(pages, THREAD_KEY, keys), keys


def flatten_items(reached: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven stored comment fields of each item, with 0 for null counts, and its page's ``keep`` columns."""
    items = thread_items(reached, keep)
    return items.select(
        "crawl_id", "videoId", "page_no", "item_pos", *keep,
        F.col("textDisplay").alias("comment"),
        F.col("authorDisplayName").alias("author"),
        "authorChannelId", "publishedAt",
        F.coalesce("likeCount", F.lit(0).cast("long")).alias("likeCount"),
        F.coalesce("totalReplyCount", F.lit(0).cast("long")).alias("replyCount"))


def flattened(pages: DataFrame, videos: DataFrame | None = None) -> DataFrame:
    reached, _ = thread_reach(pages, videos)
    return flatten_items(reached)


def quarantined(items: DataFrame) -> DataFrame:
    """Items lacking a required field: 'no_text', else 'no_author'."""
    reason = (F.when(F.col("comment").isNull(), F.lit("no_text"))
              .when(F.col("author").isNull(), F.lit("no_author")))
    return items.select(*ITEM_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def with_language(items: DataFrame, model: LanguageModel) -> DataFrame:
    """Keys of all items with the detected ``lang`` of their text (null without text)."""
    return text_languages(items, model, "comment", ITEM_KEY)


TEXTS = "response.items.snippet.topLevelComment.snippet.textDisplay"


def landed_once(pages: DataFrame) -> DataFrame:
    """Thread pages without repeated landings, and ``texts_hash``.

    Passes that read different columns keep a landing with the same texts.
    """
    return dedup_pages(pages.withColumn("texts_hash", F.xxhash64(TEXTS)), THREAD_KEY, ["texts_hash"])


def landing_id() -> Column:
    """Tells apart the landings that :func:`landed_once` chooses from, given their ``texts_hash``."""
    return F.xxhash64(*PAGE_KEY, "fetched_at", "page_token", "texts_hash")


def text_id() -> Column:
    """Brings equal comments of a video together."""
    return F.xxhash64("videoId", "comment")


def page_languages(pages: DataFrame, model: LanguageModel, keys: DataFrame | None = None, ids: bool = False) -> DataFrame:
    """Per page with items: ``langs``, its items' languages in order (null without text).

    ``keys`` restricts the pages. Of their contents only the texts are read and moved.
    ``ids`` adds what :func:`merged_store` finds the English items by: the page's
    ``landing``, and their places ``en_at`` and ``en_ids`` (:func:`text_id`), in order.
    """
    landing = [landing_id().alias("landing")] if ids else []
    texts = landed_once(pages).select(*PAGE_KEY, *landing, F.col(TEXTS).alias("texts"))
    if keys is not None:
        texts = texts.join(keys.select(*PAGE_KEY).hint("merge"), PAGE_KEY)
    page = [name for name in texts.columns if name != "texts"]
    items = texts.select(*page, F.posexplode("texts").alias("item_pos", "comment"))
    if not ids:
        found = with_language(items, model)
        return found.groupBy(*page).agg(F.sort_array(F.collect_list(F.struct("item_pos", "lang")))["lang"].alias("langs"))
    found = text_languages(items.withColumn("text_id", text_id()), model, "comment", [*page, "item_pos", "text_id"])
    in_order = found.groupBy(*page).agg(F.sort_array(F.collect_list(F.struct("item_pos", "lang", "text_id"))).alias("_items"))
    english = F.filter("_items", lambda item: item["lang"] == "en")
    return in_order.select(*page, F.col("_items.lang").alias("langs"), english["item_pos"].alias("en_at"), english["text_id"].alias("en_ids"))


@dataclass
class Examination:
    items: DataFrame       # all items: fields, lang, is_en, en_before, examined, kept
    #                        (lang and is_en are null for items without text,
    #                        which are never examined)
    judged: DataFrame      # the same items and columns without the comments' fields
    page_table: DataFrame  # reached pages: key, ends, reason, langs, en_in_page, en_before
    reached: DataFrame     # reached landed pages (de-duplicated) with ends
    langs: DataFrame       # page_languages of the reached pages


def examine(pages: DataFrame, model: LanguageModel, videos: DataFrame | None = None,
            cap: int | None = DEFAULT_CAP, ids: bool = False) -> Examination:
    """Sequential-fetch view of each video: per item and per page.

    Returns an :class:`Examination`. ``items`` has the flattened fields plus
    ``lang``, ``is_en``, ``en_before`` (English items earlier in the chain),
    ``examined`` and ``kept``. ``page_table`` has one row per reached page
    with ``ends`` and ``en_before`` (English items on earlier pages).
    ``cap=None`` examines everything. ``ids`` adds to ``langs`` what
    :func:`merged_store` needs.
    """
    if videos is not None:
        pages = pages.join(broadcast_if_small(videos.select(*THREAD_KEY).distinct()), THREAD_KEY, "left_semi")
    keys = materialize(reached_keys(page_flags(pages, THREAD_KEY), THREAD_KEY))
    # Every text is scored once, whatever the cap: the cap is then a running sum.
    langs = materialize(page_languages(pages, model, keys, ids))
    counted = keys.join(langs.select(*PAGE_KEY, "langs"), PAGE_KEY, "left").withColumn(
        "en_in_page", F.coalesce(english_count("langs"), F.lit(0)).cast("long"))
    page_table = materialize(prefix_sum(counted, THREAD_KEY, "page_no", "en_in_page", "en_before"))
    of_page = page_table.select(*PAGE_KEY, "langs", "en_in_page", F.col("en_before").alias("en_earlier"))
    landed = landed_once(pages).join(of_page.hint("merge"), PAGE_KEY)
    items = flatten_items(landed, ("langs", "en_in_page", "en_earlier")).withColumn("lang", F.get("langs", F.col("item_pos")))
    judged = of_page.select("*", F.posexplode("langs").alias("item_pos", "lang"))
    return Examination(items=_capped(items, cap), judged=_capped(judged, cap), page_table=page_table,
                       reached=reached_pages(pages, THREAD_KEY, keys), langs=langs)


def english_count(langs: str | Column) -> Column:
    return F.size(F.filter(langs, lambda lang: lang == "en"))


def _capped(items: DataFrame, cap: int | None) -> DataFrame:
    """Items with their page's ``langs`` and English counts -> ``is_en``, ``en_before``, ``examined`` and ``kept``."""
    before = F.col("en_earlier") + english_count(F.slice("langs", F.lit(1), F.col("item_pos")))
    examined = F.col("lang").isNotNull()
    if cap is not None:
        # Only on the page that reaches the cap does an item's place matter.
        examined = examined & F.when(F.col("en_earlier") + F.col("en_in_page") <= cap - 1, True).when(
            F.col("en_earlier") >= cap, False).otherwise(before < cap)
    is_en = F.col("lang") == "en"
    return items.withColumns({"is_en": is_en, "en_before": before, "examined": examined, "kept": examined & is_en}).drop(
        "langs", "en_in_page", "en_earlier")


def merged_store(store: DataFrame, pages: DataFrame, exam: Examination, cap: int = DEFAULT_CAP) -> DataFrame:
    """Stored and kept comments, one row per video, channel, time and text, as fetched last.

    ``exam`` is the examination of ``pages`` with ``ids``. Comments move once, straight from
    the landed pages to where equal ones meet. Which of them are kept comes there as a pair of
    hashes each, so whole pages are never shuffled or sorted.
    """
    before_cap = exam.page_table.where((F.col("en_in_page") > 0) & (F.col("en_before") < cap)).select(*PAGE_KEY, "en_before")
    first = F.slice(F.arrays_zip("en_at", "en_ids"), F.lit(1), (cap - F.col("en_before")).cast("int"))
    kept = (before_cap.join(exam.langs.drop("langs"), PAGE_KEY).select("landing", F.explode(first).alias("item"))
            .select(F.col("item.en_ids").alias("text_id"), F.xxhash64("landing", "item.en_at").alias("item_id"), F.lit(True).alias("is_kept")))
    last = materialize(before_cap.groupBy(*THREAD_KEY).agg(F.max("page_no").alias("last_page")))
    landed = (pages.join(broadcast_if_small(last), THREAD_KEY).where("page_no <= last_page")
              .withColumn("texts_hash", F.xxhash64(TEXTS)).withColumn("landing", landing_id()))
    fetched = flatten_items(landed, ("landing", "fetched_at")).where("comment IS NOT NULL").select(
        *STORED, "fetched_at", F.xxhash64("landing", "item_pos").alias("item_id"))
    stored = store.select(*STORED, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("item_id"))
    rows = stored.unionByName(fetched).withColumn("text_id", text_id()).repartition("text_id")
    rows = (rows.join(kept.repartition("text_id").hint("shuffle_hash"), ["text_id", "item_id"], "left")
            .where("item_id IS NULL OR is_kept"))
    counts = [F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("likeCount", "replyCount")]
    return (rows.groupBy("text_id", "videoId", "comment", "authorChannelId", "publishedAt")
            .agg(F.max(F.struct("fetched_at", *counts, "author")).alias("latest"))
            .select("*", "latest.author", "latest.likeCount", "latest.replyCount").select(*STORED))


def kept_per_line(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Kept comments repeated for every list line naming their video."""
    kept = items.where("kept")
    return lines.join(kept, THREAD_KEY, "inner")


def language_report(counts: DataFrame, group: list[str]) -> DataFrame:
    """From (group..., lang, n): share, total and rank (n desc, then lang)."""
    per_group = Window.partitionBy(*group)
    ranked = Window.partitionBy(*group).orderBy(F.desc("n"), "lang")
    return (counts.withColumn("total", F.sum("n").over(per_group).cast("long"))
            .withColumn("share", F.col("n") / F.col("total"))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .select(*group, "lang", "n", "share", "total", "rank"))


def examined_language_counts(items: DataFrame, lines: DataFrame) -> DataFrame:
    """(crawl_id, lang, n): examined items per crawl, once per listed occurrence.

    Counts are taken per video first and multiplied by the number of lines
    naming the video, so a video listed twice is not scored or joined twice.
    """
    per_video = (items.where("examined").groupBy(*THREAD_KEY, "lang")
                 .agg(F.count(F.lit(1)).alias("n_video")))
    return (per_video.join(listed_videos(lines), THREAD_KEY, "inner")
            .groupBy("crawl_id", "lang")
            .agg(F.sum(F.col("n_video") * F.col("listed")).cast("long").alias("n")))


def fetch_errors(page_table: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Chains ending on an error page reached before the cap: page_no and reason.

    The error page is reached when fewer than ``cap`` English items came
    before it; otherwise the fetch stopped at the cap first.
    """
    stopped = page_table.where(F.col("ends") == "error")
    if cap is not None:
        stopped = stopped.where(F.col("en_before") < F.lit(cap))
    return stopped.select(*THREAD_KEY, "reason", "page_no")
