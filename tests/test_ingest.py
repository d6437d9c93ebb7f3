"""Ingest: examined prefix, English cap, errors, repeats in the list, report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from threadlens.operators import ingest as ing
from threadlens.operators.language import fit_language_model
from threadlens.schemas import COMMENTS, ID_LINES, THREAD_PAGES

T0 = dt.datetime(2025, 1, 1)
# Made-up comment texts for the test, one small vocabulary per language.
WORDS = {"en": "hello thanks great video", "fr": "bonjour merci super video",
         "de": "hallo danke toll schon"}


def item(text):
    return {"snippet": {"totalReplyCount": None, "topLevelComment": {"snippet": {
        "textDisplay": text, "authorDisplayName": "someone", "authorChannelId": None,
        "publishedAt": None, "likeCount": None}}}}


def tpage(video, page_no, langs, next_token="n", error=None):
    texts = [WORDS[x] if x != "unknown" else "12345" for x in langs]
    response = None if error else {"nextPageToken": next_token,
                                   "items": None if langs is None else [item(t) for t in texts]}
    return (1, video, page_no, None, T0, error, response)


def model(spark):
    samples = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(WORDS.items())],
                                    "sample_id long, lang string, text string")
    return fit_language_model(samples)


def test_sequential_fetch_fixture(spark):
    quota = {"message": "quota", "details": [{"reason": "quotaExceeded"}]}
    pages = spark.createDataFrame([
        tpage("v1", 0, ["fr", "en", "unknown"]), tpage("v1", 1, ["en", "de", "en"]),
        tpage("v1", 2, [], error=quota),
        tpage("v2", 0, ["en", "fr"]), tpage("v2", 1, [], error=quota), tpage("v2", 2, ["en"]),
        tpage("v3", 0, [], error={"message": "boom", "details": []}),
        (1, "v4", 0, None, T0, None, {"nextPageToken": "n", "items": None}),
        tpage("v4", 1, ["de"], next_token=None), tpage("v4", 2, ["en"]),
    ], THREAD_PAGES)
    lines = spark.createDataFrame([(1, 1, "v1"), (1, 2, " v2\t"), (1, 3, "v3"), (1, 4, "v4"),
                                   (1, 5, "  ")], ID_LINES)
    listed = ing.listed_lines(lines)
    exam = ing.examine(pages, model(spark), listed, cap=2)
    examined = exam.items.where("examined").groupBy("videoId").count().collect()
    assert {r.videoId: r["count"] for r in examined} == {"v1": 4, "v2": 2, "v4": 1}
    kept = ing.kept_per_line(exam.items, listed)
    assert sorted((r.videoId, r.page_no, r.item_pos) for r in kept.collect()) == [
        ("v1", 0, 1), ("v1", 1, 0), ("v2", 0, 0)]
    assert all(r.likeCount == 0 and r.replyCount == 0 for r in kept.collect())
    report = ing.language_report(ing.examined_language_counts(exam.items, listed), ["crawl_id"])
    got = {r.lang: (r.n, r.total, r.rank) for r in report.collect()}
    assert got == {"en": (3, 7, 1), "fr": (2, 7, 2), "de": (1, 7, 3), "unknown": (1, 7, 4)}
    errors = {r.videoId: r.reason for r in ing.fetch_errors(exam.page_table, 2).collect()}
    assert errors == {"v2": "quotaExceeded", "v3": "boom"}


def test_video_listed_twice_counts_twice(spark):
    pages = spark.createDataFrame([tpage("v1", 0, ["en", "en", "fr"], next_token=None)], THREAD_PAGES)
    lines = spark.createDataFrame([(1, 1, "v1"), (1, 2, "v1")], ID_LINES)
    listed = ing.listed_lines(lines)
    exam = ing.examine(pages, model(spark), listed, cap=1000)
    assert ing.kept_per_line(exam.items, listed).count() == 4
    counts = ing.examined_language_counts(exam.items, listed).orderBy("lang").collect()
    assert [(r.lang, r.n) for r in counts] == [("en", 4), ("fr", 2)]


def test_null_text_is_not_examined(spark):
    pages = spark.createDataFrame([(1, "v", 0, None, T0, None, {"nextPageToken": None, "items": [
        item(None), item(WORDS["en"])]})], THREAD_PAGES)
    exam = ing.examine(pages, model(spark), None, cap=1)
    rows = exam.items.select("item_pos", "examined", "kept", "lang").collect()
    assert sorted(tuple(r) for r in rows) == [(0, False, False, None), (1, True, True, "en")]
    assert ing.flattened(pages).where(F.col("comment").isNull()).count() == 1


def test_caps_and_reports_need_no_comment_fields(spark):
    """``judged`` tells the same about each item as ``items``, from the pages' languages alone."""
    pages = spark.createDataFrame([tpage("v1", 0, ["fr", "en", "unknown"]), tpage("v1", 1, ["en", "de", "en"]),
                                   tpage("v1", 2, ["en"], next_token=None)], THREAD_PAGES)
    exam = ing.examine(pages, model(spark), None, cap=2)
    told = ["page_no", "item_pos", "lang", "is_en", "en_before", "examined", "kept"]
    rows = sorted(tuple(r) for r in exam.judged.select(told).collect())
    assert rows == sorted(tuple(r) for r in exam.items.select(told).collect())
    assert [r[4:] for r in rows] == [(0, True, False), (0, True, True), (1, True, False), (1, True, True), (2, False, False),
                                     (2, False, False), (3, False, False)]
    assert set(exam.judged.columns) == {"crawl_id", "videoId", *told}


def test_landings_that_differ_keep_text_and_language_of_one(spark):
    """Made-up pages that landed at the same moment with other texts."""
    landings = [tpage("v1", 0, [lang], next_token=None) for lang in ("fr", "en", "de")]
    for rows in (landings, landings[::-1]):
        exam = ing.examine(spark.createDataFrame(rows, THREAD_PAGES), model(spark), None)
        only, = exam.items.collect()
        assert only.comment == WORDS[only.lang]


def test_a_merge_moves_comments_but_no_whole_pages(spark):
    def landed(number, texts, likes, day):
        items = [item(text) for text in texts]
        for i in items:
            i["snippet"]["topLevelComment"]["snippet"]["likeCount"] = likes
        return (1, "v", number, None, T0 + dt.timedelta(day), None, {"nextPageToken": "n", "items": items})

    en, fr = WORDS["en"], WORDS["fr"]
    pages = spark.createDataFrame([
        landed(0, [en, fr, None], 5, 1), landed(0, [en, fr, None], 9, 3),  # landed again: the earlier one counts
        landed(1, ["hello", en, "thanks"], 3, 2), landed(2, ["great"], 1, 2)], THREAD_PAGES)
    store = spark.createDataFrame([("v", fr, "a", None, None, 7, None), ("v", "hello", "a", None, None, 8, 1),
                                   ("v", None, "a", None, None, 1, 1), ("v", None, "b", None, None, 1, 1)], COMMENTS)
    listed = ing.listed_lines(spark.createDataFrame([(1, 1, "v"), (1, 2, "v")], ID_LINES))

    def merged(cap):
        return ing.merged_store(store, pages, ing.examine(pages, model(spark), listed, cap, ids=True), cap)

    stored = {(fr, "a", 7, 0), (None, "b", 1, 1)}
    for cap, fetched in ((2, {(en, "someone", 5, 0), ("hello", "someone", 3, 0)}),
                         (3, {(en, "someone", 3, 0), ("hello", "someone", 3, 0)}),
                         (9, {(en, "someone", 3, 0), ("hello", "someone", 3, 0), ("thanks", "someone", 3, 0), ("great", "someone", 1, 0)})):
        rows = [(r.comment, r.author, r.likeCount, r.replyCount) for r in merged(cap).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == stored | fetched
    assert "Window" not in merged(2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in ing.landed_once(pages)._jdf.queryExecution().executedPlan().toString()
