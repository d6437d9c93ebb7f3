"""Jobs on a few hand-made rows with results worked out by hand. All comments are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from threadlens.operators.labeling import THEMES
from threadlens.plans import crawl, discover, ingest, label
from threadlens.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2025, 1, 1)
GOOD, BAD, NEWS = "good song \U0001F44D", "bad bad why", "news"
GOOD_NAMED = "good song :thumbs_up:"
HIGH = 1 / (1 + math.exp(-4))


def item(text, author="ann"):
    return ((None, ((text, author, ("ch",), "2025-01-02T03:04:05Z", None),)),)


def page(video, number, texts, next_token="n", error=None):
    return (1, video, number, None, T0, error, None if error else (next_token, [item(text) for text in texts]))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "topics": [("News", 0, "today"), ("Music", 0, "songs")],
        "search_pages": [(1, "today", 0, None, T0, None, (None, [(("a",),), (("b",),), (("a",),)]))],
        "id_lines": [(1, 1, "a"), (1, 2, " b\t"), (1, 3, "a"), (1, 4, "c"), (1, 5, " ")],
        "thread_pages": [
            page("a", 0, ["good cat", "hola amigo", None, "good video thanks"]), page("a", 1, ["the video is good", "gracias"], None),
            page("b", 0, ["thanks friend"]), page("b", 1, [], error=("Over quota", [("quotaExceeded",)])), page("d", 0, ["good cat"])],
        "lang_samples": [(1, "en", "the cat is good"), (2, "EN ", "good video thanks friend"), (3, "es", "hola gracias amigo"),
                         (4, "es", "muy bueno gracias hola"), (5, None, "no label")],
        "comment_store": [("v", GOOD, "ann", None, "2025-01-02T03:04:05Z", 1, None), ("v", BAD, None, None, None, None, None),
                          ("v", None, "ann", None, None, None, None), ("w", NEWS, "bob", None, "odd", None, 2),
                          ("v", GOOD, "ann", None, "2025-01-02T03:04:05Z", 1, None)],
        "label_results": [("news", "1 star", "joy", None, "News")],
        "emoji_names": [("\U0001F44D", "thumbs_up")],
        "class_names": [("sentiment", 0, "1 star"), ("sentiment", 1, "5 stars"), ("emotion", 0, "joy"), ("emotion", 1, "anger"),
                        ("intention", 0, "ask"), ("intention", 1, "tell")],
        "model_weights": [
            ("sentiment", None, None, 0, 1), ("sentiment", "good", None, 1, 3), ("emotion", "bad", None, 1, 2),
            ("emotion", "thumbs_up", None, 0, 1), ("intention", None, None, 1, 1), ("intention", "why", None, 0, 5),
            ("theme", "song", 1, 0, 4), ("theme", "news", 14, 0, 50), ("theme", "news", 15, 0, 60)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_items_kept_and_examined_up_to_the_cap(spark, tables):
    at = "videoId", "page_no", "item_pos"
    assert rows_of(ingest.english_filter(spark, tables), *at) == [
        ("a", 0, 0), ("a", 0, 3), ("a", 1, 0), ("b", 0, 0), ("d", 0, 0)]
    first, second, third = (("a", 0, 0, "en"), ("a", 0, 1, "es"), ("a", 0, 3, "en"))
    examined = [(line, *row) for line in (1, 3) for row in (first, second, third)] + [(2, "b", 0, 0, "en")]
    assert rows_of(ingest.examined_prefix(spark, tables, cap=2), "line_no", *at, "lang") == sorted(examined, key=str)
    assert rows_of(ingest.video_cap(spark, tables, cap=2), "line_no", *at, "arrival") == [
        (1, "a", 0, 0, 1), (1, "a", 0, 3, 2), (2, "b", 0, 0, 1), (3, "a", 0, 0, 1), (3, "a", 0, 3, 2)]
    assert rows_of(ingest.comments_per_video(spark, tables, cap=2), "videoId", "listed", "kept") == [
        ("a", 2, 4), ("b", 1, 1), ("c", 1, 0)]


def test_language_reports(spark, tables):
    assert rows_of(ingest.language_ranking(spark, tables, cap=2), "lang", "n", "rank") == [("en", 5, 1), ("es", 2, 2)]
    assert rows_of(ingest.percent_format(spark, tables, cap=2), "lang", "n", "total", "pct") == [
        ("en", 5, 7, "71.43%"), ("es", 2, 7, "28.57%")]
    assert rows_of(ingest.fetch_error_report(spark, tables, cap=2), "crawl_id", "videoId", "reason", "page_no") == [
        (1, "b", "quotaExceeded", 1)]
    assert ingest.fetch_error_report(spark, tables, cap=1).count() == 0  # the cap is reached before the error
    weights = {(r[0], r[1]) for r in ingest.language_id_fit(spark, tables).select("f", "lang").collect()}
    assert ("w:hola", "es") in weights and ("w:hola", "en") not in weights and not any("label" in f for f, _ in weights)


def test_classifiers(spark, tables):
    names = {"sentiment": ("5 stars", "1 star", "1 star"), "emotion": ("joy", "anger", "joy"), "intention": ("tell", "ask", "tell")}
    jobs = {"sentiment": label.sentiment_label, "emotion": label.emotion_label, "intention": label.intention_label}
    for task, job in jobs.items():
        assert dict(rows_of(job(spark, tables), "comment", task)) == dict(zip((GOOD_NAMED, BAD, NEWS), names[task]))
    index = {(r[0], r[1]): r[2] for r in rows_of(label.argmax_class(spark, tables), "comment", "task", "class_idx")}
    assert [index[GOOD_NAMED, t] for t in ("sentiment", "emotion", "intention", "theme")] == [1, 0, 1, 1]
    assert [index[BAD, t] for t in ("sentiment", "emotion", "intention", "theme")] == [0, 1, 0, 0]
    named = rows_of(label.class_label_lookup(spark, tables), "comment", "task", "class_idx", "class_name")
    assert len(named) == 9 and (BAD, "emotion", 1, "anger") in named and (NEWS, "emotion", 0, "joy") in named
    soft = {(r[0], r[1], r[2]): r[3:] for r in rows_of(label.softmax_scores(spark, tables), "comment", "task", "class_idx", "logit", "prob")}
    assert len(soft) == 18 and soft[BAD, "emotion", 1] == (4, pytest.approx(HIGH)) and soft[BAD, "emotion", 0] == (0, pytest.approx(1 - HIGH))


def test_themes(spark, tables):
    # Both theme logits of "news" give a probability of 1.0, so the lower index wins.
    assert rows_of(label.theme_label(spark, tables), "comment", "theme") == [(BAD, "Gaming"), (GOOD_NAMED, "Music"), (NEWS, "News")]
    assert rows_of(label.best_theme(spark, tables), "comment", "theme_idx", "theme", "score") == [
        (BAD, 0, "Gaming", 0.5), (GOOD_NAMED, 1, "Music", pytest.approx(HIGH)), (NEWS, 14, "News", 1.0)]
    pairs = rows_of(label.theme_pairs(spark, tables), "comment", "label_idx", "label")
    assert pairs == sorted(((c, i, t) for c in (GOOD_NAMED, GOOD_NAMED, BAD, NEWS) for i, t in enumerate(THEMES)), key=str)
    scores = {(r[0], r[1]): r[2:] for r in rows_of(label.theme_pair_scores(spark, tables), "comment", "label_idx", "label", "l0", "l1", "p_entail", "p_other")}
    assert len(scores) == 60 and scores[GOOD_NAMED, 1] == ("Music", 4, 0, pytest.approx(HIGH), pytest.approx(1 - HIGH))


def test_model_input_is_cut(spark, tables):
    assert rows_of(label.model_input_prep(spark, tables, budget=2), "comment", "n_tokens", "tokens", "truncated") == [
        (BAD, 3, ["bad", "bad"], True), (GOOD_NAMED, 3, ["good", "song"], True), (NEWS, 1, ["news"], False)]


def test_results_are_appended(spark, tables):
    earlier = ("news", "1 star", "joy", None, "News")
    good, bad = (GOOD_NAMED, "5 stars", "joy", "tell", "Music"), (BAD, "1 star", "anger", "ask", "Gaming")
    assert rows_of(label.result_append(spark, tables), "*") == sorted(
        [earlier, good, good, bad, ("news", "1 star", "joy", "tell", "News")], key=str)
    assert rows_of(label.result_append(spark, tables, resume=True), "*") == sorted([earlier, good, good, bad], key=str)
    shares = {(r[0], r[1]): r[2:] for r in rows_of(label.label_distribution(spark, tables), "task", "label", "n", "share")}
    assert shares["intention", None] == (1, 0.2) and shares["intention", "tell"] == (3, 0.6) and shares["theme", "News"] == (2, 0.4)


def test_the_store_is_validated(spark, tables, tmp_path):
    typed = label.comment_store_compact(spark, tables, str(tmp_path))
    assert rows_of(typed, "comment", "published_ts", "likeCount", "replyCount") == sorted(
        [(GOOD, dt.datetime(2025, 1, 2, 3, 4, 5), 1, 0)] * 2 + [(NEWS, None, 0, 2)], key=str)
    assert rows_of(spark.read.parquet(f"{tmp_path}/quarantine"), "comment") == [("bad bad why",), (None,)]


def test_themes_per_video_and_discovered_ids(spark, tables):
    assert rows_of(crawl.theme_share_per_video(spark, tables, video_cap=2), "videoId", "theme", "n", "share") == [
        ("a", "Gaming", 4, 1.0), ("b", "Gaming", 1, 1.0)]
    assert rows_of(discover.discover_video_ids(spark, tables), "crawl_id", "videoId") == [(1, "a"), (1, "b")]
