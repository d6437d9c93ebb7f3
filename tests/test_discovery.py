"""Discovery: first positions, per-topic cap on distinct videos, merge."""

from __future__ import annotations

import datetime as dt

from threadlens.operators import discovery as disc
from threadlens.schemas import SEARCH_PAGES, TOPICS

T0 = dt.datetime(2025, 1, 1)


def search_page(topic, page_no, ids, next_token="n", crawl=7):
    return (crawl, topic, page_no, None, T0, None,
            {"nextPageToken": next_token, "items": [{"id": {"videoId": v}} for v in ids]})


def test_cap_counts_distinct_ids_and_merge_does_not_refill(spark):
    pages = spark.createDataFrame([
        search_page("t1", 0, ["a", "b", "a"]), search_page("t1", 1, ["c", "d"], None),
        search_page("t2", 0, ["c", "e"]), search_page("t2", 1, ["b", "f"], None),
        search_page("t3", 0, ["z"], None),
    ], SEARCH_PAGES)
    topics = spark.createDataFrame(
        [("News", 0, "t1"), ("News", 1, "t2"), ("News", 2, "t1"), ("Sport", 0, "t3")], TOPICS)
    lists = disc.topic_lists(pages, topics, "News", cap=3)
    got = sorted((r.topic, r.rank, r.videoId) for r in lists.collect())
    assert got == [("t1", 1, "a"), ("t1", 2, "b"), ("t1", 3, "c"),
                   ("t2", 1, "c"), ("t2", 2, "e"), ("t2", 3, "b")]
    ids = sorted(r.videoId for r in disc.discovered_ids(lists).collect())
    assert ids == ["a", "b", "c", "e"]


def test_first_seen_and_null_ids(spark):
    pages = spark.createDataFrame([
        (7, "t", 0, None, T0, None, {"nextPageToken": "n", "items": [
            {"id": {"videoId": "x"}}, {"id": None}, {"id": {"videoId": None}}, {"id": {"videoId": "x"}}]}),
        (7, "t", 1, None, T0, None, {"nextPageToken": None, "items": [{"id": {"videoId": "y"}}]}),
    ], SEARCH_PAGES)
    seen = {r.videoId: (r.first_page_no, r.first_item_pos, r.hits)
            for r in disc.first_seen(disc.reached_hits(pages)).collect()}
    assert seen == {"x": (0, 0, 2), "y": (1, 0, 1)}
