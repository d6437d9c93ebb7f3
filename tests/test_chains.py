"""Chain walks: cut at errors, missing tokens and gaps; token-following order."""

from __future__ import annotations

import datetime as dt

from threadlens.operators.chains import chain_order, reached_pages
from threadlens.schemas import THREAD_PAGES

T0 = dt.datetime(2025, 1, 1)


def page(video, page_no, token=None, next_token="n", error=None, crawl=1, items=1):
    response = None if error else {"nextPageToken": next_token, "items": [
        {"snippet": {"totalReplyCount": 0, "topLevelComment": {"snippet": {
            "textDisplay": f"{video}-{page_no}-{i}", "authorDisplayName": "a",
            "authorChannelId": {"value": "c"}, "publishedAt": None, "likeCount": 1}}}}
        for i in range(items)]}
    return (crawl, video, page_no, token, T0, error, response)


def test_reach_cuts_after_error_or_no_token_and_before_gap(spark):
    rows = [
        page("a", 0), page("a", 1), page("a", 2, error={"message": "x", "details": []}), page("a", 3),
        page("b", 0), page("b", 1, next_token=None), page("b", 2),
        page("c", 0), page("c", 1), page("c", 3),
        page("d", 1), page("d", 2),
        page("e", 0), page("e", 0),
    ]
    df = spark.createDataFrame(rows, THREAD_PAGES)
    got = {(r.videoId, r.page_no): r.ends for r in reached_pages(df, ["crawl_id", "videoId"]).collect()}
    assert got == {("a", 0): None, ("a", 1): None, ("a", 2): "error",
                   ("b", 0): None, ("b", 1): "no_token",
                   ("c", 0): None, ("c", 1): "gap",
                   ("e", 0): "gap"}


def test_long_chains_are_cut_over_many_bitmaps(spark):
    rows = ([page("full", i) for i in range(200)] + [page("hole", i) for i in range(200) if i != 131]
            + [page("word", i) for i in range(200) if not 64 <= i < 96] + [page("edge", i) for i in range(96)]
            + [page("stop", i, next_token=None if i in (70, 150) else "n") for i in range(200)]
            + [page("late", i) for i in range(32, 64)])
    got = {}
    for r in reached_pages(spark.createDataFrame(rows, THREAD_PAGES), ["crawl_id", "videoId"]).collect():
        got.setdefault(r.videoId, {})[r.page_no] = r.ends
    last = {"full": (199, "gap"), "hole": (130, "gap"), "word": (63, "gap"), "edge": (95, "gap"), "stop": (70, "no_token")}
    assert got == {video: {i: ends if i == n else None for i in range(n + 1)} for video, (n, ends) in last.items()}


def test_chain_order_follows_tokens(spark):
    rows = [page("v", 0, None, "t1"), page("v", 1, "t1", "t2"), page("v", 2, "t2", None),
            page("v", 3, "zz", "t4"), page("v", 4, "t4", None), page("v", 5, None, None),
            page("w", 0, None, "x"), page("w", 2, "x", None)]
    rows += [page("long", i, None if i == 0 else f"k{i}", f"k{i + 1}") for i in range(40)]
    df = spark.createDataFrame(rows, THREAD_PAGES)
    got = {(r.videoId, r.page_no): (r.chain_pos, r.consistent)
           for r in chain_order(df, ["crawl_id", "videoId"]).collect()}
    assert got[("v", 0)] == (0, True) and got[("v", 2)] == (2, True)
    assert got[("v", 3)] == (None, False) and got[("v", 4)] == (None, False)
    assert got[("v", 5)] == (None, False)
    assert got[("w", 2)] == (1, False)
    assert all(got[("long", i)] == (i, True) for i in range(40))
