"""Property tests: blocked prefix sums and chain walks against plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadlens.operators.chains import reached_pages
from threadlens.operators.util import prefix_sum
from threadlens.schemas import THREAD_PAGES

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(0, 5)),
                min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1])),
       st.sampled_from([1, 3, 7, 256]))
def test_prefix_sum_matches_running_sum(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o int, v long").repartition(3)
    got = {(r.g, r.o): r.before for r in prefix_sum(df, ["g"], "o", "v", "before", block).collect()}
    expected = {}
    for g, o, _ in rows:
        expected[(g, o)] = sum(v for g2, o2, v in rows if g2 == g and o2 < o)
    assert got == expected


T0 = dt.datetime(2025, 1, 1)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 8),
                          st.sampled_from(["ok", "error", "last"]), st.booleans()),
                min_size=1, max_size=30, unique_by=lambda t: (t[0], t[1])))
def test_reach_matches_sequential_walk(spark, pages):
    # Made-up page envelopes: a status per page and whether it landed twice.
    rows = []
    for video, page_no, status, twice in pages:
        error = {"message": "m", "details": []} if status == "error" else None
        response = None if error else {"nextPageToken": None if status == "last" else "t", "items": []}
        row = (1, video, page_no, None, T0, error, response)
        rows += [row, row] if twice else [row]
    first = {}
    for _, video, page_no, _, _, error, response in rows:
        first.setdefault((video, page_no), (error, response))
    expected = set()
    for video in {v for v, _ in first}:
        n = 0
        while (video, n) in first:
            expected.add((video, n))
            error, response = first[(video, n)]
            if error is not None or response["nextPageToken"] is None:
                break
            n += 1
    df = spark.createDataFrame(rows, THREAD_PAGES)
    got = {(r.videoId, r.page_no) for r in reached_pages(df, ["crawl_id", "videoId"]).collect()}
    assert got == expected
