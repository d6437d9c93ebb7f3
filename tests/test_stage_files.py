"""Jobs that meet through written files, and jobs on small made-up pages, comments and results."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from threadlens.operators.chains import chain_order
from threadlens.plans import crawl, discover, ingest, label, streams
from threadlens.schemas import COMMENTS, RESULTS, THREAD_PAGES
from threadlens.sources import stores
from threadlens.sources.tables import Tables, read_table


def page(video, number, token, following, error=None):
    return (1, video, number, token, None, error, None if error else (following, []))


def test_a_page_follows_every_page_that_names_its_token(spark):
    pages = spark.createDataFrame([
        page("a", 0, None, "x"), page("a", 1, "lost", "y"), page("a", 2, "x", "y"), page("a", 3, "y", "z"),
        page("a", 4, "z", "x"), page("b", 1, None, "q"), page("b", 0, "r", "q"), page("b", 2, "q", None)], THREAD_PAGES)
    got = {(r.videoId, r.page_no): r.chain_pos for r in chain_order(pages, ["crawl_id", "videoId"]).collect()}
    assert got == {("a", 0): 0, ("a", 1): None, ("a", 2): 1, ("a", 3): 2, ("a", 4): 3,
                   ("b", 0): None, ("b", 1): 0, ("b", 2): 1}


def test_a_long_chain_is_followed_to_its_end(spark):
    pages = spark.createDataFrame([page("v", i, f"t{i}" if i else None, f"t{i + 1}") for i in range(300)], THREAD_PAGES)
    assert all(r.chain_pos == r.page_no and r.consistent for r in chain_order(pages, ["crawl_id", "videoId"]).collect())


def test_a_crawl_that_finds_nothing_more_gets_an_empty_list(spark, tmp_path):
    ids = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "crawl_id long, videoId string")
    stores.write_video_ids(ids, f"{tmp_path}/ids", ids)
    stores.write_video_ids(ids.where("crawl_id = 1"), f"{tmp_path}/ids", ids.where("crawl_id < 3"))
    assert sorted(map(tuple, stores.read_video_ids(spark, f"{tmp_path}/ids").collect())) == [(1, "a"), (3, "c")]


def test_refetch_plan_goes_on_from_the_furthest_break(spark, sf0001):
    failed = ("quota", [])
    pages = [page("done", 0, None, None), page("gap", 0, None, "g1"), page("gap", 2, "g2", None),
             page("err", 0, None, "e1"), page("err", 1, "e1", None, failed)]
    lines = [(1, i, v) for i, v in enumerate(["done", "gap", "err", "never", "gap"])] + [(2, 0, "done"), (2, 1, "err")]
    tables = Tables(spark, sf0001, thread_pages=spark.createDataFrame(pages, THREAD_PAGES),
                    id_lines=spark.createDataFrame(lines, "crawl_id long, line_no long, line string"))
    assert sorted(map(tuple, ingest.refetch_plan(spark, tables).collect())) == [
        ("err", 1, 1, "e1", "error", "quota"), ("gap", 1, 1, "g1", "missing", None), ("never", 1, 0, None, "missing", None)]


def test_stored_comments_take_the_commonest_label_of_their_text(spark, sf0001):
    comments = [("v", t, "a", None, None, 1, 0) for t in ("hi", "hi", None, "new")]
    results = [("hi", "2 stars", "joy", None, "Art"), ("hi", "1 star", None, None, "Art"), ("hi", "1 star", None, None, "DIY"),
               ("gone", "5 stars", "joy", None, "Art"), (None, "5 stars", "joy", None, "Art")]
    tables = Tables(spark, sf0001, comment_store=spark.createDataFrame(comments, COMMENTS),
                    label_results=spark.createDataFrame(results, RESULTS))
    got = Counter(tuple(r)[1:2] + tuple(r)[7:] for r in label.comments_with_labels(spark, tables).collect())
    assert got == {("hi", "1 star", "joy", None, "Art", 3): 2, (None, None, None, None, None, 0): 1,
                   ("new", None, None, None, None, 0): 1}


def test_merging_keeps_every_comment_once_and_again_changes_nothing(spark, sf0001):
    key = ["videoId", "authorChannelId", "publishedAt", "comment"]
    merged = ingest.comment_store_merge(spark, sf0001)
    rows = read_table(spark, sf0001, "comment_store").select(key).union(ingest.kept_comments(spark, sf0001).select(key))
    assert sorted(map(repr, merged.select(key).collect())) == sorted(map(repr, rows.distinct().collect()))
    again = ingest.comment_store_merge(spark, Tables(spark, sf0001, comment_store=merged))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def test_three_jobs_meet_through_their_files(spark, sf0001, tmp_path):
    got = crawl.three_stage_run(spark, sf0001, out_dir=f"{tmp_path}/out")
    found = discover.discover_video_ids(spark, sf0001).select(
        "crawl_id", F.monotonically_increasing_id().alias("line_no"), F.col("videoId").alias("line"))
    kept = ingest.kept_comments(spark, Tables(spark, sf0001, id_lines=found))
    stored = read_table(spark, sf0001, "comment_store").unionByName(kept.select(COMMENTS.names))
    expected = label.label_comments(spark, Tables(spark, sf0001, comment_store=stored))
    assert kept.count() > 0 and Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    nothing = crawl.three_stage_run(spark, sf0001, category="no such category")
    assert Counter(map(tuple, nothing.collect())) == Counter(map(tuple, label.label_comments(spark, sf0001).collect()))


def test_topic_yield_adds_up_each_phrase(spark, sf0001):
    lists = discover.topic_union(spark, sf0001, cap=3).collect()
    items = crawl.crawl_examination(spark, sf0001, topic_cap=3, video_cap=20)[2].items.where("kept")
    english = {(r[0], r[1]): r[2] for r in items.groupBy("crawl_id", "videoId").count().collect()}
    topics = defaultdict(set)
    for r in lists:
        topics[r.crawl_id, r.videoId].add(r.topic)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for video, names in topics.items():
        for name in names:
            own, n = len(names) == 1, english.get(video, 0)
            want[video[0], name] = [a + b for a, b in zip(want[video[0], name], [1, own, n, n * own])]
    got = crawl.topic_yield(spark, sf0001, topic_cap=3, video_cap=20).collect()
    assert {(r.crawl_id, r.topic): [r.videos, r.own_videos, r.comments, r.own_comments] for r in got if r.videos} == want


def test_short_text_report_judges_every_sample_once(spark, sf0001):
    report = ingest.english_filter_short_texts(spark, sf0001).collect()
    assert sum(r.n for r in report) == read_table(spark, sf0001, "lang_samples").where("lang IS NOT NULL").count()
    assert all(r.n_english == r.n_correct for r in report if r.lang == "en")


def test_a_label_stream_without_its_checkpoint_repeats_no_text(spark, sf0001, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    read_table(spark, sf0001, "comment_store").repartition(3).write.parquet(landing)
    first = Counter(map(tuple, streams.label_stream_resume(spark, sf0001, landing, out).collect()))
    shutil.copytree(f"{out}/results", f"{tmp_path}/restarted/results")
    again = streams.label_stream_resume(spark, sf0001, landing, f"{tmp_path}/restarted")
    assert Counter(map(tuple, again.collect())) == first
    earlier = {r.comment for r in read_table(spark, sf0001, "label_results").collect()}
    new = [r.comment for r in label.normalized_texts(spark, sf0001).collect() if r.comment not in earlier]
    assert Counter(c for c, *_ in first.elements() if c not in earlier) == Counter(new)
