"""Streams: restarting after a stop neither loses nor repeats a crawl's rows."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest

from threadlens.plans import ingest, label, streams
from threadlens.schemas import COMMENTS, THREAD_PAGES
from threadlens.sources.tables import read_table
from threadlens.streaming import incremental


def _land(spark, root, table, landing, crawls):
    df = read_table(spark, root, table)
    df.where(df.crawl_id.isin(crawls)).repartition("crawl_id").write.mode("append") \
        .partitionBy("crawl_id").parquet(landing)


def test_ingest_stream_restart_equals_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    crawls = sorted({r.crawl_id for r in read_table(spark, sf001, "id_lines").select("crawl_id").distinct().collect()})
    landing, out = f"{run}/landing", f"{run}/out"
    _land(spark, sf001, "thread_pages", landing, crawls[:1])
    streams.incremental_ingest_stream(spark, sf001, landing, out, cap=50)
    # Forget that the last batch finished, as if the job stopped before its commit.
    commits = sorted(os.listdir(f"{out}/_checkpoint/commits"), key=lambda x: (len(x), x))
    os.remove(f"{out}/_checkpoint/commits/{commits[-1]}")
    _land(spark, sf001, "thread_pages", landing, crawls[1:])
    got = streams.incremental_ingest_stream(spark, sf001, landing, out, cap=50)
    expected = ingest.ingest_english_comments(spark, sf001, cap=50)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    report = spark.read.parquet(f"{out}/report").select("crawl_id", "lang", "n").collect()
    want = ingest.ingest_language_report(spark, sf001, cap=50).select("crawl_id", "lang", "n").collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, want))


def test_label_stream_replay_is_idempotent(spark, sf0001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{run}/landing", f"{run}/out"
    read_table(spark, sf0001, "comment_store").coalesce(1).write.parquet(landing)
    streams.incremental_label_stream(spark, sf0001, landing, out)
    commits = sorted(os.listdir(f"{out}/_checkpoint/commits"), key=lambda x: (len(x), x))
    os.remove(f"{out}/_checkpoint/commits/{commits[-1]}")
    got = streams.incremental_label_stream(spark, sf0001, landing, out)
    expected = label.new_results(spark, sf0001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_language_counts_stream_with_split_and_repeated_pages(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{run}/landing", f"{run}/out"
    pages = read_table(spark, sf001, "thread_pages")
    # Odd pages land first, then even pages, then a few pages once more.
    for part in (pages.where("page_no % 2 = 1"), pages.where("page_no % 2 = 0"),
                 pages.where("page_no < 2")):
        part.coalesce(1).write.mode("append").parquet(landing)
    got = streams.language_counts_stream(spark, sf001, landing, out)
    expected = ingest.language_counts(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_late_pages_are_scored_alone_and_give_the_batch_result(spark, sf001, monkeypatch):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{run}/landing", f"{run}/out"
    pages = read_table(spark, sf001, "thread_pages")
    late = pages.where("page_no = 1 OR page_no = 4")
    scored, whole = [], incremental.ing.with_language

    def counted(items, model):
        scored.append(items.select("crawl_id", "videoId", "page_no").distinct().count())
        return whole(items, model)

    monkeypatch.setattr(incremental.ing, "with_language", counted)
    for part in (pages.where("page_no != 1 AND page_no != 4"), late):
        part.coalesce(1).write.mode("append").parquet(landing)
        got = streams.incremental_ingest_stream(spark, sf001, landing, out, cap=40)
    assert scored[1] <= late.select("crawl_id", "videoId", "page_no").distinct().count() < scored[0]
    monkeypatch.undo()
    expected = ingest.ingest_english_comments(spark, sf001, cap=40)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    report = spark.read.parquet(f"{out}/report").select("crawl_id", "lang", "n", "rank").collect()
    want = ingest.ingest_language_report(spark, sf001, cap=40).select("crawl_id", "lang", "n", "rank").collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, want))


def test_an_earlier_fetch_that_failed_takes_comments_back(spark, sf0001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{run}/landing", f"{run}/out"
    pages = read_table(spark, sf0001, "thread_pages")
    pages = pages.where(pages.crawl_id == pages.first().crawl_id)
    pages.coalesce(1).write.parquet(landing)
    assert streams.incremental_ingest_stream(spark, sf0001, landing, out).count() > 0
    # The same first pages, fetched a year before with an error.
    failed = pages.where("page_no = 0").selectExpr(
        "crawl_id", "videoId", "page_no", "page_token", "fetched_at - INTERVAL 1 YEAR AS fetched_at",
        "named_struct('message', 'quota', 'details', CAST(NULL AS ARRAY<STRUCT<reason: STRING>>)) AS error",
        "IF(page_no < 0, response, NULL) AS response")
    failed.coalesce(1).write.mode("append").parquet(landing)
    assert streams.incremental_ingest_stream(spark, sf0001, landing, out).count() == 0


@pytest.mark.parametrize("landed", ["nothing", "errors"])
def test_streams_that_find_nothing_give_empty_tables(spark, sf0001, landed):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{run}/pages")
    if landed == "errors":
        error = ("quota", None)
        spark.createDataFrame([(1, "v", 0, None, None, error, None)], THREAD_PAGES).write.mode("append").parquet(f"{run}/pages")
    assert streams.incremental_ingest_stream(spark, sf0001, f"{run}/pages", f"{run}/ingest").count() == 0
    assert streams.language_counts_stream(spark, sf0001, f"{run}/pages", f"{run}/counts").count() == 0
    os.makedirs(f"{run}/comments")
    assert streams.incremental_label_stream(spark, sf0001, f"{run}/comments", f"{run}/labels").count() == 0
    earlier = read_table(spark, sf0001, "label_results").count()
    assert streams.label_stream_resume(spark, sf0001, f"{run}/comments", f"{run}/resumed").count() == earlier


def test_a_batch_reads_only_the_result_buckets_of_its_texts(spark, sf0001):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{run}/landing", f"{run}/out"
    store = read_table(spark, sf0001, "comment_store")
    store.coalesce(1).write.parquet(landing)
    first = sorted(map(str, streams.label_stream_resume(spark, sf0001, landing, out).collect()))
    texts = {r.comment for r in label.normalized_texts(spark, sf0001).collect()}
    earlier = [r.comment for r in read_table(spark, sf0001, "label_results").collect()]
    assert len(first) == len(earlier) + len(texts - set(earlier))
    known = incremental.known_digests(spark, f"{out}/results", f"{out}/none", [3, 5])
    assert known.count() > 0
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        known.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ IN \(3,5\)", plan.getvalue())
    # Comments that come again, one new one, and a start without saved progress add only the new text.
    store.unionByName(spark.createDataFrame([("v", "made up for this test", *[None] * 5)], COMMENTS)).coalesce(1) \
        .write.mode("append").parquet(landing)
    assert len(streams.label_stream_resume(spark, sf0001, landing, out).collect()) == len(first) + 1
    os.rename(f"{out}/_checkpoint", f"{out}/_lost")
    assert len(streams.label_stream_resume(spark, sf0001, landing, out).collect()) == len(first) + 1
