"""Jobs run twice into one folder, with nothing found, and on damaged stores made for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from threadlens.functions.timestamps import parse_published_at
from threadlens.plans import ingest, label
from threadlens.schemas import COMMENTS
from threadlens.sources import stores
from threadlens.sources.tables import read_table


def link_tables(folder, target, without=()):
    os.makedirs(target)
    for name in os.listdir(folder):
        if name not in without:
            os.symlink(f"{folder}/{name}", f"{target}/{name}")


def test_a_second_ingest_returns_only_its_own_rows(spark, sf0001, tmp_path):
    first = ingest.ingest_english_comments(spark, sf0001, out_dir=f"{tmp_path}/out").count()
    assert ingest.ingest_english_comments(spark, sf0001, out_dir=f"{tmp_path}/out").count() == first > 0


def test_an_ingest_that_keeps_nothing_gives_no_rows(spark, sf0001, tmp_path):
    link_tables(sf0001, f"{tmp_path}/in", without=["thread_pages.parquet"])
    read_table(spark, sf0001, "thread_pages").limit(0).write.parquet(f"{tmp_path}/in/thread_pages.parquet")
    assert ingest.ingest_english_comments(spark, f"{tmp_path}/in").count() == 0


def test_a_resumed_labelling_repeats_no_result(spark, sf0001, tmp_path):
    first = label.label_comments_resume(spark, sf0001, out_dir=f"{tmp_path}/out").count()
    assert label.label_comments_resume(spark, sf0001, out_dir=f"{tmp_path}/out").count() == first


def test_a_damaged_store_reads_as_empty_not_in_part(spark, tmp_path):
    path = f"{tmp_path}/store"
    spark.range(20).select(F.col("id").cast("string").alias("comment")).repartition(2).write.parquet(path)
    assert stores.read_comment_store(spark, path).count() == 20
    part = next(f for f in sorted(os.listdir(path)) if f.startswith("part-"))
    with open(f"{path}/{part}", "wb") as file:
        file.write(b"damaged on purpose by this test")
    os.remove(f"{path}/.{part}.crc")
    damaged = stores.read_comment_store(spark, path)
    assert damaged.count() == 0 and damaged.schema == COMMENTS


def test_no_found_ids_read_back_as_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "crawl_id long, videoId string")
    stores.write_video_ids(none, f"{tmp_path}/ids", none)
    assert stores.read_video_ids(spark, f"{tmp_path}/ids").count() == 0


def test_a_time_with_a_line_feed_is_no_time(spark):
    times = spark.createDataFrame([("2025-01-02T03:04:05Z",), ("2025-01-02T03:04:05Z\n",), ("2025-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_published_at(F.col("t"))).collect()] == [False, True, True]


def test_small_groups_are_counted_exactly(spark, sf0001):
    items = ingest.ing.flattened(read_table(spark, sf0001, "thread_pages")).where("authorChannelId IS NOT NULL")
    want = {(r[0], r[1]): r[2] for r in items.groupBy("crawl_id", "videoId").agg(
        F.size(F.collect_set("authorChannelId"))).collect()}
    got = {(r[0], r[1]): r[2] for r in ingest.approx_distinct_authors_per_video(spark, sf0001).collect()}
    assert got == want
