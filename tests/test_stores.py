"""Stores and sinks: JSON round trips, bad files, ID lists, append and dedup."""

from __future__ import annotations

import os
import tempfile

from threadlens.operators.stores import append_rows, dedup_store, split_valid
from threadlens.schemas import COMMENTS
from threadlens.sources.stores import (read_comment_store, read_json_store, read_video_id_text,
                                       read_video_ids, write_json_lines, write_video_ids)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_json_lines_keep_nulls_and_raw_utf8(spark):
    rows = [("v", "é ☃ \U0001F44D é\nx", None, None, "2024-01-01T00:00:00Z", None, 3)]
    df = spark.createDataFrame(rows, COMMENTS)
    out = scratch() + "/json"
    write_json_lines(df, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.endswith(".json"))
    assert '"author":null' in text and "é" in text and "\\u" not in text
    back, bad = read_json_store(spark, out, COMMENTS)
    assert bad == 0 and [tuple(r) for r in back.collect()] == rows


def test_bad_or_missing_stores_read_as_empty(spark):
    root = scratch()
    assert read_comment_store(spark, f"{root}/missing", fmt="json").count() == 0
    with open(f"{root}/truncated.json", "w") as f:
        f.write('[{"comment": "a"}, {"comm')
    rows, bad = read_json_store(spark, f"{root}/truncated.json", COMMENTS, multiline=True)
    assert rows.count() == 0 and bad == 1
    assert os.path.getsize(f"{root}/truncated.json") > 0
    with open(f"{root}/array.json", "w") as f:
        f.write('[{"comment":"a"},{"comment":null},{"x":1},{"comment":"b"}]')
    rows, _ = read_json_store(spark, f"{root}/array.json", COMMENTS, multiline=True)
    assert sorted(r.comment for r in rows.where("comment is not null").collect()) == ["a", "b"]


def test_unreadable_parquet_store_reads_as_empty(spark):
    root = scratch()
    os.makedirs(f"{root}/store")
    # Made-up bytes standing in for a damaged store file.
    with open(f"{root}/store/part-0.parquet", "wb") as f:
        f.write(b"PAR1 this is not parquet")
    assert read_comment_store(spark, f"{root}/store").count() == 0
    assert read_comment_store(spark, f"{root}/nowhere").count() == 0
    assert os.path.getsize(f"{root}/store/part-0.parquet") > 0


def test_video_id_text_strip_and_per_crawl_overwrite(spark):
    root = scratch()
    with open(f"{root}/ids.txt", "w") as f:
        f.write(" a \n\n\tb\na\n")
    assert [r.videoId for r in read_video_id_text(spark, f"{root}/ids.txt").collect()] == ["a", "b", "a"]
    out = f"{root}/out"
    found = spark.createDataFrame([(1, "x"), (2, "y"), (3, "w")], "crawl_id long, videoId string")
    write_video_ids(found, out, found)
    # Crawl 1 finds another video now, crawl 3 none any more, and crawl 2 isn't looked at.
    write_video_ids(spark.createDataFrame([(1, "z")], found.schema), out, found.where("crawl_id != 2"))
    got = sorted((r.crawl_id, r.videoId) for r in read_video_ids(spark, out).collect())
    assert got == [(1, "z"), (2, "y")]


def test_append_dedup_and_validate(spark):
    rows = [("v", "a", "u", None, None, None, None), ("v", "a", "u", None, None, None, None),
            ("v", None, "u", None, "x", 1, 1), (None, "b", "u", "c", None, 2, 2)]
    store = spark.createDataFrame(rows, COMMENTS)
    assert append_rows(store, store).count() == 8
    copies = {(r.comment, r.videoId): r.copies for r in dedup_store(store).collect()}
    assert copies == {("a", "v"): 2, (None, "v"): 1, ("b", None): 1}
    typed, quarantined = split_valid(store)
    assert typed.count() == 2 and quarantined.count() == 2
    assert {r.likeCount for r in typed.collect()} == {0}
