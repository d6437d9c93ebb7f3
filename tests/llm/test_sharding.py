"""The Feistel shuffle against a full listing of its places, on small invented tables."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.llm import sharding
from threadlens.llm.common import table

ODD = [(5, "a", 1), (3, None, 2), (9, "é" * 40_000, 3), (9, "same", 4), (9, "same", 4), (None, "x", 5), (None, None, 6), (7, "", 7)]


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 16, 17, 90, 1000])
def test_the_shuffle_is_a_permutation_and_turns_back(spark, rows):
    shuffle = sharding.make_shuffle(spark, rows, shards=5, seed=3)
    n = F.col("id")
    found = spark.range(rows).select("id", shuffle.permuted(n).alias("at"), shuffle.shard(n).alias("shard"),
                                     shuffle.slot(n).alias("slot")).withColumn(
        "back", shuffle.number_at(F.col("shard"), F.col("slot"))).collect()
    assert sorted(r["at"] for r in found) == list(range(rows))
    assert all(r["back"] == r["id"] and r["at"] == r["slot"] * 5 + r["shard"] for r in found)
    if rows == 1000:
        assert sum(r["at"] == r["id"] for r in found) < 20
        other = spark.range(rows).select(sharding.make_shuffle(spark, rows, 5, seed=4).permuted(n).alias("at")).collect()
        assert [r["at"] for r in other] != [r["at"] for r in found]


def balanced(rows, shards):
    sizes = Counter(r.shard for r in rows)
    counts = [sizes[k] for k in range(shards)]
    assert max(counts) - min(counts) <= 1
    for k in range(shards):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(counts[k]))


def test_places_do_not_depend_on_the_layout(spark, sf001):
    docs = table(spark, sf001, "documents")
    rows = sharding.document_shards(spark, sf001).collect()
    balanced(rows, 16)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    again = sharding.sharded(docs.repartition(7, "lang")).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_odd_rows_and_written_shards(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, slot int").withColumn("key", F.lit("k")).withColumn("_tie", F.lit(0))
    balanced(sharding.sharded(docs, shards=3).collect(), 3)
    assert sharding.sharded(docs.limit(0)).count() == 0
    path = new_run_dir(spark, "test-shards")
    sharding.write_shards(docs, path, shards=3)
    written = spark.read.parquet(path)
    assert sorted(written.columns) == sorted([*docs.columns, "shard"])
    assert Counter((r.doc_id, r.text) for r in written.collect()) == Counter((a, b) for a, b, _ in ODD)
    balanced(written.collect(), 3)


def test_many_repeats_of_one_row_are_numbered_by_several_tasks(spark):
    docs = spark.range(4000).select(F.lit(1).alias("doc_id"), F.lit("same text").alias("text"))
    balanced(sharding.sharded(docs).collect(), 16)
