"""Batches of similar length: limits, padding and coverage, on the test tables and on invented lengths."""

from __future__ import annotations

from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from threadlens.operators.batching import length_batches
from threadlens.operators.labeling import THEMES
from threadlens.plans import label

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def check(rows, most=4096):
    """``rows`` are (batch, kind, length); returns the share of padding."""
    batches = defaultdict(list)
    for batch, kind, length in rows:
        batches[batch].append((kind, max(length, 1)))
    padded = tokens = 0
    for members in batches.values():
        assert len({kind for kind, _ in members}) == 1
        size = len(members) * max(length for _, length in members)
        assert size <= most
        padded, tokens = padded + size, tokens + sum(length for _, length in members)
    assert len(batches) <= 100 + 1.5 * tokens / most
    return 1 - tokens / padded if padded else 0


def test_every_sequence_of_the_store_lies_in_one_batch(spark, sf001, tmp_path):
    rows = label.inference_batches(spark, sf001, out_dir=str(tmp_path)).collect()
    texts = {r.comment for r in label.normalized_texts(spark, sf001).collect()}
    assert len(rows) == 21 * len(texts) and len({(r.comment, r.label) for r in rows}) == len(rows)
    for r in rows:
        own = len(TOKEN.findall(r.comment.lower()))
        assert r.n_tokens == (min(own, 512) if r.label is None else min(own + len(r.label.split()), 128))
    assert {r.label for r in rows} == {None, *THEMES}
    padding = check([(r.batch_id, r.label is None, r.n_tokens) for r in rows])
    assert padding <= 0.1 and abs(spark.read.parquet(f"{tmp_path}/padding").first().padding - padding) < 1e-9


@pytest.mark.parametrize("lengths", ["id % 513", "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 40 END", "0"])
def test_invented_lengths(spark, lengths):
    rows = spark.range(0, 30000, 1, 5).select(F.expr(lengths).cast("int").alias("n"))
    out = length_batches(rows, F.lit(True), "n", 4096, 0.1)
    assert out.columns == ["n", "batch_id"]
    assert check([(r.batch_id, 0, r.n) for r in out.collect()]) <= 0.1
    assert length_batches(rows.limit(0), F.lit(True), "n", 4096, 0.1).count() == 0
