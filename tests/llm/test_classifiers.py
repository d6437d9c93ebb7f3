"""Classifiers by their accuracy on documents kept from training, and their parts on small invented input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threadlens.llm import quality, toxicity
from threadlens.llm.common import table


def held_out_accuracy(scored, labels, label):
    rows = scored.join(labels.select("doc_id", label), "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_quality_of_held_out_documents(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    assert scored.count() == table(spark, sf001, "documents").count()
    assert held_out_accuracy(scored, table(spark, sf001, "labels"), "quality") > 0.95


def test_toxicity_of_held_out_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001)
    assert held_out_accuracy(scored, table(spark, sf001, "labels"), "toxic") > 0.92
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_non_negative_risk_finds_the_unlabelled_part():
    draw = np.random.default_rng(0)
    good, bad = draw.normal(1, 0.5, (4000, 3)), draw.normal(-1, 0.5, (1000, 3))
    model = quality.fit(good[:2000], np.concatenate([good[2000:], bad[:500]]), 0.8)
    assert (model.score(good) >= quality.KEEP_SCORE).mean() > 0.97
    assert (model.score(bad[500:]) < quality.KEEP_SCORE).mean() > 0.95


def test_gradients_match_differences():
    column = pa.array(["one two three four five", "six seven", "one six " * 20])
    win = toxicity.Windows(column)
    model = toxicity.Network(np.sort(win.hashes[:4]), seed=1)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    model.w["attend"] += 0.3
    labels = np.array([0.0, 1.0, 1.0, 0.0])[:len(win.words)]

    def loss():
        logit = model.forward(model.vectors(win)[0], win.words)[0]
        return np.mean(np.logaddexp(0, logit) - labels * logit)

    grads = model.gradients(win, win.words, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = model.w[name][at]
        model.w[name][at] = before + 1e-2
        up = loss()
        model.w[name][at] = before - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(grad[at], rel=0.05, abs=1e-4), name
        model.w[name][at] = before


def test_odd_texts_and_missing_labels(spark):
    texts = pa.array([None, "", "...", "x" * 300_000, "one"])
    assert np.isfinite(quality.text_features(texts)).all()
    assert (toxicity.Network(np.zeros(0, np.uint64)).score(texts)[:3] < 1e-6).all()
    docs = spark.createDataFrame([(1, None, 2.0), (None, "a", 3.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.drop_poor_documents(docs, none).columns == docs.columns
    assert toxicity.learn(docs, none) is None
