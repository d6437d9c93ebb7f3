"""Quality classifier learned from trusted positives and unlabelled text.

Good documents are labelled, the rest of the corpus is a mixture. With the
share of good documents (the class prior) estimated, the risk of a classifier
on bad documents is its risk on the mixture less the prior's part of good
ones. That difference is kept from falling below zero, which stops a flexible
model from fitting the noise of the estimate. The model is a small network on
statistics of the whole text: how often each byte occurs, and how words
repeat, are capitalised and spread in length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks, span_hashes, utf8, words
from threadlens.llm.common import small_batches, table
from threadlens.llm.samples import held_out, sample_ids, texts_of

POSITIVES, UNLABELLED = 10_000, 20_000  # most documents taken for fitting
FOLDS, HELD_OUT_FOLD = 5, 0
KEEP_SCORE = 0.3
HIDDEN, STEPS, BATCH, RATE, DECAY = 16, 1500, 512, 0.005, 1e-4


def text_features(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; a text without words has zeros for those of words."""
    out = []
    for batch in chunks(pa.RecordBatch.from_arrays([column], names=["text"])):
        data, starts, ends, firsts = words(batch.column(0))
        raw, offsets = utf8(batch.column(0))
        sizes = np.diff(offsets)
        n = len(sizes)
        owner = np.repeat(np.arange(n), sizes)
        counts = np.bincount(owner * 256 + raw, minlength=n * 256).reshape(n, 256).astype(np.float32)
        ascii_share = np.sqrt(counts[:, :128] / np.maximum(sizes, 1)[:, None])
        other = counts[:, 128:].sum(axis=1) / np.maximum(sizes, 1)
        hashes = span_hashes(data, starts, ends)
        word_owner = np.repeat(np.arange(n), np.diff(firsts))
        total = np.maximum(np.diff(firsts), 1)
        mean = lambda x: np.bincount(word_owner, x, n) / total
        length = (ends - starts).astype(np.float64)
        upper = (raw[starts] != data[starts]).astype(float) if len(starts) else length
        repeats = []
        for back in (1, 2, 3):
            same = np.zeros(len(hashes))
            same[back:] = (hashes[back:] == hashes[:-back]) & (word_owner[back:] == word_owner[:-back])
            repeats.append(mean(same))
        distinct = np.bincount(np.unique(word_owner.astype(np.uint64) * np.uint64(1 << 40) + (hashes >> np.uint64(24)))
                               // np.uint64(1 << 40) if len(hashes) else word_owner, minlength=n)[:n] / total ** 0.8
        out.append(np.column_stack([ascii_share, other, mean(upper), mean(length) / 10, mean(length > 12),
                                    *repeats, distinct, np.log1p(sizes) / 10]).astype(np.float32))
    return np.concatenate(out) if out else np.zeros((0, 137), np.float32)


class Network:
    """One hidden layer; ``score`` is the probability of a good document."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.center, self.scale, self.cut = center, scale, 0.0
        self.weights = [draw.normal(0, len(center) ** -0.5, (len(center), HIDDEN)), np.zeros(HIDDEN),
                        draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(np.clip((x - self.center) / self.scale, -5, 5) @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def gradient(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradient of the loss whose derivative by each output is ``slope``."""
        inner = slope[:, None] * self.weights[2] * (1 - hidden ** 2)
        x = np.clip((x - self.center) / self.scale, -5, 5)
        return [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]

    def place_cut(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        """Put ``KEEP_SCORE`` midway between trusted positives and the mixture's likely bad part."""
        mixed = np.sort(self.forward(unlabelled)[1])
        bad = np.median(mixed[:max(1, int(len(mixed) * (1 - prior)))])
        self.cut = min(1.0, (np.quantile(self.forward(positive)[1], 0.01) + bad) / 2)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * (self.forward(x)[1] - self.cut)) * (1 - KEEP_SCORE) / KEEP_SCORE)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> Network:
    """Minimise the non-negative risk of feature rows, with logistic loss."""
    model = Network(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01, seed)
    draw = np.random.default_rng(seed)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, STEPS + 1):
        p = positive[draw.integers(len(positive), size=BATCH)]
        u = unlabelled[draw.integers(len(unlabelled), size=BATCH)]
        (hp, gp), (hu, gu) = model.forward(p), model.forward(u)
        negative_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        if negative_risk >= 0:
            slope_p = np.full(BATCH, -prior / BATCH)  # that of both its terms together
            slope_u = sigmoid(gu) / BATCH
        else:  # step back until the estimate is a possible risk again
            slope_p, slope_u = prior * sigmoid(gp) / BATCH, -sigmoid(gu) / BATCH
        for k, (a, b) in enumerate(zip(model.gradient(p, hp, slope_p), model.gradient(u, hu, slope_u))):
            grad = a + b + DECAY * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.99 * second[k] + 0.01 * grad ** 2
            model.weights[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    model.place_cut(positive, unlabelled, prior)
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Fit on bounded samples of ``docs`` outside the held-out fold.

    Trusted positives are documents labelled 1. The class prior is the share of
    1 among all labelled ones. Without a positive label there is no model.
    """
    small_batches(docs.sparkSession)
    train = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    prior = train.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    good = sample_ids(train.where("quality = 1").select("doc_id"), POSITIVES)
    other = sample_ids(docs.where(~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)).select("doc_id"), UNLABELLED)

    def features(batches):
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["x"])

    def matrix(ids: DataFrame) -> np.ndarray:
        rows = texts_of(docs, ids).select("text").mapInArrow(features, "x binary").toArrow()
        return np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(rows.num_rows, -1).astype(np.float64)

    positive, unlabelled = matrix(good), matrix(other)
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, float(np.clip(prior, 0.05, 0.95)))


def quality_score(model: Network | None, text: Column) -> Column:
    """Probability that a text is good, from 0 to 1; 1 without a model."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(column)), pa.float64())

    return score(text)


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns kept, whose score is at least ``KEEP_SCORE``. Null texts score as empty."""
    return docs.where(quality_score(learn(docs, labels), docs["text"]) >= KEEP_SCORE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its quality score and whether it was kept from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
