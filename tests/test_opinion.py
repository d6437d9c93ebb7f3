"""The mood by month, the student of weak labels and pages with known main text, against plain Python."""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.test_brute_force import _python_labels, _table
from threadlens.operators import student
from threadlens.plans import opinion, webpages
from threadlens.sources.tables import Tables


def test_opinion_by_month_matches_plain_counts(spark, sf001):
    normalize, labels = _python_labels(sf001)
    idx = {(r["task"], r["class_name"]): r["class_idx"] for r in _table(sf001, "class_names")}
    groups = defaultdict(list)
    for record in {tuple(r.values()): r for r in _table(sf001, "comment_store") if r["comment"] is not None}.values():
        at = re.fullmatch(r"(\d{4}-\d\d)-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)| \d\d:\d\d:\d\d(\.\d+)?)", record["publishedAt"] or "")
        got = labels(normalize(record["comment"]))
        groups[at and at[1], got["theme"]].append((idx["sentiment", got["sentiment"]] + 1, got["emotion"]))
    stars = {key: sum(s for s, _ in rows) / len(rows) for key, rows in groups.items()}
    in_month = Counter()
    for (month, _), rows in groups.items():
        in_month[month] += len(rows)
    result = opinion.opinion_by_month(spark, sf001).collect()
    assert len(result) == len(groups)
    for r in result:
        rows = groups[r.month, r.theme]
        before = None
        if r.month:
            year, month = map(int, r.month.split("-"))
            before = stars.get((f"{year - (month == 1)}-{(month - 2) % 12 + 1:02}", r.theme))
        emotions = Counter(e for _, e in rows)
        assert r.comments == len(rows) and r.share == pytest.approx(len(rows) / in_month[r.month])
        assert r.stars == pytest.approx(stars[r.month, r.theme])
        assert r.stars_change == (None if before is None else pytest.approx(r.stars - before))
        assert r.emotion == min(emotions, key=lambda e: (-emotions[e], idx["emotion", e]))


def test_student_learns_weak_labels_and_labels_new_comments(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    rows = opinion.weak_label_student(spark, sf001, out).collect()
    by_task = defaultdict(list)
    for r in rows:
        by_task[r.task].append(r.weak_label == r.student_label)
        assert 0 <= r.probability <= 1
    share = {task: sum(hits) / len(hits) for task, hits in by_task.items()}
    assert share["theme"] >= 0.45 and all(v >= 0.65 for task, v in share.items() if task != "theme")
    assert {r.task: r.agreement for r in spark.read.parquet(f"{out}/agreement").collect()} == pytest.approx(share)
    seen = spark.createDataFrame([(r.comment,) for r in rows[:200]] + [(None,), ("",)], "comment string")
    told = {(r.comment, r.task): r.student_label for r in opinion.label_with_student(spark, sf001, seen, out).collect()}
    assert ("", "theme") in told
    # The final student learned from these texts, so it knows nearly all of them.
    known = [told[r.comment, r.task] == r.weak_label for r in rows if (r.comment, r.task) in told and r.comment]
    assert sum(known) / len(known) > 0.9


def test_student_never_learns_from_the_text_it_judges(spark):
    """Made-up texts: each word has its own label, so only a text's own copies could teach it."""
    rows = [(word if i else word.upper(), c % 2) for c, word in enumerate(["aa", "bb", "cc", "dd", "ee", "ff"]) for i in range(2)]
    texts = spark.createDataFrame(rows, "text string, mood int")
    students = student.learn(texts, "text", {"mood": ["low", "high"]}).collect()
    folds = {r.text: r.k for r in texts.select("text", student.fold_of("text").alias("k")).collect()}
    for text, fold in folds.items():
        assert folds[text.lower()] == fold
        assert text.lower() not in {r.token for r in students if r.fold == fold}
        assert text.lower() in {r.token for r in students if r.fold == -1}
    nothing, _ = student.cross_fit(texts.limit(0), "text", {"mood": ["low", "high"]})
    assert nothing.count() == 0
    alone, _ = student.cross_fit(spark.createDataFrame([("aa", 1)], "text string, mood int"), "text", {"mood": ["low", "high"]})
    assert [tuple(r) for r in alone.collect()] == [("aa", "mood", "high", "low", 0.5)]


def test_many_texts_are_fitted_once_for_all_students(spark, monkeypatch, tmp_path):
    """Made-up texts: "good" or "bad" among words of their own, which tell what a student learned from."""
    monkeypatch.setattr(student, "BLOCK", 20)
    fit = student.fit_block

    def noted(texts, labels, sizes):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(texts)))
        return fit(texts, labels, sizes)

    monkeypatch.setattr(student, "fit_block", noted)
    texts = spark.createDataFrame([(f"{'good' if i % 2 else 'bad'} own{i}", i % 2) for i in range(400)], "text string, mood int")
    judged, students = student.cross_fit(texts, "text", {"mood": ["low", "high"]})
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 400
    assert judged.where("weak_label = student_label").count() == 400
    known = {(r.fold, r.token) for r in students.collect()}
    for r in texts.select("text", student.fold_of("text").alias("k")).collect():
        assert {k for k in range(-1, student.FOLDS) if (k, r.text.split()[1]) in known} == set(range(-1, student.FOLDS)) - {r.k}


def test_block_fit_follows_the_plain_gradient(monkeypatch):
    """Common and rare words get the weights that plain matrices give them."""
    monkeypatch.setattr(student, "COMMON", 3)
    rng = np.random.default_rng(5)
    texts = pd.Series([["a"] + [f"w{k}" for k in rng.integers(0, 12, rng.integers(0, 6))] for _ in range(60)])
    labels = np.stack([rng.integers(0, 2, 60), rng.integers(0, 3, 60)], axis=1)
    words, weights = student.fit_block(texts, labels, [2, 3])
    counts = np.array([[text.count(word) for word in words] for text in texts], float)
    plain = np.zeros((len(words), 5))
    speed, spread = np.zeros_like(plain), np.zeros_like(plain)
    for _ in range(student.STEPS):
        power = np.exp(counts @ plain)
        chance = np.hstack([p / p.sum(axis=1, keepdims=True) for p in (power[:, :2], power[:, 2:])])
        right = np.hstack([np.eye(2)[labels[:, 0]], np.eye(3)[labels[:, 1]]])
        slope = counts.T @ (chance - right) / 60
        spread, speed = 0.95 * spread + 0.05 * slope * slope, 0.9 * speed + 0.1 * slope
        plain -= student.RATE * speed / (np.sqrt(spread) + 1e-6)
    assert list(words) == sorted({word for text in texts for word in text})
    assert np.abs(weights - plain).max() < 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_hold_the_paragraphs_in_their_layout(spark, sf001, scale):
    root = sf001.replace("sf0.01", scale)
    layouts = sorted(pq.read_table(f"{root}/page_layouts.parquet").to_pylist(), key=lambda r: r["layout_id"])
    expected = {}
    for doc in _table(root, "documents"):
        used = layouts[doc["doc_id"] % len(layouts)]
        lines = [" ".join(line.split()) for line in (doc["text"] or "").split("\n")]
        lines = [line for line in lines if line]
        body = [used["para_open"] + html.escape(line, quote=False) + used["para_close"] for line in lines]
        body[1:1] = [used["inset"]] if body else []
        expected[doc["doc_id"]] = (used["layout_id"], used["family"], used["before"] + "".join(body) + used["after"], "\n".join(lines))
    assert {r[0]: tuple(r[1:]) for r in webpages.main_text_labels(spark, root).collect()} == expected
    none = Tables(spark, root, page_layouts=spark.createDataFrame([], Tables(spark, root).page_layouts.schema))
    assert webpages.main_text_labels(spark, none).count() == 0
