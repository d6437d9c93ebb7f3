"""Merged labels of runs with planted errors, against the right ones and a plain majority. All labels are made up."""

from __future__ import annotations

import random
from collections import Counter

from threadlens.operators import label_merge
from threadlens.operators.label_merge import merge_labels

RATES = {"good": 0.15, "fair": 0.3, "poor": 0.5, "bad": 0.6, "worst": 0.7}
SCHEMA = "comment string, task string, run string, label string"


def test_runs_are_trusted_by_their_accuracy(spark):
    rng = random.Random(4)
    classes = {"mood": list("abcde"), "theme": [f"t{i:02}" for i in range(20)]}
    right, votes = {}, []
    for i in range(3000):
        for task, names in classes.items():
            right[f"c{i}", task] = truth = names[min(int(rng.expovariate(0.5)), len(names) - 1)]
            for run, rate in RATES.items():
                label = rng.choice([n for n in names if n != truth]) if rng.random() < rate else truth
                votes.append((f"c{i}", task, run, None if rng.random() < 0.02 else label))
    merged, accuracy = merge_labels(spark.createDataFrame(votes, SCHEMA).repartition(5))
    rows = merged.collect()
    assert len(rows) == len(right)
    for task in classes:
        share = sum(r.label == right[r.comment, task] for r in rows if r.task == task) / 3000
        chance = sum(r.probability for r in rows if r.task == task) / 3000
        given = {}
        for comment, of, _, label in votes:
            if of == task and label:
                given.setdefault(comment, []).append(label)
        majority = sum(Counter(v).most_common(1)[0][0] == right[c, task] for c, v in given.items()) / 3000
        assert share >= 0.86 and share > majority and abs(share - chance) < 0.05
    found = {(r.task, r.run): r.accuracy for r in accuracy.collect()}
    assert all(abs(found[task, run] - (1 - rate)) < 0.05 for task in classes for run, rate in RATES.items())


def test_missing_and_repeated_labels(spark):
    rows = [("x", "t", "1", "a"), ("x", "t", "1", "a"), ("x", "t", "2", "a"), ("y", "t", "1", None), ("y", "t", "2", None),
            ("z", "t", "1", "b"), (None, "t", "2", "a"), ("x", "empty", "1", None)]
    merged, accuracy = merge_labels(spark.createDataFrame(rows, SCHEMA))
    got = {(r.comment, r.task): (r.label, r.probability) for r in merged.collect()}
    assert {k: v[0] for k, v in got.items()} == {("x", "t"): "a", ("y", "t"): "a", ("z", "t"): "b", (None, "t"): "a"}
    assert all(0 <= p <= 1 for _, p in got.values())
    merged, accuracy = merge_labels(spark.createDataFrame([], SCHEMA))
    assert merged.count() == accuracy.count() == 0


def test_labels_are_shuffled_once(spark, monkeypatch):
    """Made-up labels: all runs of a text come together in one move."""
    plans, write = [], label_merge.materialize
    monkeypatch.setattr(label_merge, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    merged, _ = merge_labels(spark.createDataFrame([("c", "mood", "good", "a"), ("c", "mood", "bad", "b"), ("c", "mood", "fair", "a")], SCHEMA))
    assert merged.first().label == "a"
    assert plans[0].count("Exchange hashpartitioning") == 1
