"""Labels are worked out before texts are joined back to their rows."""

from __future__ import annotations

from threadlens.operators import labeling as lab
from threadlens.plans.label import weight_model


def test_only_labels_are_written_and_joined(spark, sf0001, monkeypatch):
    """Made-up comments, one of them twice."""
    written, write = [], lab.materialize
    monkeypatch.setattr(lab, "materialize", lambda df: written.append(df.columns) or write(df))
    model = weight_model(spark, sf0001)
    rows = spark.createDataFrame([(1, "love this game"), (2, "love this game"), (3, "")], "n long, comment string")
    sums = lab.score(rows, model, "comment").select("n", *lab.label_columns(model))
    labels = lab.score(rows, model, "comment", columns=lab.label_columns(model)).select("n", *lab.TASKS)
    assert sorted(labels.collect()) == sorted(sums.collect())
    assert written[-1] == ["_tid", *lab.TASKS]
