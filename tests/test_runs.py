"""A job stopped between its outputs shows none of them, and its retry adds its rows once."""

from __future__ import annotations

import pytest

from threadlens.plans import ingest, label
from threadlens.schemas import PLACED_COMMENTS, RESULTS
from threadlens.sources.runs import Run, read_published


def test_an_ingest_stopped_between_outputs(spark, sf0001, tmp_path, monkeypatch):
    out, write, outputs = f"{tmp_path}/out", Run.write, []

    def stopping(self, rows, output, fmt="parquet"):
        outputs.append(output)
        if output == "quarantine":
            raise KeyboardInterrupt
        write(self, rows, output, fmt)

    read = lambda: sorted(map(str, read_published(spark, out, "comment_store", PLACED_COMMENTS).collect()))
    monkeypatch.setattr(Run, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        ingest.run_ingest(spark, sf0001, out, run="monday")
    assert outputs[:1] == ["comment_store"] and read() == []
    monkeypatch.undo()
    want = sorted(map(str, ingest.kept_comments(spark, sf0001).collect()))
    for _ in range(2):  # the retry, and one more by mistake
        assert sorted(map(str, ingest.run_ingest(spark, sf0001, out, run="monday").collect())) == want == read()
    ingest.run_ingest(spark, sf0001, out, run="tuesday")
    assert read() == sorted(want * 2)
    assert all(spark.read.parquet(f"{out}/{name}").select("run").distinct().count() == 2
               for name in ("language_report", "quarantine", "kept_per_video"))


def test_results_of_a_stopped_labelling_are_labelled_again(spark, sf0001, tmp_path, monkeypatch):
    out = f"{tmp_path}/out"

    def stop(self):
        raise KeyboardInterrupt

    monkeypatch.setattr(Run, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        label.label_comments_resume(spark, sf0001, out)
    monkeypatch.undo()
    assert read_published(spark, out, "results", RESULTS, fmt="json").count() == 0
    want = sorted(map(str, label.label_comments_resume(spark, sf0001).collect()))
    assert sorted(map(str, label.label_comments_resume(spark, sf0001, out).collect())) == want
