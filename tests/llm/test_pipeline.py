"""The stages together: columns stay, decisions take effect, clean documents reach the sequences."""

from __future__ import annotations

import corpus_pipeline
from threadlens.llm.common import table


def test_stages_hand_on_documents(spark, sf0001, tmp_path):
    docs = table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{number}")
        kept, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.select("doc_id").distinct().count())
        assert number == 4 or docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > counts[0] / 2
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
