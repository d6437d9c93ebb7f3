"""Language identification quality and determinism; distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators.language import detect_language, fit_language_model
from threadlens.plans import discover, ingest
from threadlens.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    rows = ingest.language_id_eval(spark, sf001).collect()
    n = sum(r.n_test for r in rows)
    assert n > 0 and sum(r.n_correct for r in rows) / n >= 0.93


def test_detection_ignores_partitioning_and_letterless_texts(spark, sf001):
    samples = read_table(spark, sf001, "lang_samples")
    model = fit_language_model(samples)
    # Made-up texts: digits, emoji only, blanks and a mixed-case sentence.
    odd = spark.createDataFrame([(1, "12345"), (2, "\U0001F525\U0001F525"), (3, " \t "), (4, ""),
                                 (5, "THANK you so much for this video")], "k long, t string")
    got = {r.k: r.lang for r in detect_language(odd, model, "t", ["k"]).collect()}
    assert got[1] == got[2] == got[3] == got[4] == "unknown" and got[5] == "en"
    texts = samples.select(F.col("sample_id").alias("k"), F.col("text").alias("t"))
    one = {r.k: r.lang for r in detect_language(texts.coalesce(1), model, "t", ["k"]).collect()}
    many = {r.k: r.lang for r in detect_language(texts.repartition(7), model, "t", ["k"]).collect()}
    assert one == many


def test_sketches_close_to_exact(spark, sf001):
    est = {r.topic: r.videos_est for r in discover.approx_distinct_videos_per_topic(spark, sf001).collect()}
    from threadlens.operators.discovery import reached_hits
    exact = {r.topic: r.n for r in reached_hits(read_table(spark, sf001, "search_pages"))
             .groupBy("topic").agg(F.countDistinct("videoId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for topic, n in exact.items():
        assert est[topic] == n if n <= 20 else abs(est[topic] - n) <= 0.05 * n
