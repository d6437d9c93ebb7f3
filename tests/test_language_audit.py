"""Samples with planted wrong labels are found, on the given samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators.language import clean_code
from threadlens.plans import ingest
from threadlens.sources.tables import Tables, read_table


def test_wrong_labels_are_listed_with_the_right_language(spark, sf001, tmp_path):
    samples = read_table(spark, sf001, "lang_samples")
    code = clean_code(F.col("lang"))
    n_words = F.regexp_count("text", F.lit(r"[\p{L}\p{M}]+"))
    doubtful = {r.sample_id for r in ingest.language_sample_audit(spark, sf001, f"{tmp_path}/given").collect()}
    clean = samples.where(code.isNotNull() & ~F.col("sample_id").isin(list(doubtful)))
    # Every twentieth clean label is exchanged on purpose.
    other = F.when(code == "en", "fr").otherwise("en")
    spoilt = clean.withColumn("was", code).withColumn("lang", F.when(F.col("sample_id") % 20 == 3, other).otherwise(F.col("lang")))
    planted = {r.sample_id: r.was for r in spoilt.where((F.col("sample_id") % 20 == 3) & (n_words >= 3)).collect()}
    rows = ingest.language_sample_audit(spark, Tables(spark, sf001, lang_samples=spoilt), f"{tmp_path}/spoilt").collect()
    found = {r.sample_id: r.likely_lang for r in rows}
    hits = sum(found.get(i) == lang for i, lang in planted.items())
    assert len(planted) >= 5 and hits >= 0.9 * len(planted)
    assert sum(i % 20 == 3 for i in found) >= 0.8 * len(found)
    kept = spark.read.parquet(f"{tmp_path}/spoilt/samples")
    assert kept.count() == spoilt.count() - len(found) and kept.columns == samples.columns
