"""Broadcasts follow measured sizes, and the rows of one very common text are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators.labeling import score, weight_model
from threadlens.operators.util import broadcast_if_small
from threadlens.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_broadcast_is_decided_by_bytes(spark):
    few_long = spark.range(10).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    many_short = spark.range(1000).select("id", F.lit(None).cast("string").alias("text"))
    assert "strategy=broadcast" not in _plan(broadcast_if_small(few_long, 90_000))
    assert "strategy=broadcast" in _plan(broadcast_if_small(many_short, 90_000))
    assert "strategy=broadcast" in _plan(broadcast_if_small(few_long.limit(0), 0))


def test_a_common_text_is_split(spark, sf0001):
    # Limits that call a partition of this small table large.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "100",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    t = Tables(spark, sf0001)
    model = weight_model(t.model_weights, t.class_names)
    # Comments made up for this test: every second one is the same.
    rows = spark.range(0, 40_000, 1, 8).select(
        "id", F.when(F.col("id") % 2 == 0, "first").otherwise(F.concat(F.lit("great video "), "id")).alias("comment"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        scored = score(rows, model, "comment")
        assert len(scored.collect()) == 40_000
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
