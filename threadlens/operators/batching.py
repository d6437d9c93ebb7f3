"""Batches of sequences of similar length, so that little of a batch is padding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.util import materialize


def length_classes(longest: int, padding: float) -> list[int]:
    """Largest lengths of classes in which no sequence is shorter than 1 - ``padding`` times the largest."""
    tops = [longest]
    while tops[-1] > 1:
        shortest = -int(-tops[-1] * (1 - padding) // 1)
        tops.append(min(shortest, tops[-1]) - 1 or 1)
    return sorted(set(tops))


def length_batches(sequences: DataFrame, kind: Column, length: str, batch_tokens: int, padding: float) -> DataFrame:
    """``sequences`` with ``batch_id``; a batch holds one ``kind`` and one class of lengths.

    A batch's number of sequences times its longest one is at most
    ``batch_tokens``, and at most the share ``padding`` of that is padding.
    Sequences are numbered within their class by task and then over the tasks'
    counts, so a very common length is numbered by many tasks. Empty sequences
    count as one token. ``batch_tokens`` must hold the longest sequence.
    """
    size = F.greatest(F.col(length), F.lit(1))
    tops = length_classes(batch_tokens, padding)
    top = F.element_at(F.filter(F.array(*[F.lit(t) for t in tops]), lambda t: t >= size), 1)
    dealt = materialize(sequences.withColumns({"_kind": kind, "_top": top, "_task": F.spark_partition_id(),
                                               "_row": F.monotonically_increasing_id()}))
    group = ["_kind", "_top"]
    counts = dealt.groupBy(*group, "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(*group, "_task").orderBy("_row")) - 1
    in_class = F.floor((F.col("_before") + F.col("_place")) / F.floor(F.lit(batch_tokens) / F.col("_top")))
    # Classes are numbered below this, which leaves the rest of a long for the batches of a class.
    code = F.col("_top") * 2 + F.col("_kind").cast("int")
    return (dealt.withColumn("_place", place).join(materialize(before), [*group, "_task"])
            .withColumn("batch_id", (in_class * (2 * batch_tokens + 2) + code).cast("long"))
            .drop(*group, "_task", "_row", "_place", "_before"))
