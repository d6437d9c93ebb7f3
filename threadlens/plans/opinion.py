"""Jobs on labelled comments: the mood by month, and a light classifier that learns the labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.functions.text import demojize
from threadlens.functions.timestamps import parse_published_at
from threadlens.operators import labeling as lab
from threadlens.operators import student
from threadlens.operators.stores import dedup_store
from threadlens.operators.util import materialize
from threadlens.plans.label import scored_texts, weight_model
from threadlens.sources.tables import Tables

log = logging.getLogger(__name__)


def opinion_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month and theme: comments, their share of the month, mean stars and main emotion.

    Copies of a stored record count once. ``stars_change`` compares with the calendar
    month before. Comments without a readable time form the month null, which has no
    month before it.
    """
    t = Tables(spark, root)
    model = weight_model(spark, root)
    stored = dedup_store(t.comment_store.where(F.col("comment").isNotNull()))
    # Accepted times are all in UTC, so their text starts with the UTC month.
    month = F.when(parse_published_at(F.col("publishedAt")).isNotNull(), F.substring("publishedAt", 1, 7))
    texts = demojize(stored.select("comment", month.alias("month")), "comment", t.emoji_names)
    counts = lab.score(texts, model, "comment").groupBy(
        "month", lab.theme_name(lab.theme_prob_idx(model)).alias("theme"),
        lab.argmax(model.logits("emotion")).alias("emotion_idx")).agg(
        F.count("*").alias("n"), F.sum(lab.argmax(model.logits("sentiment")) + 1).alias("stars"))
    per_theme = counts.groupBy("month", "theme").agg(
        F.sum("n").alias("comments"), (F.sum("stars") / F.sum("n")).alias("stars"),
        F.max_by("emotion_idx", F.struct("n", -F.col("emotion_idx"))).alias("emotion_idx"))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    month_before = Window.partitionBy("theme").orderBy("number").rangeBetween(-1, -1)
    return per_theme.withColumn("number", number).select(
        "month", "theme", "comments",
        (F.col("comments") / F.sum("comments").over(Window.partitionBy("month"))).alias("share"), "stars",
        F.when(F.col("month").isNotNull(), F.col("stars") - F.first("stars").over(month_before)).alias("stars_change"),
        lab.class_name(model, "emotion", F.col("emotion_idx")).alias("emotion"))


def weak_label_student(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Teach a light classifier the weak labels; judge each text by one that didn't learn from it.

    Under ``out_dir``: ``student``, fitted on all texts for :func:`label_with_student`, and
    ``agreement``, the share of texts per task on which student and weak label agree.
    """
    out_dir = out_dir or new_run_dir(spark, "weak_label_student")
    scored, model = scored_texts(spark, root)
    texts = materialize(scored.select("comment", *[lab.argmax(model.logits(task)).alias(task) for task in lab.CLASSIFIERS],
                                      lab.theme_prob_idx(model).alias("theme")))
    judged, students = student.cross_fit(texts, "comment", model.classes | {"theme": lab.THEMES})
    students.where("fold = -1").write.parquet(f"{out_dir}/student")
    judged.write.parquet(f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    agree = F.avg((F.col("weak_label") == F.col("student_label")).cast("int"))
    judged.groupBy("task").agg(F.count("*").alias("texts"), agree.alias("agreement")).write.parquet(f"{out_dir}/agreement")
    log.info("student and weak labels agree: %s", spark.read.parquet(f"{out_dir}/agreement").collect())
    return judged


def label_with_student(spark: SparkSession, root: str, comments: DataFrame, out_dir: str) -> DataFrame:
    """Labels of new comments by the student that :func:`weak_label_student` wrote to ``out_dir``.

    Gives each distinct emoji-normalized text of ``comments`` and each task the label
    and its probability.
    """
    classes = weight_model(spark, root).classes | {"theme": lab.THEMES}
    texts = demojize(comments.where(F.col("comment").isNotNull()), "comment", Tables(spark, root).emoji_names)
    return student.judge(texts.select("comment").distinct(), "comment", spark.read.parquet(f"{out_dir}/student"), F.lit(-1), classes)
