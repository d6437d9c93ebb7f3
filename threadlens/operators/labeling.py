"""Weak labelling with linear weight-table models.

A model is a table (task, token, label_idx, class_idx, weight): for the
classifiers (sentiment, emotion, intention) logit(c) is the bias weight of c
(token null) plus the weights of the text's tokens for c; for the zero-shot
theme task every candidate label i has a pair of logits (entailment class 0
and its opposite class 1) built the same way.

All tasks are scored in one pass. The table is pivoted to one row per token
holding every (task, label, class) slot; texts are exploded into tokens (plus
a bias marker), joined to that small table by a broadcast hash join and
summed per text. Only one row per text crosses the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.scores import argmax, entailment_prob, softmax
from threadlens.functions.text import tokens
from threadlens.operators.util import materialize

# The zero-shot candidate themes, in index (and tie-break) order.
THEMES = ["Gaming", "Music", "Movies", "TV Shows", "Education", "Technology", "DIY", "Art",
          "Sports", "Comedy", "Vlogs", "Food", "Beauty", "Health", "News", "Animals",
          "Science", "Motivation", "Travel", "Unboxing"]
CLASSIFIERS = ["sentiment", "emotion", "intention"]
TASKS = CLASSIFIERS + ["theme"]
# Stands for the bias row in the exploded token list; a real token is a run
# of letters, numbers and underscores, so it can never equal this marker.
BIAS = "\u0000bias"


@dataclass
class WeightModel:
    table: DataFrame                 # token, s0..s{n-1}: one row per token
    classes: dict[str, list[str]]    # classifier task -> class names by index
    slots: dict[tuple, int]          # (task, label_idx, class_idx) -> slot

    def slot(self, task: str, class_idx: int, label_idx: int | None = None) -> Column:
        i = self.slots.get((task, label_idx, class_idx))
        return F.lit(0).cast("long") if i is None else F.coalesce(F.col(f"_s{i}"), F.lit(0).cast("long"))

    def logits(self, task: str) -> Column:
        """Array of a classifier's logits by class index."""
        return F.array(*[self.slot(task, c) for c in range(len(self.classes[task]))])

    def theme_logits(self, cls: int) -> Column:
        """Array over the 20 themes of the class-``cls`` pair logit."""
        return F.array(*[self.slot("theme", cls, i) for i in range(len(THEMES))])


def weight_model(model_weights: DataFrame, class_names: DataFrame) -> WeightModel:
    """Build the pivoted model from the weight and class-name tables.

    Callers hint the token table for broadcast after checking its size
    (the job helpers do); unhinted, adaptive execution decides at run time.

    Class names and the set of (task, label, class) slots are a few dozen
    rows of lookup data; they fix the plan's column layout.
    """
    # Rows repeating a weight's key are copies of it and count once.
    model_weights = model_weights.dropDuplicates(["task", "token", "label_idx", "class_idx"])
    names = class_names.where(F.col("task").isin(CLASSIFIERS)).collect()
    used = (model_weights.where(F.col("task").isin(TASKS))
            .select("task", F.when(F.col("task") == "theme", F.col("label_idx")).alias("label_idx"),
                    "class_idx").distinct().collect())
    classes: dict[str, list[str]] = {}
    for task in CLASSIFIERS:
        by_idx = {r["class_idx"]: r["class_name"] for r in names if r["task"] == task}
        n = max([*by_idx, *[r["class_idx"] for r in used if r["task"] == task], -1]) + 1
        classes[task] = [by_idx.get(i) for i in range(n)]
    layout = sorted({(r["task"], r["label_idx"], r["class_idx"]) for r in used},
                    key=lambda t: (t[0], -1 if t[1] is None else t[1], t[2]))
    slots = {t: i for i, t in enumerate(layout)}
    keyed = model_weights.where(F.col("task").isin(TASKS)).select(
        F.coalesce("token", F.lit(BIAS)).alias("_tok"),
        F.concat_ws("|", "task", F.when(F.col("task") == "theme", F.col("label_idx")).cast("string"),
                    F.col("class_idx").cast("string")).alias("_slot"),
        "weight")
    slot_names = ["|".join(str(x) for x in t if x is not None) for t in layout]
    wide = keyed.groupBy("_tok").pivot("_slot", slot_names).agg(F.sum("weight"))
    table = wide.select("_tok", *[F.col(f"`{n}`").alias(f"_s{i}") for i, n in enumerate(slot_names)])
    return WeightModel(table=table, classes=classes, slots=slots)


def score(df: DataFrame, model: WeightModel, text_col: str, distinct: bool = False,
          columns: list[Column] | None = None) -> DataFrame:
    """Add the slot sums ``_s*`` of each row's text (any rows, repeats allowed).

    With ``columns``, these are worked out from a text's sums and added in their
    place, so that the sums themselves are neither written nor joined.

    Labels depend on the text alone, so texts are keyed by their SHA-256 and
    only (key, token) pairs go through the explode and the model join. Every
    row contributes exactly one bias marker, so the number of rows sharing a
    text is counted in the same aggregation and divides the (integer) sums:
    repeated texts are scored once without a separate distinct step. The
    per-text sums are written and then joined back to the rows on the key:
    Spark splits the rows of a very common text over tasks only if both sides
    of the join come straight from a shuffle. Callers whose texts are ``distinct``
    have no common text, and spare that write.
    """
    keyed = df.withColumn("_tid", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    toks = F.concat(F.array(F.lit(BIAS)), F.coalesce(tokens(F.col(text_col)), F.array()))
    exploded = keyed.select("_tid", F.explode(toks).alias("_t"))
    table = model.table
    joined = exploded.join(table, exploded["_t"] == table["_tok"], "left")
    n_slots = len(model.slots)
    sums = joined.groupBy("_tid").agg(
        F.sum((F.col("_t") == F.lit(BIAS)).cast("long")).alias("_copies"),
        *[F.coalesce(F.sum(f"_s{i}"), F.lit(0)).alias(f"_s{i}") for i in range(n_slots)])
    per_text = sums.select("_tid", *[F.expr(f"_s{i} div _copies").alias(f"_s{i}") for i in range(n_slots)])
    if columns:
        per_text = per_text.select("_tid", *columns)
    return keyed.join(per_text if distinct else materialize(per_text), "_tid", "inner").drop("_tid")


def class_name(model: WeightModel, task: str, idx: Column) -> Column:
    names = F.array(*[F.lit(n) for n in model.classes[task]])
    return F.element_at(names, idx + 1)


def theme_name(idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in THEMES]), idx + 1)


def theme_probs(model: WeightModel) -> Column:
    """Per-theme entailment probability, each within its own pair."""
    return F.zip_with(model.theme_logits(0), model.theme_logits(1),
                      lambda a, b: entailment_prob(a, b))


def theme_prob_idx(model: WeightModel) -> Column:
    """Theme index with the largest entailment probability (lowest on ties)."""
    return argmax(theme_probs(model))


def label_columns(model: WeightModel) -> list[Column]:
    """sentiment, emotion, intention and theme names from scored rows."""
    cols = [class_name(model, t, argmax(model.logits(t))).alias(t) for t in CLASSIFIERS]
    return cols + [theme_name(theme_prob_idx(model)).alias("theme")]


def drop_slots(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_s")])


def softmax_rows(scored: DataFrame, model: WeightModel) -> DataFrame:
    """(comment, task, class_idx, logit, prob) for every classifier class."""
    per_task = F.array(*[F.struct(F.lit(t).alias("task"), model.logits(t).alias("logits"))
                         for t in CLASSIFIERS])
    rows = scored.select("comment", F.explode(per_task).alias("t"))
    rows = rows.select("comment", F.col("t.task").alias("task"),
                       F.arrays_zip(F.col("t.logits").alias("logit"),
                                    softmax(F.col("t.logits")).alias("prob")).alias("z"))
    return rows.select("comment", "task", F.posexplode("z").alias("class_idx", "c")).select(
        "comment", "task", F.col("class_idx").cast("int"),
        F.col("c.logit").cast("long").alias("logit"), F.col("c.prob").alias("prob"))


def theme_pair_rows(scored: DataFrame, model: WeightModel) -> DataFrame:
    """(comment, label_idx, label, l0, l1, p_entail, p_other) for all 20 pairs."""
    z = F.arrays_zip(F.array(*[F.lit(t) for t in THEMES]).alias("label"),
                     model.theme_logits(0).alias("l0"), model.theme_logits(1).alias("l1"))
    rows = scored.select("comment", F.posexplode(z).alias("label_idx", "p"))
    p = entailment_prob(F.col("p.l0"), F.col("p.l1"))
    return rows.select("comment", F.col("label_idx").cast("int"), F.col("p.label").alias("label"),
                       F.col("p.l0").cast("long").alias("l0"), F.col("p.l1").cast("long").alias("l1"),
                       p.alias("p_entail"), (F.lit(1.0) - p).alias("p_other"))
