"""Merge the labels of several labelling runs by how far each run can be trusted.

A run has an accuracy per task, and where it errs any other class is equally
likely. Accuracies, class shares and the probability of each label explain one
another, so they are estimated in turns (expectation-maximisation). What a text
contributes depends only on who gave which label. Texts are therefore counted by
that pattern first, and each turn reads the patterns instead of the texts.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.util import materialize

log = logging.getLogger(__name__)

START = 0.7          # accuracy that every run is first taken to have
PRIOR = 4.0          # texts that this first guess counts as, so that a few texts don't decide alone
SETTLED = 1e-5       # largest change of an estimate that ends the turns
MOST_TURNS = 200

Estimates = dict[tuple[str, str], float]


def _lookup(values: Estimates, task: Column, name: Column) -> Column:
    """The estimate for a task and a run or label; both are few, so they travel in the plan."""
    keys = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(n).alias("name")) for t, n in values])
    numbers = F.array(*[F.lit(float(v)) for v in values.values()])
    return F.element_at(numbers, F.array_position(keys, F.struct(task.alias("task"), name.alias("name"))).cast("int"))


def _weighed(patterns: DataFrame, accuracy: Estimates, share: Estimates, classes: dict[str, int]) -> DataFrame:
    """``patterns`` with ``given`` (each given label, its runs and its weight) and ``total``, the weight of all labels.

    Weights are relative to that of a label no run gave, which is its share.
    """
    odds = {(t, run): math.log(a * max(classes[t] - 1, 1) / (1 - a)) for (t, run), a in accuracy.items()}
    task = F.col("task")

    def weight(vote: Column) -> Column:
        trust = F.aggregate(vote["runs"], F.lit(0.0), lambda total, run: total + _lookup(odds, task, run))
        own = _lookup(share, task, vote["label"])
        return F.struct(vote["label"].alias("label"), vote["runs"].alias("runs"), own.alias("share"), (own * F.exp(trust)).alias("weight"))

    weighed = patterns.withColumn("given", F.transform("votes", weight))
    rest = F.greatest(F.aggregate("given", F.lit(1.0), lambda left, v: left - v["share"]), F.lit(0.0))
    return weighed.withColumn("total", F.aggregate("given", rest, lambda total, v: total + v["weight"]))


def merge_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One label per text and task from the ``labels`` of any number of runs.

    ``labels`` has ``comment``, ``task``, ``run`` and ``label``; a null label is a
    missing one, and of several labels a run gives a text the lowest counts.
    Returns the merged labels (``comment``, ``task``, ``label`` and its
    ``probability``; of equally probable ones the lowest) and each run's estimated
    ``accuracy`` (``task``, ``run``). A text without any label gets the most common
    one. A task without any label is left out.
    """
    # Texts move once: all three groupings find a text's labels in one place.
    labels = labels.repartition("comment", "task")
    once = labels.groupBy("comment", "task", F.col("run").cast("string").alias("run")).agg(F.min("label").alias("label"))
    by_label = once.groupBy("comment", "task", "label").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    vote = F.when(F.col("label").isNotNull(), F.struct("label", "runs"))
    texts = materialize(by_label.groupBy("comment", "task").agg(F.array_sort(F.collect_list(vote)).alias("votes")))
    patterns = materialize(texts.groupBy("task", "votes").agg(F.count("*").alias("n")))
    seen = patterns.select("task", "n", F.inline("votes"))
    given = seen.groupBy("task", "label").agg(F.sum(F.col("n") * F.size("runs")).alias("n")).collect()
    runs = seen.select("task", F.explode("runs").alias("run")).distinct().collect()
    totals: dict[str, int] = {}
    classes: dict[str, int] = {}
    for row in given:
        totals[row["task"]] = totals.get(row["task"], 0) + row["n"]
        classes[row["task"]] = classes.get(row["task"], 0) + 1
    share = {(r["task"], r["label"]): r["n"] / totals[r["task"]] for r in sorted(given)}
    accuracy = {(r["task"], r["run"]): START for r in sorted(runs)}
    spark = labels.sparkSession
    if not share:
        return (texts.select("comment", "task", F.lit(None).cast("string").alias("label"), F.lit(0.0).alias("probability")).limit(0),
                spark.createDataFrame([], "task string, run string, accuracy double"))
    for turn in range(MOST_TURNS):
        # Per run: the texts it is right in, and those it labels. Per label: its texts if given, and what it gets elsewhere.
        chance = lambda v: F.col("n") * v["weight"] / F.col("total")
        facts = F.concat(
            F.flatten(F.transform("given", lambda v: F.transform(v["runs"], lambda run: F.struct(
                F.lit("run").alias("kind"), run.alias("name"), chance(v).alias("a"), F.col("n").cast("double").alias("b"))))),
            F.transform("given", lambda v: F.struct(F.lit("label").alias("kind"), v["label"].alias("name"), chance(v).alias("a"),
                                                    (F.col("n") / F.col("total")).alias("b"))),
            F.array(F.struct(F.lit("all").alias("kind"), F.lit("").alias("name"), F.col("n").cast("double").alias("a"),
                             (F.col("n") / F.col("total")).alias("b"))))
        sums = {(r["task"], r["kind"], r["name"]): (r["a"], r["b"]) for r in
                _weighed(patterns.where(F.col("task").isin(list(classes))), accuracy, share, classes)
                .select("task", F.inline(facts)).groupBy("task", "kind", "name").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).collect()}
        now = {(t, run): (sums[t, "run", run][0] + PRIOR * START) / (sums[t, "run", run][1] + PRIOR) for t, run in accuracy}
        shares = {(t, label): (sums[t, "label", label][0] + old * (sums[t, "all", ""][1] - sums[t, "label", label][1]) + PRIOR / classes[t])
                  / (sums[t, "all", ""][0] + PRIOR) for (t, label), old in share.items()}
        change = max(abs(now[key] - accuracy[key]) for key in now)
        accuracy, share = now, shares
        if change < SETTLED:
            break
    log.info("labels merged after %d turns; accuracy by task and run: %s", turn + 1, accuracy)
    common = {t: max((s, label) for (task, label), s in share.items() if task == t) for t in classes}
    usual = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(label).alias("label"), F.lit(float(s)).alias("weight"))
                      for t, (s, label) in common.items()])
    # The most common label counts too where no run gave it.
    others = F.filter(usual, lambda u: (u["task"] == F.col("task")) & ~F.exists("given", lambda v: v["label"] == u["label"]))
    options = F.concat(F.transform("given", lambda v: F.struct((-v["weight"]).alias("weight"), v["label"].alias("label"))),
                       F.transform(others, lambda u: F.struct((-u["weight"]).alias("weight"), u["label"].alias("label"))))
    decided = _weighed(patterns.where(F.col("task").isin(list(classes))), accuracy, share, classes).select(
        "task", "votes", F.array_min(options).alias("best"), "total")
    merged = texts.join(materialize(decided), ["task", "votes"]).select(
        "comment", "task", "best.label", (-F.col("best.weight") / F.col("total")).alias("probability"))
    return merged, spark.createDataFrame([(*key, value) for key, value in accuracy.items()], "task string, run string, accuracy double")
