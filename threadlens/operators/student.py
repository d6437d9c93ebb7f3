"""Light text classifiers that learn the labels of a heavier labeller.

A student is a table of integer word weights, which are summed over a text's words.
It comes from multinomial logistic regression: texts are dealt into blocks that fit a
task, each block is fitted on its own, and the weights of all blocks are averaged, so
all texts count and no task holds more than a block. Weights are whole thousandths,
which makes their sums, and so the labels, the same in every run.

To judge texts that already have a label, texts are also dealt into folds by their
lower-cased form. Each fold is judged by a student of the other folds: texts that
differ only in case never judge each other. With enough texts a block lies within one
fold, so it is fitted once and its weights serve the students of all other folds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.scores import argmax, softmax
from threadlens.functions.text import tokens
from threadlens.operators.labeling import BIAS
from threadlens.operators.util import broadcast_if_small, materialize

FOLDS = 5
BLOCK = 20_000     # texts fitted together
COMMON = 256       # words of a block that are held as columns of a full matrix
STEPS, RATE = 150, 0.1
UNIT = 1000        # whole weights per unit of a logit


def fit_block(texts: pd.Series, labels: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Words and their weights for all classes, from token lists and one class index per task.

    ``sizes`` are the tasks' numbers of classes, whose columns lie next to each other.
    Every text needs at least one token. Steps follow the gradient, scaled by its recent size.
    """
    lengths = texts.map(len).to_numpy()
    word, words = pd.factorize(np.concatenate(texts.to_list()).astype(object), sort=True)
    text = np.repeat(np.arange(len(texts)), lengths)
    # A few words make up most of a text. They are counted in a full matrix, the others are listed.
    common = np.argsort(-np.bincount(word), kind="stable")[:COMMON]
    column = np.full(len(words), -1)
    column[common] = np.arange(len(common))
    rare = column[word] < 0
    counts = np.zeros((len(texts), len(common)), np.float32)
    np.add.at(counts, (text[~rare], column[word[~rare]]), 1)
    text, word = text[rare], word[rare]
    rare_texts, text_starts = np.unique(text, return_index=True)
    by_word = np.argsort(word, kind="stable")
    rare_words, word_starts = np.unique(word[by_word], return_index=True)
    ends = np.cumsum(sizes)
    right = np.zeros((ends[-1], len(texts)), np.float32)
    for task, end in enumerate(ends):
        right[end - sizes[task] + labels[:, task], np.arange(len(texts))] = 1
    weights = np.zeros((ends[-1], len(words)), np.float32)
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    for _ in range(STEPS):
        chance = weights[:, common] @ counts.T
        if len(word):
            chance[:, rare_texts] += np.add.reduceat(np.take(weights, word, axis=1), text_starts, axis=1)
        for size, end in zip(sizes, ends):
            part = chance[end - size:end]
            part -= part.max(axis=0)
            np.exp(part, out=part)
            part /= part.sum(axis=0)
        error = (chance - right) / len(texts)
        slope = np.zeros_like(weights)
        slope[:, common] = error @ counts
        if len(word):
            slope[:, rare_words] = np.add.reduceat(np.take(error, text[by_word], axis=1), word_starts, axis=1)
        spread = 0.95 * spread + 0.05 * slope * slope
        speed = 0.9 * speed + 0.1 * slope
        weights -= RATE * speed / (np.sqrt(spread) + 1e-6)
    return words, weights.T


def learn(texts: DataFrame, text_col: str, classes: dict[str, list[str]]) -> DataFrame:
    """Students of labelled texts: ``fold`` they didn't learn from (-1: learned from all), ``token``, ``_s*`` weights.

    ``texts`` are distinct, with a class index per task of ``classes`` (task -> class names).
    """
    sizes = [len(names) for names in classes.values()]
    n = texts.count()
    shared = n > FOLDS * BLOCK
    blocks = max(1, round(n / (FOLDS * BLOCK)) if shared else -(-n // BLOCK))  # of each fold or of each student
    fold = fold_of(text_col)
    rows = texts.select(
        (fold if shared else F.explode(_students_beside(fold))).alias("fold"),
        F.pmod(F.xxhash64(text_col), F.lit(blocks)).alias("block"), F.col(text_col).alias("text"),
        F.concat(F.array(F.lit(BIAS)), tokens(F.col(text_col))).alias("tokens"), F.array(*classes).alias("labels"))

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("text")
        words, weights = fit_block(group["tokens"], np.stack(group["labels"]), sizes)
        whole = np.rint(weights * UNIT).astype(np.int64)
        return pd.DataFrame({"fold": key[0], "token": words} | {f"_s{i}": whole[:, i] for i in range(whole.shape[1])})

    slots = [f"_s{i}" for i in range(sum(sizes))]
    # Fitting takes long for its few bytes: with spare partitions, few tasks get more than one block.
    dealt = rows.repartition(4 * blocks * (FOLDS + 1), "fold", "block")
    fitted = dealt.groupBy("fold", "block").applyInPandas(fit, "fold int, token string, " + ", ".join(f"{s} long" for s in slots))
    sums = [F.sum(s).alias(s) for s in slots]
    students = fitted.groupBy("fold", "token").agg(*sums)
    if shared:
        students = (students.select(F.explode(_students_beside(F.col("fold"))).alias("fold"), "token", *slots)
                    .groupBy("fold", "token").agg(*sums))
    folds = f"IF(fold = -1, {FOLDS}, {FOLDS - 1})" if shared else "1"
    return students.select("fold", "token", *[F.expr(f"{s} div ({blocks} * {folds})").alias(s) for s in slots])


def _students_beside(fold: Column) -> Column:
    """The students that learn from texts of ``fold``."""
    return F.filter(F.array(*[F.lit(k) for k in range(-1, FOLDS)]), lambda k: k != fold)


def fold_of(text_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lower(text_col)), F.lit(FOLDS)).cast("int")


def judge(texts: DataFrame, text_col: str, students: DataFrame, fold: Column, classes: dict[str, list[str]]) -> DataFrame:
    """Each distinct text with ``task``, ``student_label`` and ``probability``, by the student of its ``fold``.

    A student that learned nothing finds all classes equally likely and takes the first.
    """
    slots = iter([F.coalesce(F.sum(c), F.lit(0)) for c in students.columns if c.startswith("_s")])
    logits = [F.array(*[next(slots) for _ in names]).alias(f"_{task}") for task, names in classes.items()]
    words = texts.select(text_col, fold.alias("fold"), F.explode(
        F.concat(F.array(F.lit(BIAS)), tokens(F.col(text_col)))).alias("token"))
    scored = words.join(broadcast_if_small(students), ["fold", "token"], "left").groupBy(text_col).agg(*logits)
    tasks = [F.struct(F.lit(task).alias("task"), _named(names, argmax(F.col(f"_{task}"))).alias("student_label"),
                      F.array_max(softmax(F.transform(f"_{task}", lambda x: x / UNIT))).alias("probability"))
             for task, names in classes.items()]
    return scored.select(text_col, F.inline(F.array(*tasks)))


def _named(names: list[str], index: Column) -> Column:
    return F.get(F.array(*[F.lit(n) for n in names]), index)


def cross_fit(texts: DataFrame, text_col: str, classes: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """Each text and task with ``weak_label`` and the judgement of a student that didn't learn from it; all students."""
    students = materialize(learn(texts, text_col, classes))
    weak = texts.select(text_col, F.inline(F.array(*[
        F.struct(F.lit(task).alias("task"), _named(names, F.col(f"`{task}`")).alias("weak_label")) for task, names in classes.items()])))
    judged = judge(texts, text_col, students, fold_of(text_col), classes)
    return weak.join(judged, [text_col, "task"]), students
