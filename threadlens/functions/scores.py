"""Score helpers over arrays of logits: softmax, arg-max, entailment, percent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, also where ``then`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), then), 0)


def softmax(logits: Column) -> Column:
    """Probabilities from an array of logits without overflow (max subtracted first)."""
    exps = _once(F.array_max(logits), lambda top: F.transform(logits, lambda x: F.exp(x.cast("double") - top)))
    return _once(exps, lambda e: _once(F.aggregate(e, F.lit(0.0), lambda total, x: total + x),
                                       lambda total: F.transform(e, lambda x: x / total)))


def argmax(values: Column) -> Column:
    """0-based index of the largest element; the first index wins a tie.

    ``array_position`` returns the first occurrence of the maximum, which is
    the lowest index among equal maxima. Callers must reject NaN beforehand.
    """
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def entailment_prob(l0: Column, l1: Column) -> Column:
    """exp(l0) / (exp(l0) + exp(l1)) computed as 1 / (1 + exp(l1 - l0))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp((l1 - l0).cast("double")))


def percent_text(n: Column, total: Column) -> Column:
    """n / total as a two-decimal percentage string, rounded half up.

    Integer arithmetic on hundredths of a percent: b = floor((20000 n +
    total) / (2 total)), printed as b div 100, '.', b mod 100 on two digits.
    """
    b = F.floor((F.lit(20000) * n + total) / (F.lit(2) * total)).cast("long")
    return F.format_string("%d.%02d%%", F.floor(b / 100).cast("long"), b % 100)
