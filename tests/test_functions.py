"""Column helpers: white space, tokens, emoji, scores, percentages, timestamps."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from threadlens.functions.scores import argmax, entailment_prob, percent_text, softmax
from threadlens.functions.text import demojize, strip_ws, tokens
from threadlens.functions.timestamps import parse_published_at


def test_strip_ws_matches_python_strip(spark):
    samples = [" a ", "\tb\r", " c ", "d\u000b", "\x1ce\x1f", "  ", "", "in ner", "​z"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


def test_tokens_are_lowercase_word_runs(spark):
    df = spark.createDataFrame([("Hello, WORLD_1 :thumb_up: x2!",), ("",), ("!!",)], "s string")
    got = [r[0] for r in df.select(tokens(F.col("s"))).collect()]
    assert got == [["hello", "world_1", "thumb_up", "x2"], [], []]


def test_demojize_whole_clusters_only(spark):
    emoji = spark.createDataFrame(
        [("\U0001F44D", "thumbs_up"), ("\U0001F44D\U0001F3FD", "thumbs_up_medium_skin_tone"),
         ("\U0001F525", "fire"), ("\U0001F1EB\U0001F1F7", "flag_fr"),
         ("\U0001F468‍\U0001F4BB", "technologist")], "cluster string, name string")
    cases = {
        "nice \U0001F44D": "nice :thumbs_up:",
        "\U0001F44D\U0001F3FD\U0001F525\U0001F525": ":thumbs_up_medium_skin_tone::fire::fire:",
        "café": "café",
        "": "",
        "\U0001F44D\U0001F3FF": "\U0001F44D\U0001F3FF",
        "\U0001F1EB\U0001F1F7\U0001F1E7\U0001F1F7": ":flag_fr:\U0001F1E7\U0001F1F7",
        "\U0001F468‍\U0001F4BB!": ":technologist:!",
        "\U0001F60A plain": "\U0001F60A plain",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["n"] for r in demojize(df, "t", emoji, "n").collect()}
    assert got == cases


def test_softmax_no_overflow_and_argmax_first(spark):
    df = spark.createDataFrame([([1000, 1000],), ([1, 3, 3],), ([-5, 0, 2],)], "a array<long>")
    rows = df.select(softmax(F.col("a")).alias("p"), argmax(F.col("a")).alias("i")).collect()
    assert rows[0]["p"] == [0.5, 0.5]
    assert rows[1]["i"] == 1
    assert abs(sum(rows[2]["p"]) - 1) < 1e-12 and rows[2]["i"] == 2


def test_entailment_prob_is_within_pair(spark):
    df = spark.createDataFrame([(5, 6), (1, 0), (-800, 900)], "l0 long, l1 long")
    got = [r[0] for r in df.select(entailment_prob(F.col("l0"), F.col("l1"))).collect()]
    assert abs(got[0] - 1 / (1 + math.e)) < 1e-12
    assert abs(got[1] - 1 / (1 + math.exp(-1))) < 1e-12
    assert got[2] == 0.0


def test_percent_text_rounds_half_up(spark):
    df = spark.createDataFrame([(3, 7), (1, 1), (1, 32), (1, 4000), (0, 5)], "n long, t long")
    got = [r[0] for r in df.select(percent_text(F.col("n"), F.col("t"))).collect()]
    assert got == ["42.86%", "100.00%", "3.13%", "0.03%", "0.00%"]


def test_published_at_forms(spark):
    cases = {
        "2024-01-12T20:06:22Z": dt.datetime(2024, 1, 12, 20, 6, 22),
        "2024-01-12T20:06:22.5+00:00": dt.datetime(2024, 1, 12, 20, 6, 22, 500000),
        "2024-01-12 20:06:22": dt.datetime(2024, 1, 12, 20, 6, 22),
        "2024-01-12 20:06:22Z": dt.datetime(2024, 1, 12, 20, 6, 22),
        "2024-01-12T20:06:22": None,
        "2024-01-12": None,
        "not a date": None,
        "2024-02-30T00:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["ts"] for r in df.select("s", parse_published_at(F.col("s")).alias("ts")).collect()}
    assert got.pop(None) is None
    assert got == cases
