"""Language identification: a multinomial naive Bayes model fitted in Spark.

Features of a text are its lower-cased, accent-folded words (``w:word``)
and the character trigrams of each space-padded word (``c:abc``); trigrams
let unseen or misspelled words still vote. Fitting is a ``groupBy`` count
per (language, feature); the model is a table with one row per feature.

Scoring explodes a text's features, joins them to the model (a broadcast
hash join if the model is counted and found small) and sums per text. The scores use the identity

    log P(L) + sum_f c_f log((n_fL + a) / (N_L + a V))
      = prior_L + K * base_L + sum_{f seen with L} c_f * log((n_fL + a) / a)

where K counts the text's known feature occurrences, so only features seen
with a language carry a weight for it. Weights are stored as integers
(millionths of a nat), which makes the sums exact and the result
independent of partitioning and order. The highest score wins; a tie goes
to the lowest language code. Texts without letters, or without any known
feature, are ``unknown``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import strip_ws
from threadlens.operators.util import broadcast_if_small, materialize

UNKNOWN = "unknown"
SCALE = 1_000_000
ALPHA = 0.5
# Nats by which a text of one or two words must speak against its label.
SHORT_MARGIN = 10.0

# Accented Latin letters folded to their base letter before featurizing, so
# that 'está' and 'esta' (or a decomposed 'é') share features.
ACCENTED = "àáâãäåāçćčèéêëēęìíîïīłñńòóôõöøōśšùúûüūýÿźžż"
FOLDED = "aaaaaaa" "ccc" "eeeeee" "iiiii" "l" "nn" "ooooooo" "ss" "uuuuu" "yy" "zzz"


def normalized_text(col: Column) -> Column:
    folded = F.translate(F.lower(col), ACCENTED, FOLDED)
    return F.regexp_replace(folded, r"\p{M}", "")


def words(col: Column) -> Column:
    """Lower-cased, accent-folded letter runs of a raw text."""
    return F.regexp_extract_all(normalized_text(col), F.lit(r"\p{L}+"), 0)


def word_trigrams(w: Column) -> Column:
    """Character trigram features of one space-padded word."""
    padded = F.concat(F.lit(" "), w, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 2),
                       lambda i: F.concat(F.lit("c:"), F.substring(padded, i, 3)))


def word_features(w: Column) -> Column:
    """All features one word occurrence contributes: itself and its trigrams."""
    return F.concat(F.array(F.concat(F.lit("w:"), w)), word_trigrams(w))


def features(col: Column) -> Column:
    """Array of word and padded-trigram features of a raw text."""
    return F.flatten(F.transform(words(col), word_features))


def clean_code(col: Column) -> Column:
    """Language labels as codes: trimmed and lower-cased; blank becomes null."""
    code = F.lower(strip_ws(col))
    return F.when(code != "", code)


@dataclass
class LanguageModel:
    """Fitted model: ``weights`` (feature, lang, w) and per-language constants.

    ``words`` holds, for every word seen in fitting, the summed weights of
    all features one occurrence of it contributes (the word and its
    trigrams) and how many of them are known; it is derived from
    ``weights`` and only saves work at scoring time.
    """

    weights: DataFrame
    langs: list[tuple[str, int, int]]  # (lang, prior, base), sorted by lang
    words: DataFrame | None = None
    wide: DataFrame | None = None      # feature -> weight per language, pivoted

    def lookup_tables(self) -> tuple[DataFrame, DataFrame]:
        """The (size-checked) word and feature tables, built once per model."""
        if self.words is None:
            self.wide = broadcast_if_small(materialize(_wide_weights(self)))
            self.words = broadcast_if_small(materialize(word_table(self)))
        return self.words, self.wide

    def constants_frame(self) -> DataFrame:
        spark = self.weights.sparkSession
        return spark.createDataFrame(self.langs, "lang string, prior long, base long")


def fit_language_model(samples: DataFrame, text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Fit on labelled samples (null or blank labels are skipped)."""
    labelled = (samples.select(clean_code(F.col(lang_col)).alias("lang"), F.col(text_col).alias("text"))
                .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    counts = (labelled.select("lang", F.explode(features(F.col("text"))).alias("f"))
              .groupBy("lang", "f").agg(F.count(F.lit(1)).alias("n")))
    kept = materialize(counts)
    docs = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    totals = kept.groupBy("lang").agg(F.sum("n").alias("n_total"))
    # The per-language constants are a handful of numbers, one row per label.
    stats = {r["lang"]: (r["docs"], r["n_total"]) for r in
             docs.join(totals, "lang", "inner").collect()}
    vocab = kept.select("f").distinct().count()
    n_docs = sum(d for d, _ in stats.values())
    langs = sorted(
        (lang, round(SCALE * math.log(d / n_docs)),
         round(SCALE * math.log(ALPHA / (n_total + ALPHA * vocab))))
        for lang, (d, n_total) in stats.items())
    weights = kept.select("f", "lang", F.round(
        F.lit(SCALE) * F.log((F.col("n") + F.lit(ALPHA)) / F.lit(ALPHA))).cast("long").alias("w"))
    return LanguageModel(weights=weights, langs=langs)


def word_table(model: LanguageModel) -> DataFrame:
    """Per fitted word: ``_k`` known features and summed weights ``_w<i>`` per language."""
    codes = [code for code, _, _ in model.langs]
    wide = _wide_weights(model)
    seen = (model.weights.where(F.col("f").startswith("w:"))
            .select(F.substring("f", 3, 1 << 20).alias("_word")).distinct())
    parts = seen.select("_word", F.explode(word_features(F.col("_word"))).alias("_feat"))
    joined = parts.join(broadcast_if_small(wide), parts["_feat"] == wide["_f"], "inner")
    return joined.groupBy("_word").agg(
        F.count(F.lit(1)).alias("_k"),
        *[F.coalesce(F.sum(f"_w{i}"), F.lit(0)).cast("long").alias(f"_w{i}") for i in range(len(codes))])


def save_language_model(model: LanguageModel, path: str) -> None:
    model.weights.write.mode("overwrite").parquet(f"{path}/weights")
    model.constants_frame().write.mode("overwrite").parquet(f"{path}/constants")


def load_language_model(spark, path: str) -> LanguageModel:
    consts = spark.read.parquet(f"{path}/constants").orderBy("lang").collect()
    return LanguageModel(weights=spark.read.parquet(f"{path}/weights"),
                         langs=[(r["lang"], r["prior"], r["base"]) for r in consts])


def _wide_weights(model: LanguageModel) -> DataFrame:
    codes = [code for code, _, _ in model.langs]
    wide = (model.weights.groupBy("f").pivot("lang", codes).agg(F.first("w")))
    return wide.select(F.col("f").alias("_f"),
                       *[F.col(f"`{c}`").alias(f"_w{i}") for i, c in enumerate(codes)])


def text_languages(df: DataFrame, model: LanguageModel, text_col: str, key: list[str],
                   out_col: str = "lang", scores_col: str | None = None) -> DataFrame:
    """``key`` and ``out_col``, the detected code (or ``unknown``) of ``text_col``; null for a null text.

    ``scores_col``, if named, is added too: a map from every language of the model
    to the text's score, in nats.

    Rows must be unique by ``key``. Only ``key`` and one word per row travel
    through the explode: a word seen in fitting takes its precomputed score
    from the word table, and only unseen words are split into trigrams.
    Partial aggregation collapses a row's words to one row of sums before
    any shuffle, and there is none if ``df`` is partitioned by a subset of ``key``.
    """
    codes = [code for code, _, _ in model.langs]
    if not codes:
        empty = {scores_col: F.create_map().cast("map<string,double>")} if scores_col else {}
        return df.select(*key, F.when(F.col(text_col).isNotNull(), F.lit(UNKNOWN)).alias(out_col),
                         *[value.alias(name) for name, value in empty.items()])
    n = len(codes)
    table, wide = model.lookup_tables()
    trigram_weights = wide.select("_f", *[F.col(f"_w{i}").alias(f"_t{i}") for i in range(n)])
    # A text without words keeps one row, with a null word.
    occurrences = df.select(*key, F.col(text_col).isNotNull().alias("_text"), F.explode_outer(words(F.col(text_col))).alias("_word"))
    looked_up = occurrences.join(table, "_word", "left")
    # Known words keep one row with their precomputed sums; an unseen word
    # becomes one row per trigram, scored by the trigram weights.
    pieces = looked_up.select(
        *key, "_text", "_k", *[f"_w{i}" for i in range(n)],
        F.explode_outer(F.when(F.col("_k").isNull(), word_trigrams(F.col("_word")))).alias("_feat"))
    scored_pieces = pieces.join(trigram_weights, pieces["_feat"] == trigram_weights["_f"], "left")
    sums = scored_pieces.groupBy(*key, "_text").agg(
        F.sum(F.coalesce(F.col("_k"), F.when(F.col("_f").isNotNull(), F.lit(1)))).alias("_known"),
        *[F.sum(F.coalesce(F.col(f"_w{i}"), F.col(f"_t{i}"))).alias(f"_s{i}") for i in range(n)])
    count = F.coalesce(F.col("_known"), F.lit(0))
    scores = F.array(*[
        F.lit(prior) + count * F.lit(base) + F.coalesce(F.col(f"_s{i}"), F.lit(0))
        for i, (_, prior, base) in enumerate(model.langs)])
    best = F.element_at(F.array(*[F.lit(c) for c in codes]),
                        F.array_position(scores, F.array_max(scores)).cast("int"))
    nats = F.map_from_arrays(F.array(*[F.lit(c) for c in codes]), F.transform(scores, lambda s: s / SCALE))
    return sums.select(*key, F.when(F.col("_text"), F.when(count > 0, best).otherwise(F.lit(UNKNOWN))).alias(out_col),
                       *([nats.alias(scores_col)] if scores_col else []))


def detect_language(df: DataFrame, model: LanguageModel, text_col: str, key: list[str],
                    out_col: str = "lang", scores_col: str | None = None) -> DataFrame:
    """Add what :func:`text_languages` finds to the rows, which must be unique by ``key``; null texts are ``unknown``."""
    found = text_languages(df, model, text_col, key, out_col, scores_col)
    added = [scores_col] if scores_col else []
    return df.join(found, key, "left").select(*df.columns, F.coalesce(out_col, F.lit(UNKNOWN)).alias(out_col), *added)


def doubtful_samples(samples: DataFrame, folds: int = 5, least_words: int = 3, short_margin: float = SHORT_MARGIN) -> DataFrame:
    """Labelled samples whose text is in another language than their label: ``sample_id``, ``lang``, ``likely_lang``.

    Every sample is judged by a model fitted on the other folds, so no label
    speaks for itself. Texts of fewer than ``least_words`` words must score at
    least ``short_margin`` nats better in the other language. Labels are compared as
    cleaned codes; texts without letters and rows without a label are never listed.
    """
    labelled = samples.select("sample_id", clean_code(F.col("lang")).alias("label"), "text").where("label IS NOT NULL AND text IS NOT NULL")
    fold = F.pmod(F.xxhash64("sample_id"), F.lit(folds))
    judged = reduce(DataFrame.unionByName, [
        detect_language(labelled.where(fold == i), fit_language_model(labelled.where(fold != i), lang_col="label"), "text",
                        ["sample_id"], "likely_lang", "scores") for i in range(folds)])
    ahead = F.element_at("scores", F.col("likely_lang")) - F.coalesce(F.try_element_at("scores", F.col("label")), F.lit(-math.inf))
    n_words = F.size(words(F.col("text")))
    return judged.where((F.col("likely_lang") != UNKNOWN) & (F.col("likely_lang") != F.col("label"))
                        & ((n_words >= least_words) | (ahead >= short_margin))).select(
        "sample_id", F.col("label").alias("lang"), "likely_lang")
