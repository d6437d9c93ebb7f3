"""Labelling jobs: stored comments -> sentiment, emotion, intention and theme."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.functions.text import demojize, tokens
from threadlens.operators import labeling as lab
from threadlens.operators.batching import length_batches
from threadlens.operators.stores import append_rows, dedup_store, split_valid
from threadlens.operators.util import broadcast_if_small, materialize
from threadlens.plans.ingest import write_stage_count
from threadlens.schemas import COMMENT_FIELDS, COMMENTS, RESULT_FIELDS, RESULTS
from threadlens.sources.runs import Run, read_published
from threadlens.sources.stores import (read_comment_store, read_json_store, read_result_store,
                                       write_json_lines)
from threadlens.sources.tables import Tables, content_key, table_path

log = logging.getLogger(__name__)

_MODELS: dict[tuple, lab.WeightModel] = {}


def weight_model(spark: SparkSession, root: str) -> lab.WeightModel:
    """The pivoted weight model of the folder, built once per application and input files."""
    t = Tables(spark, root)
    weights, names = t.model_weights, t.class_names
    key = content_key(weights, names)
    if key not in _MODELS:
        model = lab.weight_model(weights, names)
        model.table = broadcast_if_small(materialize(model.table))
        _MODELS[key] = model
    return _MODELS[key]


def texts_to_label(spark: SparkSession, root: str) -> DataFrame:
    """comment_store rows with a non-null comment (repeats kept), as ``comment``."""
    return Tables(spark, root).comment_store.where(F.col("comment").isNotNull()).select("comment")


def normalized_texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct emoji-normalized non-null stored comments, as ``comment``."""
    t = Tables(spark, root)
    norm = demojize(texts_to_label(spark, root), "comment", t.emoji_names)
    return norm.distinct()


def scored_texts(spark: SparkSession, root: str):
    """Distinct normalized texts with all model slot sums; the model too."""
    model = weight_model(spark, root)
    return lab.score(normalized_texts(spark, root), model, "comment", distinct=True), model


# ---- scans, projections and sinks ---------------------------------------------


# Checking SQL (DuckDB): the rows comment_store_scan returns, over the input tables as views.
COMMENT_STORE_SCAN_SQL = "SELECT * FROM comment_store"


def comment_store_scan(spark: SparkSession, root: str) -> DataFrame:
    """The comment store with the fixed seven-field schema, values as stored.

    A store that is missing or cannot be read reads as empty (with a warning).
    """
    return read_comment_store(spark, table_path(root, "comment_store"))


# Checking SQL (DuckDB): the rows result_store_scan returns, over the input tables as views.
RESULT_STORE_SCAN_SQL = "SELECT * FROM label_results"


def result_store_scan(spark: SparkSession, root: str) -> DataFrame:
    """Earlier labelling results with the fixed five-field schema (unreadable: empty)."""
    return read_result_store(spark, table_path(root, "label_results"))


# Checking SQL (DuckDB): the rows comment_text_project returns, over the input tables as views.
COMMENT_TEXT_PROJECT_SQL = "SELECT comment FROM comment_store WHERE comment IS NOT NULL"


def comment_text_project(spark: SparkSession, root: str) -> DataFrame:
    """Texts to label: every stored comment that is not null, repeats kept."""
    return texts_to_label(spark, root)


# Checking SQL (DuckDB): the rows comment_json_sink returns, over the input tables as views.
COMMENT_JSON_SINK_SQL = "SELECT * FROM comment_store"


def comment_json_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the comment store as JSON Lines (explicit nulls, raw UTF-8), read it back."""
    out_dir = out_dir or new_run_dir(spark, "comment_json_sink")
    write_json_lines(Tables(spark, root).comment_store, out_dir)
    return read_json_store(spark, out_dir, COMMENTS)[0]


# Checking SQL (DuckDB): the rows result_json_sink returns, over the input tables as views.
RESULT_JSON_SINK_SQL = "SELECT * FROM label_results"


def result_json_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the result store as JSON Lines (explicit nulls, raw UTF-8), read it back."""
    out_dir = out_dir or new_run_dir(spark, "result_json_sink")
    write_json_lines(Tables(spark, root).label_results, out_dir)
    return read_json_store(spark, out_dir, RESULTS)[0]


# Checking SQL (DuckDB): the rows comment_store_dedup returns, over the input tables as views.
COMMENT_STORE_DEDUP_SQL = """
        SELECT videoId, comment, author, authorChannelId, publishedAt, likeCount, replyCount,
               count(*) AS copies
        FROM comment_store GROUP BY ALL"""


def comment_store_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Collapse exact repeats of the store into one row with ``copies``; written as a new table."""
    out_dir = out_dir or new_run_dir(spark, "comment_store_dedup")
    dedup_store(Tables(spark, root).comment_store).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def comment_store_compact(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the store once: a typed table of complete rows and a quarantine.

    Both are written under ``out_dir`` with their counts; the source is only
    read. Returns the typed table read back.
    """
    out_dir = out_dir or new_run_dir(spark, "comment_store_compact")
    typed, quarantined = split_valid(Tables(spark, root).comment_store)
    typed.write.parquet(f"{out_dir}/typed")
    quarantined.write.parquet(f"{out_dir}/quarantine")
    kept = spark.read.parquet(f"{out_dir}/typed")
    counts = spark.createDataFrame(
        [("kept", kept.count()), ("quarantined", spark.read.parquet(f"{out_dir}/quarantine").count())],
        "outcome string, n long")
    counts.write.parquet(f"{out_dir}/counts")
    return kept


# ---- text preparation --------------------------------------------------------

def emoji_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored comment with its emoji clusters replaced by :name:."""
    t = Tables(spark, root)
    texts = texts_to_label(spark, root).distinct()
    return demojize(texts, "comment", t.emoji_names, "normalized")


def model_input_prep(spark: SparkSession, root: str, budget: int = 128) -> DataFrame:
    """Tokens of each distinct normalized comment cut to ``budget``, with the full count."""
    toks = tokens(F.col("comment"))
    return normalized_texts(spark, root).select(
        "comment", F.size(toks).cast("long").alias("n_tokens"),
        F.slice(toks, 1, budget).alias("tokens"),
        (F.size(toks) > budget).alias("truncated"))


def inference_batches(spark: SparkSession, root: str, text_budget: int = 512, pair_budget: int = 128,
                      batch_tokens: int = 4096, padding: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """All sequences the four models score, in batches of similar length.

    Each distinct normalized comment is a sequence alone (``label`` null, at most
    ``text_budget`` tokens) and followed by each theme's name (at most ``pair_budget``
    together, the text cut). A batch takes ``batch_tokens`` once its sequences are
    padded to the longest. The share of padding is written to ``out_dir/padding``.
    """
    out_dir = out_dir or new_run_dir(spark, "inference_batches")
    texts = materialize(normalized_texts(spark, root).select(
        "comment", F.size(tokens(F.col("comment"))).alias("length"), F.monotonically_increasing_id().alias("text_id")))
    endings = [(None, F.lit(0), text_budget), *[(theme, F.size(tokens(F.lit(theme))), pair_budget) for theme in lab.THEMES]]
    names = F.array(*[F.struct(F.lit(label).cast("string").alias("label"), extra.alias("extra"), F.lit(most).alias("most"))
                      for label, extra, most in endings])
    sequences = texts.select("text_id", "length", F.inline(names)).select(
        "text_id", "label", F.least(F.col("length") + F.col("extra"), F.col("most")).alias("n_tokens"))
    batched = materialize(length_batches(sequences, F.col("label").isNull(), "n_tokens", batch_tokens, padding))
    sizes = batched.groupBy("batch_id").agg(F.count("*").alias("n"), F.max(F.greatest("n_tokens", F.lit(1))).alias("longest"),
                                            F.sum(F.greatest("n_tokens", F.lit(1))).alias("tokens"))
    padded = F.sum(F.col("n") * F.col("longest"))
    (sizes.agg(F.count("*").alias("batches"), padded.alias("padded_tokens"), (1 - F.sum("tokens") / padded).alias("padding"))
     .write.parquet(f"{out_dir}/padding"))
    log.info("inference batches: %s", spark.read.parquet(f"{out_dir}/padding").first())
    return batched.join(texts.select("text_id", "comment"), "text_id").select(
        "comment", "label", F.col("n_tokens").cast("long"), "batch_id")


def theme_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every stored comment (repeats kept), normalized, paired with the 20 bare themes."""
    t = Tables(spark, root)
    norm = demojize(texts_to_label(spark, root), "comment", t.emoji_names)
    labels = F.array(*[F.lit(x) for x in lab.THEMES])
    return norm.select("comment", F.posexplode(labels).alias("label_idx", "label")).select(
        "comment", F.col("label_idx").cast("int"), "label")


# ---- per-text model outputs --------------------------------------------------

def _classifier_label(spark: SparkSession, root: str, task: str) -> DataFrame:
    scored, model = scored_texts(spark, root)
    return scored.select("comment", lab.class_name(
        model, task, lab.argmax(model.logits(task))).alias(task))


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    """Star rating of each distinct normalized comment by the weight model."""
    return _classifier_label(spark, root, "sentiment")


def emotion_label(spark: SparkSession, root: str) -> DataFrame:
    """Emotion of each distinct normalized comment by the weight model."""
    return _classifier_label(spark, root, "emotion")


def intention_label(spark: SparkSession, root: str) -> DataFrame:
    """Dialogue intention of each distinct normalized comment by the weight model."""
    return _classifier_label(spark, root, "intention")


def class_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Winning class index and name per classifier for each distinct normalized comment."""
    scored, model = scored_texts(spark, root)
    per_task = F.array(*[F.struct(F.lit(t).alias("task"),
                                  lab.argmax(model.logits(t)).alias("class_idx"),
                                  lab.class_name(model, t, lab.argmax(model.logits(t))).alias("class_name"))
                         for t in lab.CLASSIFIERS])
    return scored.select("comment", F.inline(per_task))


def argmax_class(spark: SparkSession, root: str) -> DataFrame:
    """Winning class index per task (theme by entailment probability) per distinct comment."""
    scored, model = scored_texts(spark, root)
    per_task = F.array(*[F.struct(F.lit(t).alias("task"), lab.argmax(model.logits(t)).alias("class_idx"))
                         for t in lab.CLASSIFIERS],
                       F.struct(F.lit("theme").alias("task"), lab.theme_prob_idx(model).alias("class_idx")))
    return scored.select("comment", F.inline(per_task))


def softmax_scores(spark: SparkSession, root: str) -> DataFrame:
    """Logits and overflow-free softmax probabilities per classifier class."""
    scored, model = scored_texts(spark, root)
    return lab.softmax_rows(scored, model)


def theme_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    """All 20 pair logits and within-pair entailment probabilities per distinct comment."""
    scored, model = scored_texts(spark, root)
    return lab.theme_pair_rows(scored, model)


def theme_label(spark: SparkSession, root: str) -> DataFrame:
    """Zero-shot theme: the label whose own pair gives the highest entailment probability."""
    scored, model = scored_texts(spark, root)
    return scored.select("comment", lab.theme_name(lab.theme_prob_idx(model)).alias("theme"))


def best_theme(spark: SparkSession, root: str) -> DataFrame:
    """Top-1 theme with its index and entailment probability; always assigned."""
    scored, model = scored_texts(spark, root)
    probs = lab.theme_probs(model)
    idx = lab.argmax(probs)
    return scored.select("comment", idx.alias("theme_idx"), lab.theme_name(idx).alias("theme"),
                         F.element_at(probs, idx + 1).alias("score"))


# ---- labelling the store -----------------------------------------------------

def label_rows(rows: DataFrame, model: lab.WeightModel, emoji_names: DataFrame) -> DataFrame:
    """Normalize and label ``rows`` (a ``comment`` column; other columns kept).

    ``comment`` becomes the emoji-normalized text; one output row per input
    row, repeats included.
    """
    norm = demojize(rows, "comment", emoji_names)
    return lab.score(norm, model, "comment", columns=lab.label_columns(model)).select(*rows.columns, *lab.TASKS)


def new_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return label_rows(texts_to_label(spark, root), weight_model(spark, root), t.emoji_names)


def append_results(spark: SparkSession, earlier: DataFrame, new: DataFrame,
                   out_dir: str) -> DataFrame:
    """Publish ``new`` results as JSON Lines under ``out_dir``; return earlier + new.

    Earlier results are read where they are and never rewritten; the new
    rows are written with explicit nulls and raw UTF-8 and read back.
    """
    run, saved = Run(spark, out_dir), Observation("results_saved")
    run.write(new.select(*RESULT_FIELDS).observe(saved, F.count(F.lit(1)).alias("rows")), "results", "json")
    write_stage_count(run, "results_saved", saved)
    run.publish()
    return append_rows(earlier, read_published(spark, out_dir, "results", RESULTS, fmt="json"))


def label_comments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Earlier results plus one labelled row per stored non-null comment (UNION ALL).

    The new results are appended as JSON Lines under ``out_dir`` (a new folder
    in the shared checkpoint folder by default).
    """
    out_dir = out_dir or new_run_dir(spark, "label_comments")
    return append_results(spark, Tables(spark, root).label_results,
                          new_results(spark, root), out_dir)


def label_comments_resume(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Earlier results plus labels for stored comments whose normalized text has none yet.

    Texts already labelled in ``out_dir`` are skipped as well, so that a run
    started again after a stop repeats no result.
    """
    out_dir = out_dir or new_run_dir(spark, "label_comments_resume")
    t = Tables(spark, root)
    norm = demojize(texts_to_label(spark, root), "comment", t.emoji_names)
    written = read_published(spark, out_dir, "results", RESULTS, fmt="json")
    done = (t.label_results.select("comment").union(written.select("comment"))
            .where(F.col("comment").isNotNull()).distinct())
    todo = norm.join(done, "comment", "left_anti")
    labelled = label_rows(todo, weight_model(spark, root), t.emoji_names)
    return append_results(spark, t.label_results, labelled, out_dir)


def result_append(spark: SparkSession, root: str, resume: bool = False,
                  out_dir: str | None = None) -> DataFrame:
    """Append new labels to earlier results; with ``resume`` skip texts already labelled."""
    if resume:
        return label_comments_resume(spark, root, out_dir)
    return label_comments(spark, root, out_dir)


def comments_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every stored comment with the labels earlier results hold for its text.

    Each label is the most frequent one (ties: the lowest) among the results of the
    emoji-normalized text; ``n_results`` is their number.
    """
    t = Tables(spark, root)
    known = (t.label_results.where(F.col("comment").isNotNull()).groupBy(F.col("comment").alias("_text"))
             .agg(*[F.mode(task, True).alias(task) for task in lab.TASKS], F.count("*").alias("n_results")))
    texts = demojize(t.comment_store, "comment", t.emoji_names, "_text")
    return texts.join(known, "_text", "left").fillna(0, ["n_results"]).select(
        *COMMENT_FIELDS, *lab.TASKS, "n_results")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each label value (null included) occurs per task after labelling."""
    results = append_rows(Tables(spark, root).label_results, new_results(spark, root))
    stacked = results.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("task"), F.col(t).alias("label")) for t in lab.TASKS])))
    counts = stacked.groupBy("task", "label").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("task")))


# Checking SQL (DuckDB): the rows label_agreement returns, over the input tables as views.
# Stored texts carry no emoji, so labels are stated directly: tokens are letter,
# number and underscore runs of the lower-cased text plus the bias row, logits
# are summed weights (missing 0), the first maximum wins, themes by probability.
LABEL_AGREEMENT_SQL = """
WITH w AS (SELECT DISTINCT ON (task, token, label_idx, class_idx) * FROM model_weights),
r AS (SELECT row_number() OVER () AS rid, * FROM label_results),
t AS (SELECT rid, unnest(list_prepend(NULL::VARCHAR,
                 regexp_extract_all(lower(comment), '[\\p{L}\\p{N}_]+'))) AS token FROM r),
s AS (SELECT t.rid, w.task, coalesce(w.label_idx, -1) AS label_idx, w.class_idx,
             sum(w.weight) AS logit
      FROM t JOIN w ON t.token IS NOT DISTINCT FROM w.token GROUP BY ALL),
classes AS (SELECT DISTINCT task, class_idx, class_name FROM class_names),
cls AS (SELECT r.rid, c.task, c.class_idx, c.class_name, coalesce(s.logit, 0) AS logit
        FROM r CROSS JOIN classes c
        LEFT JOIN s ON s.rid = r.rid AND s.task = c.task AND s.class_idx = c.class_idx
                   AND s.label_idx = -1),
best AS (SELECT rid, task, class_name FROM (
           SELECT *, row_number() OVER (PARTITION BY rid, task ORDER BY logit DESC, class_idx) AS k
           FROM cls) x WHERE k = 1),
themes AS (SELECT range AS i FROM range(20)),
chance AS (SELECT r.rid, th.i,
                  1 / (1 + exp((coalesce(sum(CASE WHEN s.class_idx = 1 THEN s.logit END), 0)
                              - coalesce(sum(CASE WHEN s.class_idx = 0 THEN s.logit END), 0))::DOUBLE)) AS p
           FROM r CROSS JOIN themes th
           LEFT JOIN s ON s.rid = r.rid AND s.task = 'theme' AND s.label_idx = th.i
           GROUP BY r.rid, th.i),
theme AS (SELECT rid, ['Gaming', 'Music', 'Movies', 'TV Shows', 'Education', 'Technology',
                       'DIY', 'Art', 'Sports', 'Comedy', 'Vlogs', 'Food', 'Beauty', 'Health',
                       'News', 'Animals', 'Science', 'Motivation', 'Travel', 'Unboxing'][i + 1] AS label
          FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC, i) AS k FROM chance) x
          WHERE k = 1),
pairs AS (
  SELECT 'sentiment' AS task, r.sentiment AS old, b.class_name AS new
    FROM r JOIN best b ON b.rid = r.rid AND b.task = 'sentiment'
  UNION ALL SELECT 'emotion', r.emotion, b.class_name
    FROM r JOIN best b ON b.rid = r.rid AND b.task = 'emotion'
  UNION ALL SELECT 'intention', r.intention, b.class_name
    FROM r JOIN best b ON b.rid = r.rid AND b.task = 'intention'
  UNION ALL SELECT 'theme', r.theme, th.label FROM r JOIN theme th ON th.rid = r.rid
)
SELECT task, count(old) AS n, count(*) FILTER (WHERE old = new) AS n_agree,
       CASE WHEN count(old) > 0 THEN (count(*) FILTER (WHERE old = new)) / count(old) END AS agree
FROM pairs GROUP BY task
"""


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per task: stored labels that are set, how many equal today's model label, and the rate."""
    t = Tables(spark, root)
    stored = t.label_results.select(
        *[F.col(c).alias(f"old_{c}") if c != "comment" else F.col(c) for c in RESULT_FIELDS])
    current = label_rows(stored, weight_model(spark, root), t.emoji_names)
    stacked = current.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("task"), F.col(f"old_{x}").alias("old"), F.col(x).alias("new"))
        for x in lab.TASKS])))
    return (stacked.groupBy("task")
            .agg(F.count("old").alias("n"),
                 F.sum((F.col("old") == F.col("new")).cast("long")).alias("n_agree"))
            .select("task", "n", F.coalesce("n_agree", F.lit(0).cast("long")).alias("n_agree"),
                    F.when(F.col("n") > 0, F.col("n_agree") / F.col("n")).alias("agree")))
