"""Incremental jobs on Structured Streaming, safe to stop and restart.

Landed pages arrive as files in a landing folder, in any order and possibly
twice. Each micro-batch (``foreachBatch``) of thread pages is handled so:

1. Only the batch's own pages are scored. What later steps need of a page is
   kept as its *state*, one small row: how it ends and its items' languages in
   order. Its English comments are kept beside it. Both go to folders of this
   batch, so a replayed batch replaces itself.
2. The states of the crawls in the batch give the reached pages, the English
   cap and the language report. No text is read for that.
3. Videos are dealt to ``PARTS`` parts of a crawl. The kept comments of the
   parts that the batch touches are picked anew from the English ones and
   replace those parts; other parts and crawls are not read or written.

The stream's checkpoint records which files were taken. A restart replays at
most the unfinished batch, and the steps above make that replay harmless, so
the final tables neither lose nor repeat a crawl's rows. ``availableNow``
processes whatever has landed and stops. All landed files make one batch unless
``files_per_trigger`` bounds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from threadlens.config import apply_job_conf
from threadlens.functions.text import demojize
from threadlens.operators import discovery as disc
from threadlens.operators import ingest as ing
from threadlens.operators.chains import dedup_pages, page_flags, reached_keys
from threadlens.operators.language import LanguageModel
from threadlens.operators.labeling import WeightModel, label_columns, score
from threadlens.operators.util import broadcast_if_small, materialize, prefix_sum
from threadlens.schemas import COMMENTS, RESULTS, SEARCH_PAGES, THREAD_PAGES
from threadlens.sources.stores import read_parquet_or_empty, write_video_ids

PARTS = 8     # parts of a crawl whose comments are replaced on their own
BUCKETS = 64  # parts of a result store, by text

_FLAGS = [StructField("is_error", BooleanType()), StructField("no_token", BooleanType()), StructField("reason", StringType())]
PAGE_STATE = StructType([
    StructField("crawl_id", LongType()), StructField("part", IntegerType()), StructField("batch", LongType()),
    StructField("videoId", StringType()), StructField("page_no", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("page_token", StringType()), *_FLAGS, StructField("langs", ArrayType(StringType()))])
_ITEMS = [StructField(name, LongType() if name in ("likeCount", "replyCount") else IntegerType()
                      if name in ("page_no", "item_pos") else StringType())
          for name in ing.FLAT_COLUMNS if name != "crawl_id"]
KEPT_COMMENTS = StructType([StructField("crawl_id", LongType()), StructField("part", IntegerType()),
                            StructField("batch", LongType()), *_ITEMS])
ENGLISH_ITEMS = StructType([*KEPT_COMMENTS.fields, StructField("en_index", IntegerType())])


def _run(spark: SparkSession, source: DataFrame, handler: Callable[[DataFrame, int], None],
         checkpoint: str) -> None:
    apply_job_conf(spark)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _stream(spark: SparkSession, schema: StructType, landing: str,
            files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _stage(batch: DataFrame, out_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """Land the batch's rows; return all landed rows so far of the crawls it touches.

    Landed rows are kept under ``_landed/crawl_id=<c>/batch=<b>``; a replayed
    batch overwrites exactly its own folders. Reading back filters on the
    crawl partition column, so only the touched crawls' folders are listed
    and read, however long the stream has been running.
    """
    spark = batch.sparkSession
    cols = [f.name for f in schema.fields]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (batch.select(*cols).withColumn("batch", F.lit(batch_id)).hint("rebalance", "crawl_id")
     .write.mode("overwrite").partitionBy("crawl_id", "batch").parquet(f"{out_dir}/_landed"))
    # The crawl ids of one micro-batch: a handful of values, used for pruning.
    crawls = [r[0] for r in batch.select("crawl_id").distinct().collect()]
    landed = spark.read.schema(StructType(schema.fields + [
        StructField("batch", LongType())])).parquet(f"{out_dir}/_landed")
    return landed.where(F.col("crawl_id").isin(crawls)).select(*cols)


def _replace(rows: DataFrame, path: str, keys: list[str], touched: Column, batch_id: int) -> None:
    """Write ``rows``; they take the place of everything in the ``touched`` partitions (by ``keys``) of ``path``."""
    spark = rows.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    rows.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(path)
    # A partition that got no row keeps those of an earlier batch, and is emptied.
    schema = StructType([StructField(key, rows.schema[key].dataType) for key in keys] + [StructField("batch", LongType())])
    stale = read_parquet_or_empty(spark, path, schema).where(touched & (F.col("batch") != batch_id)).select(*keys).distinct()
    for row in stale.collect():
        folder = "/".join(f"{key}={row[key]}" for key in keys)
        rows.limit(0).drop(*keys).write.mode("overwrite").parquet(f"{path}/{folder}")


def _score_pages(batch: DataFrame, model: LanguageModel, out_dir: str, batch_id: int, keep_english: bool) -> Column:
    """Score the batch's pages and write their states (``_pages``) and English items (``_english``).

    Returns the condition that tells the touched parts of crawls in tables that have ``crawl_id`` and ``part``.
    """
    batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    part = F.pmod(F.hash("videoId"), F.lit(PARTS)).alias("part")
    number = F.lit(batch_id).cast("long").alias("batch")
    folders = ["crawl_id", "part", "batch"]
    langs = materialize(ing.page_languages(batch, model))
    if keep_english:
        items = ing.flatten_items(ing.landed_once(batch).join(langs.hint("merge"), ing.PAGE_KEY), ("langs",))
        earlier = ing.english_count(F.slice("langs", F.lit(1), F.col("item_pos"))).alias("en_index")
        english = items.where(F.get("langs", F.col("item_pos")) == "en").select(*ing.FLAT_COLUMNS, earlier, part, number)
        english.hint("rebalance", *folders).write.mode("overwrite").partitionBy(*folders).parquet(f"{out_dir}/_english")
    langs = langs.withColumn("langs", F.array_compact("langs"))
    landings = batch.groupBy(*ing.PAGE_KEY).agg(F.min(F.struct("fetched_at", "page_token")).alias("landing"))
    states = (page_flags(batch, ing.THREAD_KEY).join(landings, ing.PAGE_KEY).join(langs, ing.PAGE_KEY, "left")
              .select("*", "landing.*", part, number).drop("landing"))
    states.hint("rebalance", *folders).write.mode("overwrite").partitionBy(*folders).parquet(f"{out_dir}/_pages")
    # At most PARTS values for each crawl of one micro-batch.
    found = batch.select("crawl_id", part).groupBy("crawl_id").agg(F.collect_set("part").alias("parts")).collect()
    touched = F.lit(False)
    for row in found:
        touched = touched | ((F.col("crawl_id") == row["crawl_id"]) & F.col("part").isin(row["parts"]))
    return touched


def _reached_states(spark: SparkSession, out_dir: str, wanted: Column) -> DataFrame:
    """States of the reached pages of the ``wanted`` chains, whichever batches they came in.

    Of a page that landed several times the earliest fetch counts.
    """
    states = read_parquet_or_empty(spark, f"{out_dir}/_pages", PAGE_STATE).where(wanted)
    values = ["fetched_at", "page_token", "batch", "is_error", "no_token", "reason", "langs"]
    pages = materialize(states.groupBy(*ing.PAGE_KEY, "part").agg(F.min(F.struct(*values)).alias("state"))
                        .select(*ing.PAGE_KEY, "part", "state.*"))
    reached = reached_keys(pages, ing.THREAD_KEY).select(*ing.PAGE_KEY)
    return pages.join(reached, ing.PAGE_KEY).withColumn("langs", F.coalesce("langs", F.array().cast("array<string>")))


def _examined_languages(cap: int) -> Column:
    """Of a page's ``langs``: those examined before the cap, given ``en_before`` English items on earlier pages."""
    left = (F.lit(cap) - F.col("en_before")).cast("int")
    english = F.filter(F.transform("langs", lambda lang, i: F.when(lang == "en", i + 1)), lambda i: i.isNotNull())
    return F.slice("langs", 1, F.when(F.size(english) >= left, F.get(english, left - 1)).otherwise(F.size("langs")))


def ingest_stream(spark: SparkSession, landing: str, id_lines: DataFrame,
                  model: LanguageModel, out_dir: str, cap: int = ing.DEFAULT_CAP,
                  files_per_trigger: int | None = None) -> None:
    """Thread pages -> per-crawl kept comments (``comments``) and language reports (``report``)."""
    lines = ing.listed_lines(id_lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _score_pages(batch, model, out_dir, batch_id, keep_english=True)
        crawls = F.col("crawl_id").isin([row[0] for row in batch.select("crawl_id").distinct().collect()])
        listed = materialize(ing.listed_videos(lines.where(crawls)))
        states = _reached_states(spark, out_dir, crawls).join(listed, ing.THREAD_KEY, "left_semi")
        counted = states.withColumn("en_in_page", F.size(F.filter("langs", lambda lang: lang == "en")).cast("long"))
        pages = materialize(prefix_sum(counted, ing.THREAD_KEY, "page_no", "en_in_page", "en_before")
                            .where(F.col("en_before") < cap))
        counts = (pages.select(*ing.THREAD_KEY, F.explode(_examined_languages(cap)).alias("lang"))
                  .groupBy(*ing.THREAD_KEY, "lang").agg(F.count("*").alias("n_video")).join(listed, ing.THREAD_KEY)
                  .groupBy("crawl_id", "lang").agg(F.sum(F.col("n_video") * F.col("listed")).cast("long").alias("n")))
        _replace(ing.language_report(counts, ["crawl_id"]), f"{out_dir}/report", ["crawl_id"], crawls, batch_id)
        english = read_parquet_or_empty(spark, f"{out_dir}/_english", ENGLISH_ITEMS).where(touched)
        # The comments stay where they are read, as long as the list of their pages is small enough to go to them.
        wanted = broadcast_if_small(pages.where(touched).select(*ing.PAGE_KEY, "batch", "en_before"))
        kept = (english.join(wanted, [*ing.PAGE_KEY, "batch"]).where(F.col("en_before") + F.col("en_index") < cap)
                .join(broadcast_if_small(lines.where(crawls).select(*ing.THREAD_KEY)), ing.THREAD_KEY))
        _replace(kept.select(*ing.FLAT_COLUMNS, "part"), f"{out_dir}/comments", ["crawl_id", "part"], touched, batch_id)

    _run(spark, _stream(spark, THREAD_PAGES, landing, files_per_trigger), handle,
         f"{out_dir}/_checkpoint")


def language_counts_stream(spark: SparkSession, landing: str, model: LanguageModel,
                           out_dir: str, files_per_trigger: int | None = None) -> None:
    """Thread pages -> running per-crawl language counts of reached items (``counts``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _score_pages(batch, model, out_dir, batch_id, keep_english=False)
        crawls = F.col("crawl_id").isin([row[0] for row in batch.select("crawl_id").distinct().collect()])
        items = _reached_states(spark, out_dir, crawls).select("crawl_id", F.explode("langs").alias("lang"))
        _replace(items.groupBy("crawl_id", "lang").agg(F.count("*").alias("n")), f"{out_dir}/counts", ["crawl_id"],
                 crawls, batch_id)

    _run(spark, _stream(spark, THREAD_PAGES, landing, files_per_trigger), handle,
         f"{out_dir}/_checkpoint")


def discover_stream(spark: SparkSession, landing: str, topics: DataFrame, out_dir: str,
                    category: str = "News", cap: int = 100,
                    files_per_trigger: int | None = None) -> None:
    """Search pages -> one ID text folder per crawl under ``video_ids``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = _stage(batch, out_dir, batch_id, SEARCH_PAGES)
        ids = disc.discovered_ids(disc.topic_lists(pages, topics, category, cap))
        write_video_ids(ids, f"{out_dir}/video_ids", pages.select("crawl_id"))

    _run(spark, _stream(spark, SEARCH_PAGES, landing, files_per_trigger), handle,
         f"{out_dir}/_checkpoint")


def label_stream(spark: SparkSession, landing: str, model: WeightModel, emoji_names: DataFrame,
                 out_dir: str, files_per_trigger: int | None = None) -> None:
    """Stored comments -> labelled results, one folder per micro-batch under ``results``.

    A batch's folder is overwritten as a whole, so replaying a batch after a
    restart replaces its rows instead of repeating them.
    """
    from threadlens.plans.label import label_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("comment").isNotNull()).select("comment")
        labelled = label_rows(rows, model, emoji_names)
        labelled.write.mode("overwrite").parquet(f"{out_dir}/results/batch={batch_id}")

    _run(spark, _stream(spark, COMMENTS, landing, files_per_trigger), handle,
         f"{out_dir}/_checkpoint")


def _keyed(texts: DataFrame) -> DataFrame:
    """``texts`` (``comment``) with the ``digest`` that tells them apart and their ``bucket`` in a result store."""
    return texts.withColumns({"digest": F.unhex(F.sha2("comment", 256)),
                              "bucket": F.pmod(F.xxhash64("comment"), F.lit(BUCKETS)).cast("int")})


def known_digests(spark: SparkSession, results: str, earlier: str, buckets: list[int]) -> DataFrame:
    """Digests of the texts with a result, read from the named buckets of both stores alone."""
    bucket = StructField("bucket", IntegerType())
    here = F.col("bucket").isin(buckets)
    written = read_parquet_or_empty(spark, results, StructType([RESULTS["comment"], bucket])).where(here)
    before = read_parquet_or_empty(spark, earlier, StructType([StructField("digest", BinaryType()), bucket])).where(here)
    return before.select("digest").union(written.select(F.unhex(F.sha2("comment", 256))))


def label_new_texts_stream(spark: SparkSession, landing: str, model: WeightModel, emoji_names: DataFrame,
                           earlier: DataFrame, out_dir: str, files_per_trigger: int | None = None) -> None:
    """Stored comments -> one result per text that has none yet, appended to ``results``.

    Texts in ``earlier`` results or in ``results`` itself are skipped. That also
    holds for a batch replayed after a stop, and for a stream that lost its
    checkpoint: what was written is found in the store, and nothing repeats.

    ``results`` is its own index: it is laid out in buckets by text, and a batch
    reads only the buckets that its texts fall into. The digests of ``earlier``
    are laid out alike once, when the stream starts.
    """
    results, before = f"{out_dir}/results", f"{out_dir}/_earlier/{uuid.uuid4().hex}"
    digests = _keyed(earlier.where(F.col("comment").isNotNull()).select("comment").distinct())
    digests.select("digest", "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(before)

    def handle(batch: DataFrame, batch_id: int) -> None:
        texts = demojize(batch.where(F.col("comment").isNotNull()).select("comment"), "comment", emoji_names)
        texts = materialize(_keyed(texts.distinct()))
        buckets = [row[0] for row in texts.select("bucket").distinct().collect()]
        new = texts.join(known_digests(spark, results, before, buckets), "digest", "left_anti")
        labelled = score(new.select("comment", "bucket"), model, "comment").select("comment", *label_columns(model), "bucket")
        labelled.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(results)

    _run(spark, _stream(spark, COMMENTS, landing, files_per_trigger), handle, f"{out_dir}/_checkpoint")
