"""Streaming jobs over a landing folder, returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadlens.operators.ingest import FLAT_COLUMNS
from threadlens.plans.ingest import language_model
from threadlens.plans.label import weight_model
from threadlens.schemas import RESULT_FIELDS, RESULTS
from threadlens.sources.stores import read_parquet_or_empty, read_result_store, read_video_ids
from threadlens.sources.tables import Tables
from threadlens.streaming import incremental as inc

LANGUAGE_COUNTS = StructType([StructField("crawl_id", LongType()), StructField("lang", StringType()),
                              StructField("n", LongType())])


def incremental_ingest_stream(spark: SparkSession, root: str, landing: str, out_dir: str,
                              cap: int = 1000) -> DataFrame:
    """Stream thread pages from ``landing`` into per-crawl comments and reports."""
    inc.ingest_stream(spark, landing, Tables(spark, root).id_lines,
                      language_model(spark, root), out_dir, cap)
    return read_parquet_or_empty(spark, f"{out_dir}/comments", inc.KEPT_COMMENTS).select(*FLAT_COLUMNS)


def language_counts_stream(spark: SparkSession, root: str, landing: str, out_dir: str) -> DataFrame:
    """Stream thread pages from ``landing`` into running per-crawl language counts."""
    inc.language_counts_stream(spark, landing, language_model(spark, root), out_dir)
    return read_parquet_or_empty(spark, f"{out_dir}/counts", LANGUAGE_COUNTS).select("crawl_id", "lang", "n")


def incremental_discover_stream(spark: SparkSession, root: str, landing: str, out_dir: str,
                                category: str = "News", cap: int = 100) -> DataFrame:
    """Stream search pages from ``landing`` into one ID list per crawl."""
    inc.discover_stream(spark, landing, Tables(spark, root).topics, out_dir, category, cap)
    return read_video_ids(spark, f"{out_dir}/video_ids")


def incremental_label_stream(spark: SparkSession, root: str, landing: str, out_dir: str) -> DataFrame:
    """Stream stored comments from ``landing`` through the labellers into results."""
    inc.label_stream(spark, landing, weight_model(spark, root), Tables(spark, root).emoji_names,
                     out_dir)
    return read_parquet_or_empty(spark, f"{out_dir}/results", RESULTS).select(*RESULT_FIELDS)


def label_stream_resume(spark: SparkSession, root: str, landing: str, out_dir: str) -> DataFrame:
    """Stream stored comments from ``landing``, labelling only texts without a result; all results."""
    t = Tables(spark, root)
    inc.label_new_texts_stream(spark, landing, weight_model(spark, root), t.emoji_names, t.label_results, out_dir)
    return t.label_results.union(read_result_store(spark, f"{out_dir}/results").select(*RESULT_FIELDS))
