"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents the stage before it
kept, and the folder of the other input tables. All but the last return
documents with the same columns; each result is written as Parquet and read
again by the next stage, so a stage that fails starts from whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import new_run_dir
from threadlens.llm import decontamination, line_dedup, near_duplicates, packing, quality
from threadlens.llm.common import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.drop_poor_documents(docs, table(spark, sf_dir, "labels"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; ``n_chars`` follows the text."""
    return (line_dedup.drop_repeated_lines(docs).drop("n_lines", "n_dropped")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of fixed length, one row per piece."""
    return packing.pack(docs, packing.ranks_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their results stay in a new folder of the shared work folder."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
