"""Helpers shared by the corpus operators: inputs, checkpoints, native word arrays."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import ensure_checkpoint_dir

# ASCII characters that end a word; every other code point is part of one.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    A later stage that loses an executor rereads the files instead of
    computing ``df`` again, and every use of the result sees the same rows.

    Sums to be joined back by their key are written too: Spark splits a very
    common key over tasks only if both sides of the join come straight from a
    shuffle, which an aggregation in between prevents.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ascii_words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, split at ASCII characters that are not letters or digits.

    One pass maps separators to spaces and letters to lower case, so the
    split needs no regular expression. Null and wordless texts give an empty
    array.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase,
                         " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(spaced, " ", -1), "")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores as ``df`` needs to have no column of that name."""
    taken = {name.lower() for name in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not in ``rows`` (``doc_id``, and ``row``, the hash of the text).

    A null id matches a null id; rows that share only the id stay apart.
    """
    ids, hashes = free_names(docs, "_drop_id", "_drop_row")
    drop = rows.select(F.col("doc_id").alias(ids), F.col("row").alias(hashes))
    return docs.join(drop, docs["doc_id"].eqNullSafe(drop[ids]) & (F.xxhash64(docs["text"]) == drop[hashes]), "left_anti")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` texts at once to Python, so that long ones fit its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
