"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: its id's checksum falls into ``fold``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of an id table, the same ones each time, whatever their order."""
    return rows.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``text`` and the other columns of a bounded sample ``ids``, one row per id."""
    return (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]))
