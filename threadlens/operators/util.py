"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.config import ensure_checkpoint_dir

# A side is broadcast only after it was measured and found at most this large.
BROADCAST_MAX_BYTES = 256 << 20
# Bytes a row takes in a broadcast hash table besides its columns.
ROW_OVERHEAD = 32


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row in memory: eight a column, and the length of its strings.

    ``df`` has only numbers, strings, times and booleans.
    """
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return sum(texts, F.lit(ROW_OVERHEAD + 8 * len(df.columns))).cast("long")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only for a side whose size in memory is checked to be small.

    Larger sides are left to the planner, which shuffles both sides (and
    adaptive execution may still broadcast once run-time sizes are known).
    """
    size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once (a reliable checkpoint alone recomputes it to write the files).
    The result keeps the plan's partitioning, and survives lost executors
    since it is read back from shared storage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = held.checkpoint(eager=True)
    held.unpersist()
    return written


def prefix_sum(df: DataFrame, group: list[str], order: str, value: str,
               out: str, block: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row.

    Rows are ordered by the integer column ``order``, unique within
    ``group``. A plain running sum would sort a whole group in one task;
    here rows are cut into blocks of ``block`` consecutive ``order`` values,
    block totals are summed over the (far fewer) block rows of a group, and
    only the rows of one block are sorted together. A group that holds a
    third of all rows is thus spread over many tasks.
    """
    with_block = df.withColumn("_blk", F.floor(F.col(order) / block).cast("long"))
    totals = with_block.groupBy(*group, "_blk").agg(F.sum(value).alias("_blk_sum"))
    before_block = Window.partitionBy(*group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_blk", F.coalesce(
        F.sum("_blk_sum").over(before_block), F.lit(0)).alias("_blk_off"))
    in_block = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (with_block.join(offsets, group + ["_blk"], "inner")
            .withColumn(out, (F.col("_blk_off") + F.coalesce(
                F.sum(value).over(in_block), F.lit(0))).cast("long"))
            .drop("_blk", "_blk_off"))
