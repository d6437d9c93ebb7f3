"""A reproducible shuffle of a table into shards of equal numbers of rows.

Rows are numbered 0 to n - 1 in the order of their id and content. A Feistel
network permutes these numbers; the permuted number gives shard and slot. So
the place of any row follows from its number, n and the seed, and
:func:`number_at` tells which row lies in a slot, without reading anything.

The network works on the numbers below ``left * right``, the smallest such
grid that holds n. Numbers it sends beyond n - 1 are sent through it again
(cycle walking), which keeps it a permutation of the n numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.common import table
from threadlens.llm.sequences import placed

SHARDS = 16
ROUNDS = 6


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the numbers 0 to ``rows`` - 1, dealt over ``shards``."""

    rows: int
    shards: int
    seed: int
    walks: int  # the most passes through the network that any number needs

    @property
    def grid(self) -> tuple[int, int]:
        left = isqrt(max(self.rows - 1, 0)) + 1
        return left, -(-max(self.rows, 1) // left)

    def _round(self, halves: Column, number: Column, sign: int) -> Column:
        """One round changes one half by a hash of the other; ``sign`` -1 takes it back."""
        left, right = self.grid

        def moved(half: str, by: str, size: int) -> Column:
            change = F.pmod(F.xxhash64(F.lit(self.seed), number, halves[by]), F.lit(size))
            return F.pmod(halves[half] + sign * change, F.lit(size)).cast("long").alias(half)

        return (F.when(number % 2 == 0, F.struct(moved("left", "right", left), halves["right"].alias("right")))
                .otherwise(F.struct(halves["left"].alias("left"), moved("right", "left", right))))

    def once(self, number: Column, back: bool = False) -> Column:
        """A number of the grid after one pass through the network, or before it."""
        right = self.grid[1]
        rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
        halves = F.struct(F.floor(number / right).cast("long").alias("left"),
                          F.pmod(number, F.lit(right)).cast("long").alias("right"))
        return F.aggregate(F.array(*[F.lit(k) for k in rounds]), halves,
                           lambda state, k: self._round(state, k, -1 if back else 1),
                           lambda state: state["left"] * right + state["right"])

    def permuted(self, number: Column, back: bool = False) -> Column:
        """Where the shuffle puts row ``number``; with ``back``, the row that lies there."""
        first = self.once(number.cast("long"), back)
        if self.walks == 1:
            return first
        again = F.sequence(F.lit(2), F.lit(self.walks))
        return F.aggregate(again, first, lambda at, _: F.when(at < self.rows, at).otherwise(self.once(at, back)))

    def shard(self, number: Column) -> Column:
        return F.pmod(self.permuted(number), F.lit(self.shards)).cast("int")

    def slot(self, number: Column) -> Column:
        return F.floor(self.permuted(number) / self.shards).cast("long")

    def number_at(self, shard: Column, slot: Column) -> Column:
        """The number of the row in a slot of a shard."""
        return self.permuted(slot.cast("long") * self.shards + shard, back=True)


def make_shuffle(spark: SparkSession, rows: int, shards: int = SHARDS, seed: int = 0) -> Shuffle:
    """The shuffle of ``rows`` rows.

    The grid has at most about the square root of ``rows`` numbers too many. Only
    walks through these take more than one pass, so following them all tells how
    many passes are ever needed.
    """
    left, right = Shuffle(rows, shards, seed, 1).grid
    if left * right == rows or not rows:
        return Shuffle(rows, shards, seed, 1)
    outside, passes = spark.range(rows, left * right), 1
    while not outside.where(Shuffle(rows, shards, seed, passes).permuted(F.col("id")) >= rows).isEmpty():
        passes += 1
    return Shuffle(rows, shards, seed, passes + 1)


def numbered(docs: DataFrame, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """Per row: ``key``, ``size``, ``text_crc32`` and its ``number`` by key and content.

    Numbers do not depend on how the table is stored. Null keys come first; rows equal
    in key and text are interchangeable. ``size`` is the text's UTF-8 bytes plus one; a
    null text counts as empty. Only these columns are sorted, unless ``whole`` asks for
    all of ``docs`` in a further column ``row``.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    extra = [F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")] if whole else []
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("content"),
                       F.lit(0).alias("table"), *extra)
    return placed(rows, "table", ["key", "content", "size"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.col("place").alias("number"), *["row"] * whole)


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = 0, key: str = "doc_id", text: str = "text",
            whole: bool = False) -> DataFrame:
    """Per row of ``docs``: the columns of :func:`numbered`, ``shard`` and ``slot``.

    Shards differ by at most one row and their slots have no gaps. An empty
    table gives no rows, and fewer rows than shards leave some shards empty.
    """
    rows = numbered(docs, key, text, whole)
    shuffle = make_shuffle(docs.sparkSession, rows.count(), shards, seed)
    return (rows.withColumn("permuted", shuffle.permuted(F.col("number")))
            .withColumn("shard", F.pmod("permuted", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("permuted") / shards).cast("long")).drop("permuted"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 0,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<k>`` per shard, its rows in the order of ``slot``.

    All columns are kept; ``shard`` and ``slot`` take the place of columns with these names.
    """
    rows = sharded(docs, shards, seed, key, text, whole=True)
    own = [F.col("row").getField(name).alias(name) for name in docs.columns if name not in ("shard", "slot")]
    (rows.select(*own, "shard", "slot").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its shard and slot after a reproducible shuffle."""
    return sharded(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
