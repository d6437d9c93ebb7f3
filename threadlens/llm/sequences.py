"""Places and running totals in long sequences of rows.

A window over a whole group sorts it in one task, which a conversation or a
table with a large share of all rows would hold up. Here rows are dealt to
tasks in order first. Each task then numbers only its own rows, and what the
tasks before it hold of the same group is added: at most two small rows a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import checkpointed


def dealt_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` sorted over all tasks, with the columns ``_task`` and ``_tie`` that :func:`running` needs.

    Rows equal in ``group`` and ``order`` are parted by ``_tie``, so many
    repeats of one row are dealt to several tasks too. The rows are written
    before they are sampled and dealt, so that their plan runs once.
    """
    written = checkpointed(rows.withColumn("_tie", F.monotonically_increasing_id()))
    return checkpointed(written.repartitionByRange(group, *order, "_tie").withColumn("_task", F.spark_partition_id()))


def running(dealt: DataFrame, group: str, order: list[str],
            **totals: tuple[Callable[[str], Column], str]) -> DataFrame:
    """Add running totals within ``group``, each row's own value included.

    ``totals`` maps a new column to an aggregate and its input: ``F.sum`` or
    ``F.bit_xor``, and a column of longs without nulls. Null groups are one group.
    """
    # Tasks hold consecutive stretches, so only the groups at their ends lie in several.
    spread = (dealt.groupBy(F.col(group).alias("_group")).agg(F.min("_task").alias("_low"), F.max("_task").alias("_high"))
              .where("_low < _high").select("_group"))
    held = (dealt.join(F.broadcast(spread), F.col(group).eqNullSafe(F.col("_group")))
            .groupBy("_group", F.col("_task").alias("_at"))
            .agg(*[total(column).cast("long").alias(name) for name, (total, column) in totals.items()]))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("_group", "_at", *[total(name).over(earlier).cast("long").alias(f"_before_{name}")
                                            for name, (total, _) in totals.items()])
    here = Window.partitionBy(group, "_task").orderBy(*order, "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = dealt.withColumns({name: total(column).over(here).cast("long") for name, (total, column) in totals.items()})
    out = out.join(F.broadcast(before), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_at")), "left")
    for name, (total, _) in totals.items():
        carried = F.coalesce(f"_before_{name}", F.lit(0).cast("long"))
        both = F.col(name).bitwiseXOR(carried) if total is F.bit_xor else F.col(name) + carried
        out = out.withColumn(name, both)
    return out.drop("_group", "_at", *[f"_before_{name}" for name in totals])


def placed(rows: DataFrame, group: str, order: list[str], keep: bool = False) -> DataFrame:
    """``rows`` with ``place``: their number in the group, from 0.

    ``keep`` leaves the columns of :func:`dealt_in_order` for further totals.
    """
    dealt = dealt_in_order(rows.withColumn("_one", F.lit(1).cast("long")), group, order)
    numbered = running(dealt, group, order, place=(F.sum, "_one")).withColumn("place", F.col("place") - 1)
    return numbered.drop("_one") if keep else numbered.drop("_one", "_task", "_tie")
