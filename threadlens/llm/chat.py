"""Chat training texts from every participant's point of view.

A dialogue between several speakers is rendered once for each of them: that
speaker's turns become the assistant's and are trained on, all others speak as
named users. Turns of the system role stay system turns in every rendering.

Every participant gets the whole dialogue, whatever its length. A long one is
written in consecutive parts, so that no row has to hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.common import checkpointed, table
from threadlens.llm.sequences import placed

# Turns in one row. Longer renderings go on in further rows.
PART_TURNS = 256
SYSTEM = "system"
UNKNOWN = "unknown"


def _rendered(turn: Column, speaker: Column) -> Column:
    """One turn as a struct of its header, body and whether it is trained on."""
    trained = turn["speaker"] == speaker
    header = (F.when(trained, F.lit("<|im_start|>assistant\n"))
              .when(turn["speaker"] == SYSTEM, F.lit("<|im_start|>system\n"))
              .otherwise(F.concat(F.lit("<|im_start|>user name="), turn["speaker"], F.lit("\n"))))
    return F.struct(header.alias("header"), F.concat(turn["text"], F.lit("<|im_end|>")).alias("body"),
                    trained.alias("trained"))


def _target_spans(turns: Column, start: Column) -> Column:
    """Character spans ``(start, end)`` of the trained bodies in the joined text, which begins at ``start``."""
    state = F.struct(start.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(s: Column, t: Column) -> Column:
        start = s["at"] + F.length(t["header"])
        end = start + F.length(t["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"),
                        F.when(t["trained"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(turns, state, step, lambda s: s["spans"])


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Render each dialogue once per participant.

    Returns rows of the conversation column, ``perspective`` (the speaker rendered
    as assistant), ``part``, ``n_turns``, ``text`` and ``targets``, the character
    spans of that text to train on (the assistant's bodies with their end marks).
    Part k holds the turns from place ``k * part_turns`` on. The texts of a
    perspective's parts, joined as they are, make the whole rendering: each
    participant has every part, whether they speak in it or not.

    Turns are ordered by ``order`` (nulls first), equal ones by speaker and text;
    repeated turns are all kept. A null speaker is called "unknown" and a null text
    is empty. Conversations in which only the system speaks have no participant and
    give no row. Other columns are ignored.
    """
    said = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("position"),
                        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN)).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    turn = F.struct("place", "speaker", "text")
    parts = (placed(said, "conversation", ["position", "speaker", "text"])
             .groupBy("conversation", F.floor(F.col("place") / part_turns).alias("part"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    speakers = checkpointed(said.where(F.col("speaker") != SYSTEM)
                            .select(F.col("conversation").alias("_conversation"), F.col("speaker").alias("perspective")).distinct())
    views = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("_conversation")))
    # A further part begins with the line break that parts its first turn from the one before.
    joint = F.when(F.col("part") > 0, F.lit("\n")).otherwise(F.lit(""))
    views = views.withColumn("rendered", F.transform("turns", lambda t: _rendered(t, F.col("perspective"))))
    return views.select(
        F.col("conversation").alias(conversation), "perspective", "part", F.size("turns").alias("n_turns"),
        F.concat(joint, F.array_join(F.transform("rendered", lambda t: F.concat(t["header"], t["body"])), "\n")).alias("text"),
        _target_spans(F.col("rendered"), F.length(joint)).alias("targets"))


def participant_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue of ``conversations``, rendered once per participant."""
    return rotate_perspectives(table(spark, folder, "conversations"))
