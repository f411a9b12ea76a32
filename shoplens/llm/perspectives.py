"""Render a dialogue once for each participant, with that speaker as assistant.

The others become named users, and only the assistant's words are marked for
training. System messages stay what they are and give no perspective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, part_turns: int = 64, system_role: str = "system", conv_col: str = "conv_id",
                        turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation, part and speaker: `conv_col`, part, speaker,
    text (the rendered dialogue), train (the character ranges [start, end) that
    the assistant wrote) and n_turns.

    A part holds the turns numbered from part * `part_turns` on, so a
    conversation of any length is rendered in bounded pieces. Null roles speak as
    "unknown", null texts are empty, null turns come first in part 0. Equal turn
    numbers are ordered by role and text, and repeated rows stay. Messages
    without a conversation id are dialogues of their own. Markers inside a text
    are broken up, so no message can pose as another. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.when(F.col(conv_col).isNull(), F.xxhash64(turn_col, role_col, text_col)).alias("alone"),
        F.floor(F.coalesce(turn_col, F.lit(0)) / part_turns).alias("part"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("unknown")).alias("role"),
        F.replace(F.coalesce(text_col, F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    speakers = rows.where(F.col("role") != system_role).select(
        F.col("conv").alias("own_conv"), F.col("alone").alias("own_alone"), F.col("role").alias("speaker")).distinct()
    parts = rows.groupBy("conv", "alone", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("own_conv")) & F.col("alone").eqNullSafe(F.col("own_alone")))

    def head(m: Column) -> Column:
        role = F.when(m.role == F.col("speaker"), "assistant").when(m.role == system_role, system_role).otherwise(
            F.concat(F.lit("user name="), m.role))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    pieces = F.transform("messages", lambda m: F.struct(head(m).alias("head"), m.text.alias("text"), (m.role == F.col("speaker")).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("train"))

    def mark(state: Column, p: Column) -> Column:
        start = state.at + F.length(p.head)
        end = start + F.length(p.text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(CLOSE)).alias("at"), F.when(p.own, F.concat(state.train, span)).otherwise(state.train).alias("train"))

    return views.withColumn("pieces", pieces).select(
        F.col("conv").alias(conv_col), "part", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.text, F.lit(CLOSE))), "").alias("text"),
        F.aggregate("pieces", empty, mark, lambda s: s.train).alias("train"), F.size("pieces").alias("n_turns"))
