"""Conversations as training text with a loss mask, in Spark expressions only.

The turns of a conversation are collected, sorted, and merged where one role
speaks several times in a row::

    <|turn|>user<|text|>Hello.<|next|>Are you there?<|end|><|turn|>assistant<|text|>Yes.<|end|>

Control strings inside roles and texts are escaped by a backslash after their
first character, which ``read_back`` undoes exactly. The loss mask is kept by
segment: the segments joined are the formatted text, and those under the mask
are the assistant's words without any control string.

Null texts and roles count as empty. Turns with equal numbers are ordered by
role and text, null numbers come first, and repeated rows stay repeated turns.
Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id, segments, formatted``: one row per conversation of ``turns``
    (``conv_id, turn, role, text``); ``segments`` has ``text`` and ``loss``."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segments(turn: Column, at: Column) -> Column:
        role = turn["role"]
        continues = (at > 0) & F.get(F.col("turns"), at - 1)["role"].eqNullSafe(role)
        close = F.when(at > 0, "<|end|>").otherwise("")
        mark = F.when(continues, F.lit("<|next|>")).otherwise(F.concat(close, F.lit("<|turn|>"), _escape(role), F.lit("<|text|>")))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(_escape(turn["text"]).alias("text"), (role == learn_from).alias("loss")),
        )

    end = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")))
    talks = talks.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))
    return talks.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""

    def block(text: Column) -> Column:
        halves = F.split(F.regexp_replace(text, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(
            F.split(halves[1], r"<\|next\|>"), lambda t: F.struct(_unescape(halves[0]).alias("role"), _unescape(t).alias("text"))
        )

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives when read back: number and
    digest of its turns, length and digest of the text learned from, total length."""
    talks = format_conversations(turns).select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    line = F.lit("\n")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
