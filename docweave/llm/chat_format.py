"""Chat formatting with Spark expressions only.

The turns of a conversation are sorted, neighbours of one role become one message, and the messages
are joined to one text:

    <|start|>user<|message|>first turn<|part|>second turn of the same role<|end|>
    <|start|>assistant<|message|>answer<|end|>        (without the line break)

A text that holds something like a control string gets a backslash into it (`<|` becomes `<\\|`, `<\\|`
becomes `<\\\\|`), which is undone on reading, so every conversation can be read back turn by turn.

Turns are ordered by turn number, then role and text; null numbers come first. Null roles and texts
count as empty. Rows without a conversation id form one conversation. The loss mask covers the texts of
the assistant and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import bind

TRAINED_ROLE = "assistant"
START, MESSAGE, PART, END = "<|start|>", "<|message|>", "<|part|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: its id, `formatted`, and `segments`, the same text in pieces with `in_loss`
    set on those that count for training."""
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    chats = turns.groupBy(F.col(conv_col).alias(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def segments(ts: Column) -> Column:
        def pieces(t: Column, i: Column) -> Column:
            opening = F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE))
            before = (
                F.when(i == 0, opening)
                .when(F.get(ts, i - 1)["role"] == t["role"], F.lit(PART))
                .otherwise(F.concat(F.lit(END), opening))
            )
            return F.array(
                F.struct(before.alias("text"), F.lit(False).alias("in_loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("in_loss")),
            )

        return F.concat(F.flatten(F.transform(ts, pieces)), F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss"))))

    return chats.select(conv_col, bind(F.col("_turns"), segments).alias("segments")).select(
        conv_col, F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (`role`, `text`) in order."""
    messages = F.filter(F.split(formatted, r"<\|start\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = unescape(F.substring_index(message, MESSAGE, 1))
        body = F.regexp_replace(message, r"(?s)\A.*?<\|message\|>|<\|end\|>\z", "")
        return F.transform(F.split(body, r"<\|part\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
