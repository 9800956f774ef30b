"""Convert conversations into one training example per assistant turn, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role``, a newline, ``text<|im_end|>`` and a newline. Every special token
starts with ``<|``, so each ``<|`` in a role or text is escaped by appending a backslash. This prevents content
from ending or injecting a turn, is reversible, and leaves ordinary text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_CONTROL, _ESCAPED_CONTROL = "<|", "<|\\"
_LINE_BREAK_IN_ROLE = "<|line_break|>"


def escape(text: Column) -> Column:
    """Escape all special tokens in ``text``."""
    return replace(text, lit(_CONTROL), lit(_ESCAPED_CONTROL))


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit(_ESCAPED_CONTROL), lit(_CONTROL))


def expand_conversations(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build a training example for each assistant turn in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns`` and the ``text`` of all turns through the reply. Only the reply is trainable:
    it spans ``[loss_start, loss_end)`` in zero-based code points. ``is_whole`` marks examples that contain the
    entire conversation. With ``keep_unanswered``, a conversation that does not end in a reply also produces a
    full-conversation example, with an empty loss span, so that no turns are dropped.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` with nulls last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.

    Each turn is shuffled once; context is duplicated only after the shuffle, as examples are emitted. A task
    holds no more data per conversation than the conversation's last example contains.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(
        lit(TURN_START),
        replace(escape(role), lit("\n"), lit(_LINE_BREAK_IN_ROLE)),
        lit("\n"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    rendered = concat(header, escape(text), lit(TURN_END))
    turns_with_offsets = turns.select(
        "conv_id",
        rendered.alias("rendered"),
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(rendered))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        when(role == TRAINED_ROLE, length(escape(text))).alias("reply_length"),
    )
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
        ).alias("transcript"),
        collect_list(struct("n_turns", "end", "reply_length")).alias("cuts"),
        F.max("n_turns").alias("all_turns"),
    )

    def is_example_end(turn: Column) -> Column:
        return turn["reply_length"].isNotNull() | (
            lit(keep_unanswered) & (turn["n_turns"] == col("all_turns"))
        )

    loss_end = col("end") - len(TURN_END)
    return conversations.select("*", inline(F.filter("cuts", is_example_end))).select(
        "conv_id",
        "n_turns",
        left("transcript", "end").alias("text"),
        (loss_end - coalesce("reply_length", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == col("all_turns")).alias("is_whole"),
    )


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        return struct(
            unescape(replace(role, lit(_LINE_BREAK_IN_ROLE), lit("\n"))).alias("role"),
            unescape(substr(turn, length(role) + 2)).alias("text"),
        )

    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(text, lit(turn_pattern)), parse_turn)
