"""Test that each reply yields one training example whose turns can be parsed back. The conversations are synthetic."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql.functions import col

from forecourt.llm.chat import expand_conversations, parse_turns, trainable_text
from forecourt.llm.queries import conversation_digests
from tests.llm.corpora import digest, with_clashing_columns
from tests.support import row_counts, create_df, get_physical_plan


def turns(spark, *rows):
    return with_clashing_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_examples_include_prior_turns_and_train_only_on_last_reply(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé😀"),
        ("user", "Why?"),
        ("assistant", "So."),
        ("user", "Bye"),
    ]
    examples_df = expand_conversations(
        turns(spark, *[(1, index, *turn) for index, turn in enumerate(messages)][::-1])
    )
    first_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé😀<|im_end|>\n"
    )
    second_text = (
        first_text
        + "<|im_start|>user\nWhy?<|im_end|>\n<|im_start|>assistant\nSo.<|im_end|>\n"
    )
    actual = sorted(
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples_df.collect()
    )
    assert actual == [(2, first_text, "Hé😀"), (4, second_text, "So.")]


def test_special_tokens_in_role_or_text_cannot_inject_turns(spark):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|\\",
        "<|line_break|>",
    ]
    payloads = [a + b for a, b in product(fragments, fragments)]
    conversations = {
        conv_id: [(text, text), ("assistant", text)]
        for conv_id, text in enumerate(payloads)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, messages in conversations.items()
        for index, turn in enumerate(messages)
    ]
    parsed_df = expand_conversations(turns(spark, *rows)).select(
        "conv_id", parse_turns(col("text")), trainable_text()
    )
    assert sorted(parsed_df.collect()) == [
        (conv_id, conversations[conv_id], text) for conv_id, text in enumerate(payloads)
    ]


def test_edge_case_conversations_round_trip(spark):
    long_reply = "wörd " * 300_000
    conversations = {
        1: [
            (0, "system", "b"),
            (0, "user", "a"),
            (0, "user", "b"),
            (1, "assistant", None),
            (None, None, "last"),
        ],
        2: [(0, "user", "unanswered")],
        3: [(0, "assistant", long_reply), (0, "assistant", long_reply)],
        None: [
            (index, ["user", "assistant"][index % 2], f"turn {index}")
            for index in range(300)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in reversed(messages)
    ]
    actual = {
        row.conv_id: row for row in conversation_digests(turns(spark, *rows)).collect()
    }
    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        replies = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        assert actual[conv_id][1:5] == (
            len(messages),
            digest(transcript),
            len(replies),
            digest(replies),
        )
        assert actual[conv_id].formatted_chars > len(transcript)
    assert {conv_id: row.n_examples for conv_id, row in actual.items()} == {
        1: 2,
        2: 1,
        3: 2,
        None: 150,
    }


def test_unanswered_conversation_yields_example_only_when_requested(spark):
    unanswered_df = turns(spark, (1, 0, "user", "Hello?"))
    assert expand_conversations(unanswered_df).isEmpty()
    assert row_counts(
        expand_conversations(unanswered_df, True).select(trainable_text(), "is_whole")
    ) == {("", True): 1}
    assert conversation_digests(turns(spark)).isEmpty()


def test_conversation_digests_uses_one_shuffle_and_no_python_udfs(spark, corpus):
    plan = get_physical_plan(
        conversation_digests(spark.read.parquet(f"{corpus}/conversations.parquet"))
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)
