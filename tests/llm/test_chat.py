"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import random

from riskweave.llm.chat import ChatTemplate, format_chats
from riskweave.workspace import materialize
from tests.llm.corpus import SCHEMAS, staying_in_the_jvm, table, with_clashing_columns
from tests.support import assert_same_rows


def chat_ml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(spark, as_if_large):
    rng = random.Random(0)
    candidate_turns = [
        (role, text) for role in ("user", "assistant") for text in ("hi", "é😀")
    ]
    chats = [
        tuple(rng.choices(candidate_turns, [6, 2, 2, 1], k=rng.randint(1, 5)))
        for _ in range(200)
    ]
    rows = [
        (conv_id, conv_id + 3 * turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    }
    with staying_in_the_jvm():
        result_df = materialize(
            format_chats(
                table(spark, rng.sample(rows, len(rows)), SCHEMAS["conversations"])
            )
        )
    expected = [
        (chats.index(chat), 0, chats.count(chat), len(chat), chat_ml(chat))
        for chat in maximal_chats
    ]
    assert_same_rows(result_df.drop("trained_spans"), expected)
    for row in result_df.collect():
        assistant_turns = [
            f"{text}<|im_end|>\n"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_turns


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "user", "b")] * 2,
        (1, 1, "tool", "c"),
    ]
    rows += [
        (None, 0, "user", "nobody's"),
        (None, 1, "user", "x" * 100_000),
        (2, 7, "unknown", ""),
    ]
    turns_df = with_clashing_columns(
        table(spark, rows, SCHEMAS["conversations"]), "part", "message"
    )
    result_df = format_chats(turns_df, ChatTemplate("", ": ", "|")).select(
        "conv_id", "text"
    )
    expected = [
        (1, "unknown: |tool: c|user: b|user: last|"),
        (None, f"user: nobody's|user: {'x' * 100_000}|"),
    ]
    assert_same_rows(result_df, expected)


def test_splits_oversized_conversation_and_deduplicates_its_snapshots(spark):
    turns = [("user", f"turn {turn_index}") for turn_index in range(500)]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, n_turns in enumerate((499, 500, 3))
        for turn_index, turn in enumerate(turns[:n_turns])
    ]
    parts = sorted(
        format_chats(
            table(spark, rows, SCHEMAS["conversations"]), part_bytes=100 * 1024
        ).collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (1, part, 100) for part in range(5)
    ]
    assert "".join(row.text for row in parts) == chat_ml(turns)
