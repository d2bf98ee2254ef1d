"""Tests for chat event replay and lossless chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from rankshelf.llm.chat import (
    ChatTemplate,
    audit_chats,
    replay_events,
    format_chats,
    turns_to_events,
)
from tests.llm.corpus import create_df, sort_rows

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, event string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EVENT_LOG = [
    (1, 1, 0, 1, "message", "user", "Hullo"),
    (1, 2, 1, 2, "message", "assistant", None),
    (1, 3, 1, 2, "delta", None, "Wrong"),
    (1, 4, 0, 1, "edit", None, "Hi [INST]"),
    (1, 5, 1, 2, "regenerate", None, None),
    (1, 6, 1, 2, "delta", None, "Good 🙂"),
    (1, 7, 1, 2, "delta", None, " day"),
    (1, 7, 1, 2, "delta", None, " day"),
    (1, 8, 2, 3, "message", "user", "Never mind"),
    (1, 9, 2, 3, "delete", None, None),
    (1, 10, 2, 3, "delta", None, "late"),
    (1, 11, 0, 1, "reaction", None, "ignored"),
    (1, 12, 0, 1, None, None, "ignored"),
]


def test_formats_out_of_order_events_with_loss_mask(spark):
    (row,) = format_chats(
        create_df(
            spark, random.Random(1).sample(EVENT_LOG, len(EVENT_LOG)), EVENT_SCHEMA
        )
    ).collect()
    assert row.text == "[INST]Hi &#91;INST][/INST]<s>Good 🙂 day</s>"
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Good 🙂 day"
    ]


def test_replay_events_handles_ties_and_nulls(spark):
    events = [
        (None, 1, None, None, "delta", None, "c"),
        (None, 1, None, None, "delta", "user", "b"),
        (None, 1, None, None, "message", None, "a"),
        (None, None, None, None, "delta", None, "before the start"),
        (2, 1, 0, 0, "delete", None, None),
        (2, 2, 0, 0, "edit", None, "back"),
    ]
    messages_df = replay_events(create_df(spark, events, EVENT_SCHEMA)).select(
        "conv_id", "role", "text"
    )
    assert sort_rows(messages_df.collect()) == [(2, "", "back"), (None, "user", "abc")]


def test_arbitrary_text_and_roles_round_trip_in_multipart_conversations(spark):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().control_strings,
        *"&# &#91; &#38;# & # [ < INST] /s> é🙂 \\".split(),
        "\n",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", None]
    turns = [
        (turn % 3 // 2, turn, rng.choice(roles), "".join(rng.choices(fragments, k=6)))
        for turn in range(-300, 700)
    ]
    turns += [
        (5, 0, "assistant", None),
        (5, 0, "user", "a"),
        (5, 0, "user", "b"),
        (5, 0, "user", "b"),
    ]
    turns += [
        (5, 1, "assistant", "long " * 100_000),
        (5, None, "assistant", "last"),
        (None, 0, "user", ""),
    ]

    formatted_df = format_chats(
        turns_to_events(create_df(spark, rng.sample(turns, len(turns)), TURN_SCHEMA))
    )
    expected = []
    for conv_id in (0, 1, 5, None):
        messages = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    assert sort_rows(
        audit_chats(formatted_df).drop("formatted_chars").collect()
    ) == sort_rows(expected)
    assert formatted_df.where("conv_id = 0").count() > 2


def test_replay_and_formatting_use_single_shuffle(spark, capsys):
    format_chats(create_df(spark, EVENT_LOG, EVENT_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_formatting_completed_turns_uses_single_shuffle(spark, capsys):
    format_chats(
        turns_to_events(create_df(spark, [(1, 0, "user", "Hi")], TURN_SCHEMA))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_digests_are_independent_of_part_boundaries(spark):
    turns_by_conv = {1: (0, 1), 2: (0, 1000), 3: (1000, 1001), None: (-1000, None)}
    turns = [
        (conv_id, turn, "assistant", text)
        for conv_id, turn_ids in turns_by_conv.items()
        for turn, text in zip(turn_ids, "ab")
    ]
    reports = audit_chats(
        format_chats(turns_to_events(create_df(spark, turns, TURN_SCHEMA)))
    ).collect()
    assert (
        len(reports) == len(turns_by_conv)
        and len({report[1:] for report in reports}) == 1
    )


def test_empty_event_log(spark):
    assert audit_chats(format_chats(create_df(spark, [], EVENT_SCHEMA))).collect() == []


@pytest.mark.parametrize(
    "markers",
    [{"user": ("USER:", "[END]")}, {"a": ("<x>", "<y>"), "b": ("<x>", "<z>")}],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers)
