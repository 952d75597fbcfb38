"""Tests for event replay on hand-written logs and lossless chat template round trips. All turns are synthetic."""

import random

import pytest

from caselake.llm.chat import (
    ChatTemplate,
    replay_events,
    format_conversations,
    parse_rendered,
)
from caselake.runtime import literal_table
from tests.llm.support import assert_native_plan, to_multiset

EVENT_SCHEMA = "conv_id long, seq long, message_id string, kind string, role string, text string, step string"


def _make_events(spark, rows):
    return literal_table(
        spark,
        [(*row, "clashing") for row in random.Random(0).sample(rows, len(rows))],
        EVENT_SCHEMA,
    )


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 1, "q", "start", "user", "Helo"),
        (1, 2, "a", "start", "assistant", None),
        (1, 3, "a", "delta", None, "Wrong"),
        (1, 4, "q", "edit", None, "Hello"),
        (1, 5, "a", "regenerate", None, ""),
        *[(1, 6, "a", "delta", None, "Hi")] * 2,
        (1, 7, "x", "start", "user", "oops"),
        (1, 8, "x", "delete", None, None),
        (1, 9, "x", "delta", None, "late"),
        (1, 10, "a", "delta", None, " there"),
        (1, 11, "a", "rating", None, "good"),
        (1, None, "a", "delta", None, "!"),
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "start", None, "a"),
        (None, 1, None, None, None, "ignored"),
        (2, 1, "q", "delete", None, None),
        (2, 2, "q", "edit", "user", "back"),
    ]
    expected = [
        (1, "q", 1, "user", "Hello"),
        (1, "a", 2, "assistant", "Hi there!"),
        (None, None, 1, "", "ab"),
    ]
    assert to_multiset(replay_events(_make_events(spark, events))) == to_multiset(
        [*expected, (2, "q", 1, "user", "back")]
    )


def test_escapes_special_tokens_and_limits_loss_spans_to_assistant_text(spark):
    events = [
        (1, 1, "q", "start", "user", "a < b [1] </s>"),
        (1, 2, "a", "start", "assistant", "😀[INST]"),
    ]
    (row,) = format_conversations(_make_events(spark, events)).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>a < b [1] &#60;/s><|im_end|><|im_start|>assistant<|im_sep|>😀&#91;INST]<|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀&#91;INST]"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[turn]", "{says}", "</s>", ("$$",))]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(1)
    fragments = "<|im_start|> <|im_sep|> <|im_end|> <|im_ </s> [INST] [turn] {says} $ & #60; &#38; < [ \\ \0 é 😀".split()
    fragments += ["\n", "\r", " "]

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    turns_by_conv = {
        conv_id: [
            (
                rng.choice(["assistant", random_text(2)]),
                random_text(rng.choice([0, 9, 900])),
            )
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 3, 5, 8, 200])
    }
    events = [
        (conv_id, seq, str(seq), "start", *turn)
        for conv_id, turns in turns_by_conv.items()
        for seq, turn in enumerate(turns)
    ]
    parsed_df = parse_rendered(
        format_conversations(_make_events(spark, events), template), template
    )
    assert_native_plan(parsed_df)
    rows = parsed_df.collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in rows} == turns_by_conv
    for row in rows:
        assert row.loss_text == "".join(
            text for role, text in turns_by_conv[row.conv_id] if role == "assistant"
        )

    parts = (
        format_conversations(_make_events(spark, events), template, part_span=50)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert len(parts) == 9
    assert "".join(part.formatted for part in parts) == "".join(
        row.formatted for row in sorted(rows)
    )


def test_empty_event_log_yields_no_conversations(spark):
    assert parse_rendered(format_conversations(_make_events(spark, []))).count() == 0


@pytest.mark.parametrize("marker", ["", "&x", "<<"])
def test_rejects_unparseable_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
