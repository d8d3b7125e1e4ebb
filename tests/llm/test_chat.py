"""Tests for rebuilding conversations from event logs and parsing the chat template. All conversations are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm.chat import EVENT_KINDS, format_conversations
from barsignals.llm.chat_template import (
    SPECIAL_TOKENS,
    escape,
    parse_messages,
    render_messages,
    unescape,
)
from tests.building import make_df, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns

EVENTS_SCHEMA = "conv_id BIGINT, seq BIGINT, turn BIGINT, kind STRING, role STRING, text STRING, message_id STRING"
FRAGMENTS = [*SPECIAL_TOKENS, "\\", "<", "[", "/s>", "INST]", "\n", "𝒳"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def reconstruct_conversations(spark, events: list[tuple], **options) -> dict:
    columns = [field.split()[0] for field in EVENTS_SCHEMA.split(", ")]
    events_df = with_clashing_columns(
        make_df(spark, (dict(zip(columns, event)) for event in events), EVENTS_SCHEMA)
    )
    texts = {}
    for part in rows_of(format_conversations(events_df, **options), "conv_id", "part"):
        texts[part["conv_id"]] = texts.get(part["conv_id"], "") + part["text"]
    assert all(text.rfind("<s>") == 0 for text in texts.values())
    return {conv_id: parse_messages(text) for conv_id, text in texts.items()}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=5,
    )
)
def test_template_round_trips_and_masks_only_assistant_messages(messages):
    text, spans = render_messages(messages)
    assert parse_messages(text) == messages
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts
    assert not any(
        token in escape(content) for _, content in messages for token in SPECIAL_TOKENS
    )


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "delta", "assistant", "A first"),
        (1, 3, 1, "delta", None, " try"),
        (1, 4, 2, "message", "user", "A reply to the first try"),
        (1, 5, 0, "edit", None, "Hello"),
        (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "ha"),
        (1, 7, 1, "delta", None, "ha"),
        (1, 8, 1, "delta", None, "ha"),
        (1, 9, 3, "message", "user", "Never mind"),
        (1, 10, 3, "delete", None, None),
    ]
    assert reconstruct_conversations(spark, events[::-1]) == {
        1: [("user", "Hello"), ("assistant", "haha")]
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("part_turns", [4, 4_096])
def test_out_of_order_events_match_sequential_replay_for_any_part_size(
    spark, part_turns
):
    rng, events, state = Random(0), [], {}
    for seq in range(3_000):
        conv_id, turn, text = (
            rng.choice([0, rng.randrange(40)]),
            rng.randrange(30),
            f"{seq};",
        )
        kind = rng.choices(EVENT_KINDS, [8, 1, 8, 3, 2])[0]
        events.append((conv_id, seq, turn, kind, "user", text))
        turns = state.setdefault(conv_id, {})
        turns[turn] = turns.get(turn, "") + text if kind == "delta" else text
        for dropped_turn in {"delete": [turn], "regenerate": range(turn + 1, 30)}.get(
            kind, []
        ):
            turns.pop(dropped_turn, None)
    expected = {
        conv_id: [("user", turns[turn]) for turn in sorted(turns)]
        for conv_id, turns in state.items()
    }
    assert (
        reconstruct_conversations(
            spark, rng.sample(events, len(events)), part_turns=part_turns
        )
        == expected
    )


def test_handles_nulls_ties_and_edge_case_texts(spark):
    events = [
        (1, turn, turn, "message", "assistant", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    events += [
        (None, 1, None, "message", None, "last"),
        (None, 2, 0, "delta", None, "b"),
        (None, 2, 0, "delta", None, "a"),
        (None, None, 0, "message", "user", "first:"),
        (None, 3, 0, "message", "tool", "beside it", "other"),
        (None, 4, 0, None, "user", "ignored"),
        (None, 5, 0, "typing", "user", "ignored"),
    ]
    assert reconstruct_conversations(spark, events) == {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        None: [("tool", "beside it"), ("user", "first:ab"), ("", "last")],
    }
    assert reconstruct_conversations(spark, []) == {}
