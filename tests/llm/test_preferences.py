"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import numpy as np
import pytest

from signalmill.llm.bpe import BytePairCodec
from signalmill.llm.jobs import BYTE_VOCABULARY, get_vocabulary_path
from signalmill.llm.preferences import format_preferences
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
END_OF_TEXT = "<|endoftext|>"


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(get_vocabulary_path(BYTE_VOCABULARY), match_special=False)


def make_conversation_rows(
    conv_id: int | None, *texts: str, step: int = 1
) -> list[tuple]:
    return [
        (conv_id, i * step, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def render_turns(turns: list[tuple]) -> str:
    return "".join(f"<|{role}|>\n{text}{END_OF_TEXT}" for _, _, role, text in turns)


def decoded(codec: BytePairCodec, ids: list[int], mask: list[int] | None = None) -> str:
    selected_ids = np.array(
        (
            ids
            if mask is None
            else [
                token for token, is_target in zip(ids, mask, strict=True) if is_target
            ]
        ),
        int,
    )
    return codec.decode(selected_ids, np.array([0, len(selected_ids)]))[0]


def test_common_prefix_becomes_prompt_and_loss_mask_selects_only_assistant_text(
    table, codec
):
    chosen = make_conversation_rows(
        1, "Hi.", "Hello!", "2 + 2?", "4.", "Sure?", f"Yes {END_OF_TEXT} é."
    )
    rejected = make_conversation_rows(
        1, "Hi.", "Hello!", "2 + 2?", "5.", "Sure?", step=10
    )
    (pair,) = format_preferences(
        table(TURNS_SCHEMA, chosen[::-1]), table(TURNS_SCHEMA, rejected), codec
    ).collect()
    assert (pair.part, pair.prompt_turns, pair.usable) == (0, 3, True)
    assert (pair.prompt, pair.chosen, pair.rejected) == (
        render_turns(chosen[:3]),
        render_turns(chosen[3:]),
        render_turns(rejected[3:]),
    )
    assert all(
        decoded(codec, pair[f"{name}_ids"]) == pair[name]
        for name in ("prompt", "chosen", "rejected")
    )
    assert (
        decoded(codec, pair.chosen_ids, pair.chosen_mask)
        == f"4.{END_OF_TEXT}Yes {END_OF_TEXT} é.{END_OF_TEXT}"
    )
    assert decoded(codec, pair.rejected_ids, pair.rejected_mask) == f"5.{END_OF_TEXT}"
    assert pair.chosen_ids.count(codec.special_ids[END_OF_TEXT]) == 3


def test_random_pairs_split_at_first_differing_turn(table, codec):
    rng, expected = random.Random(0), []
    pairs = [
        [
            make_conversation_rows(n, *rng.choices("aaab", k=rng.randint(1, 9)))
            for _ in range(2)
        ]
        for n in range(300)
    ]
    for conv_id, (chosen, rejected) in enumerate(pairs):
        prefix_len = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        expected.append(
            (
                conv_id,
                prefix_len,
                render_turns(chosen[:prefix_len]),
                render_turns(chosen[prefix_len:]),
                render_turns(rejected[prefix_len:]),
            )
        )
    chosen_df, rejected_df = (
        table(TURNS_SCHEMA, [turn for pair in pairs for turn in pair[side]])
        for side in (0, 1)
    )
    formatted_df = format_preferences(chosen_df, rejected_df, codec)
    assert_same_rows(
        formatted_df.select("conv_id", "prompt_turns", "prompt", "chosen", "rejected"),
        expected,
    )


def test_handles_edge_case_pairs(table, codec):
    identical_turns = make_conversation_rows(1, "q", "a")
    malformed_turns = [(None, None, None, None), (None, 1, " Assistant", "a")]
    chosen = [
        *identical_turns,
        *identical_turns,
        *make_conversation_rows(2, "q", "a"),
        *make_conversation_rows(3, "q", "a"),
        *make_conversation_rows(4, "q", "a"),
        *malformed_turns,
    ]
    rejected = [
        *identical_turns,
        *make_conversation_rows(2, "q"),
        *make_conversation_rows(3, "other", "a"),
        malformed_turns[0],
        (None, 1, "assistant", "b" * 100_000),
    ]
    tied_turns = [(5, 0, "user", "x"), (5, 0, "user", "y")]
    extra_columns_df = table(TURNS_SCHEMA, chosen + tied_turns).selectExpr(
        "*", "1 AS side", "2 AS position", "3 AS prompt"
    )
    formatted_df = format_preferences(
        extra_columns_df, table(TURNS_SCHEMA, rejected + tied_turns[::-1]), codec
    )
    pairs = {row.conv_id: row for row in formatted_df.collect()}
    expected = {
        1: (2, False),
        2: (1, False),
        3: (0, True),
        4: (0, False),
        5: (2, False),
        None: (1, True),
    }
    assert {
        conv_id: (row.prompt_turns, row.usable) for conv_id, row in pairs.items()
    } == expected
    assert (pairs[1].prompt, pairs[1].chosen, pairs[1].chosen_ids) == (
        render_turns(identical_turns),
        "",
        [],
    )
    assert (
        pairs[None].prompt == f"<|unknown|>\n{END_OF_TEXT}" and pairs[4].rejected == ""
    )
    assert format_preferences(
        table(TURNS_SCHEMA, []), table(TURNS_SCHEMA, []), codec
    ).isEmpty()


def test_long_conversation_is_split_into_parts(table, codec, at_scale):
    chosen = make_conversation_rows(1, *map(str, range(100)))
    rejected = [*chosen[:41], (1, 41, "assistant", "no")]
    parts = (
        format_preferences(
            table(TURNS_SCHEMA, chosen),
            table(TURNS_SCHEMA, rejected),
            codec,
            turns_per_row=16,
        )
        .orderBy("part")
        .collect()
    )
    concatenated = [
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    ]
    assert len(parts) == 7 and concatenated == [
        render_turns(chosen[:41]),
        render_turns(chosen[41:]),
        render_turns(rejected[41:]),
    ]
