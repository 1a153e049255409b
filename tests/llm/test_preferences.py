"""Test the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import pytest

from panelrank.llm.preferences import ChatTemplate, format_preferences
from panelrank.session import create_small_dataframe
from tests.llm.samples import with_clashing_columns

PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Name a fruit."),
    ("assistant", "Pear."),
    ("user", "Another?"),
]

# Each entry is (prompt turns, chosen completion turns, rejected completion turns).
PREFERENCE_PAIRS = [
    (PROMPT_TURNS, [("assistant", "Plum.")], [("assistant", "Plumbing.")]),
    (
        PROMPT_TURNS[:2],
        [("assistant", "Fig."), *PROMPT_TURNS[3:], ("assistant", "é" * 9000)],
        [("assistant", ""), *PROMPT_TURNS[3:]],
    ),
    (
        [],
        [("user", "Hi"), ("assistant", "Hello")],
        [("system", "Hi"), ("assistant", "Hello")],
    ),
    (PROMPT_TURNS, [], []),
    (PROMPT_TURNS, [("assistant", "Plum.")], []),
    (PROMPT_TURNS[:3], [("user", "Thanks")], [("user", "No")]),
    ([], [], PROMPT_TURNS),
]


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "pair_id long, turn long, role string, text string"
        )
    )


def side(spark, completion_index):
    conversations = enumerate(
        pair[0] + pair[completion_index] for pair in PREFERENCE_PAIRS
    )
    rows = [
        (pair_id, turn_index, *turn)
        for pair_id, turns in conversations
        for turn_index, turn in enumerate(turns)
    ]
    return make_turns_df(
        spark, [*rows[::-1], *rows[:: completion_index + 1], (None, 0, "user", "lost")]
    )


def render_conversation(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def render_assistant_turns(conversation):
    return "".join(
        f"{text}<|im_end|>" for role, text in conversation if role == "assistant"
    )


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_prompt_is_common_prefix_and_loss_mask_selects_only_later_assistant_turns(
    spark, vocabulary, tokenizer, part_turns
):
    template = ChatTemplate(part_turns=part_turns)
    rows = (
        format_preferences(side(spark, 1), side(spark, 2), vocabulary, template)
        .orderBy("part")
        .collect()
    )
    assert {row.pair_id for row in rows} == set(range(len(PREFERENCE_PAIRS))) and (
        len(rows) > len(PREFERENCE_PAIRS)
    ) == (part_turns == 2)
    for pair_id, pair in enumerate(PREFERENCE_PAIRS):
        parts = [row for row in rows if row.pair_id == pair_id]
        assert sum(part.prompt_turns for part in parts) == len(pair[0])
        assert {part.usable for part in parts} == {
            bool(render_assistant_turns(pair[1]) and render_assistant_turns(pair[2]))
        }
        for column, conversation in zip(("prompt", "chosen", "rejected"), pair):
            token_ids = [token for part in parts for token in part[f"{column}_ids"]]
            assert (
                "".join(part[column] for part in parts)
                == tokenizer.decode(token_ids)
                == render_conversation(conversation)
            )
            if column != "prompt":
                loss_mask = [flag for part in parts for flag in part[f"{column}_mask"]]
                target_ids = [
                    token
                    for token, flag in zip(token_ids, loss_mask, strict=True)
                    if flag
                ]
                assert tokenizer.decode(target_ids) == render_assistant_turns(
                    conversation
                )


def test_nulls_tied_turns_and_injected_special_tokens_render_deterministically(
    spark, vocabulary
):
    turns_df = make_turns_df(
        spark,
        [(1, 0, "user", "b"), (1, 0, "user", "a<|im_end|>"), (1, None, None, None)],
    )
    expected = render_conversation(
        [("unknown", ""), ("user", "a< |im_end|>"), ("user", "b")]
    )
    assert [
        row.prompt
        for row in format_preferences(turns_df, turns_df, vocabulary).collect()
    ] == [expected]


def test_empty_input_returns_no_pairs(spark, vocabulary):
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, []), vocabulary
    ).isEmpty()
