"""Tests for preference pair formatting against a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from tallyhouse.llm.preferences import SIDES, ChatTemplate, format_preferences
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpora import prose, with_clashing_columns


def create_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "pair_id long, side string, turn long, role string, text string"
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_conversation_turns(rows, pair_id, side):
    turns = [row[2:] for row in rows if row[:2] == (pair_id, side)]
    normalized_turns = [
        (turn is None, turn or 0, "unknown" if role is None else role, text or "")
        for turn, role, text in turns
    ]
    return [turn[2:] for turn in sorted(normalized_turns)]


def generate_preference_rows():
    rng, rows = random.Random(0), []
    roles = ["user", "assistant", "assistant", None]
    texts = ["yes", "no 👍", "", None, "<|im_end|>\n"]
    for pair_id in range(120):
        for turn in [*range(rng.randrange(9)), *rng.choice([[], [], [None], [1, 1]])]:
            message = rng.choice(roles), rng.choice(texts)
            for side in SIDES:
                if rng.random() > 0.04:
                    rows.append(
                        (
                            pair_id,
                            side,
                            turn,
                            *(
                                message
                                if rng.random() > 0.06
                                else (message[0], "otherwise")
                            ),
                        )
                    )
    return [*rows, *rows[:3], (500, "chosen", 0, "assistant", prose(0, 30_000))]


def test_shared_turns_become_prompt_with_custom_template(spark):
    shared_turns = [("system", "Be brief."), ("user", "2 + 2?")]
    turns_by_side = {
        "chosen": [*shared_turns, ("bot", "4"), ("user", "Sure?"), ("bot", "Yes")],
        "rejected": [*shared_turns, ("bot", "5")],
    }
    rows = [
        (1, side, i * len(side), *turn)
        for side, turns in turns_by_side.items()
        for i, turn in enumerate(turns)
    ]
    template = ChatTemplate("[", "] ", "</s>", "", trained_role="bot")
    (example,) = format_preferences(create_turns_df(spark, rows), template).collect()
    assert (example.n_prompt_turns, example.prompt) == (
        2,
        "[system] Be brief.</s>[user] 2 + 2?</s>",
    )
    assert (example.chosen, example.rejected) == (
        "[bot] 4</s>[user] Sure?</s>[bot] Yes</s>",
        "[bot] 5</s>",
    )
    assert [example.chosen[start:end] for start, end in example.chosen_loss_spans] == [
        "4</s>",
        "Yes</s>",
    ]
    assert example.is_usable


@pytest.mark.parametrize("turns_per_row", [100, 3])
def test_edge_case_pairs_preserve_all_turns_across_one_or_more_rows(
    sharded_spark, turns_per_row
):
    rows = generate_preference_rows()
    invalid_rows = [
        (None, "chosen", 0, "user", "lost"),
        (1, None, 0, "user", "lost"),
        (1, "other", 0, "user", "lost"),
    ]
    turns_df = with_clashing_columns(
        create_turns_df(sharded_spark, [*rows, *invalid_rows])
    )
    examples = sorted(
        format_preferences(turns_df, turns_per_row=turns_per_row).collect()
    )
    assert {example.pair_id for example in examples} == {row[0] for row in rows}
    for pair_id in {row[0] for row in rows}:
        parts = [example for example in examples if example.pair_id == pair_id]
        turns_by_side = {
            side: get_conversation_turns(rows, pair_id, side) for side in SIDES
        }
        prompt = commonprefix(list(turns_by_side.values()))
        assert [part.part for part in parts] == list(
            range(-(-max(map(len, turns_by_side.values())) // turns_per_row))
        )
        assert "".join(part.prompt for part in parts) == render_chatml(prompt)
        assert all(
            part.is_usable == bool(part.chosen_loss_spans and part.rejected_loss_spans)
            for part in parts
        )
        for side, turns in turns_by_side.items():
            loss_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_loss_spans"]
            ]
            assert "".join(part[side] for part in parts) == render_chatml(
                turns[len(prompt) :]
            )
            assert loss_texts == [
                f"{text}<|im_end|>"
                for role, text in turns[len(prompt) :]
                if role == "assistant"
            ]


def test_empty_input_returns_no_examples(spark):
    assert format_preferences(create_turns_df(spark, [])).isEmpty()
