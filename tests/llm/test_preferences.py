"""Compare preference pairs with a turn-by-turn reference rendering. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from recordflow.llm.preferences import ChatTemplate, format_pairs, format_preferences
from tests.llm.corpus import random_text
from tests.support import assert_rows, plan_of


def make_turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "1 AS part", "2 AS side", "3 AS chosen", "4 AS pair")


def test_formats_prompt_responses_and_loss_masks(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [(1, 3, "assistant", "4 😀")]
    rejected = [
        (1, 3, "assistant", "5"),
        (1, 4, "user", "No"),
        (1, 5, "assistant", "6"),
    ]
    pairs_df = format_preferences(
        make_turns(spark, prompt_turns + chosen),
        make_turns(spark, prompt_turns + rejected),
        ChatTemplate("[", "]", "$", " "),
    )
    assert pairs_df.toArrow().to_pylist() == [
        {
            "conv_id": 1,
            "part": 0,
            "n_prompt_turns": 3,
            "prompt": "[user]Hi$ [assistant]Hello$ [user]2+2?$ ",
            "chosen": "[assistant]4 😀$ ",
            "chosen_mask": [{"start": 11, "end": 15}],
            "rejected": "[assistant]5$ [user]No$ [assistant]6$ ",
            "rejected_mask": [{"start": 11, "end": 13}, {"start": 35, "end": 37}],
        }
    ]
    assert "Python" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_formats_single_row_pairs_without_shuffle(spark):
    prompt_turns = [("user", "2+2?"), ("user", "2+2?")]
    rows = [
        (
            1,
            [*prompt_turns, ("assistant", "4")],
            [*prompt_turns, ("assistant", "five")],
        ),
        (2, [("user", None)], [("user", ""), None]),
        (None, None, [("assistant", "x")]),
    ]
    turns_type = "array<struct<role: string, content: string>>"
    pairs_df = spark.createDataFrame(
        rows, f"id long, chosen {turns_type}, rejected {turns_type}"
    ).selectExpr("*", "1 AS prompt")
    result_df = format_pairs(pairs_df, ChatTemplate("[", "]", "$", ""), "content")
    expected = [
        (
            1,
            "[user]2+2?$[user]2+2?$",
            "[assistant]4$",
            "[assistant]five$",
            [{"start": 11, "end": 16}],
        ),
        (2, "[user]$", "", "[]$", []),
        (None, "", "", "[assistant]x$", [{"start": 11, "end": 13}]),
    ]
    assert_rows(
        result_df, expected, "id", "prompt", "chosen", "rejected", "rejected_mask"
    )
    assert (
        "Exchange" not in plan_of(result_df)
        and format_pairs(pairs_df.limit(0), text_field="content").isEmpty()
    )


def expected_pair(conv_id, *sides):
    def render_turns(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    distinct_turns = (
        {
            (-1 if turn is None else turn, role or "", text or "")
            for row_conv_id, turn, role, text in side
            if row_conv_id == conv_id
        }
        for side in sides
    )
    chosen, rejected = (
        [turn[1:] for turn in sorted(turns)] for turns in distinct_turns
    )
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(chosen, rejected, strict=False)) if x != y),
        min(len(chosen), len(rejected)),
    )
    target_texts = (
        "".join(
            f"{text}<|im_end|>"
            for role, text in turns[prefix_len:]
            if role == "assistant"
        )
        for turns in (chosen, rejected)
    )
    return [
        render_turns(chosen[:prefix_len]),
        render_turns(chosen[prefix_len:]),
        render_turns(rejected[prefix_len:]),
        *target_texts,
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 4])
def test_pairs_match_brute_force_on_edge_cases(spark, turns_per_row):
    rng = random.Random(8)
    turn_counts = {conv_id: rng.randint(1, 14) for conv_id in [*range(40), None]} | {
        40: 1500
    }
    chosen = [
        (conv_id, turn, ["user", "assistant"][turn % 2], random_text(rng, 4))
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    chosen += [
        (1, None, None, None),
        (2, 1, "assistant", ""),
        (3, 20, "assistant", "long " * 200_000),
        chosen[0],
    ]
    rejected = [
        (*row[:3], "worse") if rng.random() < 0.15 else row
        for row in chosen
        if row[0] != 5 and (row[0] != 6 or not row[1])
    ]
    rejected.append((77, 0, "assistant", "only here"))
    parts_df = format_preferences(
        make_turns(spark, chosen),
        make_turns(spark, rejected),
        turns_per_row=turns_per_row,
    )
    reassembled = defaultdict(lambda: [""] * 5)
    for row in parts_df.orderBy("part").toArrow().to_pylist():
        target_texts = (
            "".join(
                row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]
            )
            for side in ("chosen", "rejected")
        )
        chunks = [row["prompt"], row["chosen"], row["rejected"], *target_texts]
        reassembled[row["conv_id"]] = [
            acc + chunk
            for acc, chunk in zip(reassembled[row["conv_id"]], chunks, strict=True)
        ]
    assert reassembled == {
        conv_id: expected_pair(conv_id, chosen, rejected)
        for conv_id in [*turn_counts, 77]
    }


def test_splits_large_conversation_with_tied_turns_into_bounded_parts(spark, at_scale):
    chosen = [(None, i % 2, "user", f"{i:04}") for i in range(300)]
    rejected = [
        (conv_id, 10 * turn, role, text) for conv_id, turn, role, text in chosen[:-1]
    ]
    parts_df = format_preferences(
        make_turns(spark, chosen), make_turns(spark, rejected), turns_per_row=100
    ).orderBy("part")
    assert [
        (row.n_prompt_turns, "0299" in row.chosen) for row in parts_df.collect()
    ] == [(100, False)] * 2 + [(99, True)]


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(make_turns(spark, []), make_turns(spark, [])).isEmpty()
