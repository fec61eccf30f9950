"""Test that chat windows respect the token budget and preserve every turn, using synthetic data."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from harvestlens.llm.chat import ChatBudget, format_conversations, parse_turns
from harvestlens.llm.queries import read_corpus_table
from tests.helpers import TINY_LIMITS, configured

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_FRAGMENTS = [
    "\\",
    "<",
    ">",
    "/",
    "turn",
    "</turn>\n",
    "<turn:assistant>",
    "\n",
    "😀",
    "$1",
    " ok",
]


def collect_windows(spark, rows, budget):
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"start": F.lit(9), "tokens": F.lit(9)}
    )
    windows_df = format_conversations(turns_df, budget, tokens=F.length("text"))
    parsed_df = windows_df.withColumn("turns", parse_turns(F.col("text")))
    return parsed_df.orderBy("conv_id", "first_token").collect()


def extract_loss_targets(window) -> list[str]:
    return [
        re.sub(r"\\(.)", r"\1", window.text[start:end])
        for start, end in window.loss_spans
    ]


def test_splits_conversation_into_expected_windows(spark):
    messages = [("system", "s"), ("user", "u1"), ("assistant", "a1"), ("user", "u2")]
    messages += [("assistant", "a2"), ("user", "u" * 20), ("assistant", "a3")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    windows = collect_windows(spark, rows, ChatBudget(window=11, history=6, markers=1))

    assert [[turn.text for turn in window.turns] for window in windows] == [
        ["s", "u1", "a1", "u2"],
        ["s", "a1", "u2", "a2"],
        ["s", "u" * 20],
        ["s", "a3"],
    ]
    assert [extract_loss_targets(window) for window in windows] == [
        ["a1"],
        ["a2"],
        [],
        ["a3"],
    ]
    assert [window.n_repeated for window in windows] == [0, 3, 1, 1]
    assert [window.over_budget for window in windows] == [False, False, True, False]
    assert windows[-1].text == "<turn:system>s</turn>\n<turn:assistant>a3</turn>\n"


@pytest.mark.parametrize(
    "limits", [{}, TINY_LIMITS], ids=["in one task", "across tasks"]
)
def test_windows_cover_each_turn_once_within_budget(spark, limits):
    rng = random.Random(8)
    budget = ChatBudget(window=60, history=25, markers=1)

    def make_random_turn(conv_id: int | None, turn: int | None) -> tuple:
        role = rng.choice(
            ["user", "assistant", "assistant", "system", None, "o>d d\n</turn>"]
        )
        return (
            conv_id,
            turn,
            role,
            "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randrange(6))) or None,
        )

    rows = [
        (1, -1, "system", "be brief"),
        *(make_random_turn(1, turn // 2) for turn in range(900)),
    ]
    rows += [
        make_random_turn(conv_id, turn)
        for conv_id in (None, 2, 3)
        for turn in (None, 0, 1) * 4
    ]
    rows += [
        (4, 0, "system", "alone"),
        (5, 0, "assistant", "<turn" * 5000),
        (5, 1, "user", "?"),
    ]
    rows += [(6, 0, "assistant", "same")] * 50
    with configured(spark, limits):
        windows = collect_windows(spark, rows, budget)

    assert {window.conv_id for window in windows} == {row[0] for row in rows}
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        keyed_turns = [
            (t is None, t, r or "", text or "")
            for id_, t, r, text in rows
            if id_ == conv_id
        ]
        turns = [turn[2:] for turn in sorted(keyed_turns)]
        offset = 0
        system_prompt = turns[:1] if turns[0][0] == "system" else []
        for window in conv_windows:
            repeated_turns, new_turns = (
                window.turns[: window.n_repeated],
                window.turns[window.n_repeated :],
            )
            history = repeated_turns[len(system_prompt) :]
            assert new_turns and new_turns == turns[offset : offset + len(new_turns)]
            assert repeated_turns == (
                system_prompt + turns[offset - len(history) : offset] if offset else []
            )
            assert sum(len(turn.text) + 1 for turn in history) <= budget.history
            assert window.n_tokens == sum(len(turn.text) + 1 for turn in window.turns)
            assert window.n_tokens <= budget.window or (len(new_turns), history) == (
                1,
                [],
            )
            assert extract_loss_targets(window) == [
                turn.text for turn in new_turns if turn.role == "assistant"
            ]
            assert (
                window.text.count("<turn")
                == window.text.count("</turn")
                == len(window.turns)
            )
            offset += len(new_turns)
        assert offset == len(turns)


def test_empty_input_returns_no_windows(spark):
    assert collect_windows(spark, [], ChatBudget()) == []


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    windows_df = format_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Exchange|Python|Arrow|Pandas", plan) == ["Exchange"]
