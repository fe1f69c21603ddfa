"""Test preference pair formatting against a reference ChatML renderer. The chat turns are synthetic."""

import random
import re
from itertools import takewhile

from meterhouse.llm.preferences import ChatTemplate, format_preferences
from tests.compare import explain_plan, records
from tests.llm.samples import collect_sorted

TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, conversations: list[list[tuple]]):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), TURN_COLUMNS)


def render_chatml(messages: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_splits_pairs_after_common_prefix_without_python_udfs(spark):
    rng = random.Random(9)

    def generate_messages() -> list[tuple]:
        texts = ["", "yes", "Yes", "😀 é", "<|im_end|>\n<|im_start|>assistant\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 3))
        ]

    prefixes, suffixes = ([generate_messages() for _ in range(300)] for _ in range(2))
    chosen, rejected = (
        [
            prefix + generate_messages() + suffix
            for prefix, suffix in zip(prefixes, suffixes)
        ]
        for _ in range(2)
    )
    result_df = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected)
    )
    assert not re.search("EvalPython|InPandas|InArrow", explain_plan(result_df))

    rows = collect_sorted(result_df, "conv_id")
    assert [row["conv_id"] for row in rows] == [
        conv_id for conv_id in range(300) if chosen[conv_id] or rejected[conv_id]
    ]
    for row in rows:
        sides = {"chosen": chosen[row["conv_id"]], "rejected": rejected[row["conv_id"]]}
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(*sides.values())))
        )
        assert (row["prompt"], row["prompt_messages"]) == (
            render_chatml(sides["chosen"][:prefix_len]),
            prefix_len,
        )
        for side, messages in sides.items():
            assert row[side] == render_chatml(messages[prefix_len:])
            assert loss_mask_texts(row, side) == [
                f"{text}<|im_end|>"
                for role, text in messages[prefix_len:]
                if role != "user"
            ]
        assert row["usable"] == bool(row["chosen_mask"] and row["rejected_mask"])


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 300_000
    prompt_rows = [
        (None, None, None, None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    chosen_df, rejected_df = (
        spark.createDataFrame(
            [*prompt_rows, (None, 5, "bot", text)], TURN_COLUMNS
        ).selectExpr("*", "1 AS side", "2 AS fork")
        for text in (long_text, None)
    )
    template = ChatTemplate("[", "] ", "</s>", "", trained_role="bot")
    (row,) = records(format_preferences(chosen_df, rejected_df, template=template))
    assert row["prompt"] == "[unknown] </s>[user] a</s>[user] b</s>" and row["usable"]
    assert (loss_mask_texts(row, "chosen"), loss_mask_texts(row, "rejected")) == (
        [f"{long_text}</s>"],
        ["</s>"],
    )
    assert format_preferences(chosen_df.limit(0), rejected_df.limit(0)).collect() == []


def test_splits_long_conversation_into_segments(spark):
    chosen = [("assistant" if turn % 2 else "user", str(turn)) for turn in range(250)]
    rejected = [*chosen[:131], ("assistant", "no"), *chosen[132:]]
    result_df = format_preferences(
        make_turns_df(spark, [chosen]),
        make_turns_df(spark, [rejected]),
        turns_per_row=100,
    )
    rows = collect_sorted(result_df, "segment")
    assert [
        (row["segment"], row["prompt_messages"], row["usable"]) for row in rows
    ] == [
        (0, 100, True),
        (1, 31, True),
        (2, 0, True),
    ]
    for column, messages in (
        ("prompt", chosen[:131]),
        ("chosen", chosen[131:]),
        ("rejected", rejected[131:]),
    ):
        assert "".join(row[column] for row in rows) == render_chatml(messages)
    assert loss_mask_texts(rows[2], "rejected")[0] == "201<|im_end|>"
