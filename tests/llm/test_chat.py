"""Tests for chat formatting round trips and the turn-order state machine."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import with_conflicting_columns
from tests.samples import make_dataframe, collect_records, values
from tickloom.cli import main
from tickloom.llm import jobs
from tickloom.llm.chat import (
    DEFAULT_CHAT_TEMPLATE,
    validate_turn_order,
    format_conversations,
    parse_turns,
)
from tickloom.llm.reports import chat_report

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": None}


def turns(spark, rows):
    # All chat turns in this file are synthetic test data.
    return make_dataframe(
        spark, "conv_id long, turn long, role string, text string", rows
    )


def parse_turns_by_conversation(formatted_df):
    rows = collect_records(
        formatted_df.select("conv_id", parse_turns(col("text")).alias("turns"))
    )
    return {
        row["conv_id"]: [tuple(turn.values()) for turn in row["turns"]] for row in rows
    }


def test_formats_conversation_with_loss_on_assistant_turns(spark):
    turns_df = turns(spark, [(1, 1, "assistant", "Hi</s>"), (1, 0, "user", "Hello")])
    [example] = collect_records(format_conversations(turns_df))
    assert (
        example["text"]
        == "<|turn|>user<|text|>Hello</s><|turn|>assistant<|text|>Hi␛3;</s>"
    )
    assert [segment["text"] for segment in example["segments"] if segment["loss"]] == [
        "Hi␛3;"
    ]

    [example] = collect_records(
        format_conversations(
            turns_df, replace(DEFAULT_CHAT_TEMPLATE, train_on_close=True)
        )
    )
    assert [segment["text"] for segment in example["segments"] if segment["loss"]] == [
        "Hi␛3;",
        "</s>",
    ]


def test_adversarial_texts_and_roles_cannot_inject_turns(spark):
    rng = random.Random(8)
    fragments = [
        *DEFAULT_CHAT_TEMPLATE.controls,
        "␛",
        "␛1;",
        "0;",
        "<",
        "</",
        "s>",
        "<|",
        "turn|>",
    ]
    fragments += ["\\E", "\n", "é"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        n: [(fuzz_text(), fuzz_text()), ("assistant", fuzz_text())] * 2
        for n in range(200)
    }
    turns_df = turns(
        spark,
        [
            (n, i, *turn)
            for n in conversations
            for i, turn in enumerate(conversations[n])
        ],
    )
    formatted_df = format_conversations(turns_df)
    assert parse_turns_by_conversation(formatted_df) == conversations
    for text in values(formatted_df, "text"):
        assert [text.count(control) for control in DEFAULT_CHAT_TEMPLATE.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
        ]
    expected_loss_chars = [(n, 2 * len(conversations[n][1][1])) for n in conversations]
    assert values(chat_report(turns_df), "conv_id", "loss_chars") == expected_loss_chars


def test_turn_order_validation_matches_regex_across_blocks(spark):
    role_sequences = [
        "".join(roles)
        for count in range(1, 6)
        for roles in product(ROLES, repeat=count)
    ]
    role_sequences += ["ua" * 700, "ua" * 300 + "a" + "ua" * 300]
    rows = [
        (n, 100 * (i - 2), ROLES[role], "")
        for n, sequence in enumerate(role_sequences)
        for i, role in enumerate(sequence)
    ]
    expected = [
        (
            n,
            bool(re.fullmatch("s?(ua)*u?", sequence)),
            bool(re.fullmatch("s?(ua)+", sequence)),
        )
        for n, sequence in enumerate(role_sequences)
    ]
    validated_df = validate_turn_order(turns(spark, rows))
    assert values(validated_df, "conv_id", "is_valid", "is_complete") == expected


def test_formats_all_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "last"), (1, 0, "user", None), (1, 1, None, "")]
    rows += [
        (None, 0, "user", long_text),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
    ]
    formatted_df = format_conversations(with_conflicting_columns(turns(spark, rows)))
    assert parse_turns_by_conversation(formatted_df) == {
        None: [("user", long_text)],
        1: [("user", ""), ("", ""), ("user", "last")],
        2: [("user", "a"), ("user", "a"), ("user", "b")],
    }
    assert values(formatted_df, "conv_id", "is_valid") == [
        (None, True),
        (1, False),
        (2, False),
    ]


def test_empty_input_returns_no_examples(spark):
    assert chat_report(turns(spark, [])).count() == 0


@pytest.mark.parametrize(
    "change",
    [
        {"reserved": ("<s>", "s>x")},
        {"reserved": ("turn",)},
        {"close_turn": "##"},
        {"escape": "<"},
        {"escape": ";"},
        {"final_states": ("nowhere",)},
    ],
)
def test_rejects_ambiguous_or_invalid_template(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_CHAT_TEMPLATE, **change)


def test_cli_saves_chat_examples_for_sample_data(spark, small_market, out):
    main(
        ["chat_examples", "--input", small_market, "--save", out, "--show", "0"], [jobs]
    )
    input_df = spark.read.parquet(f"{small_market}/conversations.parquet")
    expected = {}
    for conv_id, _, *turn in values(input_df, "conv_id", "turn", "role", "text"):
        expected.setdefault(conv_id, []).append(tuple(turn))
    assert (
        parse_turns_by_conversation(spark.read.parquet(out).filter("is_valid"))
        == expected
    )
