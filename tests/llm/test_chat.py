"""Tests for chat layouts and templates. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tripmill.frames import create_local_df
from tripmill.llm.chat_layouts import (
    TURNS_TYPE,
    aggregate_conversations,
    build_schema_catalog,
    with_turns,
)
from tripmill.llm.chat_template import ChatTemplate

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
CONTENT_PARTS = [
    {"type": "text", "text": "q"},
    {"type": "image"},
    {"type": "text", "text": "?"},
]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "p", "messages": [{"role": "user", "content": CONTENT_PARTS}, {}]},
        "messages",
        [("user", "q?"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "q", "input": "", "output": "a"},
        "instruction_output",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "q", "input": "x", "output": 4},
        "instruction_output",
        [("user", "q\n\nx"), ("assistant", "4")],
    ),
    (
        {"system": "s", "prompt": "q", "completion": "a"},
        "prompt_completion",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    (
        {"question": '{"role": 1}', "answer": None},
        "question_answer",
        [("user", '{"role": 1}'), ("assistant", "")],
    ),
    ({"messages": "not a list"}, None, None),
    (None, None, None),
]


def test_converts_each_layout_to_canonical_turns(spark):
    rows = [
        (index, json.dumps(record), "old")
        for index, (record, _, _) in enumerate(RECORDS)
    ]
    df = create_local_df(
        spark, [*rows, (-1, "{cut", "old")], "id int, line string, turns string"
    )
    converted_df = with_turns(df, F.try_parse_json("line")).select(
        "id", "layout", "turns"
    )
    assert_rows_equal(
        converted_df,
        [
            (-1, None, None),
            *((index, *record[1:]) for index, record in enumerate(RECORDS)),
        ],
    )
    catalog = {
        tuple(row.paths): row.records
        for row in build_schema_catalog(df, F.try_parse_json("line")).collect()
    }
    assert catalog["input", "instruction", "output"] == 2
    assert catalog["messages", "messages.content", "messages.role"] == 1


def test_aggregates_turns_in_order_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    df = create_local_df(
        spark,
        [*rows, (None, 0, "user", "n")],
        "conv_id int, turn int, role string, text string",
    )
    record = F.to_variant_object(F.struct("role", "text"))
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "z"),
    ]
    assert_rows_equal(
        aggregate_conversations(with_turns(df, record)),
        [(1, expected_turns), (None, [("user", "n")])],
    )
    assert (
        ChatTemplate()
        .format(aggregate_conversations(with_turns(df.limit(0), record)))
        .collect()
        == []
    )


def test_loss_mask_covers_escaped_assistant_text(spark):
    conversations = [([("user", "é"), ("assistant", "</s>")],), ([],), (None,)]
    formatted_df = (
        ChatTemplate()
        .format(create_local_df(spark, conversations, f"turns {TURNS_TYPE}"))
        .drop("turns")
    )
    expected_text = (
        "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\n&#60;/s><|im_end|>\n"
    )
    assert_rows_equal(
        formatted_df, [(expected_text, [(52, 8)]), ("", []), (None, None)]
    )


def test_escaping_prevents_special_token_injection(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        "&#60;",
        "&#38;",
        "&#10;",
        "&",
        "#",
        "60;",
        "<",
        "\n",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    conversations.append([("assistant", "long </s>" * 100_000)])
    formatted_df = template.format(
        create_local_df(spark, zip(conversations), f"turns {TURNS_TYPE}")
    )
    round_trip_df = formatted_df.select(
        "turns", "formatted", template.parse(), template.trained_text()
    )
    for turns, rendered, parsed_turns, trained_text in round_trip_df.collect():
        assert parsed_turns == turns
        assert trained_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert (
            rendered.count("<|im_start|>") == rendered.count("<|im_end|>") == len(turns)
        )
        assert "</s>" not in rendered and "[INST]" not in rendered


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="### ")
