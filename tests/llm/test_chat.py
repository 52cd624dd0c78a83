"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm import chat
from starloom.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleMarkers,
    assemble_conversations,
    format_blocks,
    format_conversations,
)
from starloom.llm.queries import conversation_digests
from starloom.operators.frames import create_literal_df
from tests.llm.prose import add_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(conv_id: int, role_codes: str) -> list[tuple]:
    return [(conv_id, turn, ROLES[code], code) for turn, code in enumerate(role_codes)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    (row,) = format_conversations(
        turns(spark, make_conversation(1, "sua")[::-1])
    ).collect()
    assert row.text == "<s><<SYS>>\ns\n<</SYS>>\n\n[INST] u [/INST][RESP] a</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["a"]


def test_supports_custom_template(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        beginning="",
        roles={
            "user": RoleMarkers("<|u|>", "<|end|>"),
            "assistant": RoleMarkers("<|a|>", "<|end|>", True),
        },
        loss_on_closing=True,
    )
    turns_df = turns(spark, [(1, 0, "user", "<|a|>"), (1, 1, "assistant", "</s>")])
    (row,) = format_conversations(turns_df, template).collect()
    assert row.text == r"<|u|><\|a|><|end|><|a|></s><|end|>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "</s>",
        "<|end|>",
    ]
    with pytest.raises(ValueError, match="control string"):
        replace(template, other_role=("<", ">", "\n"))


@pytest.mark.parametrize(
    ("turns_per_block", "blocks_per_section"),
    [(1, 512), (2, 512), (128, 512), (1, 1), (1, 3)],
)
def test_turn_order_validation_is_independent_of_block_size(
    spark, monkeypatch, turns_per_block, blocks_per_section
):
    monkeypatch.setattr(chat, "BLOCKS_PER_SECTION", blocks_per_section)
    expected_by_roles = {
        "ua": (True, True, None),
        "suau": (True, False, None),
        "uattaua": (True, True, None),
        "au": (False, False, 0),
        "uaaua": (False, False, 2),
        "uasua": (False, False, 2),
        "uau?a": (False, False, 3),
    }
    rows = [
        row
        for conv_id, codes in enumerate(expected_by_roles)
        for row in make_conversation(conv_id, codes)
    ]
    result = sorted(
        assemble_conversations(
            format_blocks(turns(spark, rows), turns_per_block=turns_per_block)
        ).collect()
    )
    assert [row[-3:] for row in result] == list(expected_by_roles.values())
    assert [row.n_turns for row in result] == list(map(len, expected_by_roles))
    assert result[0].text == "<s>[INST] u [/INST][RESP] a</s>"


def test_text_and_roles_cannot_inject_control_markers(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls(),
        *"\\\\<<[[]>/ \n$😀",
        "s>",
        "INST]",
        "<SYS>>",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice([*ROLES.values(), generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    rows = [
        (n, turn, *message)
        for n, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    for row, messages in zip(
        sorted(conversation_digests(turns(spark, rows)).collect()),
        conversations,
        strict=True,
    ):
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert row[1:5] == (
            4,
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )


def test_handles_edge_case_rows(spark):
    long_text = "</s> \\ word " * 200_000
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -900, None, None),
        (None, 0, "assistant", long_text),
        (None, 500, "user", ""),
    ]
    formatted_df = format_conversations(add_conflicting_columns(turns(spark, rows)))
    parsed_df = formatted_df.select(
        "conv_id", INSTRUCTION_TEMPLATE.read_turns(col("text"))
    )
    assert dict(parsed_df.collect()) == {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "unnumbered"),
        ],
        None: [("assistant", long_text), ("user", "")],
    }
    assert format_conversations(turns(spark, [])).collect() == []


def test_long_conversation_is_formatted_in_blocks_without_python_udfs(spark):
    blocks_df = format_blocks(turns(spark, make_conversation(1, "ua" * 5000)))
    assert blocks_df.agg(F.max("n_turns")).first()[0] == 128
    assembled_df = assemble_conversations(blocks_df)
    assert assembled_df.select("n_turns", "complete").collect() == [(10_000, True)]
    assert "Python" not in assembled_df._jdf.queryExecution().executedPlan().toString()
