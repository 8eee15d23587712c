"""Test record layouts, chat template rendering and lossless round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json
import random

import pytest

from cuadre.llm import chat, queries
from cuadre.llm.chat import END, START, Layout, Turn
from tests.llm.support import sort_rows, collect_sorted, with_conflicting_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, records):
    rows = [
        (i, json.dumps(value) if isinstance(value, dict) else value)
        for i, value in records
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, record string")
    )


def make_conversations(spark, conversations):
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(conversations)), schema)
    )


def turns_to_tuples(turns):
    return turns and list(map(tuple, turns))


def test_normalizes_each_layout_to_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ]
    cases = [
        (
            {
                "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
                "prompt": "x",
                "response": "y",
            },
            EXCHANGE,
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"role": None}]},
            [("user", "Q?"), ("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            [("assistant", "A")],
        ),
        (
            {"instruction": "Q", "input": "x", "output": None},
            [("user", "Q\n\nx"), ("assistant", "")],
        ),
        (
            {"instruction": "Q", "response": "A", "system": "S"},
            [("system", "S"), *EXCHANGE],
        ),
        ({"prompt": "Q", "completion": "A"}, EXCHANGE),
        ({"completion": "A", "meta": {"source": 1}, "prompt": "Q"}, EXCHANGE),
        ({"question": "Q", "answer": 42}, [("user", "Q"), ("assistant", "42")]),
        (
            {"messages": [{"role": "user", "content": '[{"text": "x"}]'}]},
            [("user", '[{"text": "x"}]')],
        ),
        *(
            (invalid, None)
            for invalid in (
                {"title": "Q"},
                {"messages": "Q"},
                '{"prompt": ',
                "[1]",
                "",
                None,
            )
        ),
    ]
    result = (
        chat.normalize_turns(
            make_records(spark, enumerate(record for record, _ in cases))
        )
        .sort("conv_id")
        .collect()
    )
    assert [turns_to_tuples(row.turns) for row in result] == [
        turns for _, turns in cases
    ]
    assert [row.layout is None for row in result] == [
        turns is None for _, turns in cases
    ]
    assert result[6].fingerprint == result[7].fingerprint != result[8].fingerprint


def test_custom_layout_handles_nested_paths_with_null_and_duplicate_ids(spark):
    turn_specs = [Turn("user", ["ask.body"]), Turn("assistant", ["reply.body"])]
    layout = Layout("ticket", ["ask.body", "reply.body"], turn_specs)
    record = {"ask": {"body": "Q"}, "reply": {"body": "A"}}
    result = chat.normalize_turns(
        make_records(spark, [(None, record), (1, record), (1, record)]), [layout]
    ).collect()
    assert sort_rows((row.conv_id, turns_to_tuples(row.turns)) for row in result) == [
        (i, EXCHANGE) for i in (1, 1, None)
    ]


def test_renders_chat_template_with_loss_spans(spark):
    conversations = [[("user", "ñ <|x"), ("assistant", "ok")], [], None, [(None, None)]]
    rendered = chat.render(make_conversations(spark, conversations))
    assert [
        (row.formatted, turns_to_tuples(row.loss_spans))
        for row in rendered.sort("conv_id").collect()
    ] == [
        (f"{START}user\nñ <\\|x{END}\n{START}assistant\nok{END}\n", [(57, 2)]),
        ("", []),
        (None, None),
        (f"{START}\n{END}\n", []),
    ]


def test_round_trip_preserves_adversarial_and_long_conversations(spark):
    rng = random.Random(1)
    fragments = [
        START,
        END,
        f"{END}\n",
        "assistant",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "😀",
        "\x00",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n % 9)
        ]
        for n in range(300)
    ]
    conversations += [
        [("assistant", random_text()) for _ in range(20_000)],
        [("assistant", "<" + "\\" * 500_000 + "|é")],
    ]
    result = (
        chat.parse_rendered(chat.render(make_conversations(spark, conversations)))
        .sort("conv_id")
        .collect()
    )
    for turns, row in zip(conversations, result, strict=True):
        assert turns_to_tuples(row.turns) == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.formatted.count(START) == row.formatted.count(END) == len(turns)


def test_collects_messages_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "n")] * 2
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts = (
        chat.collect_messages(with_conflicting_columns(df))
        .sort("conv_id", "part")
        .select("messages.content")
    )
    assert [row.content for row in parts.collect()] == [
        ["n", "n"],
        ["", "a", "b"],
        ["z"],
    ]


def test_splitting_long_conversation_does_not_change_results(spark):
    df = spark.range(3000).selectExpr(
        "1L AS conv_id",
        "id - 5 AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    split_df, unsplit_df = (
        chat.collect_messages(df, size).selectExpr(
            "*", "to_json(struct(messages)) AS record"
        )
        for size in (100, 9000)
    )
    assert (split_df.count(), unsplit_df.count()) == (30, 1)
    assert collect_sorted(queries.chat_round_trip(split_df)) == collect_sorted(
        queries.chat_round_trip(unsplit_df)
    )


def test_detects_struct_record_layout_from_populated_fields(spark):
    schema = "prompt string, completion int, conversations array<struct<from: string, value: string>>, messages string"
    rows = [
        ("Q", 42, None, "x"),
        (None, None, [("human", "Q"), ("gpt", "A")], None),
        ("Q", None, [], None),
        None,
    ]
    records = spark.createDataFrame(
        list(enumerate(rows)), f"conv_id long, record struct<{schema}>"
    )
    assert [
        (row.layout, turns_to_tuples(row.turns))
        for row in chat.normalize_turns(records).sort("conv_id").collect()
    ] == [
        ("prompt_completion", [("user", "Q"), ("assistant", "42")]),
        ("speakers", EXCHANGE),
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize("record", ["struct(messages)", "to_json(struct(messages))"])
def test_round_trip_preserves_large_turn_and_roles_from_other_layouts(spark, record):
    turns = [("human", "a"), ("model", "aa"), ("assistant", "a" * 25_000_000)]
    turn_sizes = [
        (1, index, role, len(text)) for index, (role, text) in enumerate(turns)
    ]
    df = spark.createDataFrame(
        turn_sizes, "conv_id long, turn long, role string, size int"
    )
    parts = chat.collect_messages(
        df.selectExpr("*", "repeat('a', size) AS text"), turns_per_part=2
    )
    expected_digest = hashlib.sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    ).hexdigest()
    result = queries.chat_round_trip(
        parts.selectExpr("conv_id", "part", f"{record} AS record")
    )
    assert collect_sorted(result, "n_turns", "turns_sha256", "loss_chars") == [
        (3, expected_digest, 25_000_000)
    ]


def test_conversation_with_unparseable_part_has_null_aggregates(spark):
    parts = make_records(
        spark, [(0, {"prompt": "Q", "completion": "A"}), (1, "{cut off")]
    )
    result = queries.chat_round_trip(
        parts.selectExpr("7L AS conv_id", "conv_id AS part", "record")
    )
    assert collect_sorted(result) == [(7, *[None] * 6)]


def test_empty_input(spark):
    assert (
        collect_sorted(
            chat.parse_rendered(
                chat.render(chat.normalize_turns(make_records(spark, [])))
            )
        )
        == []
    )
