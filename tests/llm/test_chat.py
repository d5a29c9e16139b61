"""Tests for chat layouts and templates. All chat turns, including injection attempts, are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from keyweave.llm.chat_layouts import (
    MessageListMapping,
    TurnMapping,
    normalize_turns,
    extract_field_paths,
    build_layout_report,
)
from keyweave.llm.chat_template import ChatTemplate, format_chats, compute_audit_digests
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_df, get_executed_plan, with_conflicting_columns

SINGLE_TURN_CHAT = [("user", "q"), ("assistant", "a")]


def create_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, (dict, list)) else record
        for record in records
    ]
    return create_df(spark, enumerate(texts), "conv_id bigint, record string")


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_extracts_nested_field_paths():
    assert extract_field_paths(
        '{"a": [{"b": 1}, {"c": {"d": [null]}}], "e": "", "f": []}'
    ) == {"a[].b", "a[].c.d[]", "e"}


def test_normalizes_every_layout_to_canonical_turns(spark):
    speakers = [
        {"from": "human", "value": "q"},
        {"from": "gpt", "value": "a"},
        {"from": "tool", "value": 5},
    ]
    parts = [
        {
            "role": "user",
            "content": [
                {"type": "text", "text": "q"},
                {"type": "image"},
                {"text": "!"},
            ],
        }
    ]
    cases = [
        (
            {"prompt": "q", "completion": "a", "meta": {"tags": ["x"]}},
            "prompt",
            SINGLE_TURN_CHAT,
        ),
        (
            {"system": "s", "prompt": None, "completion": "a"},
            "prompt",
            [("system", "s"), ("user", ""), SINGLE_TURN_CHAT[1]],
        ),
        (
            {"instruction": "q", "input": "", "output": "a", "system": None},
            "instruction",
            SINGLE_TURN_CHAT,
        ),
        (
            {"instruction": "q", "input": "i", "output": "a"},
            "instruction",
            [("user", "q\n\ni"), SINGLE_TURN_CHAT[1]],
        ),
        (
            {"question": {"text": "q"}, "answer": {"text": "a", "votes": 3}},
            "question",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([*SINGLE_TURN_CHAT, (None, None)]),
            "messages",
            [*SINGLE_TURN_CHAT, ("", "")],
        ),
        ({"conversations": speakers}, "speakers", [*SINGLE_TURN_CHAT, ("tool", "5")]),
        ({"messages": parts}, "content_parts", [("user", "q!")]),
        *[
            (record, None, None)
            for record in ({"prompt": "q"}, {"messages": []}, [1], "{broken", "", None)
        ],
    ]
    result = normalize_turns(
        with_conflicting_columns(create_records_df(spark, [case[0] for case in cases]))
    )
    expected = [(conv_id, *case[1:], "clash") for conv_id, case in enumerate(cases)]
    assert_rows_equal(result.select("conv_id", "layout", "turns", "seen"), expected)
    assert "Exchange" not in get_executed_plan(result)


def test_schema_fingerprint_ignores_values_and_field_order(spark):
    records = [
        {"a": 1, "b": [{"c": 2}]},
        {"b": [{"c": "x"}, {"c": None}], "a": "long"},
        {"a": 1, "b": {"c": 2}},
        None,
    ]
    report = build_layout_report(
        normalize_turns(create_records_df(spark, records))
    ).select("records", "example")
    assert_rows_equal(
        report, [(2, json.dumps(records[0])), (1, json.dumps(records[2])), (1, None)]
    )


def test_supports_custom_layout_mappings(spark):
    layouts = {
        "log": [
            TurnMapping("system", "setup.rules"),
            MessageListMapping("log.lines", "by.name", "said", {"me": "user"}),
        ]
    }
    record = {
        "setup": {"rules": "s"},
        "log": {"lines": [{"by": {"name": "me"}, "said": "q"}]},
    }
    assert_rows_equal(
        normalize_turns(create_records_df(spark, [record]), layouts).select("turns"),
        [([("system", "s"), SINGLE_TURN_CHAT[0]],)],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>", ["$x"])],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    control_tokens = [template.start, template.middle, template.end, *template.reserved]
    fragments = [
        *control_tokens,
        *[c[:2] for c in control_tokens],
        *[c[2:] for c in control_tokens],
        "\\",
        "<\\/s>",
        "\n",
        "😀",
        "$1",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    chats += [chats[0], [("assistant", "é\\" * 400_000)], SINGLE_TURN_CHAT * 500]
    formatted_df = format_chats(
        create_records_df(spark, map(messages, chats)), template
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "chat.*",
        template.parse(F.col("chat.text")),
        template.loss_text(F.col("chat")),
    )
    rows = sorted(collect_rows(parsed_df))
    assert [turns for _, _, _, turns, _ in rows] == chats
    for _, text, spans, turns, loss_text in rows:
        responses = [content for role, content in turns if role == "assistant"]
        assert [text.count(token) for token in control_tokens] == [len(turns)] * 3 + [
            0
        ] * len(template.reserved)
        assert (len(spans), loss_text) == (len(responses), "".join(responses))


def test_formats_text_and_loss_mask(spark):
    result = format_chats(
        create_records_df(
            spark, [messages([("user", "😀"), ("assistant", "</s>")]), None]
        )
    )
    text = "<s>user[TEXT]😀</s><s>assistant[TEXT]<\\/s></s>"
    assert_rows_equal(result.select("chat.*"), [(text, [(36, 5)]), (None, None)])


def test_digests_hash_conversation_parts_in_order(spark):
    parts = create_records_df(
        spark,
        [
            messages(SINGLE_TURN_CHAT[:1]),
            None,
            messages(SINGLE_TURN_CHAT[1:]),
            messages(SINGLE_TURN_CHAT[1:]),
        ],
    )
    chats = format_chats(
        parts.selectExpr(
            "bigint(NULL) AS conv_id", "nullif(conv_id, 3) AS part", "record"
        )
    )
    turns_digest, loss_digest = (
        hashlib.sha256(text).hexdigest()
        for text in (b"user\nq\n" + b"assistant\na\n" * 2, b"aa")
    )
    assert_rows_equal(
        compute_audit_digests(chats.repartition(3)),
        [(None, 3, turns_digest, 2, loss_digest, 18 + 2 * 23)],
    )


def test_single_part_fast_path_matches_default_digests(spark):
    parts = create_records_df(
        spark,
        [
            messages(SINGLE_TURN_CHAT),
            None,
            messages([("assistant", "é\\</s>")]),
            *[messages(SINGLE_TURN_CHAT)] * 2,
        ],
    )
    flagged_df = parts.selectExpr(
        "least(conv_id, 3) AS conv_id",
        "conv_id AS part",
        "nullif(conv_id < 3, false)",
        "record",
    )
    chats = format_chats(flagged_df.toDF("conv_id", "part", "alone", "record"))
    assert_rows_equal(
        compute_audit_digests(chats, is_whole="alone"), compute_audit_digests(chats)
    )
    with pytest.raises(PythonException, match="conversation 3 has several parts"):
        compute_audit_digests(
            chats.withColumn("alone", F.col("part") < 4), is_whole="alone"
        ).collect()


def test_rejects_control_tokens_that_allow_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="<<s>")


def test_empty_input(spark):
    assert_rows_equal(
        compute_audit_digests(
            format_chats(create_records_df(spark, []).withColumn("part", F.lit(0)))
        ),
        [],
    )
