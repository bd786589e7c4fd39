"""Tests for normalizing chat layouts into turns and round-tripping turns through templates.

All conversations are synthetic.
"""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from siltwind.llm import chat_layouts
from siltwind.llm.chat_layouts import Layout, Turn
from siltwind.llm.chat_template import Template
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values

SAMPLE_TURNS = [("user", "Why?"), ("assistant", "So.")]
CHAT_SCHEMA = (
    "conv_id long, text string, turns array<struct<role: string, text: string>>"
)

RECORD_CASES = [
    (
        "messages",
        {"messages": [{"role": r, "content": t} for r, t in SAMPLE_TURNS]},
        SAMPLE_TURNS,
    ),
    (
        "messages",
        {
            "meta": {"a": [1]},
            "messages": [
                {"content": t, "name": "n", "role": r} for r, t in SAMPLE_TURNS
            ],
        },
        SAMPLE_TURNS,
    ),
    (
        "messages",
        {
            "system": "Be brief.",
            "prompt": "Why?",
            "messages": [{"role": None, "content": 7}, None],
        },
        [("system", "Be brief."), ("", "7"), ("", "")],
    ),
    (
        "message_parts",
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Wh"}, {"image": "x"}, {"text": "y?"}],
                },
                {"role": "assistant", "content": "So."},
            ]
        },
        SAMPLE_TURNS,
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Why?"},
                {"from": "gpt", "value": "So."},
            ]
        },
        SAMPLE_TURNS,
    ),
    (
        "dialog",
        {
            "dialog": {
                "turns": [{"author": {"role": r}, "text": t} for r, t in SAMPLE_TURNS]
            }
        },
        SAMPLE_TURNS,
    ),
    (
        "instruction",
        {"system": None, "instruction": "Why?", "input": "", "output": "So."},
        SAMPLE_TURNS,
    ),
    (
        "instruction",
        {"instruction": "Add.", "input": "1 2", "output": None},
        [("user", "Add.\n\n1 2"), ("assistant", "")],
    ),
    ("completion", {"prompt": "Why?", "completion": "So."}, SAMPLE_TURNS),
    ("question", {"question": "Why?", "answer": "So."}, SAMPLE_TURNS),
    (None, {"query": {"body": "Why?"}, "reply": "So."}, None),
    (None, {"prompt": "Why?"}, None),
    (None, [1], None),
]


def make_records_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("text", "record")


def test_selects_layout_by_schema_fingerprint(spark):
    texts = [
        *(json.dumps(record) for _, record, _ in RECORD_CASES),
        None,
        "",
        '{"prompt": "cut',
    ]
    converted_df = chat_layouts.to_turns(make_records_df(spark, texts))
    rows = converted_df.orderBy("doc_id").collect()
    assert [(row.layout, row.turns) for row in rows[:-3]] == [
        (name, turns) for name, _, turns in RECORD_CASES
    ]
    assert {(row.fingerprint, row.layout, row.turns) for row in rows[-3:]} == {
        (None, None, None)
    }
    assert rows[0].fingerprint == rows[1].fingerprint != rows[3].fingerprint
    assert values(chat_layouts.unmapped_schemas(converted_df)) == [
        ([], 4),
        (["prompt"], 1),
        (["query", "query.body", "reply"], 1),
    ]


def test_accepts_custom_layout_and_rejects_ambiguous_layouts(spark):
    records_df = make_records_df(spark, [json.dumps(RECORD_CASES[-3][1])])
    layout = Layout(
        "support", (Turn("user", ("query.body",)), Turn("assistant", ("reply",)))
    )
    assert values(chat_layouts.to_turns(records_df, [layout]), "turns") == [
        (SAMPLE_TURNS,)
    ]
    with pytest.raises(ValueError, match="both fit"):
        chat_layouts.to_turns(records_df, [layout, Layout("twin", layout.parts[::-1])])


def test_group_turns_sorts_turns_and_limits_part_size(spark):
    turns = [
        (0, None, None),
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "b", "w"),
        (2, "a", "y"),
        (None, "a", "z"),
    ]
    turns_df = spark.createDataFrame(turns[::-1], "turn long, role string, text string")
    grouped_df = chat_layouts.group_turns(
        turns_df.withColumns({"conv_id": F.lit(1), "part": F.lit(9)}), 2
    )
    assert [part for _, _, part in values(grouped_df)] == [
        [("", ""), ("a", "x")],
        [("a", "x"), ("b", "w")],
        [("a", "y"), ("a", "z")],
    ]


def test_part_size_limit_holds_with_duplicates_and_null_turn_numbers(spark):
    chats = {
        1: [(n, "user", f"plain {n}") for n in range(20)],
        2: [
            (0, "user", "first"),
            *[(1, "assistant", "again")] * 300,
            (2, "user", "last"),
        ],
        None: [(None, "user", f"unnumbered {n:03}") for n in range(100)],
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    reassembled = {conv_id: [] for conv_id in chats}
    for part in chat_layouts.group_turns(turns_df, 8).orderBy("part").collect():
        assert 1 <= len(part.turns) <= 8
        reassembled[part.conv_id] += part.turns
    assert reassembled == {
        conv_id: [turn[1:] for turn in turns] for conv_id, turns in chats.items()
    }
    assert chat_layouts.group_turns(turns_df.limit(0)).isEmpty()


def test_render_returns_escaped_text_and_loss_spans(spark):
    chats = [
        (1, "", [("user", r"a\b</turn>"), ("assistant", r"🙂\1"), (None, None)]),
        (2, "", []),
        (3, "", None),
    ]
    expected_text = (
        "<turn>user<text>a\\b\\3</turn>\n<turn>assistant<text>🙂\\01</turn>\n"
    )
    expected_text += "<turn><text></turn>\n"
    rendered_df = Template().render(spark.createDataFrame(chats, CHAT_SCHEMA))
    span_start = expected_text.index("🙂")
    assert values(rendered_df.drop("turns")) == [
        (1, expected_text, [(span_start, span_start + 4)]),
        (2, "", []),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "template", [Template(), Template("<|im_start|>", "<|im_sep|>", "<|im_end|>")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [*template.markers, *"\\\\0123<>\n🙂", "turn>", "assistant"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    rendered_df = template.render(
        spark.createDataFrame(
            [(n, "", chat) for n, chat in enumerate(chats)], CHAT_SCHEMA
        )
    )
    parsed_df = rendered_df.select(
        "conv_id",
        template.read_turns(rendered_df.text),
        template.loss_text(rendered_df.text, rendered_df.loss_spans),
    )
    assert values(parsed_df) == [
        (
            n,
            chat,
            "".join(text for role, text in chat if role == "assistant"),
        )
        for n, chat in enumerate(chats)
    ]


@pytest.mark.parametrize(
    "markers", [("###", "<b>", "<c>"), ("<a>", "<a>", "<c>"), ("<1>", "<b>", "<c>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        Template(*markers)


def test_formatting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    records_df = spark.range(0, 4).select(F.col("id").cast("string").alias("record"))
    plan = (
        Template()
        .render(chat_layouts.to_turns(records_df))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.toString())
    assert (
        values(Template().render(chat_layouts.to_turns(make_records_df(spark, []))))
        == []
    )
