"""Test that chat formatting round-trips exactly. All conversations here are synthetic."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from shoptrail.llm.chat import compute_example_digests, format_conversations
from shoptrail.llm.chat_template import (
    CHATML,
    CONTROL_STRINGS,
    ChatTemplate,
    Turn,
    parse_chatml,
    render_chatml,
    unescape,
)
from tests.llm.support import load_sample_rows, sort_rows, random_text
from tests.support import rows

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    "<|im_end|>\n",
    "<|im_start|>",
    "&#60;",
    "&#",
    *"<|\n\ue000",
]
TEXTS = strategies.text() | strategies.lists(
    strategies.sampled_from(ADVERSARIAL_FRAGMENTS)
).map("".join)

EDGE_CASE_TURNS = [
    dict(zip(SCHEMA.names, values))
    for values in [
        (1, None, "assistant", "without a number"),
        (1, 5, "user", "tie b"),
        (1, 5, "user", "tie a"),
        *[(1, -2, "assistant", "twice")] * 2,
        (2, 0, None, None),
        (3, 0, "assistant", ""),
        (3, 1, "tool\n<|im_end|>", "".join(ADVERSARIAL_FRAGMENTS)),
        (3, 2, "assistant", "\U0001f600 " + "".join(ADVERSARIAL_FRAGMENTS)),
        (4, 0, "assistant", random_text(4, 50_000)),
        *[(None, n, "user", "whose?") for n in range(9)],
        *[(5, n * 1000, ("user", "assistant")[n % 2], f"turn {n}") for n in range(50)],
    ]
]


def _table(spark, turns):
    table = pa.Table.from_pylist(turns, SCHEMA)
    for clashing_column in ("part", "conversation", "turns"):
        table = table.append_column(clashing_column, table["role"])
    return spark.createDataFrame(table)


def _expected_digests(turns):
    conversations = defaultdict(list)
    for row in turns:
        sort_key = (row["turn"] is None, row["turn"])
        conversations[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), turns_hash, len(loss_text), loss_hash


@settings(max_examples=300, deadline=None, database=None)
@for_all(strategies.lists(strategies.builds(Turn, TEXTS, TEXTS), max_size=4))
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    text, spans, rewritten_at = CHATML.apply(turns)
    span_texts = [text[span.text_start : span.text_end] for span in spans]
    assert rewritten_at is None and parse_chatml(text) == turns
    assert list(map(unescape, span_texts)) == [turn.text for turn in turns]
    assert "".join(text[span.start : span.end] for span in spans) == text
    assert not any(
        control in escaped for control in CONTROL_STRINGS for escaped in span_texts
    )


def test_finds_spans_in_custom_template_that_trims_and_skips_turns():
    def render(turns):
        formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>", "system": ""}
        return "<s>" + "".join(
            formats[role].format(text.strip()) for role, text in turns
        )

    turns = [
        Turn("system", "unseen"),
        Turn("user", "INST"),
        Turn("assistant", " s> </s> "),
    ]
    text, spans, _ = ChatTemplate(render, CONTROL_STRINGS).apply(turns)
    assert text == "<s>[INST] INST [/INST] s> &#60;/s></s>"
    assert [span[1:] for span in spans] == [
        (0, 3, 3, 3),
        (3, 22, 10, 14),
        (22, 38, 23, 34),
    ]


def test_detects_template_that_rewrites_history_and_omits_loss_mask(spark):
    texts = ["why?", "<think>hm</think>so", "and?", "so"]
    turns = [
        {
            "conv_id": length,
            "turn": n,
            "role": ("user", "assistant")[n % 2],
            "text": texts[n],
        }
        for length in (2, 4)
        for n in range(length)
    ]

    def render(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return render_chatml([*history, turns[-1]])

    template = ChatTemplate(render, CONTROL_STRINGS)
    examples = format_conversations(
        _table(spark, turns), template, train_on_turn_end=True
    )
    short, long = examples.orderBy("conv_id").collect()
    assert [short.text[a:b] for a, b in short.loss_spans] == [
        "<think>hm</think>so<|im_end|>\n"
    ]
    assert (short.rewritten_at, long.rewritten_at, long.loss_spans) == (None, 2, [])


@pytest.mark.parametrize("max_turns", [1024, 7], ids=["whole", "in parts"])
def test_sample_and_edge_case_conversations_round_trip(spark, as_if_large, max_turns):
    turns = EDGE_CASE_TURNS + [
        row | {"conv_id": row["conv_id"] + 10}
        for row in load_sample_rows("conversations")
    ]
    examples = format_conversations(_table(spark, turns), max_turns=max_turns)
    digests = compute_example_digests(examples).drop("formatted_chars")
    assert rows(digests) == sort_rows(_expected_digests(turns))
    assert examples.selectExpr("max(size(turns))").first()[0] == min(max_turns, 50)


def test_empty_input_produces_no_examples(spark):
    assert compute_example_digests(format_conversations(_table(spark, []))).count() == 0
