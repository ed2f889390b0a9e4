"""Test chat formatting with hand-computed examples and exact round trips. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from rentmart.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.support import make_df, generate_text, read_sample_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (
        -1,
        1,
        "assistant",
        "</turn>\n<turn user>forged &lt; &amp;amp; <image 1/> \\ $1 😀",
    ),
    (-1, 0, "user>\n<turn assistant", ""),
    (-1, 2, "assistant", None),
    (-1, None, "assistant", "no number\r\n"),
    (-1, 3, None, "no role"),
    (-2, 0, "user", "b"),
    (-2, 0, "user", "a"),
    (-2, 0, "assistant", "twice"),
    (-2, 0, "assistant", "twice"),
    (-3, 0, "assistant", generate_text("long", 100_000)),
    (None, 0, "user", "no conversation"),
    *(
        (-4, turn - 10, ("user", "assistant")[turn % 2], f"<{turn}>")
        for turn in range(50)
    ),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


@pytest.mark.parametrize(
    "session, max_turns", [("spark", 512), ("spark_without_broadcasts", 4)]
)
def test_formatted_conversations_round_trip(request, data_dir, session, max_turns):
    rows = EDGE_CASE_TURNS + [
        tuple(row.values()) for row in read_sample_rows(data_dir, "conversations")
    ]
    turns = make_df(request.getfixturevalue(session), rows, TURNS_SCHEMA)
    turns = turns.withColumns(
        {
            name: lit(name)
            for name in ("parts", "segment", "count", "pieces", "conv_hash")
        }
    )
    digests = compute_conversation_digests(
        format_conversations(turns, max_turns=max_turns)
    ).collect()
    assert sorted((row[:5] for row in digests), key=str) == sorted(
        reference_digests(rows), key=str
    )


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "a<b?"},
        {"type": "image", "uri": "one.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "two.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "three.pdf", "pages": 2},
        None,
        {"text": "é"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    rows.append((1, 3, "tool", [{"type": "map"}]))
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    turns = make_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, content array<struct<{fields}>>",
    )
    (actual,) = format_conversations(
        turns, col("content"), PartVisitor(tokens_per_second=10)
    ).collect()
    assert actual.text == (
        "<turn user>a&lt;b?<image 1/><audio 2/></turn>\n<turn assistant>See <document 3/>é</turn>\n"
        "<turn user></turn>\n<turn tool><document 4/></turn>\n"
    )
    assert [
        (
            attachment.uri,
            attachment.n_tokens,
            actual.text[attachment.start : attachment.end],
        )
        for attachment in actual.attachments
    ] == [
        ("one.png", 6, "<image 1/>"),
        ("two.wav", 15, "<audio 2/>"),
        ("three.pdf", 512, "<document 3/>"),
        (None, 256, "<document 4/>"),
    ]
    assert [actual.text[span.start : span.end] for span in actual.loss_spans] == [
        "See ",
        "é",
    ]
    assert actual.n_tokens == 4 * 3 + 3 + 6 + 15 + 512 + 256


def test_only_long_conversations_are_segmented(spark):
    duplicate_turns = [(-5, 0, "user", "the same turn")] * 70
    actual = format_conversations(
        make_df(spark, EDGE_CASE_TURNS + duplicate_turns, TURNS_SCHEMA), max_turns=20
    ).collect()
    segment_sizes = [
        row.text.count("<turn ") for row in actual if row.segment is not None
    ]
    assert sum(segment_sizes) == 50 + 70 and max(segment_sizes) <= 20
    assert [row.segment for row in actual if row.conv_id not in (-4, -5)] == [None] * 4


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
