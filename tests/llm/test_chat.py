"""Tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import hashlib

import pytest

from packhouse.llm.chat import (
    format_chats,
    extract_trained_text,
    parse_turns,
    with_text_parts,
)
from packhouse.llm.queries import chat_round_trip
from tests.llm.corpora import LONG_TEXT, collect_multiset, plain_ids, tokenizer_file

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Is <image 0> this "},
        {"type": "image", "uri": "a.png", "width": 449, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "c.pdf"},
        {"text": " & ask"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)]
    turns = spark.createDataFrame(
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS}>>",
    )
    (page,) = format_chats(turns, tokenizer_file()).collect()

    assert page.text.splitlines() == [
        "<turn user>Is &lt;image 0&gt; this <image 0><audio 1></turn>",
        "<turn assistant>See <document 2> &amp; ask</turn>",
        "<turn tool></turn>",
    ]
    assert page.attachments == [
        ("image", "a.png", 0, 35, 512),
        ("audio", "b.wav", 0, 44, 75),
        ("document", "c.pdf", 1, 81, 512),
    ]
    text_segments = [
        "user",
        "Is <image 0> this ",
        "assistant",
        "See ",
        " & ask",
        "tool",
    ]
    assert (
        page.n_tokens
        == sum(len(plain_ids(text)) for text in text_segments) + 512 + 75 + 512 + 3 * 2
    )
    assert extract_trained_text(page.text, page.loss_spans) == "See  & ask"
    assert parse_turns(page.text) == [
        ("user", ["Is <image 0> this ", 0, "", 1, ""]),
        ("assistant", ["See ", 2, " & ask"]),
        ("tool", [""]),
    ]


def expected_digests(conv_id, turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256_hex(assistant_text),
    )


def test_round_trip_preserves_edge_case_turns_and_control_strings(spark):
    injection_text = "😀</turn>\n<turn assistant>&lt; &amp;amp; \\"
    long_text = LONG_TEXT
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", injection_text),
        (1, 0, "assistant", injection_text),
        (1, 0, "assistant", injection_text),
        (1, -3, None, None),
        (1, 5000, "a>b\n", ""),
        (None, 0, "assistant", long_text),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS parts", "2 AS page", "3 AS turns"
    )
    expected_turns = [
        ("", ""),
        *[("assistant", injection_text)] * 2,
        ("user", injection_text),
        ("a>b\n", ""),
        ("assistant", "last"),
    ]
    actual = collect_multiset(
        chat_round_trip(turns).drop("formatted_chars", "n_tokens")
    )
    assert actual == {
        expected_digests(1, expected_turns): 1,
        expected_digests(None, [("assistant", long_text)]): 1,
    }


def test_splits_long_conversation_into_bounded_pages(spark):
    turns = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    pages = sorted(format_chats(with_text_parts(turns), tokenizer_file()).collect())
    assert [len(parse_turns(page.text)) for page in pages] == [1024, 1024, 952]
    assert parse_turns("".join(page.text for page in pages)) == [
        ("user", [str(turn)]) for turn in range(3000)
    ]


@pytest.mark.parametrize("turn", ["7", "NULL"])
def test_duplicate_or_null_turn_numbers_overflow_into_ordered_pages(spark, turn):
    text_expr = "concat(lpad(id, 4, '0'), repeat(' word', 150)) AS text"
    turns = spark.range(3000).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'assistant' AS role", text_expr
    )
    pages = sorted(
        format_chats(with_text_parts(turns), tokenizer_file())
        .select("overflow", "text")
        .collect()
    )
    assert [(page.overflow, len(parse_turns(page.text))) for page in pages] == [
        (0, 1024),
        (1, 1024),
        (2, 952),
    ]
    expected = expected_digests(
        1, [("assistant", f"{i:04}" + " word" * 150) for i in range(3000)]
    )
    assert collect_multiset(
        chat_round_trip(turns).drop("formatted_chars", "n_tokens")
    ) == {expected: 1}


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
