"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "shard",
    "size",
    "order",
    "node",
    "point",
    "origin",
    "kept",
    "rules",
    "slot",
    "ids",
    "score",
)


def generate_text(seed, num_words):
    """Generate reproducible sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "an be co di el fo gu ha ik jo ku la mé no or pi ra su te vo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "1 AS `dotted.name`",
    )


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


LONG_TEXT = generate_text("long", 120_000)

# Covers nulls in every column, empty and blank texts, a very long text and word, and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", None),
    (9003, " \t\n\x0b\x0c\r", None, "web"),
    (9004, LONG_TEXT),
    (9005, "x" * 70_000),
    (9006, generate_text("twice", 80)),
    (9006, generate_text("twice", 80)),
    (9006, generate_text("same id", 70)),
    (9007, generate_text("twice", 80)),
    (None, generate_text("no id", 90)),
    (None, generate_text("twice", 80)),
    (-5, "한글 😀 é \x00 ΣΑΣ <|endoftext|>"),
]


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def plain_ids(text, name="word_bpe_49k.json"):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
