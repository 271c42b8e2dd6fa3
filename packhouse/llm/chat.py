"""Format multimodal conversations as training text with a loss mask.

Each turn is rendered as ``<turn role>content</turn>`` followed by a newline. Text parts are inlined with ``&``, ``<``
and ``>`` escaped as XML entities, so text cannot be mistaken for a marker. Any other part becomes a placeholder such
as ``<image 0>``, where the number is its index in the attachments list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from packhouse.llm.arrays import lengths_to_offsets
from packhouse.llm.tokenizing import broadcast_encoder

PAGE_TURNS = 1024

# Sorting by these columns, with nulls last, puts the pages in reading order.
PAGE_ORDER = ("conv_id", "page", "overflow")

_CHARS_PER_BATCH = 1 << 20
_MARKERS_PER_TURN = 2

_PAGE_SCHEMA = (
    "conv_id long, page long, overflow long, text string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, turn: long, offset: long, n_tokens: long>>, n_tokens long"
)

_TURN_PATTERN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.DOTALL)
_PLACEHOLDER_PATTERN = re.compile(r"<\w+ (\d+)>")


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: _FlatteningVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: _FlatteningVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: _FlatteningVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: _FlatteningVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_PART_TYPES = {"image": Image, "audio": Audio, "document": Document}


def _parse_part(part: dict) -> Part:
    part_cls = _PART_TYPES.get(part.get("type"), Text)
    return part_cls(*(part.get(attribute.name) for attribute in fields(part_cls)))


@dataclass(frozen=True)
class TokenExpansion:
    """Settings for the number of tokens that a model's encoders produce per attachment."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


def _count_units(amount: float | None, unit_size: int = 1) -> int:
    """Return ``amount / unit_size`` rounded up, or 1 if the amount is missing or out of range."""
    return math.ceil(amount / unit_size) if amount and 0 < amount < 1 << 31 else 1


@dataclass
class _FlatteningVisitor:
    """Visitor that renders turns and their parts in order, tracking loss spans and attachments."""

    expansion: TokenExpansion
    trained_roles: frozenset[str]
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    turn: int | None = None
    is_trained: bool = False
    wording: list[str] = field(default_factory=list)
    other_tokens: int = 0
    loss_spans: list[tuple] = field(default_factory=list)
    attachments: list[tuple] = field(default_factory=list)

    def add_turn(self, turn: int | None, role: str, parts: list[Part]) -> None:
        self.turn, self.is_trained = turn, role in self.trained_roles
        self.wording.append(role)
        self.other_tokens += _MARKERS_PER_TURN
        self._write(f"<turn {escape(role)}>")
        for part in parts:
            part.accept(self)
        self._write("</turn>\n")

    def visit_text(self, part: Text) -> None:
        start = self.length
        self.wording.append(part.text or "")
        self._write(escape(part.text or ""))
        if self.is_trained and start < self.length:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: Image) -> None:
        num_tiles = _count_units(part.width, self.expansion.tile_pixels) * _count_units(
            part.height, self.expansion.tile_pixels
        )
        self._attach("image", part.uri, num_tiles * self.expansion.tokens_per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _count_units(part.seconds) * self.expansion.tokens_per_second,
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _count_units(part.pages) * self.expansion.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self.attachments.append((kind, uri, self.turn, self.length, num_tokens))
        self.other_tokens += num_tokens
        self._write(f"<{kind} {len(self.attachments) - 1}>")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_Page = tuple[int | None, int | None, int, _FlatteningVisitor]


def _batch_pages(pages: Iterator[_Page]) -> Iterator[list[_Page]]:
    batch, num_chars = [], 0
    for page in pages:
        batch.append(page)
        num_chars += page[-1].length
        if num_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in a ``parts`` column, overwriting any existing one."""
    return turns_df.withColumn(
        "parts", F.expr("array(struct('text' AS type, CAST(text AS string) AS text))")
    )


def format_chats(
    turns_df: DataFrame,
    tokenizer_file: str,
    expansion: TokenExpansion = TokenExpansion(),
    trained_roles: frozenset[str] = frozenset({"assistant"}),
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Flatten rows of conv_id, turn, role and parts into one text per conversation.

    A part is a struct with a type and any available fields of ``Text``, ``Image``, ``Audio`` or ``Document``. Unknown
    types are treated as text. Conversations are split into a new row, or *page*, every ``page_turns`` turn numbers,
    so very long ones are distributed across tasks without truncation. If turn numbers are duplicated or null, a page
    overflows into additional rows of ``page_turns`` turns each. Spark sorts those turns, so no task holds them all in
    memory.

    A null role or text is treated as empty, and null parts are skipped. Rows with a null conv_id form one
    conversation. Null turns sort last, on a null page; duplicate turns are all kept, ordered by role and parts. Empty
    input returns no rows, and other columns are ignored.

    Returns:
        conv_id, page, overflow (0-based), text, loss_spans (the text parts of ``trained_roles``, in code points, end
        exclusive), attachments (kind, uri, turn, the placeholder's offset, and the n_tokens that it expands to), and
        n_tokens (the total for roles, texts and attachments, plus two markers per turn).
    """
    encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_file)
    schema = to_arrow_schema(DataType.fromDDL(_PAGE_SCHEMA))

    def flatten_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
        sorted_turns = (turn for batch in batches for turn in batch.to_pylist())
        for (conv_id, page), turn_group in groupby(
            sorted_turns, key=itemgetter("conv_id", "page")
        ):
            for overflow, indexed_turns in groupby(
                enumerate(turn_group), key=lambda pair: pair[0] // page_turns
            ):
                visitor = _FlatteningVisitor(expansion, trained_roles)
                for _, turn in indexed_turns:
                    visitor.add_turn(
                        turn["turn"],
                        turn["role"],
                        [_parse_part(part) for part in turn["parts"] or () if part],
                    )
                yield conv_id, page, overflow, visitor

    def format_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in _batch_pages(flatten_turns(batches)):
            *keys, visitors = zip(*pages)
            _, token_offsets = encoder().encode(
                pa.array(
                    [text for visitor in visitors for text in visitor.wording],
                    pa.string(),
                )
            )
            text_token_counts = np.diff(
                token_offsets[
                    lengths_to_offsets([len(visitor.wording) for visitor in visitors])
                ]
            )
            columns = {
                "text": ["".join(visitor.pieces) for visitor in visitors],
                "loss_spans": [visitor.loss_spans for visitor in visitors],
                "attachments": [visitor.attachments for visitor in visitors],
                "n_tokens": text_token_counts
                + [visitor.other_tokens for visitor in visitors],
            }
            yield pa.record_batch(dict(zip(PAGE_ORDER, keys)) | columns, schema)

    normalized_df = turns_df.selectExpr(
        "CAST(conv_id AS long)",
        "CAST(turn AS long)",
        "coalesce(role, '') AS role",
        "parts",
    )
    partitioned_df = normalized_df.withColumn(
        "page", F.expr(f"turn DIV {page_turns}")
    ).repartition("conv_id", "page")
    return partitioned_df.sortWithinPartitions(
        "conv_id", "turn", "role", "parts"
    ).mapInArrow(format_pages, _PAGE_SCHEMA)


def _parse_content(content: str) -> list[str | int]:
    return [
        int(segment) if index % 2 else unescape(segment)
        for index, segment in enumerate(_PLACEHOLDER_PATTERN.split(content))
    ]


def parse_turns(text: str) -> list[tuple[str, list[str | int]]]:
    """Parse formatted text into (role, content) pairs, where content interleaves text and attachment indices."""
    return [
        (unescape(role), _parse_content(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def extract_trained_text(text: str, loss_spans: list[dict]) -> str:
    """Return the unescaped text covered by a page's loss spans."""
    return "".join(unescape(text[span["start"] : span["end"]]) for span in loss_spans)
