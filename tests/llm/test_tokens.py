"""Tests for the encoder, token files and packing, using the tokenizer library as the reference."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from packhouse.llm import tokenizing
from packhouse.llm.packing import first_fit, pack_sequences
from packhouse.llm.queries import list_pieces
from packhouse.llm.token_files import TokenFileLayout, TokenFiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    plain_ids,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support.tables import list_data_files, get_physical_plan

ROWS = [(i, generate_text(i, 1 + i * 7 % 150)) for i in range(300)]

EDGE_CASE_FRAGMENTS = [
    *" \n\r\x0b\x1c\x85 　",
    *"aJÉßİΣ1'.,!*^<한😀̌\x00",
    "'s",
    "'LL",
    "<|endoftext|>",
    "Word",
]


def make_encoder(name="word_bpe_49k.json"):
    return tokenizing.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    encoder = make_encoder(name)
    assert encoder.works_by_word == encoder.ignores_spelling == by_word

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        assert encode_texts(encoder, texts) == [plain_ids(text, name) for text in texts]

    assert_ids_match()


def test_encoder_is_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    encoder = make_encoder()
    assert all(
        encode_texts(encoder, [text]) == [plain_ids(text)] for _, text in ROWS[:40]
    )


def write_token_files(spark, output_dir, docs, layout=TokenFileLayout()):
    files = TokenFiles(spark, f"{output_dir}/corpus")
    files.write(docs, tokenizer_file(), 1, layout)
    return files


def test_token_files_contain_every_document_in_order(spark, tmp_path, many_partitions):
    files = write_token_files(
        spark,
        tmp_path,
        with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)),
    )
    actual = files.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, *plain_ids(text), 1) for doc_id, text, *_ in ROWS + EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.start for row in actual] == np.cumsum(
        [0] + [len(row.ids) for row in actual[:-1]]
    ).tolist()
    stored_doc_ids = pq.read_table(list_data_files(f"{files.path}/tokens"))[
        "doc_id"
    ].to_pylist()
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [*sorted(stored_doc_ids[:-2]), None, None]
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_is_applied_to_parquet_files(spark, tmp_path, encoding, stored_as):
    files = write_token_files(
        spark,
        tmp_path,
        documents(spark, ROWS),
        TokenFileLayout(encoding, row_group_bytes=20_000, page_rows=8),
    )
    metadata = pq.read_metadata(list_data_files(f"{files.path}/tokens")[0])
    doc_ids = metadata.row_group(0).column(1)
    ids = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 2
    assert stored_as in ids.encodings and "DELTA_BINARY_PACKED" in doc_ids.encodings
    assert ids.has_offset_index and doc_ids.has_column_index


def test_reads_support_column_pruning_predicate_pushdown_and_token_ranges(
    spark, tmp_path, many_partitions
):
    files = write_token_files(
        spark, tmp_path, documents(spark, ROWS), TokenFileLayout(page_rows=4)
    )
    assert "ids" not in get_physical_plan(files.documents().drop("ids"))
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        files.documents().filter("doc_id = 7")
    )
    assert files.documents().filter("doc_id = 7").first().ids == [
        *plain_ids(ROWS[7][1]),
        1,
    ]

    stream = [token for _, text in ROWS for token in (*plain_ids(text), 1)]
    out_of_bounds_ranges = [(len(stream) - 5, len(stream) + 9), (10**9, 10**10)]
    for start, end in [
        (0, 1),
        (1000, 1003),
        (5000, 30_000),
        (7, 7),
        *out_of_bounds_ranges,
    ]:
        pieces = files.token_range(start, end).orderBy("start").collect()
        assert [token for piece in pieces for token in piece.ids] == stream[start:end]


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path):
    assert (
        write_token_files(spark, tmp_path, documents(spark, [])).documents().count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(spark, tmp_path, documents(spark, ROWS))


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_usage, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, used in enumerate(bin_usage) if used + length <= 20
        )
        expected.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_every_token_is_packed_exactly_once(spark):
    docs = with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS))
    packed_df = pack_sequences(
        docs, tokenizer_file(), 2, capacity=500, pad_id=7, group_bytes=100_000
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                tuple(ids[offset : offset + piece.length]),
            ] += 1
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [7] * sequence.n_padding
        assert len(ids) == (offset if offset.bit_count() == 1 else 500)

    tokenized_docs = [
        (row[0], (*plain_ids(row[1]), 2)) for row in ROWS + EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 500])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 500)
    ]
    assert actual == Counter(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    checksums = Counter(
        (doc_id, start, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, _, ids in expected
    )
    assert (
        collect_multiset(list_pieces(packed_df), "doc_id", "start", "ids_crc32")
        == checksums
    )


def test_padding_is_below_one_percent(spark, sample_dir):
    packed_df = pack_sequences(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), tokenizer_file(), 2
    )
    assert packed_df.selectExpr("sum(n_padding) / sum(n_tokens)").first()[0] < 0.01


def test_packing_depends_on_seed_not_partitioning(spark):
    def pack_and_collect(num_partitions, seed):
        docs = documents(spark, ROWS, num_partitions)
        packed_df = pack_sequences(
            docs, tokenizer_file(), 2, group_bytes=40_000, seed=seed
        )
        return collect_multiset(list_pieces(packed_df))

    assert (
        pack_and_collect(1, seed=0)
        == pack_and_collect(5, seed=0)
        != pack_and_collect(5, seed=1)
    )


@pytest.mark.parametrize(
    ("count", "wanted"), [(0, {}), (3, {(3, 4093): 1}), (4, {(4, 0): 1})]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, count, wanted):
    packed_df = pack_sequences(
        documents(spark, [(i, None) for i in range(count)]), tokenizer_file(), 2
    )
    assert collect_multiset(packed_df, "n_tokens", "n_padding") == wanted
