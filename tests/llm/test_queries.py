"""Tests for the queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from packhouse.llm import queries
from packhouse.llm.staging import materialize
from packhouse.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    plain_ids,
    generate_text,
    with_conflicting_columns,
)


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def test_similar_embeddings_recall_is_at_least_90_percent(spark, large_dir):
    vectors = np.array(
        list(read_column_by_id(large_dir, "embeddings", "embedding").values())
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors @ vectors.T - 9 * np.eye(len(vectors))
    neighbors = queries.similar_embeddings(spark, large_dir).collect()
    assert Counter(row.query_id for row in neighbors) == dict.fromkeys(
        range(0, len(vectors), 50), 5
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-14)
        for row in neighbors
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-scores[row.query_id])[:5] for row in neighbors]
        )
        >= 0.9
    )


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = Counter(connection.execute(NEAR_DUPLICATES_SQL).fetchall())
    assert collect_multiset(queries.near_duplicates(spark, sample_dir)) == expected


def test_token_file_index_covers_entire_stream(spark, sample_dir):
    expected, start = Counter(), 0
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        ids = np.array([*plain_ids(text), 1], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_multiset(queries.token_file_index(spark, sample_dir)) == expected


def test_quality_verdicts_agree_with_unseen_labels(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "quality")
    verdicts = (
        queries.quality_verdicts(spark, large_dir).filter("NOT base_failed").collect()
    )
    assert (
        np.mean([row.kept for row in verdicts if labels.get(row.doc_id) == 1]) > 0.995
    )
    assert np.mean([row.kept for row in verdicts if labels.get(row.doc_id) == 0]) < 0.02


def test_secret_spans_match_reference_regexes(spark, sample_dir):
    patterns = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    expected = Counter()
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        spans = [
            (kind, match.start(), match.end())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        expected[
            doc_id,
            *map(serialized.count, patterns),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    assert collect_multiset(queries.secret_spans(spark, sample_dir)) == expected


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "toxic")
    scored = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_each_pipeline_stage_takes_effect(spark):
    clean_rows = [
        (i, generate_text(i, 90), "en", "web" if i % 5 else "books") for i in range(160)
    ]
    # Synthetic low-quality text, a near-duplicate and a fake credential.
    dirty_rows = [
        (200, generate_text(200, 90).upper()),
        (201, f"{clean_rows[5][1]} More."),
        (202, f"{generate_text(202, 90)} token=madeup123", "en", "books"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs.dtypes
    snapshots = [collect_multiset(docs, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        snapshots.append(collect_multiset(docs, "doc_id", "text"))

    affected_ids = [
        Counter(doc_id for doc_id, _ in (before - after).elements())
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert affected_ids[:3] == [
        Counter([200, 9001, 9002, 9003, 9005, -5]),
        Counter([201, 9006, 9007, None]),
        Counter([202]),
    ]
    assert affected_ids[3] and docs.filter("source = 'books'").count() == 33
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert sum(row.n_tokens for row in packed) == sum(
        len(plain_ids(text)) + 1 for _, text in snapshots[-1].elements()
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def resume(first_condition, second_condition):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_filter_stage(first_condition)),
                ("second", make_filter_stage(second_condition)),
            ],
        )
        return corpus_pipeline.resume_pipeline(spark, str(tmp_path), f"{tmp_path}/work")

    documents(spark, [(i, "text") for i in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    failing_condition = "if(doc_id < 5, true, raise_error('stopped'))"
    with pytest.raises(Exception, match="stopped"):
        resume("doc_id > 1", failing_condition)
    assert collect_multiset(
        resume(failing_condition, "doc_id != 3"), "doc_id"
    ) == Counter([(2,), (4,), (5,)])


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
