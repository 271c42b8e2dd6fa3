"""Tests for the toxicity classifier. The insults are made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from packhouse.llm.convnet import ConvNet, get_embedding_indices
from packhouse.llm.toxicity import calibrate, classify_toxicity, training_sample
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["Blorfhead", "snivelwump", "grobnik!", "zzyxist"]


def make_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 40 + doc_id % 100).split()
    for _ in range(2 * (doc_id % 7 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [(doc_id, make_text(doc_id)) for doc_id in range(900)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    texts = pa.array([make_text(7), make_text(8), "two words"])
    labels = np.array([1, 0, 1])
    examples = [get_embedding_indices(texts[i : i + 1])[0] for i in range(3)]
    net = ConvNet(
        *(
            weights.astype(np.float64)
            for weights in vars(ConvNet.train([], labels[:0])).values()
        )
    )
    net.table *= 50
    net.filter_bias += 0.01
    dense_grads, embedding_indices, word_grads = net.gradients(examples, labels)
    embedding_grad = np.zeros_like(net.table)
    np.add.at(embedding_grad, embedding_indices, word_grads)
    embedding_grad[0] = 0

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.score(texts))).mean()

    for weights, gradient in zip(vars(net).values(), [embedding_grad, *dense_grads]):
        max_grad_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            np.ravel(gradient)[max_grad_index], rel=1e-3
        )


def test_classifies_unseen_documents_by_full_text_only(spark):
    train_labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(600)]
    labels_df = make_labels_df(spark, [*train_labels, (7, 0), (8, None), (None, 1)])
    trailing_insult_row = (9100, f"{LONG_TEXT} grobnik snivelwump")
    other_source_row = (9101, make_text(700), None, "elsewhere")
    rows = [*ROWS, *EDGE_CASE_ROWS, trailing_insult_row, other_source_row]
    predictions = classify_toxicity(
        with_conflicting_columns(documents(spark, rows)), labels_df
    ).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.flagged == (row.score >= row.threshold)
        for row in predictions
    )
    assert [doc_id for doc_id in range(600, 900) if scores[doc_id] >= 0.5] == list(
        range(602, 900, 7)
    )
    assert scores[9001] == scores[9002] < 0.5 and scores[9004] < 0.5 < scores[9100]
    assert scores[9101] == pytest.approx(scores[700], abs=1e-6)


def test_training_sample_respects_document_and_byte_limits_without_truncating(spark):
    docs = documents(spark, ROWS)
    labels_df = make_labels_df(spark, [(doc_id, 0) for doc_id in range(900)])
    assert training_sample(docs, labels_df, most_documents=50).count() == 50
    sample = training_sample(docs, labels_df, most_bytes=10_000).collect()
    assert 9000 < sum(len(row.text.encode()) for row in sample) <= 10_000
    assert all(row.text == make_text(row.doc_id) for row in sample)


def test_calibrates_threshold_per_language(spark):
    class_scores_by_lang = {
        "shy": (0.05, 0.205),
        None: (0.795, 0.9),
        "plain": (0.1, 1.0),
    }
    examples = [
        (lang, scores[toxic], toxic)
        for lang, scores in class_scores_by_lang.items()
        for toxic in (0, 1)
    ]
    rows = list(enumerate([*examples * 10, ("rare", 0.1, 1)]))
    schema = "doc_id long, lang string, score double"
    scored_df = spark.createDataFrame(
        [(doc_id, *row[:2]) for doc_id, row in rows], schema
    )
    thresholds_df = calibrate(
        scored_df, make_labels_df(spark, [(doc_id, row[2]) for doc_id, row in rows])
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.2, None: 0.8, "plain": 0.5}


@pytest.mark.parametrize("rows", [[], ROWS[:20]])
def test_flags_nothing_without_labels(spark, rows):
    assert collect_multiset(
        classify_toxicity(documents(spark, rows), make_labels_df(spark, [])), "flagged"
    ) == Counter([(False,)] * len(rows))
