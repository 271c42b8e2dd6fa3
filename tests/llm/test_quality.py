from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from packhouse.llm.quality import STATISTICS, QualityRules
from packhouse.llm.robust import chi_square_quantile, fast_mcd, fit_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

CLEAN_ROWS = [(i, generate_text(i, 60 + i % 200)) for i in range(150)]

# Synthetic low-quality text: all caps, symbols and a list. One source is all caps, so it is not an outlier there.
LOW_QUALITY_ROWS = [
    (200, generate_text(1, 90).upper()),
    (201, generate_text(2, 90).replace(" ", "### ")),
    (202, generate_text(3, 90).replace(" ", " | ")),
    (203, generate_text(4, 90).upper(), "en", "tiny"),
    (204, generate_text(5, 90).replace(" ", "$$ "), "rare", "tiny"),
    (205, generate_text(6, 90), "de", "telegrams"),
]
UPPERCASE_SOURCE_ROWS = [
    (300 + i, generate_text(-i, 80).upper(), "de", "telegrams") for i in range(110)
]
REPETITIVE_ROWS = [
    (500, "a b c a b c a b\n\n \n \nx\nx\r\nx\ny y y y"),
    (501, "a b"),
    (502, "c a b c"),
    (503, "la " * 60),
]


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, chars = Counter(trigrams), "".join(words)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count, *letter_counts = (
        len(re.findall(pattern, chars))
        for pattern in ("[#*$%&|<>]", "[A-Z]", "[A-Za-z]|[^\0-\x7f]")
    )
    return (
        len(words),
        len(chars),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        *letter_counts,
    )


def test_statistics_match_reference_and_small_corpus_uses_only_base_rule(spark):
    rows = CLEAN_ROWS[:20] + LOW_QUALITY_ROWS + REPETITIVE_ROWS + EDGE_CASE_ROWS
    expected = Counter()
    for doc_id, text, *_ in rows:
        counts = reference_statistics(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected[doc_id, *counts, failed, not failed, None] += 1
    verdicts_df = QualityRules().judge(with_conflicting_columns(documents(spark, rows)))
    assert verdicts_df.columns == [
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "distance",
    ]
    assert collect_multiset(verdicts_df) == expected


def test_detects_outliers_per_language_and_source(spark):
    duplicates = [(1000 + i, CLEAN_ROWS[0][1]) for i in range(400)]
    key_edge_cases = [
        (None, generate_text(7, 90), None, None),
        (600, generate_text(8, 90), "en", "tiny"),
        CLEAN_ROWS[1],
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_ROWS
            + LOW_QUALITY_ROWS
            + UPPERCASE_SOURCE_ROWS
            + REPETITIVE_ROWS
            + duplicates
            + key_edge_cases,
        )
    )
    filtered_df = QualityRules().filter(docs)
    assert (
        filtered_df.columns == docs.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_multiset(filtered_df, "doc_id", "kept") == Counter(
        (row[0], "extra")
        for row in CLEAN_ROWS + UPPERCASE_SOURCE_ROWS + duplicates + key_edge_cases
    )


def test_rejects_heavy_repetition_in_otherwise_clean_corpus(spark):
    # Synthetic repetition: half of the lines with half of the words, 90% of the lines, and an acceptable amount.
    body = generate_text(9, 120).replace("\n", " ")
    repeated_line = "\n" + generate_text(10, 10)
    repetitive = [
        (700, body.replace(". ", ".\n", 9) + repeated_line * 12),
        (
            701,
            "\n".join(
                np.random.default_rng(0).permutation(generate_text(11, 20).split() * 10)
            ),
        ),
        (702, body.replace(". ", ".\n") + repeated_line * 3),
    ]
    verdicts_df = QualityRules().judge(documents(spark, CLEAN_ROWS + repetitive))
    assert collect_multiset(
        verdicts_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == Counter([(700, False), (701, False)])


def test_handles_empty_corpus(spark):
    assert QualityRules().judge(documents(spark, [])).count() == 0


def test_multi_block_fit_matches_single_block_and_tolerates_20_percent_outliers(
    spark, nothing_is_small
):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    outliers = rng.normal([150, -150], 5, (1000, 2))
    points = np.concatenate([inliers, outliers])
    table = pa.table(
        {"group": ["g"] * 5000, "salt": range(5000), "point": points.tolist()}
    )
    fitted = fit_groups(
        spark.createDataFrame(table), 2, 0.75, least_points=10, block_points=300
    ).first()
    assert fitted.centre == pytest.approx(fast_mcd(points, 0.75).centre, abs=0.2)
    assert fitted.centre == pytest.approx([5, -5], abs=1.5)
    distances = np.linalg.norm(
        (points - fitted.centre) @ np.reshape(fitted.whitener, (2, 2)).T, axis=1
    )
    assert distances[:4000].max() < 5 < distances[4000:].min()


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(probability, 7) for probability in (0.5, 0.975, 0.999)
    ]
    assert quantiles == pytest.approx([6.346, 16.01, 24.32], rel=0.01)
