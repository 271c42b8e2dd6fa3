"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.arrays import (
    lengths_to_offsets,
    count_per_item,
    distinct_per_item,
    from_binary,
    parent_indices,
    iter_text_slices,
)
from packhouse.llm.robust import chi_square_quantile, fit_groups, mahalanobis
from packhouse.llm.shards import row_hash
from packhouse.llm.staging import materialize
from packhouse.llm.words import (
    GOLDEN_RATIO_64,
    Spans,
    between,
    find_spans,
    hash_spans,
    hash_windows,
    is_space,
)
from packhouse.operators.joins import lookup_small

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)

BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Feature expressions, each with the minimum spread assumed for clean text, however uniform its source. Log and
# square-root transforms make sizes and ratios approximately normal. Length is only a covariate for the other features:
# it is bounded so that no document is rejected for being long.
COORDINATES = {
    "1 / sqrt(n_words)": 0.06,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(1 - n_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.16,
}


def _count_repeated_words(data: np.ndarray, words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    text_indices = parent_indices(words.bounds)
    ngram_starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WIDTH <= words.bounds[1:][text_indices]
    )
    ngram_hashes = hash_windows(
        hash_spans(data, words.starts, words.lengths), REPEAT_WIDTH
    )
    keys = (ngram_hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64)[
        ngram_starts
    ]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        ngram_starts[order[[duplicates, duplicates + 1]], None]
        + np.arange(REPEAT_WIDTH)
    ] = True
    return count_per_item(is_repeated, words.bounds)


def _compute_slice_stats(texts: pa.Array) -> pa.StructArray:
    data, offsets = from_binary(texts)
    words = find_spans(~is_space(data), offsets)
    lines = find_spans(data != ord("\n"), offsets)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    n_lines = count_per_item(has_words, lines.bounds)
    _, distinct_offsets = distinct_per_item(
        hash_spans(data, lines.starts[has_words], lines.lengths[has_words]),
        lengths_to_offsets(n_lines),
    )

    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a code point. Non-ASCII code points count as letters.
    word_chars = np.diff(
        lengths_to_offsets(words.lengths)[words.bounds]
    ) - count_per_item(data >> 6 == 0b10, offsets)
    is_non_letter = ~(between(data | 0x20, "a", "z") | (data >= 0x80) | is_space(data))
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": count_per_item(
            np.any([data == symbol for symbol in SYMBOLS], axis=0), offsets
        ),
        "n_dup_lines": n_lines - np.diff(distinct_offsets),
        "n_repeat_words": _count_repeated_words(data, words),
        "n_lines": n_lines,
        "n_capitals": count_per_item(between(data, "A", "Z"), offsets),
        "n_letters": word_chars - count_per_item(is_non_letter, offsets),
    }
    return pa.record_batch(counts).to_struct_array()


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_slice_stats(text_slice) for text_slice in iter_text_slices(texts)]
    )


def _compute_document_features(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Compute each text's statistics, origin and feature vector (``point``, null if the base rule rejects it)."""
    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    stats_udf = F.arrow_udf(
        _compute_text_stats, ", ".join(f"{name} long" for name in STATISTICS)
    ).asNondeterministic()
    origin = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    features_sql = ", ".join(
        f"{expr} / {min_spread}D" for expr, min_spread in COORDINATES.items()
    )
    df = docs.select(
        *passthrough_columns,
        origin.alias("origin"),
        stats_udf(F.col("text").cast("string")).alias("statistics"),
    )
    df = (
        df.select("*", "statistics.*")
        .drop("statistics")
        .withColumn("base_failed", F.expr(BASE_REJECT_CONDITION))
    )
    return df.withColumn(
        "point", F.expr(f"if(base_failed, NULL, array({features_sql}))")
    )


def _origin_groups() -> Column:
    """Explode an origin into its group keys, most specific first: language and source, language, whole corpus."""
    group_keys = (
        F.to_json(F.array("origin.lang", "origin.source")),
        F.to_json(F.array("origin.lang")),
        F.lit("[]"),
    )
    return F.posexplode(F.array(*group_keys)).alias("breadth", "group")


@dataclass(frozen=True)
class QualityRules:
    """A base rule followed by robust outlier detection on the documents that pass it.

    The full text is split into words on ASCII whitespace; lines and word n-grams are compared by 64-bit hash. A null or
    empty text has no words and fails the base rule. A null language or source is treated as a regular value. Every row
    counts as a document, including duplicates and rows with a null id, and identical rows get identical results. Empty
    input gives no rows, and other columns do not affect the result.

    Attributes:
        support: Fraction of a group used to estimate its centre and covariance. The rest may be outliers.
        false_alarms: Maximum false positive rate for normally distributed documents.
        least_documents: Minimum group size. A smaller (language, source) group falls back to its language, then to the
            whole corpus. If the corpus is also too small, only the base rule applies.
    """

    support: float = 0.75
    false_alarms: float = 1e-5
    least_documents: int = 100

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the ``STATISTICS``, base_failed, kept, and the Mahalanobis distance where available."""
        features_df = materialize(
            _compute_document_features(docs, "doc_id", row_hash().alias("salt"))
        )
        scored_df = self._verdicts(features_df, self._fit(features_df))
        return scored_df.select(
            "doc_id", *STATISTICS, "base_failed", "kept", "distance"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the passing rows with all their columns. Features are computed twice to avoid shuffling the text."""
        estimates_df = self._fit(
            materialize(
                _compute_document_features(docs, row_hash().alias("salt")).select(
                    "origin", "salt", "point"
                )
            )
        )
        return (
            self._verdicts(
                _compute_document_features(docs, F.struct("*").alias("row")),
                estimates_df,
            )
            .filter("kept")
            .select("row.*")
        )

    def _fit(self, features_df: DataFrame) -> DataFrame:
        """Estimate each origin's centre and whitening matrix from its most specific group with enough documents."""
        passed_df = features_df.filter("point IS NOT NULL")
        points_df = passed_df.select(_origin_groups(), "salt", "point")
        estimates_df = fit_groups(
            points_df, len(COORDINATES), self.support, self.least_documents
        )
        origins_df = passed_df.select("origin").distinct()
        candidates_df = lookup_small(
            origins_df.select("origin", _origin_groups()),
            estimates_df,
            "group",
            how="inner",
        )
        return materialize(
            candidates_df.groupBy("origin").agg(
                F.min_by(F.struct("centre", "whitener"), "breadth").alias("usual")
            )
        )

    def _verdicts(self, features_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        distance = mahalanobis(
            "point", "usual.centre", "usual.whitener", len(COORDINATES)
        )
        threshold = chi_square_quantile(1 - self.false_alarms, len(COORDINATES)) ** 0.5
        scored_df = lookup_small(features_df, estimates_df, "origin").withColumn(
            "distance", distance
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.zeroifnull("distance") <= threshold)
        )
