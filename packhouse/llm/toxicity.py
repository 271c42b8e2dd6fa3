"""Document toxicity scoring with per-language threshold calibration."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.llm.arrays import iter_text_slices
from packhouse.llm.convnet import ConvNet, get_embedding_indices
from packhouse.llm.shards import id_and_text
from packhouse.llm.staging import materialize
from packhouse.operators.joins import skew_join, lookup_small

# The classifier is trained in a single process, on a random sample of at most this many documents and bytes.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_BYTES = 40 << 20

DEFAULT_THRESHOLD = 0.5

# One in this many labelled documents is held out from training, so even a small corpus has calibration data.
_RESERVE_ONE_IN = 8
_THRESHOLD_STEPS = 100


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, toxic if any of its labels is. Rows with a null id or label are dropped."""
    valid_df = labels.selectExpr(
        "CAST(doc_id AS long)", "CAST(CAST(toxic AS boolean) AS int) AS toxic"
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = SAMPLE_DOCUMENTS,
    most_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Randomly sample whole labelled documents within both limits. Returns doc_id, text and toxic per distinct text."""
    sample_key = F.xxhash64("doc_id")
    eligible_df = _deduplicate_labels(labels).filter(
        F.pmod(sample_key, F.lit(_RESERVE_ONE_IN)) != 0
    )
    sampled_df = docs.select(*id_and_text()).join(
        F.broadcast(eligible_df.orderBy(sample_key).limit(most_documents)), "doc_id"
    )
    distinct_df = sampled_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    texts_df = materialize(distinct_df.filter(F.octet_length("text") <= most_bytes))

    sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy(sample_key)
    within_limits = (F.sum("bytes").over(running_window) <= most_bytes) & (
        F.sum("rows").over(running_window) <= most_documents
    )
    return texts_df.join(
        F.broadcast(
            sizes_df.select("doc_id", within_limits.alias("fits")).filter("fits")
        ),
        "doc_id",
        "left_semi",
    )


def fit(sample_df: DataFrame, seed: int = 0) -> ConvNet:
    """Train the classifier on the output of ``training_sample``."""
    table, examples = (
        sample_df.select(F.xxhash64("text").alias("order"), "text", "toxic").toArrow(),
        [],
    )
    for batch in (
        batch for chunk in table["text"].chunks for batch in iter_text_slices(chunk)
    ):
        embedding_indices, bounds = get_embedding_indices(batch)
        examples += [embedding_indices[start:end] for start, end in pairwise(bounds)]
    order = table["order"].to_numpy().argsort()
    return ConvNet.train(
        [examples[index] for index in order],
        table["toxic"].to_numpy()[order],
        seed=seed,
    )


def with_score(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add or replace the ``score`` column (0 to 1), computed from the full text alone. Null texts count as empty."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ConvNet(**broadcast_params.value).score(texts))

    return docs.withColumn(
        "score", F.arrow_udf(score, "double")(F.col("text").cast("string"))
    )


def calibrate(
    scored_df: DataFrame, labels: DataFrame, min_positives: int = 10
) -> DataFrame:
    """Return each lang and the threshold that maximizes F1 on its labelled documents. Ties go to the closest to 0.5.

    Languages with fewer than ``min_positives`` toxic documents are omitted.
    """
    labelled_df = skew_join(
        scored_df.select("doc_id", "lang", "score"),
        _deduplicate_labels(labels),
        "doc_id",
        how="inner",
    )
    histogram_df = labelled_df.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin"), "toxic"
    ).count()
    candidates_df = histogram_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    metrics_df = candidates_df.groupBy(
        "lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.expr("sum(count * toxic) AS positives"),
        F.expr("sum(if(bin >= step, count, 0)) AS flagged"),
        F.expr("sum(if(bin >= step, count * toxic, 0)) AS hits"),
    )
    ranking_key = F.expr(
        f"struct(try_divide(hits, positives + flagged), -abs(threshold - {DEFAULT_THRESHOLD}), threshold)"
    )
    eligible_df = metrics_df.filter(F.col("positives") >= min_positives)
    return eligible_df.groupBy("lang").agg(
        F.max(ranking_key).threshold.alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = SAMPLE_DOCUMENTS,
    most_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Train on a bounded sample of ``labels`` (doc_id, toxic), score all documents, and calibrate on held-out labels.

    Each input row produces one output row, including duplicates and rows with null ids. Null texts are scored as empty,
    and a null language forms its own group. Nothing is flagged if there are no labels. Empty input returns no rows, and
    other columns are ignored.

    Returns:
        doc_id, lang, score, threshold (per language) and flagged (score >= threshold).
    """
    sample_df = training_sample(docs, labels, most_documents, most_bytes)
    texts_df = docs.select(*id_and_text(), F.col("lang").cast("string"))
    scored_df = materialize(with_score(texts_df, fit(sample_df)).drop("text"))
    holdout_df = labels.select("doc_id", "toxic").join(
        F.broadcast(sample_df.select("doc_id")), "doc_id", "left_anti"
    )

    language_key = F.struct("lang").alias("language")
    thresholds_df = materialize(
        calibrate(scored_df, holdout_df).select(language_key, "threshold")
    )
    joined_df = lookup_small(
        scored_df.select("*", language_key), thresholds_df, "language"
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return joined_df.selectExpr(
        "doc_id", "lang", "score", "threshold", "score >= threshold AS flagged"
    )
