"""From raw documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one, and every stage except the last preserves its input columns.
See the operator docstrings for how nulls, empty or very long texts, duplicate rows and empty tables are handled. Extra
columns are passed through regardless of their names.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm.jaccard import JaccardJoin
from packhouse.llm.mixing import Mixer
from packhouse.llm.packing import pack_sequences
from packhouse.llm.quality import QualityRules
from packhouse.llm.queries import SEQUENCE_END_ID, read_corpus_table, vocabulary_file
from packhouse.llm.secrets import redact_secrets
from packhouse.llm.staging import load_or_materialize
from packhouse.session import build_session, new_scratch_path

log = logging.getLogger("packhouse.llm.pipeline")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return QualityRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest doc_id per group."""
    return JaccardJoin.of(docs).keep_firsts(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute n_chars. No documents are dropped."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those that exceed their mixing weight."""
    return Mixer().mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sequences of 4096 token IDs, each with a list of the document segments it contains."""
    return pack_sequences(docs, vocabulary_file(), SEQUENCE_END_ID)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    return resume_pipeline(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def resume_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the stages that have no complete output in ``work_dir``. Use a separate directory for each input corpus."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%s gave %d rows.", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work", help="the folder for each stage's result; running with it again resumes"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    sequences = resume_pipeline(build_session(), args.data, args.work)
    print(sequences.inputFiles()[0].rpartition("/")[0])


if __name__ == "__main__":
    main()
