"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet before the next stage reads it, so losing an executor only affects the
running stage. All stages except the last preserve the input columns, including any extra columns,
regardless of their names.

Every stage treats null text as empty, never truncates long text, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.jaccard import drop_near_duplicates
from barsignals.llm.packing import pack_documents
from barsignals.llm.quality import QualityModel
from barsignals.llm.queries import EOS_TOKEN_ID, VOCABULARY_FILE, build_default_mixture
from barsignals.llm.secret_scan import REDACTION_PLACEHOLDER, redact_secrets
from barsignals.llm.tables import read_table, read_training_labels
from barsignals.llm.tokenizing import resolve_vocabulary_path
from barsignals.session import build_session
from barsignals.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5. Duplicate rows get the same result."""
    return QualityModel.fit(docs, read_training_labels(spark, sf_dir)).keep_accepted(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact and near duplicates. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted rows. No rows are dropped, and null text stays null."""
    n_chars = F.when(
        F.col("text").contains(REDACTION_PLACEHOLDER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Every duplicate row counts."""
    return build_default_mixture().apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including duplicates, into sequences. Return one row per document segment."""
    return pack_documents(docs, resolve_vocabulary_path(VOCABULARY_FILE), EOS_TOKEN_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
