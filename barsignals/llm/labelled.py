"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import text_or_empty


def is_held_out() -> Column:
    """Check whether a row is in the evaluation split, which holds a third of all ``doc_id`` values."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``text`` and a ``label`` of 0 or 1.

    Takes the labelled ids with the lowest hashes, so the sample does not depend on partitioning or
    row order. Null ids and labels are ignored. Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Multiple texts for an id are resolved by taking the maximum.
    """
    votes = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("vote")
    ).dropna()
    majority_labels = votes.groupBy("doc_id").agg(
        (F.avg("vote") >= 0.5).cast("int").alias("label")
    )
    sampled_labels = majority_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        F.max(text_or_empty("text")).alias("text")
    )
