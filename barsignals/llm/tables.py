"""Readers for the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.llm.labelled import is_held_out


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())
