"""Parquet encoding options and file layout."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, StructType

from barsignals.sources.location import Location
from barsignals.sources.periods import Partitioning


def write_options(schema: StructType) -> dict[str, str]:
    """Return options that disable dictionary encoding for fractional columns.

    Prices and indicators have high cardinality, and attempting to dictionary-encode them doubles the write time.
    """
    fractional_columns = (
        column.name for column in schema if isinstance(column.dataType, FractionalType)
    )
    return {f"parquet.enable.dictionary#{name}": "false" for name in fractional_columns}


def write_rebalanced(
    df: DataFrame, root: str, key: Sequence[str], partitioning: Partitioning | None
) -> list[str]:
    """Write ``df`` to a new directory under ``root`` and return the directories that contain rows.

    The new directory is deleted if ``df`` is empty.

    Rebalancing targets the session's advisory partition size: small partitions are coalesced, and large ones
    are split by map task, which keeps a ticker's adjacent rows together.
    """
    spark = df.sparkSession
    options = write_options(df.schema)
    path = f"{root}/{new_folder_name()}"
    output_dir = Location(spark, path)
    if partitioning:
        partition_column = partitioning.name
        rebalanced_df = df.withColumn(partition_column, partitioning.value()).hint(
            "rebalance", partition_column
        )
        rebalanced_df.sortWithinPartitions(partition_column, *key).write.partitionBy(
            partition_column
        ).options(**options).parquet(path)
        written_paths = [
            f"{path}/{entry}"
            for entry in output_dir.entries()
            if entry.startswith(f"{partition_column}=")
        ]
    else:
        df.write.options(**options).parquet(path)
        written_paths = (
            [] if spark.read.schema(df.schema).parquet(path).isEmpty() else [path]
        )
    if not written_paths:
        output_dir.file_system.delete(output_dir.hadoop_path, True)
    return written_paths


def new_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"
