"""Utilities for running vectorised UDFs over text in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barsignals.sources.sizing import MIN_TASK_BYTES, estimate_input_bytes

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

# Each batch is held in memory several times, in both the JVM and the Python worker.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark's minimum input split size, regardless of per-row processing cost.
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TableStats:
    """A table's row count, distinct id count, maximum rows per id (including null) and total payload size."""

    rows: int
    ids: int
    most_repeats: int
    size: int

    @property
    def ids_are_unique(self) -> bool:
        return self.rows == self.ids


def compute_table_stats(df: DataFrame, id_col: str, size_expr: Column) -> TableStats:
    per_id_df = df.groupBy(F.col(id_col).alias("id")).agg(
        F.count("*").alias("rows"), F.sum(size_expr).alias("size")
    )
    totals = per_id_df.agg(
        F.sum("rows"), F.count("id"), F.max("rows"), F.sum("size")
    ).first()
    return TableStats(*(total or 0 for total in totals))


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to get one split per core. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


class WorkerCachedObject:
    """A broadcast object that each Python worker deserialises once and caches across tasks.

    A plain broadcast would pickle the object's class by reference, requiring this package on the executors.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._holder = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._holder.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit to ``BATCH_BYTES`` unless it was set explicitly."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes``. Texts stay whole, so a slice can exceed the target."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_text_udf(
    text_col: str, batch_fn: Callable[[pa.Array], list], schema_ddl: str
) -> Column:
    """Return a struct column of ``schema_ddl``. ``batch_fn`` maps a slice of texts to one tuple per text."""
    configure_arrow_batch_size(SparkSession.active())
    struct_type = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(struct_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for row_slice in slice_by_bytes(texts)
                for row in batch_fn(texts[row_slice])
            ],
            arrow_type,
        )

    return F.arrow_udf(process_batch, struct_type)(text_or_empty(text_col))


def with_text_udf_columns(
    df: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], list], schema_ddl: str
) -> DataFrame:
    """Add the struct fields from ``apply_text_udf`` as columns, replacing existing columns of the same name."""
    struct_col = apply_text_udf(text_col, batch_fn, schema_ddl)
    return spread(df).withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema_ddl).fieldNames()}
    )
