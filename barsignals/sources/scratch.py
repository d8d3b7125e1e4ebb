"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result used by several downstream steps is written once as Parquet. Unlike a cache, it survives
executor loss, and its actual size becomes known.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from barsignals.sources.location import Location
from barsignals.sources.parquet import write_options
from barsignals.sources.sizing import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_local_root_lock = Lock()


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_shared_root(spark)}/barsignals-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch directory and read it back.

    The directory is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when
    the application exits.
    """
    spark = df.sparkSession
    path = new_shared_folder(spark, "scratch")
    df.write.options(**write_options(df.schema)).parquet(path)
    location = Location(spark, path)
    scope = _scoped_locations.get()
    if scope is None:
        location.file_system.deleteOnExit(location.hadoop_path)
    else:
        scope.append(location)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.file_system.delete(location.hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    with _local_root_lock:
        return f"file://{_get_local_root().name}"


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, which lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="barsignals-", ignore_cleanup_errors=True)
