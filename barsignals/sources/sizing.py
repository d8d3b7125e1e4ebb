"""Size checks based on a ``DataFrame``'s input files, without triggering a Spark job."""

from pyspark.sql import DataFrame

# 1/16 of Spark's default input split size, which is cheap to process even in a single task.
SMALL_BYTES = 8 * 2**20
SMALL_BYTES_SETTING = "spark.barsignals.smallBytes"

# Minimum input size that justifies a separate task, regardless of per-row cost.
MIN_TASK_BYTES = 2**18


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of all distinct inputs. Inputs of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in inputs.values())


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs are too small for skew or recomputation to matter."""
    return estimate_input_bytes(df) <= int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALL_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the inputs lie within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to use idle cores in an expensive step, since Spark sizes tasks by bytes alone."""
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // MIN_TASK_BYTES,
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and is_small(df)
        else df
    )
