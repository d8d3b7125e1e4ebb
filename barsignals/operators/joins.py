"""Many-to-one dimension joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.sources.sizing import fits_broadcast, estimate_input_bytes

MIN_SALTS = 2
MAX_SALTS = 64

# The replicated dimension should stay below this fraction of the fact table's size.
MAX_REPLICATION_RATIO = 1 / 16


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "fetched_at",
) -> DataFrame:
    """Join ``fact_df`` to ``dimension_df``, which must be unique by ``on`` and no larger than its inputs.

    A dimension within the session's broadcast threshold is broadcast. A larger one is joined on
    the join key plus a salt hashed from ``spread_by``. Salting splits hot keys and prevents
    downstream operators from relying on the join's output partitioning, which lets adaptive query
    execution split skewed partitions further, into tasks of any size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), join_keys, how)
    replication_budget = int(
        MAX_REPLICATION_RATIO
        * estimate_input_bytes(fact_df)
        / (estimate_input_bytes(dimension_df) + 1)
    )
    num_salts = min(max(replication_budget, MIN_SALTS), MAX_SALTS)
    salted_df = fact_df.selectExpr(
        "*", f"CAST(pmod(xxhash64({spread_by}), {num_salts}) AS INT) AS _salt"
    )
    replicated_df = dimension_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    # Spark's size estimate ignores the replication, so without the hint it might still broadcast this side.
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
