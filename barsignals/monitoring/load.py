"""Pipeline load metrics: ingest run outcomes, provider quota usage and the most traded symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import to_micros, utc_date
from barsignals.operators.segments import SegmentedWindow

# The provider's per-account rate limits, and the HTTP status returned when they are exceeded.
CALLS_PER_MINUTE = 8
CALLS_PER_DAY = 800
HTTP_RATE_LIMITED = 429

# The frequent-items sketch has a maximum error of 3.5 / SKETCH_ITEMS of the total row count.
SKETCH_ITEMS = 10_000
SKETCH_MERGE_BUCKETS = 64


def summarize_ingest_runs(calls: DataFrame) -> DataFrame:
    """Return one summary row per ingest run. A task groups one symbol's calls and fails if none succeeds."""
    run_keys = ("run_at", "run_kind", "account")
    tasks = calls.groupBy(*run_keys, "symbol").agg(
        F.expr("count(1) AS calls"),
        F.expr("max(attempt) > 1 AS retried"),
        F.expr("bool_or(finished_at IS NOT NULL AND error IS NULL) AS succeeded"),
        F.expr(f"count_if(error.code = {HTTP_RATE_LIMITED}) AS rate_limited"),
        F.expr("count_if(finished_at IS NULL) AS unfinished"),
        F.expr("max(finished_at) AS finished_at"),
    )
    runs = tasks.groupBy(*run_keys).agg(
        F.expr("count(1) AS tasks"),
        F.expr("sum(calls) AS calls"),
        F.expr("count_if(retried) AS retried_tasks"),
        F.expr("count_if(NOT succeeded) AS failed_tasks"),
        F.expr("sum(rate_limited) AS rate_limited_calls"),
        F.expr("sum(unfinished) AS unfinished_calls"),
        F.expr("max(finished_at) AS last_finished_at"),
    )
    return runs.selectExpr("*", "failed_tasks = 0 AS transform_ready")


def compute_quota_usage(
    calls: DataFrame, per_minute: int = CALLS_PER_MINUTE, per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Count calls per account and day, and check them against the daily and sliding one-minute rate limits.

    Each call emits +1 when it starts and -1 a minute later, so the sliding count is a running sum.
    Unlike a range frame, the cost per row does not depend on the number of calls in the window.
    """
    call_starts = calls.selectExpr("account", "unix_micros(started_at) AS at")
    account_window = SegmentedWindow(call_starts, ["account"], ["at"])
    delta_expr = (
        f"stack(2, at, 1, at + {to_micros(timedelta(minutes=1))}, -1) AS (at, step)"
    )
    load_deltas = (
        call_starts.selectExpr("account", delta_expr)
        .groupBy("account", "at")
        .agg(F.expr("sum(step) AS step"), F.expr("count_if(step > 0) AS started"))
    )
    return (
        account_window.running(load_deltas, "sum", "step", "load")
        .filter("started > 0")
        .groupBy("account", utc_date("timestamp_micros(at)").alias("call_date"))
        .agg(
            F.expr("sum(started) AS calls"),
            F.expr("max(load) AS peak_per_minute"),
            F.expr(f"sum(IF(load > {per_minute}, started, 0)) AS calls_over_limit"),
            F.expr(f"sum(started) > {per_day} AS over_daily_limit"),
        )
    )


def estimate_frequent_symbols(trades: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the symbols estimated to account for at least ``min_share`` of all trade rows, valid or not.

    Only fixed-size sketches are shuffled, regardless of symbol cardinality. They are merged in
    two stages, so that no task receives a sketch from every input split.
    """
    partial_sketches = (
        trades.filter("symbol IS NOT NULL")
        .groupBy(F.expr(f"spark_partition_id() % {SKETCH_MERGE_BUCKETS} AS merger"))
        .agg(
            F.expr("count(1) AS trades"),
            F.expr(f"approx_top_k_accumulate(symbol, {SKETCH_ITEMS}) AS sketch"),
        )
    )
    # Grouping by a constant yields no row for empty input, where a global merge would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(trades) AS total_trades"),
        F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS}) AS sketch"),
    )
    top_k = min(round(2 / min_share), SKETCH_ITEMS)
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (symbol, est_trades)",
        "total_trades",
    ).filter(f"est_trades >= {min_share} * total_trades")
