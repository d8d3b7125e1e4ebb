"""Operational reports over a data folder. Reports on stored bars read from ``warehouse`` when it is set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.ingest.totals import read_totals
from barsignals.marts.prices import filter_valid_bars
from barsignals.monitoring import arrivals, load
from barsignals.sources.inputs import Inputs
from barsignals.sources.warehouse import read_current_bars, read_current_tickers


def source_freshness(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    run_at: datetime = defaults.REPORT_AT,
) -> DataFrame:
    """Report the time since each active ticker's last ingest."""
    inputs = Inputs(spark, folder)
    return arrivals.freshness(
        read_current_tickers(inputs, warehouse), read_totals(inputs, warehouse), run_at
    )


def ingest_lag_report(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report provider lag and late-arriving bars per ticker, with exact quantiles."""
    return arrivals.build_lag_report(
        read_current_bars(Inputs(spark, folder), warehouse)
    )


def approx_lag_quantiles(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate ingest lag quantiles per exchange and day."""
    inputs = Inputs(spark, folder)
    return arrivals.estimate_lag_quantiles(
        read_current_bars(inputs, warehouse), read_current_tickers(inputs, warehouse)
    )


def approx_daily_coverage(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of distinct tickers with bars per day and trailing week."""
    return arrivals.estimate_daily_coverage(
        filter_valid_bars(read_current_bars(Inputs(spark, folder), warehouse))
    )


def ingest_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each ingest run's tasks, retries and final failures, and whether the downstream transform could run."""
    return load.summarize_ingest_runs(Inputs(spark, folder).fetch_calls)


def provider_quota_audit(
    spark: SparkSession,
    folder: str,
    *,
    per_minute: int = load.CALLS_PER_MINUTE,
    per_day: int = load.CALLS_PER_DAY,
) -> DataFrame:
    """Audit each provider account's calls against its per-minute and daily rate limits."""
    return load.compute_quota_usage(
        Inputs(spark, folder).fetch_calls, per_minute, per_day
    )


def approx_busiest_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most frequently traded symbols, with approximate trade counts."""
    return load.estimate_frequent_symbols(Inputs(spark, folder).trades)
