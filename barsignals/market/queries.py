"""Calendar and resampling jobs over a data folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.clock import HOUR
from barsignals.market import resampling, sessions
from barsignals.marts.prices import filter_valid_bars
from barsignals.sources.inputs import Inputs


def market_open_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether the market was open at each provider call's run time, by regular hours and by the calendar."""
    inputs = Inputs(spark, folder)
    return sessions.flag_market_open_calls(inputs.fetch_calls, inputs.market_calendar)


def session_trade_split(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each symbol's daily trades into regular, pre-market, after-hours and closed-day activity."""
    inputs = Inputs(spark, folder)
    return resampling.aggregate_trades_by_phase(inputs.trades, inputs.market_calendar)


def resample_trades_hourly(
    spark: SparkSession, folder: str, *, interval: timedelta = HOUR
) -> DataFrame:
    """Resample trades into clock-aligned OHLCV bars per symbol, hourly by default."""
    return resampling.resample_by_clock(Inputs(spark, folder).trades, interval)


def resample_session_bars(
    spark: SparkSession, folder: str, *, interval: timedelta = HOUR
) -> DataFrame:
    """Resample active tickers' trades into bars aligned to each session's open."""
    inputs = Inputs(spark, folder)
    return resampling.resample_by_session(
        inputs.trades, inputs.tickers, inputs.market_calendar, interval
    )


def resample_bars_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up valid raw bars into daily bars with a true day-over-day return."""
    return resampling.aggregate_daily_bars(
        filter_valid_bars(Inputs(spark, folder).raw_prices)
    )
