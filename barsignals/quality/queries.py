"""Data quality reports over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.marts.prices import filter_valid_bars
from barsignals.quality import bars, suites
from barsignals.quality.rules import union_all
from barsignals.sources.inputs import Inputs

SYMBOL_SOURCES = ("bar_feed", "trades", "fetch_calls", "backfill_responses")


def stored_bar_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored bars that fail staging or consistency rules, with one row per violation."""
    return bars.find_bar_violations(Inputs(spark, folder).raw_prices)


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar gaps in each ticker's history, flagging those an incremental fetch can still recover."""
    inputs = Inputs(spark, folder)
    return bars.find_history_gaps(
        filter_valid_bars(inputs.raw_prices), inputs.market_calendar
    )


def trades_against_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored bars with the trades executed during each bar's interval."""
    inputs = Inputs(spark, folder)
    return bars.reconcile_trades(
        inputs.trades, inputs.tickers, filter_valid_bars(inputs.raw_prices)
    )


def alert_history_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return logged alerts that fail the accepted-values, RSI range, uniqueness or ticker foreign key test."""
    inputs = Inputs(spark, folder)
    return suites.find_alert_history_violations(inputs.alert_history, inputs.tickers)


def table_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check not-null, unique and foreign key constraints on tickers, stored bars and the alert history."""
    inputs = Inputs(spark, folder)
    tickers = inputs.tickers
    constraints = (
        suites.build_ticker_suite(tickers),
        suites.build_stored_bar_suite(inputs.raw_prices, tickers),
        suites.build_alert_history_suite(inputs.alert_history, tickers),
    )
    return union_all(suite.report() for suite in constraints)
