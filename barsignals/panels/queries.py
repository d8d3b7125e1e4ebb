"""Dashboard panel and notification queue queries.

If ``warehouse`` is given, a panel reads from its marts; otherwise it is computed from the bars in the
data folder. ``symbols`` filters to those tickers before any rankings and totals are computed.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.functions.clock import DAY
from barsignals.ingest.loads import ingest_watchlists
from barsignals.ingest.tickers import get_watchlist_symbols, with_ticker_details
from barsignals.panels import alerts, charts, daily
from barsignals.panels.dashboard import query_dashboard
from barsignals.panels.dispatch import dispatch_alerts
from barsignals.panels.signals import build_symbol_filter, load_signals
from barsignals.plans.cycle import rebuild_marts
from barsignals.sources.inputs import Inputs
from barsignals.sources.warehouse import (
    Warehouse,
    read_current_alert_history,
    read_current_tickers,
)


def market_overview(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest bar for each ticker with its return, all indicators and company details."""
    return charts.build_overview(
        *load_signals(Inputs(spark, folder), warehouse, symbols)
    )


def ticker_dashboard(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime = defaults.DASHBOARD_FROM,
    end: datetime = defaults.DASHBOARD_UNTIL,
) -> DataFrame:
    """Return prices, indicators and alerts for every bar in a time range.

    ``symbols`` defaults to all watchlist symbols. If the marts do not exist yet, the landed bars
    are ingested and the marts are built first.
    """
    inputs = Inputs(spark, folder)
    tables = Warehouse.starting_from(inputs, warehouse)
    if not tables.has_marts():
        ingest_watchlists(tables, inputs.bar_feed, inputs.watchlists, datetime.now(UTC))
        rebuild_marts(tables)
    return query_dashboard(
        tables,
        get_watchlist_symbols(inputs.watchlists) if symbols is None else symbols,
        start,
        end,
    )


def rsi_trend(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime = defaults.TREND_FROM,
    end: datetime = defaults.TREND_UNTIL,
) -> DataFrame:
    """Return each active ticker's RSI series over a time range, with row numbers and RSI zones."""
    return charts.get_rsi_series(
        *load_signals(Inputs(spark, folder), warehouse, symbols), start, end
    )


def volume_anomalies(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return bars whose volume is more than three standard deviations above the rolling mean."""
    return charts.find_volume_spikes(
        *load_signals(Inputs(spark, folder), warehouse, symbols)
    )


def sma_cross(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return bars where the 20-bar SMA crosses the 50-bar SMA, indicating a trend change."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return charts.find_sma_crossovers(signals)


def macd_histogram(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the MACD line, signal line and histogram for every bar."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return charts.get_macd_series(signals)


def bollinger_breaches(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return Bollinger Band breaches with the price, bands, band width and distance outside the band."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return charts.find_band_breaches(signals)


def volatility_ranking(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Rank tickers by rolling volatility within each sector and day."""
    return daily.rank_by_volatility(
        *load_signals(Inputs(spark, folder), warehouse, symbols)
    )


def top_movers(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
    count: int = daily.TOP_MOVERS_COUNT,
) -> DataFrame:
    """Return each day's top gainers and losers among active tickers."""
    signals, tickers = load_signals(Inputs(spark, folder), warehouse, symbols)
    return daily.get_top_movers(signals.bars, tickers, count)


def sector_breadth(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Count the tickers that are above trend, overbought or oversold each day, per sector and overall."""
    return daily.compute_market_breadth(
        *load_signals(Inputs(spark, folder), warehouse, symbols)
    )


def alert_log(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return all alerts with symbol and price, numbered newest first for pagination."""
    return alerts.build_paged_log(
        *load_signals(Inputs(spark, folder), warehouse, symbols)
    )


def alert_counts(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Count alerts per ticker, day and type, compared with the number of bars evaluated."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return alerts.count_daily_alerts(signals)


def alert_episodes(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Group alerts that repeat on consecutive bars into episodes, with their length and prices."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return alerts.find_alert_episodes(signals)


def pending_notifications(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return unsent alerts from the alert history, newest first within each ticker."""
    inputs = Inputs(spark, folder)
    history = read_current_alert_history(inputs, warehouse)
    tickers = read_current_tickers(inputs, warehouse)
    return alerts.get_unsent_alerts(
        (
            history
            if symbols is None
            else history.filter(build_symbol_filter(tickers, symbols))
        ),
        tickers,
    )


def notification_dispatch(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    run_at: datetime = defaults.REPORT_AT,
) -> DataFrame:
    """Write each unsent alert to the outbox once and mark it as sent in the alert history."""
    inputs = Inputs(spark, folder)
    tables = Warehouse(spark, warehouse)
    tables.alert_history.create(adopt=inputs.path("alert_history"))
    history = dispatch_alerts(tables, run_at)
    enriched = with_ticker_details(
        history,
        read_current_tickers(inputs, warehouse),
        "symbol",
        how="left",
        spread_by="alert_id",
    )
    return enriched.select("alert_id", "ticker_id", "symbol", *history.columns[2:])


def notification_cooldown(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
    silence: timedelta = DAY,
) -> DataFrame:
    """Build a notification queue throttled per ticker and alert type, with a cooldown of ``silence``."""
    signals, _ = load_signals(Inputs(spark, folder), warehouse, symbols)
    return alerts.throttle_notifications(signals.alerts(), silence)
