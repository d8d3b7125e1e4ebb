"""Research queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.marts.queries import staged_prices
from barsignals.research import averages, portfolios, returns, signals
from barsignals.sources.inputs import Inputs


def alert_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-bar, one-day and one-week forward returns per alert type, with all bars as a baseline."""
    return signals.compute_forward_returns(staged_prices(spark, folder))


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts that alternative RSI and volume thresholds would trigger."""
    return signals.sweep_thresholds(staged_prices(spark, folder))


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the RSI, Bollinger Band and MACD alerts, reporting each position's return and drawdown."""
    return portfolios.backtest_positions(staged_prices(spark, folder))


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily growth, value and value-to-peak ratio for each watchlist as an equal-weighted portfolio."""
    inputs = Inputs(spark, folder)
    return portfolios.compute_watchlist_values(
        staged_prices(spark, folder), inputs.tickers, inputs.watchlists
    )


def trades_with_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Join each trade to the indicators of its ticker's latest completed bar, avoiding look-ahead bias."""
    inputs = Inputs(spark, folder)
    return signals.join_signals_to_trades(
        inputs.trades, inputs.tickers, staged_prices(spark, folder)
    )


def true_ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recursive EMAs and MACD, which the mart approximates with simple moving averages."""
    return averages.compute_recursive_macd(staged_prices(spark, folder))


def ema_approximation_error(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the per-ticker error of the mart's simple moving averages against true EMAs."""
    return averages.compute_ema_approximation_errors(staged_prices(spark, folder))


def industry_peer_correlation(
    spark: SparkSession,
    folder: str,
    *,
    min_correlation: float = returns.MIN_CORRELATION
) -> DataFrame:
    """Find same-industry ticker pairs whose daily returns, and therefore signals, are correlated."""
    return returns.find_correlated_peers(
        staged_prices(spark, folder), Inputs(spark, folder).tickers, min_correlation
    )


def comovement_groups(
    spark: SparkSession,
    folder: str,
    *,
    min_correlation: float = returns.MIN_CORRELATION
) -> DataFrame:
    """Group tickers that are connected, directly or transitively, by correlated daily returns."""
    return returns.find_correlated_groups(
        staged_prices(spark, folder), Inputs(spark, folder).tickers, min_correlation
    )


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail quantiles and median of bar returns per sector and month, as a risk profile."""
    return returns.estimate_return_quantiles(
        staged_prices(spark, folder), Inputs(spark, folder).tickers
    )
