"""Daily views across active tickers, based on each ticker's last valid bar per UTC date.

Bars are first aggregated to one row per ticker and date, which removes ticker skew from later steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.market.resampling import get_last_bar_per_day, with_day_return
from barsignals.marts.alerts import OVERBOUGHT, OVERSOLD
from barsignals.marts.indicators import MOVING_AVERAGES, RSI, VOLATILITY
from barsignals.operators.ordering import top_n_per_key
from barsignals.operators.segments import SegmentedWindow
from barsignals.panels.signals import Signals
from barsignals.sources.scratch import materialize_if_large

TOP_MOVERS_COUNT = 10


def rank_by_volatility(signals: Signals, tickers: DataFrame) -> DataFrame:
    """Rank tickers by volatility per date and sector. Ties share a rank; ``peers`` is the group size."""
    closing_bars = get_last_bar_per_day(signals.evaluated(VOLATILITY), "volatility_20")
    daily = materialize_if_large(
        closing_bars.filter("volatility_20 IS NOT NULL").join(
            _select_active_tickers(tickers, "sector"), "ticker_id"
        )
    )
    ranked = SegmentedWindow(
        daily, ["trade_date", "sector"], ["-volatility_20"]
    ).ranked(daily, "rank", size="peers")
    return ranked.selectExpr(
        "ticker_id",
        "trade_date",
        "sector",
        "volatility_20",
        "CAST(rank AS INT) AS risk_rank",
        "peers",
    )


def get_top_movers(
    bars: DataFrame, tickers: DataFrame, n: int = TOP_MOVERS_COUNT
) -> DataFrame:
    """Return each day's top ``n`` gainers and losers, breaking ties by lowest ticker id."""
    daily_returns = with_day_return(get_last_bar_per_day(bars, "adj_close")).filter(
        "day_return != 0"
    )
    with_symbol = daily_returns.join(
        _select_active_tickers(tickers, "symbol"), "ticker_id"
    )
    movers = with_symbol.selectExpr(
        "*", "IF(day_return > 0, 'gainer', 'loser') AS side"
    )
    top_movers = top_n_per_key(
        movers,
        ["trade_date", "side"],
        ["-abs(day_return)", "ticker_id"],
        n,
        place="place",
    )
    return top_movers.selectExpr(
        "trade_date", "side", "place", "ticker_id", "symbol", "adj_close", "day_return"
    )


def compute_market_breadth(signals: Signals, tickers: DataFrame) -> DataFrame:
    """Count tickers that are above their 50-bar SMA, overbought or oversold, per sector and market-wide."""
    closing_bars = get_last_bar_per_day(
        signals.evaluated(MOVING_AVERAGES, RSI), "adj_close", "sma_50", "rsi_14"
    )
    return (
        closing_bars.join(
            _select_active_tickers(tickers, "coalesce(sector, 'Unknown') AS named"),
            "ticker_id",
        )
        .groupingSets([["trade_date", "named"], ["trade_date"]], "trade_date", "named")
        .agg(
            F.expr("IF(grouping(named) = 1, 'market', 'sector') AS level"),
            F.expr("coalesce(named, 'All') AS sector"),
            F.expr("count(1) AS tickers"),
            F.expr("count_if(adj_close > sma_50) AS above_sma_50"),
            F.expr(f"count_if(rsi_14 > {OVERBOUGHT}) AS overbought"),
            F.expr(f"count_if(rsi_14 < {OVERSOLD}) AS oversold"),
            # Scale to integer hundredths so the sum is exact and the mean is independent of row order.
            F.expr("sum(rint(rsi_14 * 100)) / (100 * count(1)) AS mean_rsi"),
        )
        .drop("named")
    )


def _select_active_tickers(tickers: DataFrame, column_expr: str) -> DataFrame:
    return tickers.filter("is_active").selectExpr("ticker_id", column_expr)
