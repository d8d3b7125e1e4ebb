"""Backtests of alert-driven trading strategies and of watchlists held as portfolios."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.fixed_point import to_ticks, unrounded_change
from barsignals.market.resampling import get_last_bar_per_day, with_previous_day
from barsignals.marts.alerts import ALERT_RULES, with_tested_indicators
from barsignals.marts.indicators import LOOKBACK
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import apply_ticker_window
from barsignals.operators.segments import SegmentedWindow
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import BAR_KEY

# Maps each strategy to its (entry, exit) alert types.
STRATEGIES = {
    "rsi": ("rsi_oversold", "rsi_overbought"),
    "bands": ("bb_lower_breach", "bb_upper_breach"),
    "macd": ("macd_bullish_cross", "macd_bearish_cross"),
}


def backtest_positions(bars: DataFrame) -> DataFrame:
    """Backtest each strategy on valid ``bars``, returning every position with its return and maximum drawdown.

    Orders execute on the bar after the alert. Exits split a ticker's history into intervals (``spell``),
    and a position lasts from an interval's first entry to its end. Both are derived from running
    maxima, which avoids processing a ticker's entire history in a single task.
    """
    order_exprs = ", ".join(
        f"struct('{name}' AS strategy, {name}.*)" for name in STRATEGIES
    )
    bars_with_orders = apply_ticker_window(
        bars, _with_orders, before=LOOKBACK
    ).selectExpr(*BAR_KEY, "adj_close", *STRATEGIES)
    strategy_bars = materialize_if_large(bars_with_orders).selectExpr(
        *BAR_KEY, "adj_close", f"inline(array({order_exprs}))"
    )

    window = SegmentedWindow(strategy_bars, ["ticker_id", "strategy"], ["fetched_at"])
    with_intervals = materialize_if_large(
        window.running(
            strategy_bars, "max", "IF(follows_exit, fetched_at, NULL)", "spell"
        )
    )
    with_entry_state = window.running(
        with_intervals, "max", "struct(spell, enters)", "latest"
    )
    position_bars = materialize_if_large(
        with_entry_state.filter("latest.enters").drop("latest")
    )
    with_peaks = window.running(
        position_bars, "max", "struct(spell, adj_close)", "peak"
    )
    positions = with_peaks.groupBy("ticker_id", "strategy", "spell").agg(
        F.expr("min(fetched_at) AS entered_at"),
        F.expr("min_by(adj_close, fetched_at) AS entry_price"),
        F.expr("max(fetched_at) AS exited_at"),
        F.expr("max_by(adj_close, fetched_at) AS exit_price"),
        F.expr("NOT bool_or(exits) AS ongoing"),
        F.expr("count(1) - 1 AS bars_held"),
        F.max(F.abs(unrounded_change("adj_close", "peak.adj_close"))).alias(
            "max_drawdown"
        ),
    )
    position_return = unrounded_change("exit_price", "entry_price").alias(
        "position_return"
    )
    return positions.select(
        *positions.columns[:-1], position_return, "max_drawdown"
    ).drop("spell")


def compute_watchlist_values(
    bars: DataFrame, tickers: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Compute equal-weighted ``growth``, compounded ``value`` and ``share_of_peak`` per watchlist and date."""
    watchlist_symbols = watchlists.selectExpr(
        "watchlist_id", "explode(array_distinct(split(symbols, ','))) AS symbol"
    )
    members = join_dimension(
        watchlist_symbols,
        tickers.select("symbol", "ticker_id"),
        "symbol",
        spread_by="watchlist_id",
    )
    ratio = (to_ticks("adj_close") / to_ticks("previous_close")).alias("ratio")
    # Aggregate to one row per ticker so that tickers on most watchlists can be salted like any other hot key.
    daily_ratios = (
        with_previous_day(get_last_bar_per_day(bars, "adj_close"))
        .filter("previous_close IS NOT NULL")
        .groupBy("ticker_id")
        .agg(F.collect_list(F.struct("trade_date", ratio)).alias("days"))
    )
    cumulative_window = (
        Window.partitionBy("watchlist_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_dimension(members, daily_ratios, "ticker_id", spread_by="watchlist_id")
        .selectExpr("watchlist_id", "inline(days)")
        .groupBy("watchlist_id", "trade_date")
        .agg(F.expr("count(1) AS tickers"), F.expr("avg(ratio) AS growth"))
        .withColumn("value", F.product("growth").over(cumulative_window))
        .withColumn(
            "share_of_peak",
            F.col("value")
            / F.greatest(F.max("value").over(cumulative_window), F.lit(1.0)),
        )
    )


def _with_orders(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a struct per strategy flagging entry and exit orders on this bar and an exit order on the previous bar."""
    alert_conditions = {
        rule.alert_type: F.expr(f"({rule.condition}) IS TRUE") for rule in ALERT_RULES
    }

    def lag_alert(alert_type: str, offset: int, name: str) -> Column:
        return (
            F.lag(alert_conditions[alert_type], offset, False).over(window).alias(name)
        )

    orders = {
        name: F.struct(
            lag_alert(entry_alert, 1, "enters"),
            lag_alert(exit_alert, 1, "exits"),
            lag_alert(exit_alert, 2, "follows_exit"),
        )
        for name, (entry_alert, exit_alert) in STRATEGIES.items()
    }
    return with_tested_indicators(bars, window).withColumns(orders)
