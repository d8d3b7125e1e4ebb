"""Resample trades into bars and intraday bars into daily bars.

These are plain aggregations, so map-side partial aggregation reduces even a skewed symbol to
one row per bar and task before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import (
    HOUR,
    exchange_date,
    in_regular_hours,
    interval_start,
    shift_timestamp,
    utc_date,
)
from barsignals.functions.fixed_point import relative_change
from barsignals.ingest.tickers import with_ticker_id
from barsignals.market.sessions import with_session

IS_VALID_TRADE = (
    "symbol IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND shares > 0"
)
TRADE_COLUMNS = ("trade_id", "symbol", "traded_at", "price", "shares")


def clean_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated trades that have a symbol, a timestamp, and a positive price and size."""
    return trades.filter(IS_VALID_TRADE).selectExpr(*TRADE_COLUMNS).distinct()


def before_first_trade(trades: DataFrame, duration: timedelta) -> Column:
    """Return the earliest trade time minus ``duration``, as a scalar subquery that Spark pushes down to a scan."""
    return trades.agg(F.min(shift_timestamp("traded_at", -duration))).scalar()


def bar_aggregates() -> list[Column]:
    """Return OHLCV aggregate expressions for a group of trades, breaking timestamp ties by ``trade_id``."""
    return [
        F.expr("min_by(price, struct(traded_at, trade_id)) AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("max_by(price, struct(traded_at, trade_id)) AS close"),
        F.expr("sum(shares) AS volume"),
    ]


def resample_by_clock(trades: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Build one bar per symbol and clock-aligned interval that has trades, including out-of-session trades."""
    return (
        clean_trades(trades)
        .groupBy("symbol", interval_start("traded_at", interval).alias("fetched_at"))
        .agg(*bar_aggregates(), F.expr("count(1) AS trades"))
    )


def resample_by_session(
    trades: DataFrame,
    tickers: DataFrame,
    calendar: DataFrame,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Build provider-style bars for active tickers, aligned to the session open and truncated at the close."""
    active_trades = with_ticker_id(
        clean_trades(trades), tickers.filter("is_active"), spread_by="trade_id"
    )
    bars = (
        with_session(active_trades, calendar, "traded_at")
        .filter("traded_at >= open_utc AND traded_at < close_utc")
        .withColumn(
            "fetched_at", interval_start("traded_at", interval, origin="open_utc")
        )
        .withColumn(
            "bar_end", F.least(shift_timestamp("fetched_at", interval), "close_utc")
        )
        .groupBy("ticker_id", "fetched_at", "bar_end")
        .agg(*bar_aggregates())
    )
    return bars.selectExpr("* EXCEPT (volume)", "close AS adj_close", "volume")


def resample_regular_hours(
    trades: DataFrame, tickers: DataFrame, interval: timedelta
) -> DataFrame:
    """Compute indicator inputs (close and volume) per active ticker and clock-aligned interval in regular hours."""
    regular_trades = clean_trades(
        trades.filter(in_regular_hours("traded_at", include_close=False))
    )
    return (
        with_ticker_id(
            regular_trades, tickers.filter("is_active"), spread_by="trade_id"
        )
        .groupBy("ticker_id", interval_start("traded_at", interval).alias("fetched_at"))
        .agg(*bar_aggregates())
        .selectExpr("ticker_id", "fetched_at", "close AS adj_close", "volume")
    )


def aggregate_trades_by_phase(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate trades by symbol, date and session phase: ``pre``, ``regular``, ``post`` or ``closed``."""
    phase_sql = """CASE WHEN open_utc IS NULL THEN 'closed'
                    WHEN traded_at < open_utc THEN 'pre'
                    WHEN traded_at <= close_utc THEN 'regular'
                    ELSE 'post' END AS phase"""
    return (
        with_session(clean_trades(trades), calendar, "traded_at")
        .selectExpr(
            "symbol", "session_date AS trade_date", phase_sql, "traded_at", "shares"
        )
        .groupBy("symbol", "trade_date", "phase")
        .agg(
            F.expr("count(1) AS trades"),
            F.expr("sum(shares) AS shares"),
            F.expr("min(traded_at) AS first_at"),
            F.expr("max(traded_at) AS last_at"),
        )
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Roll up valid bars by ticker and exchange date, and add the day-over-day return."""
    daily_bars = bars.groupBy(
        "ticker_id", exchange_date("fetched_at").alias("trade_date")
    ).agg(
        F.expr("min_by(open, fetched_at) FILTER (WHERE open IS NOT NULL) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, fetched_at) FILTER (WHERE close IS NOT NULL) AS close"),
        F.expr("max_by(adj_close, fetched_at) AS adj_close"),
        F.expr("sum(volume) AS volume"),
        F.expr("count(1) AS bars"),
    )
    return with_day_return(daily_bars)


def get_last_bar_per_day(bars: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the last bar for each ticker and UTC ``trade_date``."""
    return bars.groupBy("ticker_id", utc_date("fetched_at").alias("trade_date")).agg(
        *(F.expr(f"max_by({name}, fetched_at) AS {name}") for name in columns)
    )


def with_previous_day(daily_bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` to daily bars. Skew is not a concern, as each ticker has one row per date."""
    window = Window.partitionBy("ticker_id").orderBy("trade_date")
    return daily_bars.withColumn("previous_close", F.lag("adj_close").over(window))


def with_day_return(daily_bars: DataFrame) -> DataFrame:
    """Add ``day_return`` to daily bars, rounded to six decimal places."""
    day_return = relative_change("adj_close", "previous_close", 6)
    return (
        with_previous_day(daily_bars)
        .withColumn("day_return", day_return)
        .drop("previous_close")
    )
