"""Per-ticker series and signals."""

from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.fixed_point import price_difference
from barsignals.ingest.tickers import with_ticker_details
from barsignals.marts.alerts import OVERBOUGHT, OVERSOLD, VOLUME_SPIKE_THRESHOLD
from barsignals.marts.indicators import (
    MOVING_AVERAGES,
    BOLLINGER_BANDS,
    INDICATOR_COLUMNS,
    MACD,
    VOLUME_ZSCORE,
    with_histogram,
    with_mean_volume,
)
from barsignals.panels.signals import Signals
from barsignals.sources.warehouse import BAR_KEY


def build_overview(signals: Signals, tickers: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its daily return, indicators and company details."""
    ticker_columns = ("symbol", "company_name", "sector", "is_active")
    enriched = signals.newest().join(tickers, "ticker_id")
    return enriched.selectExpr(
        "ticker_id",
        *ticker_columns,
        "fetched_at",
        "adj_close",
        "volume",
        "daily_return",
        *INDICATOR_COLUMNS,
    )


def get_rsi_series(
    signals: Signals, tickers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return numbered RSI points for each active ticker in the range ``[start, end)``."""
    zone_sql = f"""CASE WHEN rsi_14 > {OVERBOUGHT} THEN 'overbought'
                    WHEN rsi_14 < {OVERSOLD} THEN 'oversold'
                    ELSE 'neutral' END AS zone"""
    return with_ticker_details(
        signals.rsi_points(start, end), tickers.filter("is_active"), "symbol"
    ).selectExpr(
        "ticker_id",
        "symbol",
        "fetched_at",
        "CAST(point AS INT) AS point",
        "rsi_14",
        zone_sql,
    )


def find_volume_spikes(signals: Signals, tickers: DataFrame) -> DataFrame:
    """Find bars whose volume z-score exceeds the alert threshold, with their 20-bar mean volume."""
    spikes = signals.along(with_mean_volume, VOLUME_ZSCORE, before=19).filter(
        f"volume_zscore > {VOLUME_SPIKE_THRESHOLD}"
    )
    return with_ticker_details(
        spikes, tickers, "symbol", "sector", how="left"
    ).selectExpr(
        "ticker_id",
        "symbol",
        "sector",
        "fetched_at",
        "volume",
        "round(avg_volume_20, 4) AS avg_volume_20",
        "volume_zscore",
    )


def find_sma_crossovers(signals: Signals) -> DataFrame:
    """Find bars where the 20-bar SMA crosses the 50-bar SMA. Moves to or from equality do not count."""

    def with_spread_signs(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_sign = df.selectExpr("*", "signum(sma_20 - sma_50) AS side")
        return with_sign.withColumn("previous_side", F.lag("side").over(window))

    crossovers = signals.along(with_spread_signs, MOVING_AVERAGES, before=1).filter(
        "side * previous_side < 0"
    )
    return crossovers.selectExpr(
        *BAR_KEY,
        "IF(side > 0, 'up', 'down') AS direction",
        "adj_close",
        "sma_20",
        "sma_50",
    )


def get_macd_series(signals: Signals) -> DataFrame:
    """Return the MACD line, signal and histogram for each bar, with the previous bar's histogram."""
    columns = ("macd_value", "macd_signal", "macd_histogram", "prev_histogram")
    return signals.along(with_histogram, MACD, before=1).selectExpr(*BAR_KEY, *columns)


def find_band_breaches(signals: Signals) -> DataFrame:
    """Find bars that close outside their Bollinger bands, with the band width and breach distance."""
    breaches = signals.evaluated(BOLLINGER_BANDS).filter(
        "adj_close > bb_upper OR adj_close < bb_lower"
    )
    upper_excess = price_difference("adj_close", "bb_upper")
    lower_excess = price_difference("bb_lower", "adj_close")
    return breaches.select(
        *BAR_KEY,
        F.expr("IF(adj_close > bb_upper, 'upper', 'lower') AS side"),
        "adj_close",
        "bb_upper",
        "bb_middle",
        "bb_lower",
        price_difference("bb_upper", "bb_lower").alias("band_width"),
        F.greatest(upper_excess, lower_excess).alias("excess"),
    )
