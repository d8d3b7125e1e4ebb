"""Exact exponential moving averages (EMAs) and the error of the mart's simple moving average (SMA) approximations."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.operators.segments import SegmentedWindow
from barsignals.operators.smoothing import with_exponential_averages

FAST, SLOW, SIGNAL = 12, 26, 9

# Relative error tolerance for approximating an EMA with an SMA.
ERROR_THRESHOLD = 0.02


def compute_recursive_macd(bars: DataFrame) -> DataFrame:
    """Compute the unrounded EMAs, MACD line and signal line for every valid bar.

    The signal line is an EMA of the MACD line, which would normally need a second recursive pass.
    However, the s-period EMA of an n-period EMA equals ``ema_s + (ema_n - ema_s) * (n - 1) / (n - s)``,
    so all outputs can be derived from three price EMAs in one pass.
    """
    prices = _select_prices(bars)
    ticker_window = SegmentedWindow(prices, ["ticker_id"], ["fetched_at"])
    fast_term, slow_term = (
        f"(ema_{n} - ema_{SIGNAL}) * {n - 1} / {n - SIGNAL}" for n in (FAST, SLOW)
    )
    return with_exponential_averages(
        prices, ticker_window, "price", (FAST, SLOW, SIGNAL)
    ).selectExpr(
        "ticker_id",
        "timestamp_micros(fetched_at) AS fetched_at",
        f"ema_{FAST}",
        f"ema_{SLOW}",
        f"ema_{FAST} - ema_{SLOW} AS macd_value",
        f"{fast_term} - {slow_term} AS macd_signal",
    )


def compute_ema_approximation_errors(
    bars: DataFrame, threshold: float = ERROR_THRESHOLD
) -> DataFrame:
    """Summarize the relative error of the SMA against the EMA per ticker and period."""
    periods = (FAST, SLOW)

    def with_simple_averages(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"plain_{n}": F.avg("price").over(window.rowsBetween(1 - n, 0))
                for n in periods
            }
        )

    prices = _select_prices(bars)
    ticker_window = SegmentedWindow(
        prices, ["ticker_id"], ["fetched_at"], before=SLOW - 1
    )
    prices_with_sma = ticker_window.apply(
        prices, with_simple_averages, keep_segment=True
    )
    error_exprs = ", ".join(
        f"struct({n} AS period, abs(plain_{n} - ema_{n}) / ema_{n} AS error)"
        for n in periods
    )
    return (
        with_exponential_averages(prices_with_sma, ticker_window, "price", periods)
        .selectExpr("ticker_id", f"inline(array({error_exprs}))")
        .groupBy("ticker_id", "period")
        .agg(
            F.expr("count(1) AS bars"),
            F.expr("avg(error) AS mean_error"),
            F.expr("max(error) AS max_error"),
            F.expr(f"count_if(error > {threshold}) AS bars_over_limit"),
        )
    )


def _select_prices(bars: DataFrame) -> DataFrame:
    # Use epoch microseconds so timestamps round-trip through pandas without time zone conversion.
    return bars.selectExpr(
        "ticker_id",
        "unix_micros(fetched_at) AS fetched_at",
        "CAST(adj_close AS DOUBLE) AS price",
    )
