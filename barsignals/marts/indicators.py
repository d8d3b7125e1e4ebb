"""The twelve technical indicators.

Windows are row-based, not time-based, and include the current bar; early bars use partial
windows. ``ema_12``, ``ema_26`` and ``macd_signal`` use simple moving averages in place of
exponential ones; see ``barsignals.research.averages`` for the recursive forms.

All indicators share one sort. They are computed from integer moving sums, and each is rounded
once, from its exact value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import lcm

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.fixed_point import (
    price_difference,
    rounded_quotient,
    rounded_ratio,
    round_scaled_units,
    to_ticks,
)
from barsignals.marts.prices import RETURN_DECIMAL_PLACES
from barsignals.operators.moving import MovingMoments, MovingSum, with_moving_sums
from barsignals.operators.ordering import apply_ticker_window
from barsignals.operators.segments import WindowTransform

INDICATOR_COLUMNS = (
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "rsi_14",
    "macd_value",
    "macd_signal",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "volume_zscore",
    "volatility_20",
)

# Number of preceding bars that can affect a bar's indicators and alerts.
LOOKBACK = 49

# Divisible by every possible window size of the two moving averages in the MACD line.
_MACD_LINE_DENOMINATOR = lcm(*range(1, 27))

_PRICE_SUMS = {
    length: MovingSum(f"_sum{length}", "_price", length) for length in (12, 20, 26, 50)
}
_PRICE_MOMENTS = MovingMoments("_price", 20, digits=2)
_VOLUME_MOMENTS = MovingMoments("_volume", 20)
_RETURN_MOMENTS = MovingMoments("_return", 20)


@dataclass(frozen=True)
class IndicatorFamily:
    """Related indicators: the moving ``sums`` they require and the transform that derives their columns.

    The transform can also read ``_n<length>``, the number of bars currently in each window.
    """

    sums: Sequence[MovingSum]
    finish: WindowTransform


def _with_moving_averages(bars: DataFrame, window: WindowSpec) -> DataFrame:
    lengths = {"sma_20": 20, "sma_50": 50, "ema_12": 12, "ema_26": 26}
    return bars.withColumns(
        {name: round_scaled_units(f"_sum{n} / _n{n}", 4) for name, n in lengths.items()}
    )


def _with_rsi(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``rsi_14``, gains as a percentage of total absolute price changes.

    The RSI is 100 when there are no losses, even for a flat price or a ticker's first bar.
    """
    return bars.withColumn(
        "rsi_14", F.coalesce(rounded_ratio("10000 * _gains", "_moves", 2), F.lit(100.0))
    )


def _with_bollinger_bands(bars: DataFrame, window: WindowSpec) -> DataFrame:
    bars_with_spread = bars.selectExpr(
        "*", f"{_PRICE_MOMENTS.spread('_n20')} AS _spread"
    )
    return bars_with_spread.withColumns(
        {
            "bb_upper": round_scaled_units("(_sum20 + 2 * _spread) / _n20", 4),
            "bb_middle": round_scaled_units("_sum20 / _n20", 4),
            "bb_lower": round_scaled_units("(_sum20 - 2 * _spread) / _n20", 4),
        }
    )


def _with_volume_zscore(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``volume_zscore`` and the unrounded ``avg_volume_20``."""
    zscore_sql = f"try_divide({_VOLUME_MOMENTS.excess('_n20')}, {_VOLUME_MOMENTS.spread('_n20')})"
    mean = F.expr(f"{_VOLUME_MOMENTS.total()} / _n20")
    return bars.withColumns(
        {
            "volume_zscore": round_scaled_units(f"1e4 * {zscore_sql}", 4),
            "avg_volume_20": mean,
        }
    )


def _with_volatility(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``volatility_20``, the standard deviation of the rounded returns.

    A ticker's first bar has no return, so early windows have one fewer return than bars.
    """
    bars_with_count = bars.selectExpr("*", "least(_n50 - 1, 20) AS _returns")
    scaled_stddev_sql = f"try_divide(1e{6 - RETURN_DECIMAL_PLACES} * {_RETURN_MOMENTS.spread('_returns')}, _returns)"
    return bars_with_count.withColumn(
        "volatility_20", round_scaled_units(scaled_stddev_sql, 6)
    )


def _with_macd(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``macd_value``, ``macd_signal`` and the columns from ``with_histogram``.

    The MACD line is a difference of two fractions. To avoid intermediate rounding, the signal
    sums it in two parts: whole ticks and a remainder over a common denominator.
    """
    quotient_sql = "_sum12 div _n12 - _sum26 div _n26"
    remainder_sql = " - ".join(
        f"_sum{n} % _n{n} * ({_MACD_LINE_DENOMINATOR} div _n{n})" for n in (12, 26)
    )
    frame = window.rowsBetween(-8, 0)
    bars_with_sums = bars.withColumns(
        {
            "_wholes": F.expr(f"sum({quotient_sql})").over(frame),
            "_rests": F.expr(f"sum({remainder_sql})").over(frame),
        }
    )
    bars_with_macd = bars_with_sums.withColumns(
        {
            "macd_value": round_scaled_units(
                "(_sum12 * _n26 - _sum26 * _n12) / (_n12 * _n26)", 4
            ),
            "macd_signal": round_scaled_units(
                f"(_wholes + _rests / {_MACD_LINE_DENOMINATOR}) / _n9", 4
            ),
        }
    )
    return with_histogram(bars_with_macd, window)


def with_histogram(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``macd_histogram`` (the rounded MACD line minus the rounded signal) and ``prev_histogram``."""
    bars_with_histogram = bars.withColumn(
        "macd_histogram", price_difference("macd_value", "macd_signal")
    )
    return bars_with_histogram.withColumn(
        "prev_histogram", F.lag("macd_histogram").over(window)
    )


def with_mean_volume(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``avg_volume_20`` if it is missing. The mart does not store this column."""
    if "avg_volume_20" in bars.columns:
        return bars
    bars_with_sums = with_moving_sums(
        bars.withColumn("_volume", F.col("volume")), window, _VOLUME_MOMENTS.sums
    )
    mean = F.expr(_VOLUME_MOMENTS.total()) / F.least(
        F.row_number().over(window), F.lit(_VOLUME_MOMENTS.length)
    )
    return bars_with_sums.select(*bars.columns, mean.alias("avg_volume_20"))


MOVING_AVERAGES = IndicatorFamily(list(_PRICE_SUMS.values()), _with_moving_averages)
RSI = IndicatorFamily(
    [
        MovingSum("_gains", "_change", 14, "greatest({0}, 0)"),
        MovingSum("_moves", "_change", 14, "abs({0})"),
    ],
    _with_rsi,
)
BOLLINGER_BANDS = IndicatorFamily(
    [_PRICE_SUMS[20], *_PRICE_MOMENTS.sums], _with_bollinger_bands
)
VOLUME_ZSCORE = IndicatorFamily(_VOLUME_MOMENTS.sums, _with_volume_zscore)
VOLATILITY = IndicatorFamily(_RETURN_MOMENTS.sums, _with_volatility)
MACD = IndicatorFamily([_PRICE_SUMS[12], _PRICE_SUMS[26]], _with_macd)

# Order matters: the MACD signal's window splits the expressions into two codegen stages. In a
# single stage, the generated method would exceed the JVM's 8,000-byte JIT compilation limit.
ALL_FAMILIES = (VOLUME_ZSCORE, VOLATILITY, MACD, BOLLINGER_BANDS, MOVING_AVERAGES, RSI)


def with_indicators(
    bars: DataFrame,
    window: WindowSpec,
    families: Sequence[IndicatorFamily] = ALL_FAMILIES,
) -> DataFrame:
    """Add the given families' indicator columns to valid bars. ``window`` must order the bars per ticker."""
    inputs = (
        bars.withColumn("_price", to_ticks("adj_close"))
        .withColumns(
            {
                "_seen": F.row_number().over(window),
                "_previous": F.lag("_price").over(window),
            }
        )
        .selectExpr(
            "*",
            "volume AS _volume",
            "coalesce(_price - _previous, 0) AS _change",
            *(
                f"least(_seen, {length}L) AS _n{length}"
                for length in (9, 12, 20, 26, 50)
            ),
        )
        .withColumn(
            "_return",
            rounded_quotient(
                f"_change * {10**RETURN_DECIMAL_PLACES}", "coalesce(_previous, 1)"
            ),
        )
    )
    result = with_moving_sums(
        inputs,
        window,
        (moving_sum for family in families for moving_sum in family.sums),
    )
    for family in families:
        result = family.finish(result, window)
    original_columns = set(bars.columns)
    return result.selectExpr(
        *(
            name
            for name in result.columns
            if name in original_columns or not name.startswith("_")
        )
    )


def bars_with_indicators(
    bars: DataFrame, families: Sequence[IndicatorFamily] = ALL_FAMILIES
) -> DataFrame:
    """Return valid ``bars`` with the given families' indicator columns, computed per ticker."""
    return apply_ticker_window(
        bars, partial(with_indicators, families=families), before=LOOKBACK
    )


def build_indicator_facts(bars: DataFrame) -> DataFrame:
    """Build the indicator mart rows, one per valid bar."""
    return bars_with_indicators(bars).selectExpr(
        "ticker_id", "fetched_at", *INDICATOR_COLUMNS
    )
