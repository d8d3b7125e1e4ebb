"""Alert performance analysis and point-in-time indicators for trades."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import HOUR, shift_timestamp
from barsignals.functions.fixed_point import to_ticks
from barsignals.ingest.tickers import with_ticker_id
from barsignals.market.resampling import before_first_trade, clean_trades
from barsignals.marts.alerts import (
    ALL_BARS_RULE,
    ALERT_RULES,
    apply_alert_rules,
    with_tested_indicators,
)
from barsignals.marts.indicators import (
    BOLLINGER_BANDS,
    LOOKBACK,
    RSI,
    VOLUME_ZSCORE,
    with_indicators,
)
from barsignals.operators.ordering import (
    apply_ticker_window,
    get_latest_bars,
    asof_join_bars,
)
from barsignals.operators.segments import SegmentedWindow
from barsignals.sources.scratch import materialize_if_large

# One hourly bar, one trading day and one trading week.
HORIZONS = (1, 7, 35)

# Alert type, indicator, comparison operator and candidate thresholds for each tunable rule.
SWEEPS = (
    ("rsi_overbought", "rsi_14", ">", (60, 65, 70, 75, 80, 85, 90)),
    ("rsi_oversold", "rsi_14", "<", (10, 15, 20, 25, 30, 35, 40)),
    ("volume_spike", "volume_zscore", ">", (2, 2.5, 3, 3.5, 4)),
)


def compute_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate forward returns per alert type and horizon (in bars), with all bars as a baseline."""

    def with_forward_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        prices = with_tested_indicators(df, window).withColumn(
            "price", to_ticks("adj_close")
        )
        return prices.withColumns(
            {
                f"price_{horizon}": F.lead("price", horizon).over(window)
                for horizon in horizons
            }
        )

    enriched_bars = apply_ticker_window(
        bars, with_forward_prices, before=LOOKBACK, after=max(horizons)
    )
    return_structs = ", ".join(
        f"struct({horizon} AS horizon, (price_{horizon} - price) / price AS move)"
        for horizon in horizons
    )
    return (
        apply_alert_rules(enriched_bars, (*ALERT_RULES, ALL_BARS_RULE))
        .selectExpr("alert_type AS signal", f"inline(array({return_structs}))")
        .filter("move IS NOT NULL")
        .groupBy("signal", "horizon")
        .agg(
            F.expr("count(1) AS cases"),
            F.expr("count_if(move > 0) AS rises"),
            F.expr("count_if(move < 0) AS falls"),
            F.expr("avg(move) AS mean_return"),
        )
    )


def sweep_thresholds(bars: DataFrame) -> DataFrame:
    """Count alerts, affected tickers and runs of consecutive alerts for each candidate threshold.

    All candidates are aggregated in a single pass, first per ticker and then globally.
    """

    def with_lagged_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"previous_{metric}": F.lag(metric).over(window)
            for _, metric, _, _ in SWEEPS
        }
        return with_indicators(df, window, [RSI, VOLUME_ZSCORE]).withColumns(
            lag_columns
        )

    candidates = [
        (alert_type, threshold, f"{metric} {comparison} {threshold}")
        for alert_type, metric, comparison, thresholds in SWEEPS
        for threshold in thresholds
    ]
    ticker_aggs, global_aggs = [], []
    for index, (alert_type, threshold, predicate) in enumerate(candidates):
        ticker_aggs.append(f"count_if({predicate}) AS alerts_{index}")
        ticker_aggs.append(
            f"count_if({predicate} AND (previous_{predicate}) IS NOT TRUE) AS onsets_{index}"
        )
        global_aggs.append(
            f"""struct('{alert_type}' AS alert_type, {threshold}D AS threshold,
                       coalesce(sum(alerts_{index}), 0) AS alerts, count_if(alerts_{index} > 0) AS tickers,
                       coalesce(sum(onsets_{index}), 0) AS onsets)"""
        )
    enriched_bars = apply_ticker_window(bars, with_lagged_indicators, before=LOOKBACK)
    ticker_counts = enriched_bars.groupBy("ticker_id").agg(*map(F.expr, ticker_aggs))
    return ticker_counts.selectExpr(f"inline(array({', '.join(global_aggs)}))")


def join_signals_to_trades(
    trades: DataFrame, tickers: DataFrame, bars: DataFrame, interval: timedelta = HOUR
) -> DataFrame:
    """As-of join each trade to the indicators of its ticker's latest completed bar.

    History before the first trade is pruned to the last bar and its lookback window.
    """
    matched_trades = materialize_if_large(
        with_ticker_id(clean_trades(trades), tickers, spread_by="trade_id")
    )
    is_recent = F.expr("fetched_at") > before_first_trade(trades, interval)
    recent_bars = bars.filter(is_recent)
    warmup_bars = get_latest_bars(bars.filter(~is_recent), LOOKBACK + 1)
    window = SegmentedWindow(
        recent_bars, ["ticker_id"], ["fetched_at"], before=LOOKBACK
    )
    indicators = window.apply(
        recent_bars.unionByName(warmup_bars),
        partial(with_indicators, families=[RSI, BOLLINGER_BANDS]),
    )
    bar_signals = materialize_if_large(
        indicators.selectExpr(
            "ticker_id", "fetched_at", "rsi_14", "bb_upper", "bb_lower"
        )
    )
    band_side = """CASE WHEN price > bar.bb_upper THEN 'above'
                        WHEN price < bar.bb_lower THEN 'below'
                        WHEN bar.bb_upper IS NOT NULL THEN 'inside' END AS band_side"""
    return asof_join_bars(
        matched_trades,
        bar_signals,
        shift_timestamp("traded_at", -interval),
        tiebreak="trade_id",
    ).selectExpr(
        "trade_id",
        "ticker_id",
        "traded_at",
        "price",
        "bar.fetched_at AS bar_at",
        "bar.rsi_14",
        "bar.bb_upper",
        "bar.bb_lower",
        band_side,
    )
