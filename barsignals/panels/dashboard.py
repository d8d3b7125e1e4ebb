"""Read-only dashboard queries served from the precomputed marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.marts.indicators import INDICATOR_COLUMNS
from barsignals.marts.prices import BAR_VALUE_COLUMNS
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import NEWEST_FIRST
from barsignals.operators.segments import SegmentedWindow
from barsignals.panels.signals import build_symbol_filter
from barsignals.sources.periods import Span
from barsignals.sources.warehouse import BAR_KEY, Warehouse


def query_dashboard(
    warehouse: Warehouse,
    symbols: Sequence[str] | DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return prices, indicators and alerts for each bar in ``[start, end)``, numbered newest first per ticker.

    File listing is limited to the monthly partitions in the range. A list of ``symbols`` is pushed
    down to the scans as a filter; a DataFrame of symbols is joined instead and may be any size.
    """
    span = Span.between(start, end)
    tickers = warehouse.tickers.read().select("ticker_id", "symbol")
    if isinstance(symbols, DataFrame):
        symbol_filter, requested_tickers = F.lit(True), tickers.join(
            symbols, "symbol", "left_semi"
        )
    else:
        symbol_filter = build_symbol_filter(tickers, symbols)
        requested_tickers = tickers.filter(symbol_filter)
    prices, indicators, alerts = (
        join_dimension(
            mart.during(span).filter(symbol_filter), requested_tickers, "ticker_id"
        )
        for mart in (warehouse.prices, warehouse.indicators, warehouse.alerts)
    )
    alerts_per_bar = alerts.groupBy(*BAR_KEY).agg(
        F.expr("sort_array(collect_list(alert_type)) AS raised")
    )
    value_columns = (*BAR_VALUE_COLUMNS, "daily_return", *INDICATOR_COLUMNS)
    return (
        SegmentedWindow(prices, ["ticker_id"], [NEWEST_FIRST])
        .numbered(prices, "recency")
        .join(indicators.drop("symbol"), list(BAR_KEY), "left")
        .join(alerts_per_bar, list(BAR_KEY), "left")
        .selectExpr(
            "ticker_id",
            "symbol",
            "fetched_at",
            "recency",
            *value_columns,
            "concat_ws(',', raised) AS alerts"
        )
    )
