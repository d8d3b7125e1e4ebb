"""Indicator and alert sources for the panels, either read from the marts or computed from bars."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import in_range, timestamp_literal
from barsignals.marts.alerts import (
    ALERT_COLUMNS,
    ALL_BARS_RULE,
    ALERT_RULES,
    build_alert_facts,
    evaluate,
    apply_alert_rules,
)
from barsignals.marts.indicators import (
    LOOKBACK,
    RSI,
    IndicatorFamily,
    bars_with_indicators,
    with_indicators,
)
from barsignals.marts.prices import filter_valid_bars, with_return
from barsignals.operators.ordering import apply_ticker_window, get_latest_bars
from barsignals.operators.segments import WindowTransform, SegmentedWindow
from barsignals.sources.inputs import Inputs
from barsignals.sources.periods import Span
from barsignals.sources.warehouse import (
    BAR_KEY,
    Warehouse,
    read_current_bars,
    read_current_tickers,
)

# Number of preceding bars needed to compute 14 price changes.
RSI_LOOKBACK = 14


class Signals(ABC):
    """Interface to valid ``bars`` and the indicators and alerts derived from them."""

    bars: DataFrame

    @abstractmethod
    def evaluated(self, *families: IndicatorFamily) -> DataFrame:
        """Return the bars with at least the mart columns of the given indicator families."""

    @abstractmethod
    def along(
        self,
        transform: WindowTransform,
        *families: IndicatorFamily,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply a window ``transform`` to each ticker's ``evaluated`` bars."""

    @abstractmethod
    def newest(self) -> DataFrame:
        """Return the latest bar for each ticker with its return and all indicators."""

    @abstractmethod
    def rsi_points(self, start: datetime, end: datetime) -> DataFrame:
        """Return the RSI series over ``[start, end)``, with a per-ticker row number in ``point``."""

    @abstractmethod
    def alerts(self) -> DataFrame:
        """Return the rows of the alert mart."""

    @abstractmethod
    def priced_alerts(self) -> DataFrame:
        """Return the alerts with the ``adj_close`` of the triggering bar."""

    @abstractmethod
    def alerts_and_bars(self) -> DataFrame:
        """Return the alerts plus one ``ALL_BARS_RULE`` row per bar."""


class ComputedSignals(Signals):
    """Computes only the signals a panel needs, sharing one sort with the panel's window transforms."""

    def __init__(self, bars: DataFrame):
        self.bars = bars

    def evaluated(self, *families: IndicatorFamily) -> DataFrame:
        return bars_with_indicators(self.bars, families)

    def along(
        self,
        transform: WindowTransform,
        *families: IndicatorFamily,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        def transform_with_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
            return transform(with_indicators(df, window, families), window)

        return apply_ticker_window(
            self.bars, transform_with_indicators, before=LOOKBACK + before, after=after
        )

    def newest(self) -> DataFrame:
        recent_bars = get_latest_bars(self.bars, LOOKBACK + 1, place="recency")
        window = Window.partitionBy("ticker_id").orderBy("fetched_at")
        return with_indicators(with_return(recent_bars, window), window).filter(
            "recency = 1"
        )

    def rsi_points(self, start: datetime, end: datetime) -> DataFrame:
        bars_in_range = self.bars.filter(in_range("fetched_at", start, end))
        lookback_bars = get_latest_bars(
            self.bars.filter(F.expr("fetched_at") < timestamp_literal(start)),
            RSI_LOOKBACK,
        )
        window = SegmentedWindow(
            bars_in_range, ["ticker_id"], ["fetched_at"], before=RSI_LOOKBACK
        )
        with_rsi = partial(with_indicators, families=[RSI])
        rsi_bars = window.apply(
            bars_in_range.unionByName(lookback_bars), with_rsi, keep_segment=True
        )
        return window.numbered(
            rsi_bars.filter(F.expr("fetched_at") >= timestamp_literal(start)), "point"
        )

    def alerts(self) -> DataFrame:
        return build_alert_facts(self.bars)

    def priced_alerts(self) -> DataFrame:
        return apply_alert_rules(evaluate(self.bars)).selectExpr(
            *ALERT_COLUMNS, "adj_close"
        )

    def alerts_and_bars(self) -> DataFrame:
        return apply_alert_rules(evaluate(self.bars), (*ALERT_RULES, ALL_BARS_RULE))


class StoredSignals(Signals):
    """Reads signals from a warehouse's marts, filtered by ``predicate``."""

    def __init__(self, warehouse: Warehouse, predicate: Column | str = "true"):
        self._warehouse = warehouse
        self._wanted = predicate

    @property
    def bars(self) -> DataFrame:
        return self._warehouse.prices.read().filter(self._wanted)

    def evaluated(self, *families: IndicatorFamily) -> DataFrame:
        return self.bars.join(self._indicators(), list(BAR_KEY))

    def along(
        self,
        transform: WindowTransform,
        *families: IndicatorFamily,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        window = SegmentedWindow(
            self.bars, ["ticker_id"], ["fetched_at"], before=before, after=after
        )
        return window.apply(self.evaluated(), transform)

    def newest(self) -> DataFrame:
        return get_latest_bars(self.bars, 1).join(
            get_latest_bars(self._indicators(), 1), list(BAR_KEY), "left"
        )

    def rsi_points(self, start: datetime, end: datetime) -> DataFrame:
        indicators = self._warehouse.indicators.during(Span.between(start, end)).filter(
            self._wanted
        )
        return SegmentedWindow(indicators, ["ticker_id"], ["fetched_at"]).numbered(
            indicators, "point"
        )

    def alerts(self) -> DataFrame:
        return self._warehouse.alerts.read().filter(self._wanted)

    def priced_alerts(self) -> DataFrame:
        return self.alerts().join(
            self.bars.selectExpr(*BAR_KEY, "adj_close"), list(BAR_KEY), "left"
        )

    def alerts_and_bars(self) -> DataFrame:
        all_bars = self.bars.selectExpr(
            *BAR_KEY, f"'{ALL_BARS_RULE.alert_type}' AS alert_type"
        )
        return self.alerts().unionByName(all_bars, allowMissingColumns=True)

    def _indicators(self) -> DataFrame:
        return self._warehouse.indicators.read().filter(self._wanted)


def load_signals(
    inputs: Inputs, root: str | None, symbols: Sequence[str] | None
) -> tuple[Signals, DataFrame]:
    """Return the signals and tickers for ``symbols``, or for all tickers if it is None.

    Reads the warehouse's marts if they exist, falling back to its stored bars and then to the
    bars in the data folder. Nothing is written.
    """
    tickers = read_current_tickers(inputs, root)
    predicate = (
        F.lit(True) if symbols is None else build_symbol_filter(tickers, symbols)
    )
    warehouse = Warehouse(inputs.spark, root) if root else None
    if warehouse and warehouse.has_marts():
        return StoredSignals(warehouse, predicate), tickers.filter(predicate)
    return ComputedSignals(
        filter_valid_bars(read_current_bars(inputs, root)).filter(predicate)
    ), tickers.filter(predicate)


def build_symbol_filter(tickers: DataFrame, symbols: Sequence[str]) -> Column:
    """Build a ``ticker_id`` filter that supports predicate pushdown. Collects at most one ID per symbol."""
    ticker_ids = tickers.filter(F.col("symbol").isin(list(symbols))).select("ticker_id")
    return F.col("ticker_id").isin([ticker_id for (ticker_id,) in ticker_ids.collect()])
