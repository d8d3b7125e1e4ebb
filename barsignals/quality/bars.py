"""Data quality checks for stored bars: internal consistency, calendar gaps and trade reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import HOUR, shift_timestamp
from barsignals.ingest.tickers import with_ticker_id
from barsignals.ingest.watermarks import INCREMENTAL_FETCH_DEPTH
from barsignals.market.resampling import before_first_trade, clean_trades
from barsignals.market.sessions import BarSlots
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import asof_join_bars
from barsignals.quality.rules import RowRule, explode_violations
from barsignals.sources.scratch import materialize_if_large

# Bars that violate any of these rules are excluded from the marts.
STAGING_RULES = (
    RowRule("null_adj_close", "adj_close IS NULL"),
    RowRule("null_volume", "volume IS NULL"),
    RowRule("adj_close_not_positive", "adj_close <= 0"),
)
CONSISTENCY_RULES = (
    RowRule(
        "null_price", "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL"
    ),
    RowRule("high_below_low", "high < low"),
    RowRule("close_outside_range", "close > high OR close < low"),
    RowRule("negative_volume", "volume < 0"),
    RowRule("ingested_before_bar", "ingested_at < fetched_at"),
)


def find_bar_violations(stored_bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and violated rule, flagging whether staging excludes the bar."""
    exclusion_condition = " OR ".join(rule.broken for rule in STAGING_RULES)
    violations = explode_violations(
        stored_bars, STAGING_RULES + CONSISTENCY_RULES, "rule"
    )
    return violations.selectExpr(
        "id", "rule", "ticker_id", "fetched_at", f"{exclusion_condition} AS excluded"
    )


def find_history_gaps(
    bars: DataFrame, calendar: DataFrame, fetch_depth: int = INCREMENTAL_FETCH_DEPTH
) -> DataFrame:
    """Find runs of calendar slots with no valid bar between each ticker's first and last bar.

    A gap is ``recoverable`` if it starts within the ticker's last ``fetch_depth`` slots. Gaps are detected
    as jumps in slot number, which avoids generating every expected slot per ticker. Bars are first
    aggregated to one row per slot, so window partition size is bounded by the calendar.
    """
    slots = BarSlots(calendar)
    ticker_slots = (
        slots.locate(bars.selectExpr("ticker_id", "fetched_at"), "fetched_at")
        .groupBy("ticker_id", "slot")
        .agg(F.expr("max(in_slot) AS filled"))
    )
    ticker_window = Window.partitionBy("ticker_id").orderBy("slot")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = ticker_slots.withColumns(
        {
            "first": F.min("slot").over(unbounded_window),
            "last": F.max("slot").over(unbounded_window),
        }
    )
    gaps = (
        with_bounds.filter("filled OR slot = first")
        .withColumn(
            "resumed",
            F.coalesce(F.lead("slot").over(ticker_window), F.expr("last + 1")),
        )
        .filter("resumed > slot + 1")
        .selectExpr(
            "ticker_id",
            "slot + 1 AS from_slot",
            "resumed - 1 AS to_slot",
            "resumed - slot - 1 AS missing_bars",
            f"last - slot <= {fetch_depth} AS recoverable",
        )
    )
    for slot_col, time_col in (("from_slot", "gap_start"), ("to_slot", "gap_end")):
        slot_starts = slots.starts().selectExpr(
            f"slot AS {slot_col}", f"start AS {time_col}"
        )
        gaps = join_dimension(gaps, slot_starts, slot_col, spread_by="ticker_id")
    return gaps.selectExpr(
        "ticker_id", "gap_start", "gap_end", "missing_bars", "recoverable"
    )


def reconcile_trades(
    trades: DataFrame, tickers: DataFrame, bars: DataFrame, interval: timedelta = HOUR
) -> DataFrame:
    """Return the trade count, share volume, VWAP and out-of-range price count for each valid bar with trades."""
    ticker_trades = materialize_if_large(
        with_ticker_id(clean_trades(trades), tickers, spread_by="trade_id")
    )
    candidate_bars = bars.filter(
        F.expr("fetched_at") > before_first_trade(trades, interval)
    )
    bar_ranges = candidate_bars.selectExpr(
        "ticker_id", "fetched_at", "high", "low", "volume"
    )
    return (
        asof_join_bars(
            ticker_trades, bar_ranges, F.expr("traded_at"), tiebreak="trade_id"
        )
        .filter(F.expr("traded_at") < shift_timestamp("bar.fetched_at", interval))
        .groupBy(
            "ticker_id",
            F.expr("bar.fetched_at AS fetched_at"),
            F.expr("bar.volume AS bar_volume"),
        )
        .agg(
            F.expr("count(1) AS trades"),
            F.expr("sum(shares) AS shares"),
            F.expr("CAST(sum(price * shares) AS DOUBLE) / sum(shares) AS vwap"),
            F.expr("count_if(price > bar.high OR price < bar.low) AS outside"),
        )
    )
