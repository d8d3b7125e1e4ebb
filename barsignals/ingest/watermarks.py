"""Per-ticker watermarks. The timestamp of the latest stored bar determines what is fetched and loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal
from barsignals.market.sessions import BarSlots
from barsignals.operators.ordering import get_latest_bars

# Number of bars requested per API call for a ticker's initial load and for incremental loads.
INITIAL_FETCH_DEPTH = 500
INCREMENTAL_FETCH_DEPTH = 90

PAST_WATERMARK = "(watermark IS NULL OR fetched_at > watermark)"


def watermarks(stored_bars: DataFrame) -> DataFrame:
    """Compute the ``watermark`` and ``stored_bars`` count per ticker from all stored rows, valid or not."""
    return stored_bars.groupBy("ticker_id").agg(
        F.expr("max(fetched_at) AS watermark"), F.expr("count(1) AS stored_bars")
    )


def get_active_watermarks(tickers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each active ticker's ``symbol``, ``ticker_id`` and ``watermark`` (null before its initial load)."""
    joined = tickers.filter("is_active").join(totals, "ticker_id", "left")
    return joined.selectExpr("symbol", "ticker_id", "watermark")


def plan_fetch(
    tickers: DataFrame,
    totals: DataFrame,
    calendar: DataFrame,
    run_at: datetime,
    initial_depth: int = INITIAL_FETCH_DEPTH,
    incremental_depth: int = INCREMENTAL_FETCH_DEPTH,
) -> DataFrame:
    """Return each active ticker's fetch depth, the number of bars due and how many exceed that depth."""
    slots = BarSlots(calendar)
    current_slot = (
        slots.starts()
        .filter(F.expr("start") <= timestamp_literal(run_at))
        .selectExpr("count(1)")
        .scalar()
    )
    totals_with_lag = slots.locate(totals, "watermark").withColumn(
        "_behind", current_slot - F.expr("slot")
    )
    return (
        tickers.filter("is_active")
        .join(totals_with_lag, "ticker_id", "left")
        .selectExpr(
            "ticker_id",
            "symbol",
            "watermark",
            "coalesce(stored_bars, 0) AS stored_bars",
            f"IF(watermark IS NULL, {initial_depth}, {incremental_depth}) AS outputsize",
            "IF(_behind < 0, 0, _behind) AS bars_due",
            f"IF(_behind < {incremental_depth}, 0, _behind - {incremental_depth}) AS bars_lost",
        )
    )


def limit_to_fetch_depth(
    delivered_bars: DataFrame,
    stored_bars: DataFrame,
    initial_depth: int = INITIAL_FETCH_DEPTH,
    incremental_depth: int = INCREMENTAL_FETCH_DEPTH,
) -> DataFrame:
    """Return each ticker's latest delivered bars, up to its fetch depth."""
    latest_bars = get_latest_bars(
        delivered_bars, max(initial_depth, incremental_depth), place="recency"
    )
    depth_sql = f"IF(watermark IS NULL, {initial_depth}, {incremental_depth}) AS depth"
    return (
        latest_bars.join(watermarks(stored_bars), "ticker_id", "left")
        .selectExpr("ticker_id", "fetched_at", "recency", depth_sql, "close", "volume")
        .filter("recency <= depth")
    )
