"""Staging layer and price mart: raw bar validation and per-bar returns."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import as_utc, in_range, format_month, utc_month
from barsignals.functions.fixed_point import relative_change
from barsignals.operators.ordering import apply_ticker_window
from barsignals.sources.table import Table

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
IS_VALID_BAR = "adj_close > 0 AND volume IS NOT NULL"
RETURN_DECIMAL_PLACES = 3


def filter_valid_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the bars that have a positive adjusted close and a non-null volume."""
    return raw_bars.filter(IS_VALID_BAR).selectExpr(
        "ticker_id", "fetched_at", "ingested_at", *BAR_VALUE_COLUMNS
    )


def with_previous_close(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``previous_close``, the previous bar's adjusted close, regardless of the time gap."""
    return bars.withColumn("previous_close", F.lag("adj_close").over(window))


def with_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``daily_return``, which despite its name is the bar-over-bar return."""
    bar_return = relative_change("adj_close", "previous_close", RETURN_DECIMAL_PLACES)
    return (
        with_previous_close(bars, window)
        .withColumn("daily_return", bar_return)
        .drop("previous_close")
    )


def build_price_facts(bars: DataFrame) -> DataFrame:
    """Build the price mart rows: valid ``bars`` with their returns."""
    prices = bars.selectExpr("ticker_id", "fetched_at", *BAR_VALUE_COLUMNS)
    return apply_ticker_window(prices, with_return, before=1)


def create_staging_views(raw_bars: DataFrame) -> DataFrame:
    """Register the ``staged_prices`` and ``staged_returns`` temp views, and return the latter."""
    bars = filter_valid_bars(raw_bars)
    price_facts = build_price_facts(bars)
    bars.createOrReplaceTempView("staged_prices")
    price_facts.createOrReplaceTempView("staged_returns")
    return price_facts


def read_range(mart: Table, start: datetime, end: datetime) -> DataFrame:
    """Read the mart rows in ``[start, end)``, scanning only the overlapping month partitions."""
    first_month = format_month(as_utc(start))
    last_month = format_month(as_utc(end) - timedelta(microseconds=1))
    df = mart.read(
        [month for month in mart.partitions() if first_month <= month <= last_month]
    )
    value_columns = [name for name in mart.columns if name not in mart.key]
    month = utc_month("fetched_at").alias("month")
    return df.filter(in_range("fetched_at", start, end)).select(
        *mart.key, month, *value_columns
    )
