"""Parse the provider's raw string rows into typed bars and assign rejection reasons to invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.parsing import parse_price, parse_timestamp, parse_volume
from barsignals.ingest.tickers import with_symbol_state, with_ticker_id
from barsignals.operators.ordering import deduplicate_by_key
from barsignals.sources.scratch import materialize
from barsignals.sources.sizing import repartition_if_small
from barsignals.sources.warehouse import BAR_KEY

PRICE_COLUMNS = ("open", "high", "low", "close")
REQUIRED_RAW_COLUMNS = ("datetime", *PRICE_COLUMNS)
RAW_COLUMNS = (*REQUIRED_RAW_COLUMNS, "volume")


def with_parsed_values(df: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct with the typed value of each raw column, or null where parsing fails."""
    parsed = F.struct(
        parse_timestamp("datetime").alias("datetime"),
        *(parse_price(name).alias(name) for name in PRICE_COLUMNS),
        parse_volume("volume").alias("volume"),
    )
    # Spark inlines a regular column's expression into every downstream filter; a generator runs once per row.
    return repartition_if_small(df).withColumn("parsed", F.explode(F.array(parsed)))


def parse_bars(df: DataFrame) -> DataFrame:
    """Replace the raw columns with typed bar columns and flag valid rows in ``is_clean``.

    A valid bar has a symbol, a timestamp and all four prices. An unparseable volume defaults to 0.
    The provider does not adjust prices, so ``adj_close`` equals ``close``.
    """
    required_not_null = " AND ".join(
        f"parsed.{name} IS NOT NULL" for name in REQUIRED_RAW_COLUMNS
    )
    return with_parsed_values(df).selectExpr(
        *(name for name in df.columns if name not in RAW_COLUMNS),
        "parsed.datetime AS fetched_at",
        *(f"parsed.{name}" for name in PRICE_COLUMNS),
        "parsed.close AS adj_close",
        "coalesce(parsed.volume, 0) AS volume",
        f"symbol IS NOT NULL AND {required_not_null} AS is_clean",
    )


def clean_bars(df: DataFrame) -> DataFrame:
    """Return the valid rows as typed bars, without deduplicating them."""
    return parse_bars(df).filter("is_clean").drop("is_clean")


def clean_and_count(feed: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct clean bars and the count of distinct dropped rows, scanning the feed once."""
    parsed = materialize(
        parse_bars(
            feed.selectExpr("feed_id", "symbol", "received_at", *RAW_COLUMNS)
        ).distinct()
    )
    return (
        parsed.filter("is_clean").drop("is_clean"),
        parsed.filter("NOT is_clean").count(),
    )


def get_latest_bars(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the most recently received clean version of each bar for active tickers."""
    bars = with_ticker_id(clean_bars(feed.drop("call_id")), tickers.filter("is_active"))
    return deduplicate_by_key(bars, BAR_KEY, "feed_id")


def get_rejected_rows(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their first matching ``reason`` and their ``bad_columns``."""
    null_checks = ", ".join(
        f"IF(parsed.{name} IS NULL, '{name}', NULL)" for name in REQUIRED_RAW_COLUMNS
    )
    reason_sql = """CASE WHEN symbol IS NULL THEN 'no_symbol'
                     WHEN state != 'active' THEN concat(state, '_symbol')
                     WHEN startswith(bad_columns, 'datetime') THEN 'bad_time'
                     WHEN bad_columns != '' THEN 'bad_price' END AS reason"""
    validated = with_parsed_values(feed).selectExpr(
        *feed.columns, f"concat_ws(',', {null_checks}) AS bad_columns"
    )
    return (
        with_symbol_state(validated, tickers, spread_by="feed_id")
        .selectExpr(*feed.columns, reason_sql, "bad_columns")
        .filter("reason IS NOT NULL")
        .distinct()
    )
