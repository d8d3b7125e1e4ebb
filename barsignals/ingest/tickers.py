"""Resolve symbols and watchlists against the ticker dimension, and seed it from listings.

Symbols are always matched exactly, including case and whitespace.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import deduplicate_by_key, with_sequential_ids
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import Warehouse

# Ticker dimension constraints: required listing fields and maximum string lengths.
REQUIRED_FIELDS = ("symbol", "company_name", "exchange")
MAX_FIELD_LENGTHS = {
    "symbol": 10,
    "company_name": 255,
    "exchange": 20,
    "sector": 100,
    "industry": 100,
}


def with_ticker_id(
    df: DataFrame, tickers: DataFrame, *, spread_by: str = "fetched_at"
) -> DataFrame:
    """Replace ``symbol`` with ``ticker_id``, dropping rows that have no match in ``tickers``."""
    ticker_ids = tickers.selectExpr("symbol", "ticker_id")
    return join_dimension(df, ticker_ids, "symbol", spread_by=spread_by).drop("symbol")


def with_symbol_state(
    df: DataFrame, tickers: DataFrame, *, spread_by: str
) -> DataFrame:
    """Add ``ticker_id`` and the symbol's ``state``: ``active``, ``inactive`` or ``unknown``."""
    ticker_lookup = tickers.selectExpr("symbol", "ticker_id", "is_active")
    state_sql = "CASE WHEN is_active THEN 'active' WHEN NOT is_active THEN 'inactive' ELSE 'unknown' END AS state"
    joined = join_dimension(df, ticker_lookup, "symbol", "left", spread_by=spread_by)
    return joined.selectExpr(*df.columns, "ticker_id", state_sql)


def with_ticker_details(
    df: DataFrame,
    tickers: DataFrame,
    *columns: str,
    how: str = "inner",
    spread_by: str = "fetched_at",
) -> DataFrame:
    """Add the given ticker dimension columns by joining on ``ticker_id``."""
    return join_dimension(
        df,
        tickers.selectExpr("ticker_id", *columns),
        "ticker_id",
        how,
        spread_by=spread_by,
    )


def get_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` values across all watchlists."""
    return watchlists.selectExpr("explode(split(symbols, ',')) AS symbol").distinct()


def get_pollable_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-empty watchlist symbols."""
    return get_watchlist_symbols(watchlists).filter("symbol != ''")


def resolve_watchlists(watchlists: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return one row per watchlist entry with its matching ticker, flagging duplicates within a watchlist."""
    first_index = F.min("_index").over(Window.partitionBy("watchlist_id", "symbol"))
    entries = watchlists.selectExpr(
        "watchlist_id", "posexplode(split(symbols, ',')) AS (_index, symbol)"
    )
    entries = entries.withColumn("_first", first_index)
    return with_symbol_state(entries, tickers, spread_by="watchlist_id").selectExpr(
        "watchlist_id",
        "_index + 1 AS position",
        "symbol AS entry",
        "ticker_id",
        "state",
        "_index > _first AS repeated",
    )


def seed(warehouse: Warehouse, listings: DataFrame, run_at: datetime) -> DataFrame:
    """Insert symbols missing from the ticker dimension, using the first valid listing for each.

    Listings that violate a constraint are written to ``listing_rejects``. Returns the full
    dimension, with ``inserted`` set to true on the rows added by this run.
    """
    validated = listings.selectExpr("*", f"{_constraint_violation_sql()} AS reason")
    warehouse.listing_rejects.insert_missing(validated.filter("reason IS NOT NULL"))

    existing = warehouse.tickers.read()
    candidates = deduplicate_by_key(
        validated.filter("reason IS NULL").drop("reason"), ["symbol"], "~listing_id"
    )
    new_listings = materialize_if_large(
        candidates.join(existing, "symbol", "left_anti")
    )
    warehouse.tickers.append(
        with_sequential_ids(
            new_listings, ["listing_id"], "ticker_id", existing
        ).withColumns(
            {
                "market_cap": F.lit(None),
                "is_active": F.lit(True),
                "created_at": timestamp_literal(run_at),
            }
        )
    )
    previous_max_id = existing.selectExpr("coalesce(max(ticker_id), 0)").scalar()
    return warehouse.tickers.read().withColumn(
        "inserted", F.expr("ticker_id") > previous_max_id
    )


def _constraint_violation_sql() -> str:
    null_checks = [
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in REQUIRED_FIELDS
    ]
    length_checks = [
        f"WHEN length({name}) > {limit} THEN 'long_{name}'"
        for name, limit in MAX_FIELD_LENGTHS.items()
    ]
    return f"CASE {' '.join(null_checks + length_checks)} END"
