"""Ingestion jobs that run against a data folder.

Loads write to ``warehouse``, which defaults to a new one. Missing raw tables are initialized
from the folder's tickers and stored bars. If ``landing`` is set, the feed is read from a landing
area of JSON and CSV files instead of the folder. Loaded rows are timestamped with ``run_at``.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import defaults
from barsignals.ingest import cleaning, loads, schedule, tickers, watermarks
from barsignals.ingest.totals import read_totals
from barsignals.sources.inputs import Inputs
from barsignals.sources.responses import parse_response_bars, classify_responses
from barsignals.sources.warehouse import Warehouse, read_current_tickers

logger = logging.getLogger(__name__)


def hourly_ingest(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load new bars for every watchlist symbol and return a per-symbol summary."""
    inputs = Inputs(spark, folder, landing)
    tables = Warehouse.starting_from(inputs, warehouse)
    return loads.ingest_watchlists(
        tables, inputs.bar_feed, inputs.watchlists, run_at or datetime.now(UTC)
    )


def scheduled_ingest_ledger(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    start: datetime = defaults.SCHEDULE_FROM,
    end: datetime = defaults.SCHEDULE_UNTIL,
) -> DataFrame:
    """Execute the hourly runs in a time range and report fetch plan, new bars and freshness per run and ticker."""
    inputs = Inputs(spark, folder, landing)
    tables = Warehouse.starting_from(inputs, warehouse)
    return schedule.run_schedule(
        tables, inputs.bar_feed, inputs.watchlists, inputs.market_calendar, start, end
    )


def ingest_catch_up(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest a backlog of deliveries in arrival order and return the stored bars."""
    inputs = Inputs(spark, folder, landing)
    tables = Warehouse.starting_from(inputs, warehouse)
    loads.ingest_backlog(tables, inputs.bar_feed)
    return tables.stored_bars.read().drop("id")


def manual_backfill(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    symbols: Sequence[str] | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Backfill history from raw provider responses for the given ``symbols`` (all by default)."""
    inputs = Inputs(spark, folder)
    responses = inputs.backfill_responses
    if symbols is not None:
        responses = responses.filter(F.col("symbol").isin(list(symbols)))
    return loads.backfill(
        Warehouse.starting_from(inputs, warehouse),
        responses,
        run_at or datetime.now(UTC),
    )


def late_bar_upsert(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    run_at: datetime = defaults.MERGE_AT,
) -> DataFrame:
    """Upsert all delivered bars into the stored table by ticker and bar time, ignoring watermarks."""
    inputs = Inputs(spark, folder, landing)
    return loads.merge_deliveries(
        Warehouse.starting_from(inputs, warehouse), inputs.bar_feed, run_at
    )


def seed_tickers(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Insert listed symbols that are missing from the ticker dimension and return the dimension."""
    inputs = Inputs(spark, folder)
    tables = Warehouse.starting_from(inputs, warehouse)
    seeded = tickers.seed(tables, inputs.ticker_listings, run_at or datetime.now(UTC))
    return seeded.selectExpr("symbol", "* EXCEPT (symbol, created_at)")


def clean_feed_bars(
    spark: SparkSession, folder: str, *, landing: str | None = None
) -> DataFrame:
    """Parse feed rows into typed UTC bars, dropping malformed rows and logging their count."""
    bars, dropped_count = cleaning.clean_and_count(
        Inputs(spark, folder, landing).bar_feed
    )
    logger.info("Dropped %d malformed feed rows.", dropped_count)
    return bars


def feed_rejects(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Quarantine invalid feed rows and return all quarantined rows with their rejection reasons."""
    inputs = Inputs(spark, folder, landing)
    quarantine = Warehouse(spark, warehouse).feed_rejects
    quarantine.insert_missing(
        cleaning.get_rejected_rows(
            inputs.bar_feed, read_current_tickers(inputs, warehouse)
        )
    )
    return quarantine.read().selectExpr(
        "feed_id", "symbol", "datetime", "reason", "bad_columns"
    )


def parse_provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the provider's raw JSON responses into one row of string values per bar."""
    bars = parse_response_bars(Inputs(spark, folder).backfill_responses)
    return bars.selectExpr("response_id", "position", "symbol", *cleaning.RAW_COLUMNS)


def provider_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each provider response as usable, empty, refused, failed or malformed."""
    return classify_responses(Inputs(spark, folder).backfill_responses)


def watchlist_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each watchlist entry to its ticker, flagging entries that would fail ingestion."""
    inputs = Inputs(spark, folder)
    return tickers.resolve_watchlists(inputs.watchlists, inputs.tickers)


def fetch_plan(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    run_at: datetime = defaults.FETCH_AT,
) -> DataFrame:
    """Plan the next API call for each active ticker: watermark, fetch depth and bars beyond that depth."""
    inputs = Inputs(spark, folder)
    current_tickers = read_current_tickers(inputs, warehouse)
    totals = read_totals(inputs, warehouse)
    return watermarks.plan_fetch(
        current_tickers, totals, inputs.market_calendar, run_at
    )


def newest_bars_window(
    spark: SparkSession,
    folder: str,
    *,
    first_depth: int = watermarks.INITIAL_FETCH_DEPTH,
    routine_depth: int = watermarks.INCREMENTAL_FETCH_DEPTH,
) -> DataFrame:
    """Return each active ticker's latest delivered bars, up to its initial or incremental fetch depth."""
    inputs = Inputs(spark, folder)
    delivered_bars = cleaning.get_latest_bars(inputs.bar_feed, inputs.tickers)
    return watermarks.limit_to_fetch_depth(
        delivered_bars, inputs.raw_prices, first_depth, routine_depth
    )
