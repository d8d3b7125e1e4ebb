"""The four load strategies for the stored price table.

========================  ===================  ==========================================
Load                      Bars loaded          Version kept on deduplication
========================  ===================  ==========================================
``ingest_watchlists``     after the watermark  last received
``ingest_backlog``        after the watermark  first delivered, matching hourly runs
``backfill``              after the watermark  from the latest request
``merge_deliveries``      any timestamp        last received, overwriting any stored bar
========================  ===================  ==========================================

Each load commits its bars atomically, so an interrupted run leaves the table unchanged and a rerun
creates no duplicates. Watermarks and the next id come from ``totals`` to avoid scanning the history.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal
from barsignals.functions.parsing import parse_timestamp
from barsignals.ingest.cleaning import clean_bars, get_latest_bars, parse_bars
from barsignals.ingest.tickers import get_pollable_symbols, with_symbol_state
from barsignals.ingest.totals import (
    update_totals,
    get_or_refresh_totals,
    compute_totals,
)
from barsignals.ingest.watermarks import PAST_WATERMARK, get_active_watermarks
from barsignals.marts.prices import BAR_VALUE_COLUMNS
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import (
    flag_out_of_order,
    deduplicate_by_key,
    with_sequential_ids,
)
from barsignals.sources.responses import parse_response_bars, classify_responses
from barsignals.sources.scratch import materialize, materialize_if_large
from barsignals.sources.warehouse import BAR_KEY, Warehouse

_INGEST_SUMMARY_EXPRS = (
    "symbol",
    "ticker_id",
    "IF(ticker_id IS NULL, 'failed', 'success') AS status",
    "watermark AS watermark_was",
    "coalesce(rows_dropped, 0) AS rows_dropped",
    "coalesce(rows_upserted, 0) AS rows_upserted",
    "new_high_ts",
)


def ingest_watchlists(
    warehouse: Warehouse, feed: DataFrame, watchlists: DataFrame, run_at: datetime
) -> DataFrame:
    """Load new bars for every watchlist symbol and return one summary row per symbol.

    A symbol without an active ticker is reported as ``failed`` and does not block the others. The
    summary is written to ``ingest_log`` before the bars, so a retry with the same ``run_at``
    can still identify which bars belong to the run.
    """
    watermarks = _read_current_watermarks(warehouse)
    targets = materialize_if_large(
        get_pollable_symbols(watchlists).join(watermarks, "symbol", "left")
    )
    matched_rows = join_dimension(
        feed, targets.filter("ticker_id IS NOT NULL"), "symbol", spread_by="feed_id"
    )
    new_or_dropped = (
        parse_bars(matched_rows)
        .filter(f"NOT is_clean OR {PAST_WATERMARK}")
        .selectExpr(
            *BAR_KEY,
            "IF(is_clean, NULL, feed_id) AS dropped_id",
            "feed_id",
            *BAR_VALUE_COLUMNS,
        )
    )
    deduplicated = materialize(
        deduplicate_by_key(new_or_dropped, [*BAR_KEY, "dropped_id"], "feed_id")
    )
    counts = deduplicated.groupBy("ticker_id").agg(
        F.expr("count(dropped_id) AS rows_dropped"),
        F.expr("count_if(dropped_id IS NULL) AS rows_upserted"),
        F.expr("max(fetched_at) FILTER (WHERE dropped_id IS NULL) AS new_high_ts"),
    )
    summary = join_dimension(
        targets, counts, "ticker_id", "left", spread_by="symbol"
    ).selectExpr(*_INGEST_SUMMARY_EXPRS)
    warehouse.ingest_log.insert_missing(
        summary.withColumn("run_at", timestamp_literal(run_at))
    )
    new_bars = deduplicated.filter("dropped_id IS NULL").withColumn(
        "ingested_at", timestamp_literal(run_at)
    )
    insert_bars(warehouse, new_bars)
    return summary


def ingest_backlog(warehouse: Warehouse, feed: DataFrame) -> None:
    """Load a backlog as if each delivery had been ingested on arrival."""
    insert_bars(
        warehouse,
        filter_by_running_watermark(feed, _read_current_watermarks(warehouse)),
    )


def filter_by_running_watermark(feed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the bars that ingesting deliveries sequentially would store, starting from ``watermarks``.

    This requires no replay. A delivery's watermark is the latest bar time stored or delivered
    before it, so a bar can only be accepted on its first delivery, and only if no bar with a
    later timestamp arrived earlier.
    """
    bars = _filter_new_bars(
        join_dimension(feed, watermarks, "symbol", spread_by="feed_id")
    )
    versions = bars.selectExpr(
        *BAR_KEY, "received_at AS ingested_at", "feed_id", *BAR_VALUE_COLUMNS
    )
    first_seen = materialize_if_large(
        deduplicate_by_key(versions, BAR_KEY, "-unix_micros(ingested_at)", "feed_id")
    )
    return materialize(
        flag_out_of_order(first_seen, "ingested_at", "is_late").filter("NOT is_late")
    )


def backfill(warehouse: Warehouse, responses: DataFrame, run_at: datetime) -> DataFrame:
    """Load new bars from raw provider responses and return them.

    Responses with no usable data, and those for unknown or inactive symbols, are recorded in
    ``backfill_problems``.
    """
    problem_sql = """CASE WHEN state != 'active' THEN concat(state, '_symbol')
                      WHEN outcome != 'ok' THEN outcome END AS problem"""
    tickers = warehouse.tickers.read()
    outcomes = with_symbol_state(
        classify_responses(responses), tickers, spread_by="response_id"
    )
    warehouse.backfill_problems.insert_missing(
        outcomes.selectExpr("*", problem_sql).filter("problem IS NOT NULL")
    )

    active_responses = join_dimension(
        responses,
        _read_current_watermarks(warehouse),
        "symbol",
        spread_by="response_id",
    )
    order_columns = ("requested_at", "response_id", "position")
    new_bars = _filter_new_bars(parse_response_bars(active_responses))
    versions = new_bars.selectExpr(
        *BAR_KEY, *order_columns, "watermark IS NULL AS first_load", *BAR_VALUE_COLUMNS
    )
    bars = materialize(
        deduplicate_by_key(versions, BAR_KEY, *order_columns).drop(
            "requested_at", "position"
        )
    )
    insert_bars(warehouse, bars.withColumn("ingested_at", timestamp_literal(run_at)))
    return bars


def merge_deliveries(
    warehouse: Warehouse, feed: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert all delivered bars, including late-arriving and corrected ones.

    Returns the full table with each row's ``change`` type and its pre-merge id as ``stored_id``.
    """
    table = warehouse.stored_bars
    latest_bars = get_latest_bars(feed, warehouse.tickers.read())
    merged = upsert_bars(
        warehouse,
        materialize(latest_bars).withColumn("ingested_at", timestamp_literal(run_at)),
    )
    changes = merged.selectExpr(
        *BAR_KEY, "IF(id IS NULL, 'inserted', 'updated') AS change"
    )
    return (
        table.read()
        .join(changes, list(BAR_KEY), "left")
        .selectExpr(
            *BAR_KEY,
            "IF(change = 'inserted', NULL, id) AS stored_id",
            "ingested_at",
            *BAR_VALUE_COLUMNS,
            "coalesce(change, 'kept') AS change",
        )
    )


def insert_bars(
    warehouse: Warehouse, bars: DataFrame, batch: int | None = None
) -> None:
    """Append bars newer than their watermarks. They cannot already exist, so no file is read or rewritten."""
    totals = get_or_refresh_totals(warehouse)
    inserted = warehouse.stored_bars.append(_with_new_ids(bars, totals), batch)
    update_totals(warehouse, totals, compute_totals(inserted))


def upsert_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Upsert bars, preserving existing ids. Returns the bars with their existing ``id``, or null if new."""
    table = warehouse.stored_bars
    totals = get_or_refresh_totals(warehouse)
    stored_ids = table.read_near(bars).selectExpr(*BAR_KEY, "id")
    joined = materialize(
        bars.join(stored_ids, list(BAR_KEY), "left").selectExpr(
            "*", "id IS NULL AS is_new"
        )
    )
    bars_with_ids = joined.filter("NOT is_new").unionByName(
        _with_new_ids(joined.filter("is_new").drop("id"), totals)
    )
    bars_with_ids = materialize(bars_with_ids)
    table.upsert(bars_with_ids)
    update_totals(warehouse, totals, compute_totals(bars_with_ids, adds_a_row="is_new"))
    return joined


def _with_new_ids(bars: DataFrame, totals: DataFrame) -> DataFrame:
    return with_sequential_ids(
        bars, BAR_KEY, "id", totals.selectExpr("highest_id AS id")
    )


def _filter_new_bars(df: DataFrame) -> DataFrame:
    """Return clean bars newer than their ``watermark``. Filtering first skips price parsing for most rows."""
    return clean_bars(
        df.withColumn("fetched_at", parse_timestamp("datetime"))
        .filter(PAST_WATERMARK)
        .drop("fetched_at")
    )


def _read_current_watermarks(warehouse: Warehouse) -> DataFrame:
    return materialize_if_large(
        get_active_watermarks(
            warehouse.tickers.read(), get_or_refresh_totals(warehouse)
        )
    )
