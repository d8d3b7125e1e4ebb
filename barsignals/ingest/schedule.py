"""Run the hourly ingestion schedule and record a ledger entry per run and ticker.

Runs are not replayed sequentially. Each feed row is assigned to the first run at or after its
arrival, which determines the bars to store, and the ledger is derived from running totals per ticker.
"""

from bisect import bisect_left
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import DAY, HOUR, to_micros, shift_timestamp
from barsignals.ingest.loads import filter_by_running_watermark, insert_bars
from barsignals.ingest.tickers import get_pollable_symbols
from barsignals.ingest.totals import get_or_refresh_totals
from barsignals.ingest.watermarks import (
    INITIAL_FETCH_DEPTH,
    INCREMENTAL_FETCH_DEPTH,
    get_active_watermarks,
)
from barsignals.sources.periods import Span
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import Warehouse

_MICROS_PER_HOUR = to_micros(HOUR)


def run_schedule(
    warehouse: Warehouse,
    feed: DataFrame,
    watchlists: DataFrame,
    calendar: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Execute the pending runs in ``[start, end)`` and return the ledger for that range.

    The ledger is written first. The bars are then committed with the last run's hour as the
    batch id, so a job interrupted at any point can be completed by rerunning it.
    """
    span = Span.between(start, end)
    last_run_hour = warehouse.stored_bars.last_batch()
    run_hours = [
        hour for hour in get_market_open_hours(calendar, span) if hour > last_run_hour
    ]
    if run_hours:
        tickers = warehouse.tickers.read()
        totals = get_or_refresh_totals(warehouse)
        watermarks = get_active_watermarks(tickers, totals).join(
            get_pollable_symbols(watchlists), "symbol", "left_semi"
        )
        pending = feed.filter(
            F.col("received_at") <= _epoch_hour_to_timestamp(F.lit(run_hours[-1]))
        )
        if last_run_hour >= 0:
            pending = pending.filter(
                F.col("received_at") > _epoch_hour_to_timestamp(F.lit(last_run_hour))
            )
        bars = filter_by_running_watermark(
            pending.withColumn("received_at", _next_run_time(run_hours)),
            materialize_if_large(watermarks),
        )
        warehouse.run_ledger.insert_missing(
            _build_run_ledger(tickers, totals, bars, run_hours)
        )
        insert_bars(warehouse, bars, batch=run_hours[-1])
    return warehouse.run_ledger.during(span)


def get_market_open_hours(calendar: DataFrame, span: Span) -> list[int]:
    """Return the hour boundaries in ``span`` at which the market is open, as hours since the epoch."""
    first_sql = f"(greatest(unix_micros(open_utc), {span.first}) + {_MICROS_PER_HOUR - 1}) DIV {_MICROS_PER_HOUR} AS first"
    last_sql = (
        f"least(unix_micros(close_utc), {span.last}) DIV {_MICROS_PER_HOUR} AS last"
    )
    sessions = (
        calendar.selectExpr(first_sql, last_sql).filter("first <= last").collect()
    )
    return sorted(
        {
            hour
            for session in sessions
            for hour in range(session["first"], session["last"] + 1)
        }
    )


def _next_run_time(run_hours: list[int]) -> Column:
    next_run_by_hour = F.lit(
        [
            run_hours[bisect_left(run_hours, hour)]
            for hour in range(run_hours[0], run_hours[-1] + 1)
        ]
    )
    hour_offset = F.expr(
        f"int(greatest((unix_micros(received_at) + {_MICROS_PER_HOUR - 1}) DIV {_MICROS_PER_HOUR} - {run_hours[0]}, 0))"
    )
    return _epoch_hour_to_timestamp(F.get(next_run_by_hour, hour_offset))


def _epoch_hour_to_timestamp(hour: Column) -> Column:
    return F.timestamp_micros(hour.cast("long") * _MICROS_PER_HOUR)


def _build_run_ledger(
    tickers: DataFrame, totals: DataFrame, bars: DataFrame, run_hours: list[int]
) -> DataFrame:
    run_stats = bars.groupBy("ticker_id", F.col("ingested_at").alias("run_at")).agg(
        F.expr("count(1) AS written"), F.expr("max(fetched_at) AS newest")
    )
    entries = (
        tickers.filter("is_active")
        .join(totals, "ticker_id", "left")
        .withColumn(
            "run_at", F.explode(F.transform(F.lit(run_hours), _epoch_hour_to_timestamp))
        )
        .join(run_stats, ["ticker_id", "run_at"], "left")
        .fillna(0, ["written", "stored_bars"])
    )
    run_window = Window.partitionBy("ticker_id").orderBy("run_at")
    preceding_window, cumulative_window = (
        run_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    freshness = (
        F.when(F.col("stored_bars") == 0, "never")
        .when(shift_timestamp("last_ingested_at", DAY) < F.col("run_at"), "stale")
        .otherwise("fresh")
    )
    last_write_at = F.expr("max(IF(written > 0, run_at, NULL))").over(cumulative_window)
    fetch_depth = F.expr(
        f"IF(watermark_was IS NULL, {INITIAL_FETCH_DEPTH}, {INCREMENTAL_FETCH_DEPTH})"
    )
    return entries.select(
        "run_at",
        "ticker_id",
        F.greatest("watermark", F.max("newest").over(preceding_window)).alias(
            "watermark_was"
        ),
        F.col("written").alias("rows_upserted"),
        (F.col("stored_bars") + F.sum("written").over(cumulative_window)).alias(
            "stored_bars"
        ),
        F.greatest("watermark", F.max("newest").over(cumulative_window)).alias(
            "watermark"
        ),
        F.greatest("last_ingested_at", last_write_at).alias("last_ingested_at"),
    ).withColumns({"outputsize": fetch_depth, "freshness": freshness})
