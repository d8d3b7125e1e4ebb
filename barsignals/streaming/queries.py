"""Streaming queries over a data folder. Each processes the available files, stops, and returns its output table.

When called again with the same ``warehouse``, a query resumes from its checkpoint and processes only new files.
``files_per_batch`` limits the batch size, and ``landing`` specifies a landing area to read the feed from.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.sources.inputs import Inputs
from barsignals.sources.location import Location
from barsignals.sources.warehouse import Warehouse
from barsignals.streaming.calls import DeliveryMonitor, stream_calls_and_arrivals
from barsignals.streaming.feed import ContinuousIngest, FeedHealth, PriceBoard
from barsignals.streaming.signals import LiveAlerts, LiveIndicators, LiveWatermarks
from barsignals.streaming.trades import LiveBars


def stream_ingest_upsert(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming bars and upsert them into the stored price table."""
    inputs = Inputs(spark, folder, landing)
    tables = Warehouse.starting_from(inputs, warehouse)
    ContinuousIngest(tables).drain(inputs.stream("bar_feed", files_per_batch))
    return tables.stored_bars.read().drop("id")


def stream_latest_bars(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each active ticker's latest price and its return since the previous bar."""
    inputs = Inputs(spark, folder, landing)
    job = PriceBoard(Warehouse.starting_from(inputs, warehouse))
    job.drain(inputs.stream("bar_feed", files_per_batch))
    return job.board.read()


def stream_feed_health(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute hourly feed metrics: received, duplicate and dropped rows, and distinct symbols."""
    job = FeedHealth(Warehouse(spark, warehouse))
    job.drain(Inputs(spark, folder, landing).stream("bar_feed", files_per_batch))
    return job.figures.read()


def stream_undelivered_calls(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    since: datetime = defaults.LANDING_START,
) -> DataFrame:
    """Match provider calls to feed rows and flag successful calls whose bars are late or missing."""
    inputs = Inputs(spark, folder)
    job = DeliveryMonitor(Warehouse(spark, warehouse))
    calls, feed = (
        inputs.stream(name, files_per_batch) for name in ("fetch_calls", "bar_feed")
    )
    job.drain(stream_calls_and_arrivals(calls, feed, since))
    return job.matches.read()


def stream_hourly_bars(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate deduplicated trades into hourly bars, with one hour of allowed lateness."""
    job = LiveBars(Warehouse(spark, warehouse))
    job.drain(Inputs(spark, folder).stream("trades", files_per_batch))
    return job.bars.read().drop("first_trade", "last_trade")


def stream_watermarks(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each ticker's watermark and stored bar count.

    If the warehouse's stored bars consist only of the streamed files, the result is also saved to
    ``bar_totals``, so loads, fetch plans and freshness reports can avoid scanning those files.
    """
    inputs = Inputs(spark, folder)
    tables = Warehouse.starting_from(inputs, warehouse)
    job = LiveWatermarks(tables)
    stored_bars = tables.stored_bars
    revision = stored_bars.revision()
    job.drain(inputs.stream("raw_prices", files_per_batch))
    if (
        stored_bars.paths() == [Location(spark, inputs.path("raw_prices")).absolute()]
        and stored_bars.revision() == revision
    ):
        tables.bar_totals.overwrite(job.marks.read(), revision)
    return job.marks.read().select("ticker_id", "watermark", "stored_bars")


def stream_indicators(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the indicator mart from stored bars, recomputing subsequent rows when a bar arrives late."""
    tables = Warehouse(spark, warehouse)
    LiveIndicators(tables).drain(
        Inputs(spark, folder).stream("raw_prices", files_per_batch)
    )
    return tables.indicators.read()


def stream_alerts(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Generate alerts as bars are stored, writing each exactly once to an append-only log."""
    job = LiveAlerts(Warehouse(spark, warehouse), files_per_batch)
    job.drain(Inputs(spark, folder).stream("raw_prices"))
    return job.log.read()
