"""The hourly cycle: ingest bars, rebuild the marts and validate them.

Every step is idempotent and publishes complete tables, so an interrupted cycle can be
recovered by rerunning it with the same run timestamp.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal
from barsignals.ingest.loads import ingest_watchlists
from barsignals.market.sessions import is_market_open
from barsignals.marts.alerts import apply_alert_rules
from barsignals.marts.indicators import LOOKBACK, with_indicators
from barsignals.marts.prices import filter_valid_bars, with_return
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import apply_ticker_window
from barsignals.quality.suites import build_mart_suites, run_suites
from barsignals.sources.scratch import materialize, scratch_scope
from barsignals.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def rebuild_marts(warehouse: Warehouse) -> None:
    """Overwrite the price, indicator and alert marts, in that order, evaluating the stored bars only once."""

    def with_return_and_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return with_indicators(with_return(bars, window), window)

    bars = filter_valid_bars(warehouse.stored_bars.read()).drop("ingested_at")
    with scratch_scope():
        enriched = materialize(
            apply_ticker_window(bars, with_return_and_indicators, before=LOOKBACK).drop(
                "avg_volume_20"
            )
        )
        warehouse.prices.overwrite(enriched)
        warehouse.indicators.overwrite(enriched)
        warehouse.alerts.overwrite(apply_alert_rules(enriched))


def validate_marts(warehouse: Warehouse) -> DataFrame:
    """Run data quality tests on the written marts. Failures are reported but do not block or roll back writes."""
    marts = (
        warehouse.prices,
        warehouse.indicators,
        warehouse.alerts,
        warehouse.tickers,
    )
    return run_suites(warehouse, build_mart_suites(*(table.read() for table in marts)))


def run_cycle(
    warehouse: Warehouse,
    feed: DataFrame,
    watchlists: DataFrame,
    calendar: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Run one cycle if the market is open, and return the alerts for the bars it ingested."""
    if not is_market_open(calendar, run_at):
        logger.info("The market is closed at %s; nothing to do.", run_at)
        return _get_run_alerts(warehouse, run_at).limit(0)
    with scratch_scope():
        ingest_watchlists(
            warehouse,
            feed.filter(F.expr("received_at") <= timestamp_literal(run_at)),
            watchlists,
            run_at,
        )
    rebuild_marts(warehouse)
    validate_marts(warehouse)
    return _get_run_alerts(warehouse, run_at)


def _get_run_alerts(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    upsert_log = (
        warehouse.ingest_log.read()
        .filter(F.expr("run_at") == timestamp_literal(run_at))
        .filter("rows_upserted > 0")
    )
    return (
        join_dimension(warehouse.alerts.read(), upsert_log, "ticker_id")
        .filter(
            "(watermark_was IS NULL OR fetched_at > watermark_was) AND fetched_at <= new_high_ts"
        )
        .selectExpr(
            "ticker_id",
            "symbol",
            "fetched_at",
            "alert_type",
            "metric_value",
            "threshold",
        )
    )
