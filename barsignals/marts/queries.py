"""Mart jobs. Output tables are written to ``warehouse``, which defaults to a new warehouse.

Jobs read bars from the warehouse, falling back to the data folder if the warehouse has none.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.market.resampling import resample_regular_hours
from barsignals.marts import refresh
from barsignals.marts.alerts import build_alert_facts
from barsignals.marts.indicators import build_indicator_facts
from barsignals.marts.prices import (
    create_staging_views,
    build_price_facts,
    read_range,
    filter_valid_bars,
)
from barsignals.sources.inputs import Inputs
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import Warehouse, read_current_bars


def staged_prices(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the staging layer: the valid raw bars that feed the marts."""
    return filter_valid_bars(read_current_bars(Inputs(spark, folder), warehouse))


def fact_prices(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the price mart: valid bars with their returns, partitioned by month."""
    mart = Warehouse(spark, warehouse).prices
    mart.overwrite(
        create_staging_views(read_current_bars(Inputs(spark, folder), warehouse))
    )
    return mart.read()


def fact_indicators(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the indicator mart: moving averages, RSI, MACD, Bollinger Bands, z-score and volatility per bar."""
    mart = Warehouse(spark, warehouse).indicators
    mart.overwrite(
        build_indicator_facts(staged_prices(spark, folder, warehouse=warehouse))
    )
    return mart.read()


def fact_alerts(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the alert mart: one row for each threshold, band or crossover rule that a bar matches."""
    mart = Warehouse(spark, warehouse).alerts
    mart.overwrite(build_alert_facts(staged_prices(spark, folder, warehouse=warehouse)))
    return mart.read()


def quarter_hour_alerts(
    spark: SparkSession, folder: str, *, interval: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Resample regular-hours trades into bars of the given ``interval`` and return their alerts."""
    inputs = Inputs(spark, folder)
    return build_alert_facts(
        materialize_if_large(
            resample_regular_hours(inputs.trades, inputs.tickers, interval)
        )
    )


def price_range_read(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    start: datetime = defaults.PRICES_FROM,
    end: datetime = defaults.PRICES_UNTIL,
) -> DataFrame:
    """Read a time range from the price mart, building the mart first if it does not exist."""
    mart = Warehouse(spark, warehouse).prices
    if not mart.exists():
        mart.overwrite(
            build_price_facts(staged_prices(spark, folder, warehouse=warehouse))
        )
    return read_range(mart, start, end)


def month_partition_refresh(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    since: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Rewrite only the price mart's month partitions changed by bars ingested at or after ``since``.

    If the mart does not exist, it is first built from the previously ingested bars.
    """
    mart = Warehouse(spark, warehouse).prices
    bars = _load_flagged_bars(spark, folder, warehouse, since)
    if not mart.exists():
        mart.overwrite(build_price_facts(bars.filter("NOT is_new")))
    return refresh.refresh_prices(mart, bars)


def incremental_indicators(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    since: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Recompute and upsert only the indicator rows that bars ingested at or after ``since`` can affect.

    If the mart does not exist, it is first built from the previously ingested bars.
    """
    mart = Warehouse(spark, warehouse).indicators
    bars = _load_flagged_bars(spark, folder, warehouse, since)
    if not mart.exists():
        mart.overwrite(build_indicator_facts(bars.filter("NOT is_new")))
    return refresh.refresh_indicators(mart, bars)


def alert_log_append(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    since: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Append the alerts triggered by bars ingested at or after ``since``, and return the full alert log.

    If the log does not exist, it is seeded with the alerts of the previously ingested bars as run 1.
    """
    alert_log = Warehouse(spark, warehouse).alert_log
    bars = _load_flagged_bars(spark, folder, warehouse, since)
    last_run = 1
    if alert_log.exists():
        last_run = (
            alert_log.read().selectExpr("coalesce(max(logged_in_run), 1)").first()[0]
        )
    else:
        refresh.append_new_alerts(
            alert_log, build_alert_facts(bars.filter("NOT is_new")), last_run
        )
    refresh.append_new_alerts(
        alert_log, refresh.compute_affected_alerts(bars), last_run + 1
    )
    return alert_log.read()


def alert_corrections(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    since: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Return alert changes on already evaluated bars caused by late bars ingested at or after ``since``."""
    return refresh.get_alert_corrections(
        _load_flagged_bars(spark, folder, warehouse, since)
    )


def _load_flagged_bars(
    spark: SparkSession, folder: str, warehouse: str | None, since: datetime
) -> DataFrame:
    return refresh.flag_new_bars(
        staged_prices(spark, folder, warehouse=warehouse), since
    )
