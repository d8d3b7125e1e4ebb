"""Multi-step jobs over a data folder. Each writes to ``warehouse``, or to a new warehouse if none is given."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.functions.clock import as_utc
from barsignals.marts.prices import build_price_facts, filter_valid_bars
from barsignals.plans import cycle, upkeep
from barsignals.sources.inputs import Inputs
from barsignals.sources.warehouse import Warehouse, read_current_bars


def warehouse_setup(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Create the raw and mart tables, load existing records that satisfy the constraints, and return row counts."""
    inputs = Inputs(spark, folder)
    return upkeep.initialize_warehouse(
        Warehouse(spark, warehouse),
        inputs.tickers,
        inputs.raw_prices,
        inputs.alert_history,
    )


def transform_and_test(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    raw: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Rebuild the three marts, validate the written data, and return all test results.

    Raw tables are read from the warehouse, or from the data folder if it has none. ``raw``
    and ``mart`` set locations for those two layers outside the warehouse root.
    """
    tables = Warehouse.starting_from(
        Inputs(spark, folder), warehouse, raw=raw, mart=mart
    )
    cycle.rebuild_marts(tables)
    return cycle.validate_marts(tables)


def market_cycle(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    landing: str | None = None,
    run_at: datetime = defaults.CYCLE_AT,
) -> DataFrame:
    """If the market is open, ingest bars, rebuild and validate the marts, and return alerts for the new bars."""
    inputs = Inputs(spark, folder, landing)
    tables = Warehouse.starting_from(inputs, warehouse)
    return cycle.run_cycle(
        tables, inputs.bar_feed, inputs.watchlists, inputs.market_calendar, run_at
    )


def monthly_partition_maintenance(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: str | None = None,
    run_at: datetime = defaults.REPORT_AT,
) -> DataFrame:
    """Add upcoming monthly partitions to the price mart and list all partitions. Builds the mart first if missing."""
    mart = Warehouse(spark, warehouse).prices
    if not mart.exists():
        mart.overwrite(
            build_price_facts(
                filter_valid_bars(read_current_bars(Inputs(spark, folder), warehouse))
            )
        )
    return upkeep.prepare_partitions(mart, as_utc(run_at).date())
