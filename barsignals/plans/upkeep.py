"""Warehouse initialization and partition maintenance for the price mart."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import format_month, month_start, utc_month
from barsignals.quality import suites
from barsignals.quality.rules import RuleSuite, union_all
from barsignals.sources.table import Table
from barsignals.sources.warehouse import Warehouse

# Number of monthly partitions that must exist, starting with the current month.
REQUIRED_MONTHS = 3


def initialize_warehouse(
    warehouse: Warehouse, tickers: DataFrame, stored_bars: DataFrame, history: DataFrame
) -> DataFrame:
    """Create missing tables, load the existing records, and return row and ticker counts per table.

    Rows that violate a constraint are quarantined in ``load_rejects``. All rows with a duplicate
    key are rejected, since there is no way to tell which one is correct.
    """
    tables = {
        ("raw", "dim_tickers"): warehouse.tickers,
        ("raw", "stg_prices"): warehouse.stored_bars,
        ("raw", "alert_history"): warehouse.alert_history,
        ("mart", "fact_prices"): warehouse.prices,
        ("mart", "fact_indicators"): warehouse.indicators,
        ("mart", "fact_alerts"): warehouse.alerts,
    }
    for table in tables.values():
        table.create()
    _load(warehouse.tickers, suites.build_ticker_suite(tickers), warehouse.load_rejects)
    loaded_tickers = warehouse.tickers.read()
    _load(
        warehouse.stored_bars,
        suites.build_stored_bar_suite(stored_bars, loaded_tickers),
        warehouse.load_rejects,
    )
    _load(
        warehouse.alert_history,
        suites.build_alert_history_suite(history, loaded_tickers),
        warehouse.load_rejects,
    )
    return union_all(
        table.read().selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "count(1) AS row_count",
            "count(DISTINCT ticker_id) AS ticker_count",
        )
        for (layer, name), table in tables.items()
    )


def prepare_partitions(
    mart: Table, run_date: date, months: int = REQUIRED_MONTHS
) -> DataFrame:
    """Add missing partitions for ``months`` months from ``run_date``, and return statistics for all partitions."""
    created = mart.add_partitions(
        format_month(month_start(run_date, offset)) for offset in range(months)
    )
    existing = mart.partitions()
    actions = ["create" if month in created else "keep" for month in existing]
    partitions = mart.spark.createDataFrame(
        pa.table({"month": existing, "action": actions})
    )
    monthly_counts = (
        mart.read()
        .groupBy(utc_month("fetched_at").alias("month"))
        .agg(F.expr("count(1) AS bars"), F.expr("count(DISTINCT ticker_id) AS tickers"))
    )
    return partitions.join(monthly_counts, "month", "left").selectExpr(
        "concat('fact_prices_', month) AS partition_name",
        "to_date(month, 'yyyy_MM') AS from_date",
        "add_months(from_date, 1) AS to_date",
        "coalesce(bars, 0) AS bars",
        "coalesce(tickers, 0) AS tickers",
        "action",
    )


def _load(table: Table, constraints: RuleSuite, rejects: Table) -> None:
    failed_tests = [
        row.test for row in constraints.report().filter("NOT passed").collect()
    ]
    if failed_tests:
        rejects.insert_missing(
            union_all(constraints.violations(test) for test in failed_tests).distinct()
        )
    table.insert_missing(constraints.passing(failed_tests))
