"""Data quality test suites for the warehouse tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsignals.marts.alerts import ALERT_TYPES
from barsignals.operators.joins import join_dimension
from barsignals.quality.rules import (
    ForeignKey,
    RowRule,
    RuleSuite,
    UniqueKey,
    accepted_values,
    explode_violations,
    not_null,
    union_all,
)
from barsignals.sources import schemas
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import ALERT_KEY, BAR_KEY, Warehouse

logger = logging.getLogger(__name__)


def build_mart_suites(
    prices: DataFrame, indicators: DataFrame, alerts: DataFrame, tickers: DataFrame
) -> list[RuleSuite]:
    """Build the suites that validate the three marts after every transform."""
    price_rules = [*not_null(*BAR_KEY, "adj_close"), UniqueKey(BAR_KEY)]
    indicator_rules = [
        *not_null(*BAR_KEY, "rsi_14"),
        RowRule("rsi_range", "rsi_14 NOT BETWEEN 0 AND 100"),
        UniqueKey(BAR_KEY),
        ForeignKey(BAR_KEY, prices),
    ]
    alert_rules = [
        *not_null(*BAR_KEY),
        accepted_values("alert_type", ALERT_TYPES),
        UniqueKey(ALERT_KEY),
        ForeignKey(["ticker_id"], tickers),
    ]
    return [
        RuleSuite("fact_prices", prices, price_rules),
        RuleSuite("fact_indicators", indicators, indicator_rules),
        RuleSuite("fact_alerts", alerts, alert_rules),
    ]


def build_ticker_suite(tickers: DataFrame) -> RuleSuite:
    """Build not-null and uniqueness checks for the ticker dimension, since Parquet enforces no constraints."""
    key_rules = [UniqueKey(["ticker_id"], "unique_id"), UniqueKey(["symbol"])]
    return RuleSuite(
        "dim_tickers", tickers, [*_build_not_null_rules(schemas.TICKERS), *key_rules]
    )


def build_stored_bar_suite(stored_bars: DataFrame, tickers: DataFrame) -> RuleSuite:
    """Build not-null, uniqueness and foreign key checks for the stored bars."""
    key_rules = [
        UniqueKey(["id"], "unique_id"),
        UniqueKey(BAR_KEY),
        ForeignKey(["ticker_id"], tickers),
    ]
    return RuleSuite(
        "stg_prices",
        stored_bars,
        [*_build_not_null_rules(schemas.RAW_PRICES), *key_rules],
    )


def build_alert_history_suite(history: DataFrame, tickers: DataFrame) -> RuleSuite:
    """Build not-null, uniqueness and foreign key checks for the alert history."""
    key_rules = [
        UniqueKey(["alert_id"], "unique_id"),
        ForeignKey(["ticker_id"], tickers),
    ]
    return RuleSuite(
        "fact_alerts",
        history,
        [*_build_not_null_rules(schemas.ALERT_HISTORY), *key_rules],
    )


def run_suites(warehouse: Warehouse, suites: Sequence[RuleSuite]) -> DataFrame:
    """Run ``suites``, then store and return the report. Failing rows are written to ``test_failures``."""
    warehouse.test_results.overwrite(union_all(suite.report() for suite in suites))
    report = warehouse.test_results.read()
    suites_by_model = {suite.model: suite for suite in suites}
    failed_tests = report.filter("NOT passed").collect()
    for row in failed_tests:
        logger.warning(
            "%s fails %s: %d failures in %d rows.",
            row.model,
            row.test,
            row.failures,
            row.rows_checked,
        )
    if failed_tests:
        warehouse.test_failures.overwrite(
            union_all(
                suites_by_model[row.model].violations(row.test) for row in failed_tests
            )
        )
    else:
        warehouse.test_failures.clear()
    return report


def find_alert_history_violations(history: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return one row per logged alert and failed test. Among duplicates, the lowest ``alert_id`` counts as unique."""
    key = ["ticker_id", "alert_type", "triggered_at"]
    duplicate_keys = (
        history.groupBy(*key)
        .agg(F.expr("min(alert_id) AS first_id"), F.expr("count(1) AS copies"))
        .filter("copies > 1")
    )
    known_tickers = tickers.selectExpr("ticker_id", "true AS is_known")
    joined = join_dimension(
        history, materialize_if_large(duplicate_keys), key, "left", spread_by="alert_id"
    )
    joined = join_dimension(
        joined, known_tickers, "ticker_id", "left", spread_by="alert_id"
    )
    is_rsi = "alert_type IN ('rsi_overbought', 'rsi_oversold')"
    rules = [
        accepted_values("alert_type", ALERT_TYPES),
        RowRule("rsi_range", f"{is_rsi} AND metric_value NOT BETWEEN 0 AND 100"),
        RowRule("unique_key", "alert_id > first_id"),
        RowRule("relationship", "is_known IS NULL"),
    ]
    violations = explode_violations(joined, rules, "test")
    return violations.selectExpr(
        "alert_id", "test", "ticker_id", "alert_type", "metric_value"
    )


def _build_not_null_rules(ddl: str) -> list[RowRule]:
    return not_null(
        *(column.name for column in StructType.fromDDL(ddl) if not column.nullable)
    )
