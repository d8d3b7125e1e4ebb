"""Tests for the data quality checks. Valid marts pass every check, so violations are injected to trigger each one."""

from collections import Counter

from barsignals.quality.queries import table_constraint_report
from barsignals.quality.suites import build_mart_suites, run_suites
from barsignals.sources import schemas
from tests.awkward import UNLISTED_ID
from tests.building import HOUR, START, make_df, rows_of, make_ticker


def make_mart_suites(spark, prices, indicators, alerts):
    return build_mart_suites(
        make_df(spark, prices, schemas.PRICE_MART),
        make_df(spark, indicators, schemas.INDICATOR_MART),
        make_df(spark, alerts, schemas.ALERT_MART),
        make_df(spark, [make_ticker(1, "AAA")], schemas.TICKERS),
    )


def test_mart_checks_detect_violations_and_store_failing_rows(spark, warehouse):
    valid = {
        "ticker_id": 1,
        "fetched_at": START,
        "adj_close": 5,
        "rsi_14": 100.0,
        "alert_type": "volume_spike",
    }
    later_row = {**valid, "fetched_at": START + HOUR}
    invalid_key_rows = [
        valid,
        valid,
        valid,
        {**valid, "ticker_id": None},
        {**valid, "fetched_at": None},
    ]
    failing_suites = make_mart_suites(
        spark,
        prices=[*invalid_key_rows, {**later_row, "adj_close": None}],
        indicators=[
            *invalid_key_rows,
            {**later_row, "rsi_14": None},
            {**valid, "ticker_id": 2, "rsi_14": 100.01},
        ],
        alerts=[*invalid_key_rows, {**later_row, "alert_type": "Volume_Spike"}],
    )
    report = {
        (row["model"], row["test"]): row["failures"]
        for row in rows_of(run_suites(warehouse, failing_suites))
    }
    assert len(report) == 15
    assert {check: failures for check, failures in report.items() if failures != 1} == {
        ("fact_indicators", "relationship"): 3
    }
    stored_counts = Counter(
        (row["model"], row["test"]) for row in rows_of(warehouse.test_failures.read())
    )
    assert stored_counts == {
        check: 3 if check[1] == "unique_key" else failures
        for check, failures in report.items()
    }

    assert all(
        row["passed"]
        for row in rows_of(
            run_suites(warehouse, make_mart_suites(spark, [valid], [valid], [valid]))
        )
    )
    assert warehouse.test_failures.read().isEmpty()


def test_constraint_report_detects_orphan_rows(spark, awkward_folder, awkward_tables):
    def count_rows_and_orphans(table_name: str) -> tuple[int, int]:
        rows = awkward_tables[table_name]
        return len(rows), sum(row["ticker_id"] == UNLISTED_ID for row in rows)

    failed_checks = rows_of(
        table_constraint_report(spark, awkward_folder).filter("NOT passed")
    )
    assert {
        (row["model"], row["test"]): (row["rows_checked"], row["failures"])
        for row in failed_checks
    } == {
        ("stg_prices", "relationship"): count_rows_and_orphans("raw_prices"),
        ("fact_alerts", "relationship"): count_rows_and_orphans("alert_history"),
    }
