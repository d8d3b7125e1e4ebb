"""Tests for warehouse setup, the market cycle and monthly maintenance, including reruns and interrupted runs."""

import json

from barsignals.plans import queries
from barsignals.plans.cycle import rebuild_marts
from tests.awkward import UNLISTED_ID
from tests.building import (
    START,
    at,
    collect_column,
    make_hourly_bars,
    rows_of,
    make_stored_bar,
    make_ticker,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql
from tests.stopping import stopped_before_changing


def test_setup_rejects_constraint_violations_and_loads_valid_rows_once(
    spark, tmp_path, warehouse
):
    folder = write_tables(
        tmp_path / "data",
        tickers=[
            make_ticker(1, "AAA"),
            make_ticker(2, "TWIN"),
            make_ticker(3, "TWIN"),
            make_ticker(4, "BLANK", exchange=None),
        ],
        raw_prices=[
            *make_hourly_bars([1, 2, 3]),
            make_stored_bar(7, 1, START, 9),
            make_stored_bar(8, 4, START, 9),
        ],
        alert_history=[],
    )
    for _ in range(2):
        report = rows_of(
            queries.warehouse_setup(spark, folder, warehouse=warehouse.root)
        )
        assert {
            row["table_name"]: row["row_count"] for row in report if row["row_count"]
        } == {
            "dim_tickers": 1,
            "stg_prices": 2,
        }
    rejects = rows_of(
        warehouse.load_rejects.read().groupBy("model", "test").count(), "model", "test"
    )
    assert [tuple(row.values()) for row in rejects] == [
        ("dim_tickers", "not_null_exchange", 1),
        ("dim_tickers", "unique_key", 2),
        ("stg_prices", "relationship", 1),
        ("stg_prices", "unique_key", 2),
    ]
    assert warehouse.prices.exists()


def test_rebuild_preserves_alert_history_and_setup_preserves_marts(
    spark, awkward_folder, warehouse
):
    def run_setup() -> dict[str, int]:
        report = queries.warehouse_setup(
            spark, awkward_folder, warehouse=warehouse.root
        )
        return dict(report.select("table_name", "row_count").collect())

    counts_before = run_setup()
    rebuild_marts(warehouse)
    counts_after = run_setup()
    assert counts_after["alert_history"] == counts_before["alert_history"] > 0
    assert all(counts_after.values())


def test_cycle_stores_nothing_when_market_is_closed(
    spark, awkward_folder, awkward_tables, warehouse
):
    after_close = at("2026-04-02 20:00:00.000001")
    assert queries.market_cycle(
        spark, awkward_folder, warehouse=warehouse.root, run_at=after_close
    ).isEmpty()
    assert warehouse.stored_bars.read().count() == len(awkward_tables["raw_prices"])
    assert not any(
        table.exists()
        for table in (warehouse.ingest_log, warehouse.prices, warehouse.test_results)
    )


def test_cycle_recovers_from_repeated_interruptions(spark, awkward_folder, warehouse):
    for table_name in ("ingest_log", "stg_prices", "fact_indicators", "test_results"):
        with stopped_before_changing(table_name):
            queries.market_cycle(spark, awkward_folder, warehouse=warehouse.root)
    alerts = queries.market_cycle(spark, awkward_folder, warehouse=warehouse.root)
    assert not alerts.isEmpty()
    assert_matches_reference_sql(alerts, "market_cycle", awkward_folder)

    (failed_check,) = rows_of(warehouse.test_results.read().filter("NOT passed"))
    assert (failed_check["model"], failed_check["test"]) == (
        "fact_alerts",
        "relationship",
    )
    records = collect_column(warehouse.test_failures.read(), "record")
    assert [json.loads(record)["ticker_id"] for record in records] == [
        UNLISTED_ID
    ] * failed_check["failures"]


def test_raw_and_mart_layers_support_separate_paths(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        tickers=[make_ticker(1, "AAA")],
        raw_prices=make_hourly_bars([1, 2]),
    )
    report = queries.transform_and_test(
        spark, folder, raw=str(tmp_path / "cold"), mart=str(tmp_path / "fast")
    )
    assert all(collect_column(report, "passed"))
    assert (tmp_path / "cold" / "stg_prices").is_dir()
    assert list((tmp_path / "fast" / "fact_prices").glob("*/month=2026_03/*.parquet"))


def test_maintenance_creates_upcoming_partitions_once(spark, awkward_folder, warehouse):
    def create_partitions() -> list[str]:
        report = queries.monthly_partition_maintenance(
            spark, awkward_folder, warehouse=warehouse.root, run_at=at("2025-11-30")
        )
        return collect_column(report.filter("action = 'create'"), "partition_name")

    assert create_partitions() == ["fact_prices_2025_11", "fact_prices_2025_12"]
    files_before = set(warehouse.prices.read().inputFiles())
    assert create_partitions() == []
    assert set(warehouse.prices.read().inputFiles()) == files_before
