"""Tests that all jobs sharing a warehouse see the bars ingested into it."""

import re
import shutil
from pathlib import Path

import pytest

from barsignals import defaults
from barsignals.cli import discover_jobs
from barsignals.definitions import build_query_sql
from barsignals.plans.cycle import rebuild_marts
from barsignals.sources.warehouse import Warehouse
from tests.building import collect_column, rows_of, write_tables
from tests.comparing import assert_matches_reference_sql, assert_same_rows, run_sql
from tests.stopping import stopped_before_changing

JOBS = discover_jobs()
MART_JOBS = """fact_prices fact_indicators fact_alerts month_partition_refresh incremental_indicators alert_log_append
    price_range_read monthly_partition_maintenance""".split()
READERS = """market_overview rsi_trend volume_anomalies sma_cross macd_histogram bollinger_breaches volatility_ranking
    top_movers sector_breadth alert_log alert_counts alert_episodes notification_cooldown source_freshness
    fetch_plan""".split()


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory, awkward_folder) -> Warehouse:
    """Return a warehouse populated by one ingest run and a mart rebuild."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    JOBS["hourly_ingest"](
        spark, awkward_folder, warehouse=warehouse.root, run_at=defaults.MERGE_AT
    )
    rebuild_marts(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def after_ingest(tmp_path_factory, awkward_tables, built) -> str:
    """Return an input directory whose raw_prices table already includes the ingested bars."""
    stored_bars = rows_of(built.stored_bars.read())
    assert len(stored_bars) > len(awkward_tables["raw_prices"])
    return write_tables(
        tmp_path_factory.mktemp("after"),
        **{**awkward_tables, "raw_prices": stored_bars},
    )


@pytest.mark.parametrize("name", MART_JOBS)
def test_mart_jobs_use_ingested_bars(
    spark, awkward_folder, after_ingest, built, warehouse, name
):
    shutil.copytree(f"{built.root}/raw", f"{warehouse.root}/raw")
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_folder, warehouse=warehouse.root), name, after_ingest
    )


@pytest.mark.parametrize("name", READERS)
def test_readers_reflect_ingested_bars_without_scanning_raw_prices(
    spark, awkward_folder, after_ingest, built, plan_of, name
):
    files_before = set(Path(built.root).rglob("*"))
    result_df = JOBS[name](spark, awkward_folder, warehouse=built.root)
    assert not re.search("stg_prices|raw_prices", " ".join(result_df.inputFiles()))
    assert not re.search(r"\b_price#", plan_of(result_df))
    assert_matches_reference_sql(result_df, name, after_ingest)
    assert set(Path(built.root).rglob("*")) == files_before


@pytest.mark.parametrize("name", ["rsi_trend", "macd_histogram", "ticker_dashboard"])
def test_symbol_filter_is_pushed_down(
    spark, awkward_folder, awkward_tables, after_ingest, built, plan_of, name
):
    ticker = awkward_tables["tickers"][0]
    result_df = JOBS[name](
        spark,
        awkward_folder,
        warehouse=built.root,
        symbols=[ticker["symbol"], "UNKNOWN"],
    )
    assert f"EqualTo(ticker_id,{ticker['ticker_id']})" in plan_of(
        result_df, "formatted"
    )
    expected = run_sql(
        f"{build_query_sql(name)} WHERE ticker_id = {ticker['ticker_id']}", after_ingest
    )
    assert expected.num_rows
    assert_same_rows(result_df.toArrow(), expected)


def test_sql_view_has_no_duplicates_after_repeated_rebuilds(
    spark, awkward_folder, warehouse
):
    for _ in range(2):
        JOBS["fact_prices"](spark, awkward_folder, warehouse=warehouse.root)
    warehouse.create_views()
    assert_matches_reference_sql(
        spark.sql("SELECT * FROM fact_prices"), "fact_prices", awkward_folder
    )


def test_alerts_are_written_to_outbox_exactly_once_despite_interruptions(
    spark, awkward_folder, warehouse
):
    def dispatch():
        return JOBS["notification_dispatch"](
            spark, awkward_folder, warehouse=warehouse.root
        )

    for table_name in ("outbox", "alert_history"):
        with stopped_before_changing(table_name):
            dispatch()
    log_df = dispatch()
    assert_matches_reference_sql(log_df, "notification_dispatch", awkward_folder)
    assert (
        collect_column(warehouse.outbox.read(), "alert_id")
        == collect_column(log_df.filter("outcome = 'sent'"), "alert_id")
        != []
    )

    files_before = set(Path(warehouse.root).rglob("*"))
    assert set(collect_column(dispatch(), "outcome")) == {"earlier"}
    assert set(Path(warehouse.root).rglob("*")) == files_before
    assert JOBS["pending_notifications"](
        spark, awkward_folder, warehouse=warehouse.root
    ).isEmpty()
