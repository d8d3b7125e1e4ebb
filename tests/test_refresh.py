"""Tests that an incremental mart refresh matches a full rebuild and does not rewrite unaffected files."""

from random import Random

import pytest

from barsignals import defaults
from barsignals.marts import queries
from barsignals.marts.refresh import get_context_bars
from tests.building import (
    HOUR,
    START,
    at,
    collect_column,
    make_df,
    make_hourly_bars,
    rows_of,
    make_stored_bar,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql
from tests.stopping import stopped_before_changing


def test_late_bar_updates_return_in_later_month(spark, tmp_path, warehouse):
    months = ("2025-10", "2025-11", "2026-01", "2026-02")
    bars = [
        make_stored_bar(bar_id, 1, at(f"{month}-15"), 10)
        for bar_id, month in enumerate(months)
    ]
    folder = write_tables(tmp_path, raw_prices=bars)
    queries.fact_prices(spark, folder, warehouse=warehouse.root)
    unaffected_files = set(warehouse.prices.read(["2025_10", "2026_02"]).inputFiles())

    write_tables(
        folder,
        raw_prices=[
            make_stored_bar(
                9, 1, at("2025-11-30"), 8, ingested_at=defaults.LAST_REFRESH
            )
        ],
    )
    with stopped_before_changing("fact_prices"):
        queries.month_partition_refresh(spark, folder, warehouse=warehouse.root)
    report = queries.month_partition_refresh(spark, folder, warehouse=warehouse.root)

    assert [tuple(row.values()) for row in rows_of(report, "month")] == [
        ("2025_10", 1, 0, 0, False),
        ("2025_11", 2, 1, 0, True),
        ("2026_01", 1, 0, 1, True),
        ("2026_02", 1, 0, 0, False),
    ]
    assert unaffected_files < set(warehouse.prices.read().inputFiles())
    assert_matches_reference_sql(warehouse.prices.read(), "fact_prices", folder)
    assert not any(
        collect_column(
            queries.month_partition_refresh(spark, folder, warehouse=warehouse.root),
            "rewritten",
        )
    )


def test_incremental_indicators_match_full_rebuild(spark, awkward_folder, warehouse):
    for _ in range(2):
        queries.incremental_indicators(spark, awkward_folder, warehouse=warehouse.root)
        assert_matches_reference_sql(
            warehouse.indicators.read(), "fact_indicators", awkward_folder
        )


def test_alert_log_is_append_only(spark, awkward_folder, warehouse):
    files_before = set(
        queries.alert_log_append(
            spark, awkward_folder, warehouse=warehouse.root
        ).inputFiles()
    )
    rerun_result = queries.alert_log_append(
        spark, awkward_folder, warehouse=warehouse.root
    )
    assert files_before <= set(rerun_result.inputFiles())
    assert_matches_reference_sql(rerun_result, "alert_log_append", awkward_folder)


def test_range_read_prunes_month_partitions(spark, awkward_folder):
    february_prices = queries.price_range_read(
        spark, awkward_folder, start=at("2026-02-10"), end=at("2026-03-01")
    )
    assert {file.split("/")[-2] for file in february_prices.inputFiles()} == {
        "month=2026_02"
    }


def test_new_bar_appends_and_late_bar_rewrites_one_file(
    spark, tmp_path, warehouse, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": 60})
    bars = [
        bar
        for ticker_id in range(4)
        for bar in make_hourly_bars(range(1, 61), ticker_id=ticker_id)
    ]
    folder = write_tables(tmp_path, raw_prices=bars)
    files_before = set(
        queries.fact_indicators(spark, folder, warehouse=warehouse.root).inputFiles()
    )

    for num_rewritten, (ticker_id, hours) in enumerate([(1, 60), (2, 30.5)]):
        since = defaults.LAST_REFRESH + num_rewritten * HOUR
        write_tables(
            folder,
            raw_prices=[
                make_stored_bar(
                    -ticker_id, ticker_id, START + hours * HOUR, 7, ingested_at=since
                )
            ],
        )
        queries.incremental_indicators(
            spark, folder, warehouse=warehouse.root, since=since
        )
        assert (
            len(files_before - set(warehouse.indicators.read().inputFiles()))
            == num_rewritten
        )
    assert_matches_reference_sql(warehouse.indicators.read(), "fact_indicators", folder)


@pytest.mark.parametrize("reach", [1, 9])
def test_context_is_limited_to_rows_near_new_bars(spark, reach):
    rng, rows, required = Random(3), [], set()
    for ticker_id, max_gap_hours in enumerate([0.2, 5, 90]):
        ts, new_positions = START, {3, 200, 201, 204, 598}
        for pos in range(600):
            ts += rng.uniform(0.1, max_gap_hours) * HOUR
            rows.append(
                {
                    "ticker_id": ticker_id,
                    "fetched_at": ts,
                    "is_new": pos in new_positions,
                    "place": pos,
                }
            )
        required |= {
            (ticker_id, pos)
            for pos in range(600)
            if min(abs(pos - new_pos) for new_pos in new_positions) <= reach
        }
    bars = make_df(
        spark, rows, "ticker_id BIGINT, fetched_at TIMESTAMP, is_new BOOLEAN, place INT"
    )
    actual = [
        (row["ticker_id"], row["place"])
        for row in rows_of(get_context_bars(bars, reach))
    ]
    assert required <= set(actual)
    assert len(set(actual)) == len(actual) <= 3 * len(required)
