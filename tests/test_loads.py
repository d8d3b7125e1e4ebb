"""Tests for the load jobs: stored output, idempotency, and recovery from interrupted runs."""

import logging
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from barsignals.definitions import build_query_sql
from barsignals.ingest import queries
from barsignals.ingest.totals import compute_totals
from barsignals.streaming.queries import stream_watermarks
from tests.building import (
    HOUR,
    START,
    at,
    collect_column,
    make_feed_row,
    make_hourly_bars,
    rows_of,
    make_ticker,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, run_sql
from tests.stopping import stopped_before_changing

RUN_AT = at("2026-03-30 16:00")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Create a data directory with two stored bars and a feed of older, revised, new and malformed bars."""
    return write_tables(
        tmp_path / "data",
        tickers=[make_ticker(1, "AAA")],
        watchlists=[{"watchlist_id": 1, "symbols": "AAA,NOPE"}],
        raw_prices=make_hourly_bars([10, 11]),
        bar_feed=[
            make_feed_row(1, "AAA", START - HOUR, "9"),
            make_feed_row(2, "AAA", START + HOUR, "11.5"),
            make_feed_row(4, "AAA", START + 2 * HOUR, "12.5"),
            make_feed_row(3, "AAA", START + 2 * HOUR, "12"),
            make_feed_row(5, "AAA", START + 3 * HOUR, "n/a"),
        ],
    )


def collect_stored_bars(warehouse) -> list[tuple]:
    rows = rows_of(warehouse.stored_bars.read(), "fetched_at")
    return [(row["id"], row["adj_close"], row["ingested_at"] == RUN_AT) for row in rows]


def test_hourly_ingest_stores_new_bars_exactly_once(spark, folder, warehouse):
    def ingest(run_at):
        summary = queries.hourly_ingest(
            spark, folder, warehouse=warehouse.root, run_at=run_at
        )
        return [
            (row["status"], row["rows_dropped"], row["rows_upserted"])
            for row in rows_of(summary, "symbol")
        ]

    with stopped_before_changing("stg_prices"):
        ingest(RUN_AT)
    assert collect_stored_bars(warehouse) == [(10_000, 10, False), (10_001, 11, False)]

    assert ingest(RUN_AT) == [("success", 1, 1), ("failed", 0, 0)]
    assert collect_stored_bars(warehouse) == [
        (10_000, 10, False),
        (10_001, 11, False),
        (10_002, Decimal("12.5"), True),
    ]

    files_before = set(warehouse.stored_bars.read().inputFiles())
    assert ingest(RUN_AT + HOUR) == [("success", 1, 0), ("failed", 0, 0)]
    assert set(warehouse.stored_bars.read().inputFiles()) == files_before
    assert collect_column(
        warehouse.ingest_log.read(), "rows_upserted", "run_at", "symbol"
    ) == [1, 0, 0, 0]


def test_upsert_preserves_ids_and_is_idempotent(spark, folder, warehouse):
    expected = [
        (10_002, 9, True),
        (10_000, 10, False),
        (10_001, Decimal("11.5"), True),
        (10_003, Decimal("12.5"), True),
    ]
    for expected_changes in (
        ["inserted", "kept", "updated", "inserted"],
        ["updated", "kept", "updated", "updated"],
    ):
        result = queries.late_bar_upsert(
            spark, folder, warehouse=warehouse.root, run_at=RUN_AT
        )
        assert collect_column(result, "change", "fetched_at") == expected_changes
        assert collect_stored_bars(warehouse) == expected


def test_catch_up_matches_sequential_ingestion(spark, awkward_folder, awkward_tables):
    def index_by_key(bars: list[dict]) -> dict:
        return {
            (bar["ticker_id"], bar["fetched_at"]): (bar["ingested_at"], bar["close"])
            for bar in bars
        }

    expected = index_by_key(awkward_tables["raw_prices"])
    delivered_bars = run_sql(
        build_query_sql("delivered_bars"), awkward_folder
    ).to_pylist()
    delivered_bars.sort(key=itemgetter("ticker_id", "received_at", "feed_id"))
    for (ticker_id, received_at), bars in groupby(
        delivered_bars, itemgetter("ticker_id", "received_at")
    ):
        watermark = max(
            (
                fetched_at
                for bar_ticker_id, fetched_at in expected
                if bar_ticker_id == ticker_id
            ),
            default=None,
        )
        for bar in bars:
            if watermark is None or bar["fetched_at"] > watermark:
                expected[ticker_id, bar["fetched_at"]] = (received_at, bar["close"])
    actual = rows_of(queries.ingest_catch_up(spark, awkward_folder))
    assert len(actual) == len(expected) > len(awkward_tables["raw_prices"])
    assert index_by_key(actual) == expected


def test_catch_up_resumes_from_stored_state(
    spark, tmp_path, warehouse, awkward_folder, awkward_tables
):
    early_feed = [
        row
        for row in awkward_tables["bar_feed"]
        if row["received_at"] < at("2026-03-31")
    ]
    for data_dir in (
        write_tables(tmp_path / "early", **{**awkward_tables, "bar_feed": early_feed}),
        awkward_folder,
    ):
        result = queries.ingest_catch_up(spark, data_dir, warehouse=warehouse.root)
    assert_matches_reference_sql(result, "ingest_catch_up", awkward_folder)
    ids = collect_column(warehouse.stored_bars.read(), "id")
    assert len(set(ids)) == len(ids)


def test_backfill_loads_requested_symbols_and_reports_problems(
    spark, warehouse, awkward_folder
):
    def backfill():
        return queries.manual_backfill(
            spark,
            awkward_folder,
            warehouse=warehouse.root,
            symbols=["NEW", "GONE", "NOPE"],
        )

    assert {(row["ticker_id"], row["first_load"]) for row in rows_of(backfill())} == {
        (9, True)
    }
    problems = rows_of(warehouse.backfill_problems.read(), "response_id")
    reported = {(row["symbol"], row["problem"]) for row in problems}
    assert {("GONE", "inactive_symbol"), ("NOPE", "unknown_symbol")} <= reported
    assert backfill().isEmpty()
    assert rows_of(warehouse.backfill_problems.read(), "response_id") == problems


def test_seed_tickers_is_idempotent(spark, warehouse, awkward_folder):
    first_run, second_run = (
        rows_of(
            queries.seed_tickers(spark, awkward_folder, warehouse=warehouse.root),
            "symbol",
        )
        for _ in range(2)
    )
    assert any(row["inserted"] for row in first_run)
    assert second_run == [{**row, "inserted": False} for row in first_run]
    rejects = rows_of(warehouse.listing_rejects.read())
    assert {"missing_symbol", "long_symbol", "long_industry"} <= {
        row["reason"] for row in rejects
    }
    assert len({row["listing_id"] for row in rejects}) == len(rejects)


def test_quarantine_stores_raw_text_without_duplicates(spark, folder, warehouse):
    for _ in range(2):
        queries.feed_rejects(spark, folder, warehouse=warehouse.root)
    assert [
        (row["feed_id"], row["close"], row["reason"])
        for row in rows_of(warehouse.feed_rejects.read())
    ] == [(5, "n/a", "bad_price")]


@pytest.mark.parametrize("job", [queries.seed_tickers, queries.manual_backfill])
def test_rerun_leaves_files_unchanged(spark, warehouse, awkward_folder, job):
    job(spark, awkward_folder, warehouse=warehouse.root)
    files_before = set(Path(warehouse.root).rglob("*"))
    job(spark, awkward_folder, warehouse=warehouse.root)
    assert set(Path(warehouse.root).rglob("*")) == files_before


@pytest.mark.parametrize("earlier_job", [queries.hourly_ingest, stream_watermarks])
def test_incremental_ingest_does_not_scan_stored_bars(
    spark, folder, warehouse, earlier_job
):
    earlier_job(spark, folder, warehouse=warehouse.root)
    # Corrupt the data files so that any attempt to read them fails.
    for file_uri in warehouse.stored_bars.read().inputFiles():
        Path(file_uri.removeprefix("file://")).write_text("no longer Parquet")
    write_tables(folder, bar_feed=[make_feed_row(6, "AAA", START + 4 * HOUR, "13")])
    summary = queries.hourly_ingest(spark, folder, warehouse=warehouse.root)
    assert collect_column(summary, "new_high_ts", "symbol") == [START + 4 * HOUR, None]
    (totals,) = rows_of(warehouse.bar_totals.read())
    assert (totals["watermark"], totals["stored_bars"], totals["highest_id"]) == (
        START + 4 * HOUR,
        4,
        10_003,
    )


def test_stale_totals_are_recomputed_after_interrupted_run(spark, folder, warehouse):
    queries.hourly_ingest(spark, folder, warehouse=warehouse.root, run_at=RUN_AT)
    write_tables(folder, bar_feed=[make_feed_row(6, "AAA", START + 4 * HOUR, "13")])
    with stopped_before_changing("bar_totals"):
        queries.hourly_ingest(
            spark, folder, warehouse=warehouse.root, run_at=RUN_AT + HOUR
        )
    queries.late_bar_upsert(spark, folder, warehouse=warehouse.root)
    assert collect_column(warehouse.stored_bars.read(), "id") == list(
        range(10_000, 10_005)
    )
    assert rows_of(warehouse.bar_totals.read()) == rows_of(
        compute_totals(warehouse.stored_bars.read())
    )


def test_scheduled_ingest_resumes_after_completed_or_interrupted_run(
    spark, warehouse, awkward_folder
):
    def ingest(**time_range):
        return queries.scheduled_ingest_ledger(
            spark, awkward_folder, warehouse=warehouse.root, **time_range
        )

    ingest(end=at("2026-03-30 16:00"))
    with stopped_before_changing("stg_prices"):
        ingest(end=at("2026-04-01"))
    ledger = ingest()
    assert_matches_reference_sql(ledger, "scheduled_ingest_ledger", awkward_folder)
    assert sum(collect_column(ledger, "rows_upserted")) > 0
    final_counts = dict(
        ledger.filter("stored_bars > 0")
        .groupBy("ticker_id")
        .max("stored_bars")
        .collect()
    )
    assert (
        final_counts.items()
        <= dict(
            warehouse.stored_bars.read().groupBy("ticker_id").count().collect()
        ).items()
    )


def test_cleaning_logs_distinct_dropped_row_count(spark, folder, caplog):
    write_tables(
        folder,
        bar_feed=[
            make_feed_row(5, "AAA", START + 3 * HOUR, "n/a"),
            make_feed_row(6, None, START, "1"),
        ],
    )
    with caplog.at_level(logging.INFO, "barsignals"):
        assert queries.clean_feed_bars(spark, folder).count() == 4
    assert caplog.messages == ["Dropped 2 malformed feed rows."]
