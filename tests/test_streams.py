"""Each stream is fed in several batches, stopped in the middle of one and resumed, and must end as defined."""

from operator import itemgetter

import pytest

from barsignals.definitions import build_query_sql
from barsignals.sources.inputs import Inputs
from barsignals.sources.landing import write_to_landing
from barsignals.streaming import queries
from barsignals.streaming.feed import ContinuousIngest
from barsignals.streaming.signals import LiveWatermarks
from tests.building import (
    HOUR,
    START,
    at,
    make_feed_row,
    make_hourly_bars,
    rows_of,
    make_stored_bar,
    make_ticker,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, run_sql
from tests.stopping import stopped_before_changing


@pytest.fixture
def replay(spark, tmp_path, warehouse, awkward_tables, awkward_folder):
    """Land the streamed tables in thirds: the first alone, then the others, with a stop in between."""

    def run(job, stop_at: str, **streamed: list[dict]) -> None:
        static = {
            name: rows for name, rows in awkward_tables.items() if name not in streamed
        }
        folder = write_tables(tmp_path / "data", **static)

        def land(third: int) -> None:
            for name, rows in streamed.items():
                write_tables(
                    folder,
                    **{
                        name: rows[
                            len(rows) * third // 3 : len(rows) * (third + 1) // 3
                        ]
                    },
                )

        def resume():
            return job(spark, folder, warehouse=warehouse.root, files_per_batch=1)

        land(0)
        resume()
        land(1)
        land(2)
        with stopped_before_changing(stop_at):
            resume()
        assert_matches_reference_sql(resume(), job.__name__, awkward_folder)

    return run


def count_matching_rows(name: str, folder: str, condition: str) -> int:
    return run_sql(f"{build_query_sql(name)} WHERE {condition}", folder).num_rows


def test_ingest_in_any_order(replay, awkward_tables):
    replay(queries.stream_ingest_upsert, "applied", bar_feed=awkward_tables["bar_feed"])


def test_ingest_counts_what_it_drops(spark, tmp_path, warehouse):
    feed = [
        make_feed_row(1, "AAA", START, "n/a"),
        *[make_feed_row(2, "NOPE", START, "1")] * 2,
        make_feed_row(3, "AAA", START, "1"),
    ]
    folder = write_tables(
        tmp_path / "data",
        tickers=[make_ticker(1, "AAA")],
        raw_prices=make_hourly_bars([5]),
        bar_feed=feed,
    )
    assert (
        queries.stream_ingest_upsert(spark, folder, warehouse=warehouse.root).count()
        == 1
    )
    dropped = rows_of(ContinuousIngest(warehouse).dropped.read(), "reason")
    assert [tuple(row.values()) for row in dropped] == [
        (0, "malformed", 1),
        (0, "unknown_symbol", 1),
    ]


def test_a_stream_follows_a_landing_area_that_starts_empty(
    spark, tmp_path, warehouse, awkward_folder
):
    feed = Inputs(spark, awkward_folder).bar_feed
    landing = tmp_path / "landing"
    landing.mkdir()

    def resume():
        return queries.stream_feed_health(
            spark, awkward_folder, warehouse=warehouse.root, landing=str(landing)
        )

    assert resume().isEmpty()
    write_to_landing(feed.filter("feed_id < 400"), str(landing), "json")
    resume()
    write_to_landing(feed.filter("feed_id >= 400"), str(landing), "csv")
    assert_matches_reference_sql(resume(), "stream_feed_health", awkward_folder)


def test_the_board_in_any_order(replay, awkward_tables):
    replay(queries.stream_latest_bars, "board", bar_feed=awkward_tables["bar_feed"])


def test_feed_health_with_copies_in_different_batches(replay, awkward_tables):
    replay(queries.stream_feed_health, "figures", bar_feed=awkward_tables["bar_feed"])


@pytest.mark.parametrize("calls_run_backwards", [False, True])
def test_calls_and_rows_whichever_comes_first(
    replay, awkward_tables, calls_run_backwards
):
    calls = sorted(
        awkward_tables["fetch_calls"],
        key=itemgetter("started_at"),
        reverse=calls_run_backwards,
    )
    feed = sorted(awkward_tables["bar_feed"], key=itemgetter("received_at"))
    replay(
        queries.stream_undelivered_calls, "arrivals", fetch_calls=calls, bar_feed=feed
    )


def test_watermarks_in_any_order(replay, awkward_tables):
    replay(queries.stream_watermarks, "marks", raw_prices=awkward_tables["raw_prices"])


def test_a_running_stream_takes_up_new_files(spark, tmp_path, warehouse):
    folder = write_tables(tmp_path / "data", raw_prices=make_hourly_bars([1]))
    job = LiveWatermarks(warehouse)
    running = job.start(Inputs(spark, folder).stream("raw_prices"), every="1 second")
    try:
        running.processAllAvailable()
        # The file is written elsewhere and then linked, so the stream never sees it half-written.
        write_tables(tmp_path / "next", raw_prices=make_hourly_bars([1, 2, 3])[1:])
        (tmp_path / "data/raw_prices.parquet/next.parquet").hardlink_to(
            next(tmp_path.glob("next/*/*"))
        )
        running.processAllAvailable()
    finally:
        running.stop()
    (marks,) = rows_of(job.marks.read())
    assert tuple(marks.values()) == (1, START + 2 * HOUR, 3, START + 3 * HOUR, 10_002)


def test_indicators_in_any_order(replay, awkward_tables):
    replay(
        queries.stream_indicators, "history", raw_prices=awkward_tables["raw_prices"]
    )


def test_a_late_bar_corrects_indicators_across_sparse_months(
    spark, tmp_path, warehouse
):
    sizes = {
        "2025-01": 60,
        "2025-02": 30,
        "2025-04": 48,
        "2025-09": 48,
        "2025-11": 5,
        "2025-12": 60,
    }
    times = [
        at(f"{month}-01") + hour * HOUR
        for month, size in sizes.items()
        for hour in range(size)
    ]
    bars = [make_stored_bar(n, 1, time, 10 + n) for n, time in enumerate(times)]
    folder = write_tables(tmp_path / "data", raw_prices=bars)
    queries.stream_indicators(spark, folder, warehouse=warehouse.root)
    beyond_reach = set(warehouse.indicators.read(["2025_04", "2025_12"]).inputFiles())

    write_tables(folder, raw_prices=[make_stored_bar(999, 1, at("2025-06-15"), 3)])
    mart = queries.stream_indicators(spark, folder, warehouse=warehouse.root)
    assert_matches_reference_sql(mart, "fact_indicators", folder)
    assert beyond_reach < set(mart.inputFiles())


def test_bars_that_should_have_come_earlier_fail_the_alert_stream(
    spark, tmp_path, warehouse
):
    bars = make_hourly_bars([1, 2, 3])
    folder = write_tables(tmp_path / "data", raw_prices=bars[1:])
    queries.stream_alerts(spark, folder, warehouse=warehouse.root)
    write_tables(folder, raw_prices=bars[:1])
    with pytest.raises(Exception, match="out of arrival order"):
        queries.stream_alerts(spark, folder, warehouse=warehouse.root)
