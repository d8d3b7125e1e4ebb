"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from barsignals.cli import discover_jobs
from barsignals.marts.alerts import build_alert_facts
from barsignals.marts.queries import staged_prices
from barsignals.operators.joins import join_dimension
from barsignals.operators.segments import SEGMENT, SEGMENT_ROWS_SETTING, SegmentedWindow
from barsignals.plans.cycle import rebuild_marts
from barsignals.quality.suites import build_stored_bar_suite
from barsignals.sources.inputs import Inputs
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import Warehouse

# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
MAX_JIT_METHOD_BYTES = 8_000


def test_alerts_read_four_columns_with_one_shuffle_and_one_sort(
    spark, sample_folder, configure, plan_of
):
    configure({SEGMENT_ROWS_SETTING: 1_000, "spark.sql.maxMetadataStringLength": 500})
    plan = plan_of(build_alert_facts(staged_prices(spark, sample_folder)))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(ticker_id#\w+, _segment", plan))
        == plan.count("- Exchange")
        == 1
    )
    assert plan.count("- Sort") == 1
    assert "GreaterThan(adj_close" in plan
    assert (
        "struct<ticker_id:bigint,fetched_at:timestamp,adj_close:decimal(12,4),volume:bigint>"
        in plan
    )


def test_hot_ticker_is_split_by_default_only_for_large_inputs(spark):
    bars = spark.range(1_200_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS ticker_id", "xxhash64(id) AS fetched_at"
    )
    assert not SegmentedWindow(
        materialize(bars.limit(50_000)), ["ticker_id"], ["fetched_at"]
    ).any_cut
    large_df = materialize(bars)
    sizes = (
        SegmentedWindow(large_df, ["ticker_id"], ["fetched_at"])
        .split(large_df)
        .groupBy("ticker_id", SEGMENT)
        .count()
    )
    assert sizes.selectExpr("max(count)").first()[0] < 30_000


@pytest.mark.parametrize(
    "name", ["market_overview", "newest_bars_window", "top_movers"]
)
def test_window_group_limit_applies_before_shuffle(spark, sample_folder, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(discover_jobs()[name](spark, sample_folder)),
    )


def test_dimension_is_broadcast_only_within_threshold(
    spark, sample_folder, configure, plan_of
):
    inputs = Inputs(spark, sample_folder)
    assert "BroadcastHashJoin" in plan_of(
        join_dimension(inputs.raw_prices, inputs.tickers, "ticker_id")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    plan = plan_of(join_dimension(inputs.raw_prices, inputs.tickers, "ticker_id"))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(ticker_id#\w+, _salt", plan)


def test_month_filter_is_pushed_down_to_source_bars(
    spark, sample_folder, configure, plan_of
):
    configure({"spark.sql.maxMetadataStringLength": 500})
    stored_bars = Warehouse.starting_from(Inputs(spark, sample_folder)).stored_bars
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at",
        plan_of(stored_bars.read(["2026_02"])),
    )


def test_rebuild_shuffles_bars_by_ticker_once(
    spark, sample_folder, monkeypatch, plan_of
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rebuild_marts(Warehouse.starting_from(Inputs(spark, sample_folder)))
    assert "".join(plans).count("hashpartitioning(ticker_id") == 1


def test_rejected_rows_are_removed_by_key(spark, sample_folder, plan_of):
    inputs = Inputs(spark, sample_folder)
    suite = build_stored_bar_suite(inputs.raw_prices, inputs.tickers)
    plan = plan_of(suite.passing([rule.name for rule in suite.rules]))
    assert not re.search(r"(Join|Aggregate|Exchange).*adj_close", plan)


def test_exponential_averages_combine_segments_in_one_pass(
    spark, sample_folder, configure, plan_of
):
    configure({SEGMENT_ROWS_SETTING: 100})
    assert "collect_list" not in plan_of(
        discover_jobs()["true_ema_macd"](spark, sample_folder)
    )
