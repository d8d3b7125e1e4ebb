"""Tests comparing the generic operators to brute-force results, with long series segmented and hot keys salted."""

import statistics
from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignals.operators import segments
from barsignals.operators.components import find_connected_components
from barsignals.operators.correlation import (
    build_condensed_edges,
    find_correlated_pairs,
)
from barsignals.operators.joins import join_dimension
from barsignals.operators.moving import MovingMoments, with_moving_sums
from barsignals.operators.ordering import top_n_per_key, with_global_row_number
from barsignals.operators.segments import SEGMENT, SegmentedWindow
from barsignals.operators.smoothing import with_exponential_averages
from barsignals.operators.throttle import throttle
from barsignals.sources.scratch import materialize
from tests.building import START, collect_column, make_df, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")

SERIES_LENGTHS = {"hot": 900, "short": 3, None: 120}


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[dict]]:
    """Generate a series per key, with bursts of rows separated by long gaps. One key is null."""
    rng = Random(1)
    return {
        key: [
            {"key": key, "step": step, "value": rng.randint(1, 50)}
            for step in accumulate(
                rng.choice([1, 1, 1, 2, 40, 10_000]) for _ in range(length)
            )
        ]
        for key, length in SERIES_LENGTHS.items()
    }


@pytest.fixture
def points(spark, series):
    rows = [row for series_rows in series.values() for row in series_rows]
    return make_df(
        spark,
        Random(2).sample(rows, len(rows)),
        "key STRING, step BIGINT, value BIGINT",
    )


def test_splits_hot_series_but_not_short_series(points):
    sizes = rows_of(
        SegmentedWindow(points, ["key"], ["step"])
        .split(points)
        .groupBy("key", SEGMENT)
        .count()
    )
    assert max(row["count"] for row in sizes) == 20
    assert [row["count"] for row in sizes if row["key"] == "short"] == [3]


def test_segments_grow_to_respect_boundary_limit(points, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CUTS", 5)
    segmented = SegmentedWindow(points, ["key"], ["step"]).split(points)
    assert (
        0
        < segmented.filter(f"{SEGMENT} > 0").select("key", SEGMENT).distinct().count()
        <= 5
    )
    assert segmented.count() == sum(SERIES_LENGTHS.values())


def test_window_frames_span_segment_boundaries(points, series):
    def with_frame_steps(df, window):
        return df.withColumn(
            "seen", F.collect_list("step").over(window.rowsBetween(-7, 4))
        )

    windowed = SegmentedWindow(points, ["key"], ["step"], before=7, after=4).apply(
        points, with_frame_steps
    )
    assert collect_column(windowed, "seen", "key", "step") == [
        [row["step"] for row in rows[max(0, index - 7) : index + 5]]
        for rows in series.values()
        for index in range(len(rows))
    ]


def test_sampled_boundaries_give_exact_results_and_balanced_segments(spark, configure):
    configure({segments.SEGMENT_ROWS_SETTING: 20_000})
    df = spark.range(200_000).selectExpr("id % 1 AS key", "id * id AS step", "id")

    def with_lag_and_lead(df, window):
        return df.withColumns(
            {
                "back": F.lag("id", 49).over(window),
                "ahead": F.lead("id", 35).over(window),
            }
        )

    windowed = SegmentedWindow(df, ["key"], ["step"], before=49, after=35).apply(
        df, with_lag_and_lead, keep_segment=True
    )
    counts = windowed.selectExpr(
        "count(1)", "count_if(back = id - 49)", "count_if(ahead = id + 35)"
    ).first()
    assert tuple(counts) == (200_000, 200_000 - 49, 200_000 - 35)
    assert max(collect_column(windowed.groupBy(SEGMENT).count(), "count")) < 25_000


@pytest.mark.parametrize(
    ("how", "combine"), [("sum", None), ("min", min), ("max", max)]
)
def test_running_aggregates_carry_across_segments(points, series, how, combine):
    result = SegmentedWindow(points, ["key"], ["step"]).running(
        points, how, "value", "so_far"
    )
    expected = [
        total
        for rows in series.values()
        for total in accumulate((row["value"] for row in rows), combine)
    ]
    assert collect_column(result, "so_far", "key", "step") == expected


def test_tied_rows_share_their_rank(points, series):
    ranked = rows_of(
        SegmentedWindow(points, ["key"], ["value"]).ranked(points, "rank", size="size"),
        "key",
        "step",
    )
    assert [(row["rank"], row["size"]) for row in ranked] == [
        (1 + sum(other["value"] < row["value"] for other in rows), len(rows))
        for rows in series.values()
        for row in rows
    ]


def test_global_row_numbers_have_no_gaps(points):
    numbered = with_global_row_number(points.fillna(""), ["step", "key"], "position")
    assert collect_column(numbered, "position", "step", "key") == list(
        range(1, sum(SERIES_LENGTHS.values()) + 1)
    )


@pytest.mark.parametrize("early_limit", [1_000, 50])
def test_top_n_per_key_with_and_without_window_group_limit(
    points, series, configure, early_limit
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_limit})
    assert rows_of(
        top_n_per_key(points, ["key"], ["-step"], 100, "place"), "key", "place"
    ) == [
        {**row, "place": rank}
        for rows in series.values()
        for rank, row in enumerate(rows[::-1][:100], 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, points, how):
    labels = make_df(
        spark,
        [{"key": "hot", "label": 1}, {"key": "absent", "label": 2}],
        "key STRING, label INT",
    )
    salted = join_dimension(points, labels, "key", how, spread_by="step")
    assert rows_of(salted, "key", "step") == rows_of(
        points.join(labels, "key", how), "key", "step"
    )


@pytest.mark.parametrize(
    "choices",
    [
        (-1, 0, 1),
        (2**21 - 1, 2**21),
        (2**42 - 1, 2**42 + 1),
        (2**63 - 2, 2**63 - 1),
        (-(2**63), 0, 2**63 - 1),
    ],
)
def test_moving_moments_preserve_precision_across_int64_range(spark, choices):
    values = Random(3).choices(choices, k=60)
    rows = ({"key": 1, "step": step, "x": x} for step, x in enumerate(values))
    df = make_df(spark, rows, "key INT, step INT, x LONG")
    moments = MovingMoments("x", 5)
    count_expr = "least(step + 1, 5)"
    sums = SegmentedWindow(df, ["key"], ["step"], before=4).apply(
        df, lambda segmented, window: with_moving_sums(segmented, window, moments.sums)
    )
    result = sums.selectExpr(
        "step",
        f"{moments.excess(count_expr)} AS excess",
        f"{moments.spread(count_expr)} AS spread",
    )
    first_row, *remaining_rows = rows_of(result, "step")
    assert first_row == {"step": 0, "excess": 0, "spread": None}
    for row in remaining_rows:
        frame_values = values[max(0, row["step"] - 4) : row["step"] + 1]
        assert row["excess"] == pytest.approx(
            len(frame_values) * frame_values[-1] - sum(frame_values), rel=1e-15
        )
        assert row["spread"] == pytest.approx(
            len(frame_values) * statistics.stdev(frame_values), rel=1e-15
        )


def test_exponential_averages_use_full_history(points, series):
    df = points.withColumn("value", F.col("value").cast("double"))
    smoothed = with_exponential_averages(
        df, SegmentedWindow(df, ["key"], ["step"]), "value", [3, 499]
    )
    actual = rows_of(smoothed, "key", "step")
    for period, alpha in ((3, 0.5), (499, 0.004)):
        expected = []
        for series_rows in series.values():
            ema = series_rows[0]["value"]
            for row in series_rows:
                ema += (row["value"] - ema) * alpha
                expected.append(ema)
        assert [row[f"ema_{period}"] for row in actual] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize(
    ("seconds", "longest_walk"),
    [(40, 1_000), (40, 10), (100_000, 10), (100_000, 100), (10**9, 1)],
)
def test_throttle_matches_sequential_reference(points, series, seconds, longest_walk):
    expected = []
    for key in ("hot", "short"):
        emitted = []
        for row in series[key]:
            if emitted and row["step"] < emitted[-1]["step"] + seconds:
                emitted[-1]["suppressed"] += 1
            else:
                emitted.append({**row, "sequence": len(emitted) + 1, "suppressed": 0})
        expected += emitted
    events = points.dropna().withColumn(
        "time", F.timestamp_seconds(F.col("step") + int(START.timestamp()))
    )
    result = throttle(events, ["key"], "time", timedelta(seconds=seconds), longest_walk)
    assert rows_of(result.drop("time"), "key", "step") == expected


def test_connected_components_of_chain_clique_and_star(spark):
    chain = Random(4).sample(range(-50, 50), 100)
    clique = range(100, 108)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *combinations(clique, 2),
        *((300, leaf) for leaf in range(200, 230)),
    ]
    roots = find_connected_components(
        make_df(spark, ({"a": a, "b": b} for a, b in edges), "a LONG, b LONG"), "a", "b"
    )
    expected = {
        node: min(component)
        for component in (chain, clique, [*range(200, 230), 300])
        for node in component
        if node != min(component)
    }
    assert [(row["node"], row["root"]) for row in rows_of(roots, "node")] == sorted(
        expected.items()
    )


@pytest.mark.parametrize("block_series", [4, 1_000])
def test_correlated_pairs_are_independent_of_block_size(spark, block_series):
    rng = Random(5)
    base_signal = [rng.gauss(0, 1) for _ in range(40)]
    histories = {
        series_id: {
            day: base_signal[day] + rng.gauss(0, 0.5)
            for day in rng.sample(range(40), 20 + series_id % 20)
        }
        for series_id in range(30)
    }
    histories[30] = dict.fromkeys(range(40), 0.1)
    histories[32] = {day: 1e9 + value for day, value in enumerate(base_signal)}
    correlations = {}
    for a, b in combinations(histories, 2):
        days = sorted(histories[a].keys() & histories[b].keys())
        left, right = (
            [histories[series_id][day] for day in days] for series_id in (a, b)
        )
        if (
            a % 2 == b % 2
            and len(days) >= 15
            and len(set(left)) > 1
            and len(set(right)) > 1
        ):
            correlations[a, b, len(days)] = np.corrcoef(left, right)[0, 1]
    rows = (
        {"group": str(series_id % 2), "id": series_id, "day": day, "value": value}
        for series_id, history in histories.items()
        for day, value in history.items()
    )
    pairs = find_correlated_pairs(
        make_df(spark, rows, "group STRING, id LONG, day INT, value DOUBLE"),
        0.8,
        15,
        block_series,
    )
    actual = rows_of(pairs)
    expected = {pair: value for pair, value in correlations.items() if value >= 0.8}
    assert 0 < len(actual) == len(expected) < len(correlations)
    assert {
        (row["id_a"], row["id_b"], row["days"]): row["correlation"] for row in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize("block_series", [100, 1_000])
def test_condenses_clique_and_chain_to_few_edges(spark, block_series):
    # The correlation of two sine waves is the cosine of their phase difference: 0.88 at 0.5 rad, 0.54 at 1 rad.
    phases = {series_id: 0.0 for series_id in range(300)} | {
        905: 2.0,
        901: 2.5,
        904: 3.0,
        902: 3.5,
        903: 5.0,
    }
    rows = (
        {
            "group": "all",
            "id": series_id,
            "day": day,
            "value": np.sin(day * np.pi / 10 + phase),
        }
        for series_id, phase in phases.items()
        for day in range(20)
    )
    points = make_df(spark, rows, "group STRING, id LONG, day INT, value DOUBLE")
    graph = materialize(build_condensed_edges(points, 0.8, 15, block_series))
    assert graph.count() <= 4 * len(phases)
    assert collect_column(graph.groupBy("id").sum("links"), "sum(links)", "id") == [
        299
    ] * 300 + [2, 1, 2, 1]
    assert (
        collect_column(find_connected_components(graph, "id", "hub"), "root", "node")
        == [0] * 299 + [901] * 3
    )
