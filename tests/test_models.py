"""Tests for the models: holdout accuracy, look-ahead bias, and handling of edge cases and missing data."""

import logging
import math
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignals import defaults
from barsignals.marts.queries import staged_prices
from barsignals.models import anomalies, forecasts, queries
from barsignals.models.profiles import PROFILE_FEATURES
from barsignals.sources import schemas
from tests.building import (
    at,
    collect_column,
    make_df,
    make_hourly_bars,
    rows_of,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.settings import LARGE_INPUT_SETTINGS

HOLDOUT_SQL = """
    WITH bars AS (
        SELECT *, ln(1 + greatest(volume, 0)) AS level FROM raw_prices WHERE adj_close > 0 AND volume IS NOT NULL
    )
    SELECT ticker_id, fetched_at, CAST(lead(adj_close) OVER history > adj_close AS INTEGER) AS label,
           lead(level) OVER history AS actual, avg(level) OVER (history ROWS 19 PRECEDING) AS baseline
    FROM bars
    WINDOW history AS (PARTITION BY ticker_id ORDER BY fetched_at)
    QUALIFY label IS NOT NULL AND fetched_at >= '2026-03-01'"""
PROFILES_SQL = """
    SELECT ticker_id, avg(least(move, 0.1)) FILTER (move IS NOT NULL) AS mean_move,
           ln(1 + greatest(avg(volume), 0)) AS log_volume, ln(avg(adj_close)) AS log_price
    FROM (SELECT *, abs(adj_close / lag(adj_close) OVER (PARTITION BY ticker_id ORDER BY fetched_at) - 1) AS move
          FROM raw_prices WHERE adj_close > 0 AND volume IS NOT NULL)
    GROUP BY ticker_id HAVING count(*) >= 20"""


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    if request.param == "awkward_folder":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_direction_model_auc_beats_chance(spark, folder, sample_folder, caplog):
    caplog.set_level(logging.INFO, "barsignals")
    forecast = queries.next_bar_direction_model(spark, folder).toArrow()
    assert_same_rows(
        forecast.drop(["p_up"]),
        run_sql(HOLDOUT_SQL, folder).drop(["actual", "baseline"]),
    )
    scored = forecast.to_pandas()
    assert scored.p_up.between(0, 1).all()
    if folder == sample_folder:
        num_positives = scored.label.sum()
        auc = (
            scored.p_up.rank()[scored.label == 1].mean() - (num_positives + 1) / 2
        ) / (len(scored) - num_positives)
        assert auc >= 0.55
        assert caplog.records[-1].args == pytest.approx((auc,), abs=1e-3)


def test_volume_model_beats_moving_average_baseline(
    spark, folder, sample_folder, caplog
):
    caplog.set_level(logging.INFO, "barsignals")
    forecast = queries.volume_forecast_model(spark, folder).toArrow()
    assert_same_rows(
        forecast.drop(["predicted"]),
        run_sql(HOLDOUT_SQL, folder).drop(["label"]),
        {"actual", "baseline"},
    )
    scored = forecast.to_pandas()
    assert np.isfinite(scored.predicted).all()
    if folder == sample_folder:
        mae, baseline_mae = (
            (scored[name] - scored.actual).abs().mean()
            for name in ("predicted", "baseline")
        )
        assert mae <= 0.8 * baseline_mae
        assert caplog.records[-1].args == pytest.approx((mae, baseline_mae))


@pytest.mark.parametrize(
    ("forecast", "estimate"),
    [(forecasts.direction_forecast, "p_up"), (forecasts.volume_forecast, "predicted")],
)
def test_forecasts_have_no_lookahead_bias(spark, awkward_folder, forecast, estimate):
    bars = staged_prices(spark, awkward_folder)
    is_future = F.col("fetched_at") >= at("2026-03-05")
    altered = bars.withColumns(
        {
            name: F.when(is_future, 77).otherwise(F.col(name))
            for name in ("adj_close", "volume")
        }
    )
    before, after = (
        collect_column(
            forecast(df, defaults.HOLDOUT_START).where(~is_future),
            estimate,
            "ticker_id",
            "fetched_at",
        )
        for df in (bars, altered)
    )
    assert before and after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "holdout_from", [at("2026-03-01"), at("2026-03-02 16:00"), at("2026-03-03")]
)
def test_forecasts_handle_empty_or_constant_training_data(
    spark, tmp_path, holdout_from
):
    folder = write_tables(tmp_path, raw_prices=make_hourly_bars([5] * 30))
    probabilities = collect_column(
        queries.next_bar_direction_model(spark, folder, holdout_from=holdout_from),
        "p_up",
    )
    assert probabilities and all(
        0 <= probability <= 0.5 for probability in probabilities
    )
    volumes = collect_column(
        queries.volume_forecast_model(spark, folder, holdout_from=holdout_from),
        "predicted",
    )
    assert volumes == pytest.approx([math.log(101)] * len(probabilities))


def test_clusters_have_low_inertia(spark, folder, sample_folder):
    clustered = queries.ticker_profile_clusters(spark, folder).toArrow()
    assert_same_rows(
        clustered.drop(["cluster"]), run_sql(PROFILES_SQL, folder), PROFILE_FEATURES
    )
    tickers = clustered.to_pandas()
    assert tickers.cluster.between(0, 4).all()
    if folder == sample_folder:
        features = tickers[list(PROFILE_FEATURES)]
        scaled_features = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled_features.groupby(tickers.cluster).mean().to_numpy()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids) ** 2
        ).sum(axis=2)
        assert len(centroids) == 5
        assert (
            squared_distances[np.arange(len(scaled_features)), tickers.cluster].sum()
            <= 0.55 * scaled_features.size
        )
        assert (squared_distances.argmin(axis=1) == tickers.cluster).mean() >= 0.95


def test_clusters_are_independent_of_partitioning(spark, sample_folder, configure):
    expected = collect_column(
        queries.ticker_profile_clusters(spark, sample_folder), "cluster", "ticker_id"
    )
    configure(LARGE_INPUT_SETTINGS)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    assert (
        collect_column(
            queries.ticker_profile_clusters(spark, sample_folder),
            "cluster",
            "ticker_id",
        )
        == expected
    )


def test_identical_tickers_share_a_cluster(spark, tmp_path):
    bars = [
        bar
        for ticker_id in (1, 2, 3)
        for bar in make_hourly_bars([5, 6] * 10, ticker_id=ticker_id)
    ]
    clustered = queries.ticker_profile_clusters(
        spark, write_tables(tmp_path, raw_prices=bars)
    )
    assert collect_column(clustered, "cluster") == [0] * 3


def test_flags_wide_range_on_low_volume_despite_extreme_outlier(spark):
    rng = Random(1)
    bars = make_hourly_bars([100 + index % 2 for index in range(400)])

    def set_range_and_volume(
        bar: dict, range_offset: float, log_volume_offset: float
    ) -> None:
        bar["high"] = bar["low"] + round(Decimal(2 + range_offset), 4)
        bar["volume"] = round(10_000 * math.exp(log_volume_offset))

    for bar in bars:
        activity = rng.uniform(-1, 1)
        set_range_and_volume(bar, activity, activity + rng.uniform(-0.1, 0.1))
    set_range_and_volume(bars[100], 900, 0)
    set_range_and_volume(bars[300], 0.6, -0.6)
    flagged = rows_of(
        anomalies.detect_anomalies(make_df(spark, bars, schemas.RAW_PRICES)),
        "fetched_at",
    )
    assert [(row["fetched_at"], row["missed_by_rules"]) for row in flagged] == [
        (bars[100]["fetched_at"], True),
        (bars[300]["fetched_at"], True),
    ]
    assert flagged[0]["main_measure"] == "log_range"


def test_flags_outliers_with_short_history_or_null_high(spark):
    rng, bars, expected = Random(2), [], []
    for ticker_id, length in enumerate([1, 2, 6, 25, 31, 60]):
        volumes = [rng.randrange(90, 110) for _ in range(length)]
        bars += make_hourly_bars(
            [100 + index % 3 for index in range(length)], volumes, ticker_id
        )
        if length > 2:
            bars[-3] |= {
                "volume": 10**9,
                "high": None if length == 60 else bars[-3]["high"],
            }
            expected.append((ticker_id, bars[-3]["fetched_at"], "log_volume"))
    flagged = rows_of(
        anomalies.detect_anomalies(make_df(spark, bars, schemas.RAW_PRICES)),
        "ticker_id",
    )
    assert [
        (row["ticker_id"], row["fetched_at"], row["main_measure"]) for row in flagged
    ] == expected


def test_anomaly_rate_is_low_and_scores_are_finite(spark, folder):
    scores = collect_column(queries.learned_bar_anomalies(spark, folder), "score")
    assert all(anomalies.SCORE_THRESHOLD < score < math.inf for score in scores)
    assert len(scores) <= 0.1 * staged_prices(spark, folder).count()
