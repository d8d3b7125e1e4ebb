"""Tests for indicators and alerts against exact rational arithmetic and hand-computed cases."""

from decimal import Decimal, localcontext
from fractions import Fraction
from math import floor
from random import Random
from statistics import mean, variance

import pytest

from barsignals.marts.alerts import build_alert_facts, apply_alert_rules
from barsignals.marts.indicators import build_indicator_facts
from barsignals.marts.prices import create_staging_views
from barsignals.sources import schemas
from tests.building import (
    HOUR,
    START,
    collect_column,
    make_df,
    make_hourly_bars,
    rows_of,
)


def round_half_up(value: Fraction | None, scale: int) -> float | None:
    if value is None:
        return None
    units = floor(abs(value) * 10**scale + Fraction(1, 2))
    return (units if value > 0 else -units) / 10**scale


def exact_stddev(values: list[Fraction]) -> Fraction | None:
    if len(values) < 2:
        return None
    sample_variance = variance(values)
    with localcontext(prec=60):
        return (
            Fraction(
                Decimal(sample_variance.numerator * sample_variance.denominator).sqrt()
            )
            / sample_variance.denominator
        )


def exact_indicators(prices: list[Fraction], volumes: list[Fraction]) -> list[dict]:
    rows = []
    macd_values = []
    changes = []
    returns = []
    for count, price in enumerate(prices, 1):
        price_history = prices[:count]
        volume_window = volumes[:count][-20:]
        macd_values.append(mean(price_history[-12:]) - mean(price_history[-26:]))
        changes.append(price - price_history[-2:][0])
        if count > 1:
            returns.append(
                Fraction(str(round_half_up(price / price_history[-2] - 1, 3)))
            )
        total_gain = sum(max(change, 0) for change in changes[-14:])
        total_abs_change = sum(map(abs, changes[-14:]))
        sma_20 = mean(price_history[-20:])
        price_stddev = exact_stddev(price_history[-20:])
        volume_stddev = exact_stddev(volume_window)
        rows.append(
            {
                "sma_20": round_half_up(sma_20, 4),
                "sma_50": round_half_up(mean(price_history[-50:]), 4),
                "ema_12": round_half_up(mean(price_history[-12:]), 4),
                "ema_26": round_half_up(mean(price_history[-26:]), 4),
                "rsi_14": (
                    round_half_up(100 * total_gain / total_abs_change, 2)
                    if total_abs_change
                    else 100
                ),
                "macd_value": round_half_up(macd_values[-1], 4),
                "macd_signal": round_half_up(mean(macd_values[-9:]), 4),
                "bb_upper": (
                    None
                    if price_stddev is None
                    else round_half_up(sma_20 + 2 * price_stddev, 4)
                ),
                "bb_middle": round_half_up(sma_20, 4),
                "bb_lower": (
                    None
                    if price_stddev is None
                    else round_half_up(sma_20 - 2 * price_stddev, 4)
                ),
                "volume_zscore": (
                    round_half_up(
                        (volume_window[-1] - mean(volume_window)) / volume_stddev, 4
                    )
                    if volume_stddev
                    else None
                ),
                "volatility_20": round_half_up(exact_stddev(returns[-20:]), 6),
            }
        )
    return rows


@pytest.mark.usefixtures("as_if_large")
def test_indicators_match_rational_arithmetic(spark):
    rng = Random(1)
    tick = Decimal("0.0001")
    levels = [(1, 3), (12_300, 1), (2**21 - 2, 1), (5_000_000, 100), (10**12 - 10, 1)]
    histories = [
        [(level + step * rng.randint(0, 4)) * tick for _ in range(260)]
        for level, step in levels
    ]
    # A single price change after 3 or 15 equal prices puts both Bollinger Bands exactly on a rounding tie.
    for base in (Decimal(7), Decimal(551_221)):
        histories += [[base] * 3 + [base + 2 * tick], [base] * 15 + [base + 8 * tick]]
    bars, expected = [], []
    for ticker_id, prices in enumerate(histories):
        volumes = [2**62 * (ticker_id % 2) + rng.choice([-3, 0, 0, 8]) for _ in prices]
        bars += make_hourly_bars(prices, volumes, ticker_id)
        expected += exact_indicators(
            list(map(Fraction, prices)), list(map(Fraction, volumes))
        )
    actual = rows_of(
        build_indicator_facts(make_df(spark, bars, schemas.RAW_PRICES)),
        "ticker_id",
        "fetched_at",
    )
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected


def collect_alerts(spark, prices, volumes=None) -> list[tuple]:
    alerts = build_alert_facts(
        make_df(spark, make_hourly_bars(prices, volumes), schemas.RAW_PRICES)
    )
    return [
        (
            (row["fetched_at"] - START) // HOUR + 1,
            row["alert_type"],
            row["metric_value"],
            row["threshold"],
        )
        for row in rows_of(alerts, "fetched_at", "alert_type")
    ]


def test_flat_price_is_overbought_without_band_breach(spark):
    assert collect_alerts(spark, ["0.1"] * 30) == [
        (bar, "rsi_overbought", 100, 70) for bar in range(1, 31)
    ]


def test_falling_price_is_oversold_from_second_bar(spark):
    assert collect_alerts(spark, [9, 8, 7]) == [
        (1, "rsi_overbought", 100, 70),
        (2, "rsi_oversold", 0, 30),
        (3, "rsi_oversold", 0, 30),
    ]


@pytest.mark.parametrize(
    ("quiet_bars", "spikes"), [(9, []), (10, [(11, "volume_spike", 3.0151, 3)])]
)
def test_volume_spike_requires_at_least_eleven_bars(spark, quiet_bars, spikes):
    alerts = collect_alerts(spark, [5] * (quiet_bars + 1), [100] * quiet_bars + [10**9])
    assert [alert for alert in alerts if alert[1] == "volume_spike"] == spikes


def test_band_breach_has_null_metric_and_threshold(spark):
    assert (6, "bb_lower_breach", None, None) in collect_alerts(
        spark, [5, 5, 5, 5, 5, 4]
    )


def test_macd_crossover_requires_strict_sign_change(spark):
    histogram_pairs = [(None, 1.0), (-1.0, 0.0), (0.0, 1.0), (-1.0, 0.5), (1.0, -0.5)]
    metric_cols = "adj_close rsi_14 volume_zscore bb_upper bb_lower prev_histogram macd_histogram".split()
    rows = (
        {"prev_histogram": previous, "macd_histogram": current}
        for previous, current in histogram_pairs
    )
    alerts = apply_alert_rules(
        make_df(spark, rows, ", ".join(f"{name} DOUBLE" for name in metric_cols))
    )
    assert [
        (row["alert_type"], row["metric_value"], row["threshold"])
        for row in rows_of(alerts, "alert_type")
    ] == [
        ("macd_bearish_cross", -0.5, 0),
        ("macd_bullish_cross", 0.5, 0),
    ]


def test_staging_views_exclude_invalid_bars(spark):
    create_staging_views(
        make_df(
            spark,
            make_hourly_bars([10, 0, 99, 11], [1, 1, None, 1]),
            schemas.RAW_PRICES,
        )
    )
    assert collect_column(spark.table("staged_prices"), "adj_close") == [10, 11]
    assert collect_column(
        spark.table("staged_returns"), "daily_return", "fetched_at"
    ) == [None, 0.1]
