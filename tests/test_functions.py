"""Tests for the parsing, rounding and date/time functions."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from barsignals.functions import clock, fixed_point, parsing
from tests.building import at, collect_column, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def evaluate_expression(spark, inputs, ddl_type, expression) -> dict:
    """Evaluate an expression over the ``given`` column and return a mapping from each input to its result."""
    indexed_rows = ({"row": i, "given": value} for i, value in enumerate(inputs))
    df = make_df(spark, indexed_rows, f"row INT, given {ddl_type}")
    return dict(
        zip(
            inputs,
            collect_column(
                df.select("row", expression.alias("result")), "result", "row"
            ),
            strict=True,
        )
    )


def test_parse_price(spark):
    valid = {
        "128.19000": "128.19",
        " +.5 ": "0.5",
        "5.": "5",
        "1.383100e+02": "138.31",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.0000499999999999999999999999999999999999999": "0",
        "99999999.99994": "99999999.9999",
        "0" * 50 + "7": "7",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    # Synthetic, deliberately malformed numbers.
    malformed = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1,204.50",
        "１２.５",
        "1d",
        "1e",
        "1 2",
        "\t1",
        "1\n",
        "--1",
    ]
    out_of_range = ["99999999.99995", "-1e8", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        malformed + out_of_range
    )
    assert (
        evaluate_expression(spark, expected, "STRING", parsing.parse_price("given"))
        == expected
    )


def test_parse_volume(spark):
    expected = {
        "12.9": 12,
        "-4777.5": -4777,
        "-.9": 0,
        "1.445e+03": 1445,
        "125e-1": 12,
        "0.99999999999999999999999e0": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808": None,
        "1e400": None,
        "22,132": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, expected, "STRING", parsing.parse_volume("given"))
        == expected
    )


def test_parse_timestamp(spark):
    same_instant = [
        "2026-03-30 14:30:00",
        " 2026-03-30T14:30:00Z ",
        "2026-03-30 10:30:00-04:00",
    ]
    # Synthetic, deliberately malformed timestamps.
    malformed = [
        None,
        "2026-02-29 10:00:00",
        "2026-03-30",
        "2026-03-30 24:00:00",
        "2026-03-30 14:30:60",
    ]
    malformed += [
        "2026-3-30 14:30:00",
        "2026-03-30 14:30:00.5",
        "2026-03-30 14:30:00 UTC",
        "now",
    ]
    expected = dict.fromkeys(same_instant, at("2026-03-30 14:30")) | dict.fromkeys(
        malformed
    )
    assert (
        evaluate_expression(spark, expected, "STRING", parsing.parse_timestamp("given"))
        == expected
    )


def test_ties_round_away_from_zero(spark):
    expected = {
        0.5: "0.01",
        1.5: "0.02",
        2.5: "0.03",
        -2.5: "-0.03",
        2.49: "0.02",
        -0.3: "0.0",
    }
    actual = evaluate_expression(
        spark, expected, "DOUBLE", fixed_point.round_scaled_units("given", 2)
    )
    assert {units: repr(value) for units, value in actual.items()} == expected


def test_relative_change_is_exact_on_ties(spark):
    expected = {
        Decimal("2000"): 0.001,
        Decimal("-2000"): -2.001,
        Decimal("2001"): 0.0,
        Decimal("0"): None,
    }
    change = fixed_point.relative_change("2001.0000", "given", 3)
    assert evaluate_expression(spark, expected, "DECIMAL(12, 4)", change) == expected


def test_regular_hours_handle_dst_transition(spark):
    expected = {
        at("2026-03-06 14:29:59"): False,
        at("2026-03-06 14:30"): True,
        at("2026-03-07 15:00"): False,
        at("2026-03-09 13:30"): True,
        at("2026-03-09 20:00:00.5"): True,
        at("2026-03-09 20:00:01"): False,
    }
    assert (
        evaluate_expression(
            spark,
            expected,
            "TIMESTAMP",
            clock.in_regular_hours("given", include_close=True),
        )
        == expected
    )


def test_timestamps_floor_to_period_before_and_after_epoch(spark):
    timestamps = [at("1969-12-31 23:59:59.999999"), at("2026-03-31 23:45")]
    interval_starts = evaluate_expression(
        spark,
        timestamps,
        "TIMESTAMP",
        clock.interval_start("given", timedelta(minutes=15)),
    )
    assert list(interval_starts.values()) == [
        at("1969-12-31 23:45"),
        at("2026-03-31 23:45"),
    ]
    dates = evaluate_expression(spark, timestamps, "TIMESTAMP", clock.utc_date("given"))
    assert list(dates.values()) == [date(1969, 12, 31), date(2026, 3, 31)]
    assert list(
        evaluate_expression(
            spark, timestamps, "TIMESTAMP", clock.utc_month("given")
        ).values()
    ) == ["1969_12", "2026_03"]


def test_month_offset_rolls_over_to_next_year():
    assert clock.format_month(clock.month_start(date(2026, 11, 30), 2)) == "2027_01"
