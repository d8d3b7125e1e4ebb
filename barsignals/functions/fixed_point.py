"""Exact fixed-point arithmetic on prices.

Prices have four decimal places and are mostly whole cents, so means and returns often fall exactly
on a rounding tie, where floating-point error can push the result either way. Prices are
therefore converted to integer ticks before summing. Rounding is half away from zero.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000

_JUST_ABOVE_ONE = math.nextafter(1, 2)


def to_ticks(price: str) -> Column:
    """Convert a decimal price to integer ticks of 0.0001."""
    return F.expr(_ticks_sql(price))


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Divide two integers and round exactly to the nearest integer. Returns null on division by zero."""
    return F.expr(_rounded_quotient_sql(numerator, denominator))


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return ``rounded_quotient`` divided by ``10**scale``."""
    return F.expr(f"{_rounded_quotient_sql(numerator, denominator)} / 1e{scale}")


def round_scaled_units(units: str, scale: int) -> Column:
    """Round a double in units of ``10**-scale``, such as a mean of ticks, and divide it by ``10**scale``.

    In these units a tie ends in .5, which a double represents exactly. ``rint`` rounds half to
    even, so the value is first nudged away from zero by the smallest possible factor. This is
    much faster than Spark's ``round``. Adding 0 normalizes negative zero.
    """
    return F.expr(f"rint(({units}) * {_JUST_ABOVE_ONE}D) / 1e{scale} + 0D")


def relative_change(price: str, base_price: str, scale: int) -> Column:
    """Compute ``price / base_price - 1`` for two decimal prices, rounded exactly to ``scale`` decimal places."""
    scaled_diff = f"({_ticks_sql(price)} - {_ticks_sql(base_price)}) * {10**scale}"
    return rounded_ratio(scaled_diff, _ticks_sql(base_price), scale)


def unrounded_change(price: str, base_price: str) -> Column:
    """Return the double nearest to ``price / base_price - 1``, so equal ratios give equal results."""
    return F.expr(
        f"try_divide({_ticks_sql(price)} - {_ticks_sql(base_price)}, {_ticks_sql(base_price)})"
    )


def price_difference(left: str, right: str) -> Column:
    """Subtract two doubles that hold four-decimal values, avoiding floating-point noise."""
    return F.expr(f"(rint(({left}) * 1e4) - rint(({right}) * 1e4)) / 1e4")


def _ticks_sql(price: str) -> str:
    return f"CAST(({price}) * {TICKS_PER_UNIT} AS BIGINT)"


def _rounded_quotient_sql(numerator: str, denominator: str) -> str:
    rounding_offset = f"IF(({numerator}) < 0, -1, 1) * abs({denominator})"
    return (
        f"((2 * ({numerator}) + {rounding_offset}) div nullif(2 * ({denominator}), 0))"
    )
