"""Exact moving sums and variances of integers, at a constant cost per row.

Spark recomputes a sliding window frame for every row. Here a moving sum is instead the running
total of the value entering the frame minus the value leaving it, which takes one addition per row
regardless of frame length. With integers that total is exact and never exceeds a single frame's sum.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_DIGIT_BITS = 21


@dataclass(frozen=True)
class MovingSum:
    """A sum of a non-null integer column over the current row and up to ``length - 1`` preceding rows.

    ``term`` is a SQL template applied to each value (``{0}``) before summing; it must map 0 to 0.
    """

    name: str
    column: str
    length: int
    term: str = "{0}"


def with_moving_sums(
    df: DataFrame, window: WindowSpec, sums: Iterable[MovingSum]
) -> DataFrame:
    """Add one column per moving sum."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lag_cols, sum_cols = {}, {}
    for spec in dict.fromkeys(sums):
        lag_name = f"{spec.column}_back_{spec.length}"
        if lag_name not in lag_cols:
            lag_cols[lag_name] = F.expr(f"lag({spec.column}, {spec.length}, 0)").over(
                window
            )
        delta_expr = (
            f"({spec.term.format(spec.column)}) - ({spec.term.format(lag_name)})"
        )
        sum_cols[spec.name] = F.expr(f"sum({delta_expr})").over(cumulative_window)
    # Making the sums non-nullable halves the code Spark generates for expressions that use them.
    non_null_sums = (f"coalesce({name}, 0) AS {name}" for name in sum_cols)
    return (
        df.withColumns(lag_cols)
        .withColumns(sum_cols)
        .selectExpr(*df.columns, *non_null_sums)
    )


@dataclass(frozen=True)
class MovingMoments:
    """SQL expressions for a column's moving mean and variance, built on the columns defined by ``sums``.

    Squaring a large integer overflows, and using doubles loses precision. Values are therefore
    split into base ``2 ** 21`` digits and summed per digit position, which keeps the sums exact.
    Only final results are converted to doubles. Two ``digits`` hold 42 bits; three hold any
    ``bigint``.
    """

    column: str
    length: int
    digits: int = 3

    @property
    def sums(self) -> list[MovingSum]:
        """The moving sums required by the other methods' expressions."""
        digits = self._digits_of("{0}")
        terms = zip(
            self._totals + self._square_totals,
            digits + _square_digits(digits),
            strict=True,
        )
        return [MovingSum(name, self.column, self.length, term) for name, term in terms]

    def total(self) -> str:
        """Return SQL for the sum of the values in the frame."""
        return _digits_to_double(self._totals)

    def excess(self, count: str) -> str:
        """Return SQL for ``count`` times the current value's deviation from the mean of ``count`` values."""
        pairs = zip(self._digits_of(self.column), self._totals, strict=True)
        return _digits_to_double(
            [f"{count} * {digit} - {total}" for digit, total in pairs]
        )

    def spread(self, count: str) -> str:
        """Return SQL for ``count`` times the sample standard deviation of ``count`` values; null if ``count < 2``."""
        pairs = zip(self._square_totals, _square_digits(self._totals), strict=True)
        scatter = _digits_to_double(
            [
                f"{count} * {sum_of_squares} - ({squared_sum})"
                for sum_of_squares, squared_sum in pairs
            ]
        )
        return f"IF({count} > 1, sqrt({scatter} * {count} / ({count} - 1)), NULL)"

    @property
    def _totals(self) -> list[str]:
        return [
            f"{self.column}_{self.length}_digit_{position}"
            for position in range(self.digits)
        ]

    @property
    def _square_totals(self) -> list[str]:
        return [
            f"{self.column}_{self.length}_square_{position}"
            for position in range(2 * self.digits - 1)
        ]

    def _digits_of(self, expr: str) -> list[str]:
        """Split ``expr`` into digits, least significant first; the most significant digit holds the sign."""
        *low_digits, high_digit = (
            f"shiftright({expr}, {_DIGIT_BITS * position})"
            for position in range(self.digits)
        )
        return [
            *(f"({digit} & {2**_DIGIT_BITS - 1})" for digit in low_digits),
            high_digit,
        ]


def _square_digits(digits: Sequence[str]) -> list[str]:
    """Return SQL for the digits of a number's square, using long multiplication without carry propagation."""
    products = [[] for _ in range(2 * len(digits) - 1)]
    for i, digit in enumerate(digits):
        products[2 * i].append(f"{digit} * {digit}")
        for j in range(i + 1, len(digits)):
            products[i + j].append(f"2 * {digit} * {digits[j]}")
    return [" + ".join(terms) for terms in products]


def _digits_to_double(digits: Sequence[str]) -> str:
    """Return SQL combining digits into a double, most significant first so that cancellation precedes any rounding."""
    return reduce(
        lambda acc, digit: f"(({acc}) * {2**_DIGIT_BITS}D + ({digit}))",
        reversed(digits),
    )
