"""Helpers for comparing a job's result with its reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.definitions import build_query_sql
from barsignals.sources.inputs import SCHEMAS
from tests.building import make_arrow_table

# Unrounded results depend on summation order, so they need a tolerance. Other doubles below 1e9 must match exactly.
UNROUNDED_COLUMNS = {
    "alert_forward_returns": {"mean_return"},
    "ema_approximation_error": {"mean_error", "max_error"},
    "sector_breadth": {"mean_rsi"},
    "signal_backtest": {"position_return", "max_drawdown"},
    "trades_against_bars": {"vwap"},
    "true_ema_macd": {"ema_12", "ema_26", "macd_value", "macd_signal"},
    "watchlist_performance": {"growth", "value", "share_of_peak"},
}


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run SQL in DuckDB against the tables in `folder`, treating missing tables as empty."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, ddl in SCHEMAS.items():
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
            else:
                connection.register(name, make_arrow_table([], ddl))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, unrounded_columns=()
) -> None:
    """Assert that column names, types and values match, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in unrounded_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in unrounded_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatches = [
                (left, right)
                for left, right in row_pairs
                if not _values_equal(left[name], right[name])
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} rows differ in {name}, such as {mismatches[0]}"


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, folder: Path | str
) -> None:
    """Assert that `result` matches the named reference query run against the tables in `folder`."""
    assert_same_rows(
        result.toArrow(),
        run_sql(build_query_sql(query_name), folder),
        UNROUNDED_COLUMNS.get(query_name, ()),
    )


def _values_equal(actual: object, expected: object) -> bool:
    # At 1e9 and above, a double cannot reliably hold six decimal places, so neither side is exact.
    if (
        isinstance(actual, float)
        and isinstance(expected, float)
        and abs(expected) >= 1e9
    ):
        return math.isclose(actual, expected, rel_tol=1e-14)
    return actual == expected
