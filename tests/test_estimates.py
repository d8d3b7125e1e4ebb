"""Tests that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from barsignals.monitoring.arrivals import estimate_daily_coverage
from barsignals.monitoring.load import estimate_frequent_symbols
from barsignals.monitoring.queries import (
    approx_busiest_symbols,
    approx_daily_coverage,
    approx_lag_quantiles,
)
from barsignals.research.queries import approx_return_quantiles
from tests.building import collect_column, rows_of
from tests.comparing import run_sql

LAGS_SQL = """
    SELECT exchange, CAST(ingested_at AS DATE) AS ingest_date,
           list_sort(list((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1e6)) AS exact
    FROM raw_prices JOIN tickers USING (ticker_id)
    GROUP BY ALL ORDER BY 1, 2"""
RETURNS_SQL = """
    SELECT coalesce(sector, 'Unknown') AS sector, strftime(fetched_at, '%Y_%m') AS month,
           list_sort(list((price - earlier) / earlier)) AS exact
    FROM (SELECT *, CAST(adj_close * 10000 AS BIGINT) AS price,
                 lag(price) OVER (PARTITION BY ticker_id ORDER BY fetched_at) AS earlier
          FROM raw_prices WHERE adj_close > 0 AND volume IS NOT NULL)
    JOIN tickers USING (ticker_id)
    WHERE earlier IS NOT NULL
    GROUP BY ALL ORDER BY 1, 2"""
TICKERS_BY_DAY_SQL = """
    SELECT CAST(fetched_at AS DATE) AS day, list(ticker_id) AS ids
    FROM raw_prices WHERE adj_close > 0 AND volume IS NOT NULL
    GROUP BY ALL ORDER BY 1"""


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql", "rank_error"),
    [
        (approx_lag_quantiles, LAGS_SQL, 0.005),
        (approx_return_quantiles, RETURNS_SQL, 0.002),
    ],
    ids=["lags", "returns"],
)
def test_quantiles_are_within_rank_error(spark, folder, job, sql, rank_error):
    result = job(spark, folder)
    key_cols = result.columns[:2]
    count_col = result.columns[2]
    quantile_cols = result.columns[3:]
    for row, group in zip(
        rows_of(result, *key_cols), run_sql(sql, folder).to_pylist(), strict=True
    ):
        exact_values = group.pop("exact")
        assert ({key: row[key] for key in key_cols}, row[count_col]) == (
            group,
            len(exact_values),
        )
        for name in quantile_cols:
            quantile = int(name.removeprefix("p")) / 100
            assert exact_values[0] <= row[name] <= exact_values[-1]
            assert (
                bisect_left(exact_values, row[name])
                <= (quantile + rank_error) * len(exact_values) + 1
            )
            assert (
                bisect_right(exact_values, row[name])
                >= (quantile - rank_error) * len(exact_values) - 1
            )


def test_daily_coverage_is_within_tolerance(spark, folder):
    ids_by_day = {
        row["day"]: row["ids"]
        for row in run_sql(TICKERS_BY_DAY_SQL, folder).to_pylist()
    }
    for row, (day, ids) in zip(
        rows_of(approx_daily_coverage(spark, folder), "trade_date"),
        ids_by_day.items(),
        strict=True,
    ):
        trailing_week_ids = {
            ticker_id
            for offset in range(7)
            for ticker_id in ids_by_day.get(day - timedelta(days=offset), ())
        }
        assert (row["trade_date"], row["bars"]) == (day, len(ids))
        assert row["tickers_day"] == pytest.approx(len(set(ids)), rel=0.05, abs=2)
        assert row["tickers_week"] == pytest.approx(
            len(trailing_week_ids), rel=0.05, abs=2
        )


def test_coverage_when_cardinality_exceeds_sketch_registers(spark):
    bars = spark.range(400_000).selectExpr(
        "id AS ticker_id", "timestamp_seconds(id % 8 * 86400) AS fetched_at"
    )
    expected = [50_000 * min(day, 7) for day in range(1, 9)]
    assert collect_column(
        estimate_daily_coverage(bars), "tickers_week", "trade_date"
    ) == pytest.approx(expected, rel=0.05)


def assert_frequent_symbols(result, symbols: list[str]) -> None:
    exact_counts = Counter(symbols)
    total = len(symbols)
    reported = rows_of(result)
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["symbol"] for row in reported}
    for row in reported:
        assert row["total_trades"] == total
        assert exact_counts[row["symbol"]] >= 0.003 * total
        assert abs(row["est_trades"] - exact_counts[row["symbol"]]) <= 0.001 * total


def test_frequent_symbols_are_within_error_bounds(spark, folder):
    symbols = run_sql("SELECT symbol FROM trades WHERE symbol IS NOT NULL", folder)[
        "symbol"
    ].to_pylist()
    assert_frequent_symbols(approx_busiest_symbols(spark, folder), symbols)


def test_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CAST(IF(id % 5 = 0, -floor(sqrt(pmod(xxhash64(id), 5000))), id) AS STRING) AS symbol"
    trades = spark.range(300_000, numPartitions=6).selectExpr(symbol_expr)
    assert_frequent_symbols(
        estimate_frequent_symbols(trades), collect_column(trades, "symbol")
    )
