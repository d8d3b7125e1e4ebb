"""Helpers for building small test tables and collecting results."""

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.sources.inputs import SCHEMAS

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


START = at("2026-03-02 14:30")


def make_arrow_table(rows: Iterable[dict], ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, filling missing columns with nulls."""
    fields = [
        field.with_nullable(True) for field in to_arrow_schema(StructType.fromDDL(ddl))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[dict], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def rows_of(result: DataFrame, *order: str) -> list[dict]:
    table = result.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def collect_column(result: DataFrame, column: str, *order: str) -> list:
    return [row[column] for row in rows_of(result, *(order or [column]))]


def write_tables(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each named table in `folder`, with a later mtime than its existing files."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        part_path = table_dir / f"part-{part_number:03d}.parquet"
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), part_path)
        os.utime(part_path, (START.timestamp() + part_number,) * 2)
    return str(folder)


def make_ticker(ticker_id: int, symbol: str, **overrides) -> dict:
    defaults = {
        "company_name": f"{symbol} Corp",
        "exchange": "MAIN",
        "is_active": True,
        "created_at": START,
    }
    return {"ticker_id": ticker_id, "symbol": symbol, **defaults, **overrides}


def make_stored_bar(
    row_id: int, ticker_id: int, fetched_at: datetime, price, **overrides
) -> dict:
    prices = dict.fromkeys(
        ("open", "high", "low", "close", "adj_close"), Decimal(str(price))
    )
    keys = {"id": row_id, "ticker_id": ticker_id, "fetched_at": fetched_at}
    return {
        **keys,
        "ingested_at": fetched_at + HOUR,
        **prices,
        "volume": 100,
        **overrides,
    }


def make_hourly_bars(
    prices: Sequence, volumes: Sequence[int] | None = None, ticker_id: int = 1
) -> list[dict]:
    """Build stored bars for one ticker at hourly intervals."""
    return [
        make_stored_bar(
            ticker_id * 10_000 + index,
            ticker_id,
            START + index * HOUR,
            price,
            volume=volume,
        )
        for index, (price, volume) in enumerate(
            zip(prices, volumes or [100] * len(prices), strict=True)
        )
    ]


def make_feed_row(
    feed_id: int, symbol: str | None, bar_at: datetime, price: str, **overrides
) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    metadata = {
        "feed_id": feed_id,
        "call_id": 1,
        "received_at": at("2026-03-30 15:00"),
        "symbol": symbol,
    }
    return {
        **metadata,
        "datetime": f"{bar_at:%Y-%m-%d %H:%M:%S}",
        **prices,
        "volume": "10",
        **overrides,
    }
