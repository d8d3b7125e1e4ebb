"""Readers for the input tables in a data directory, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsignals.sources import schemas
from barsignals.sources.landing import read_landed, stream_landed

SCHEMAS = {
    "tickers": schemas.TICKERS,
    "ticker_listings": schemas.TICKER_LISTINGS,
    "watchlists": schemas.WATCHLISTS,
    "market_calendar": schemas.MARKET_CALENDAR,
    "raw_prices": schemas.RAW_PRICES,
    "bar_feed": schemas.BAR_FEED,
    "backfill_responses": schemas.BACKFILL_RESPONSES,
    "fetch_calls": schemas.FETCH_CALLS,
    "trades": schemas.TRADES,
    "alert_history": schemas.ALERT_HISTORY,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per table.

    If ``landing`` is set, the bar feed is read from that landing zone's JSON and CSV files instead.
    """

    spark: SparkSession
    folder: str
    landing: str | None = None

    @property
    def tickers(self) -> DataFrame:
        """The instrument dimension."""
        return self.read("tickers")

    @property
    def ticker_listings(self) -> DataFrame:
        """Candidate rows to insert into the instrument dimension."""
        return self.read("ticker_listings")

    @property
    def watchlists(self) -> DataFrame:
        """Comma-separated lists of the symbols to poll."""
        return self.read("watchlists")

    @property
    def market_calendar(self) -> DataFrame:
        """One row per trading day, with its open and close timestamps."""
        return self.read("market_calendar")

    @property
    def raw_prices(self) -> DataFrame:
        """Stored bars, before validation."""
        return self.read("raw_prices")

    @property
    def bar_feed(self) -> DataFrame:
        """Landed provider rows awaiting ingestion."""
        return self.read("bar_feed")

    @property
    def backfill_responses(self) -> DataFrame:
        """Raw responses to manual backfill requests."""
        return self.read("backfill_responses")

    @property
    def fetch_calls(self) -> DataFrame:
        """The provider API call log, one row per attempt."""
        return self.read("fetch_calls")

    @property
    def trades(self) -> DataFrame:
        """Individual trades."""
        return self.read("trades")

    @property
    def alert_history(self) -> DataFrame:
        """The legacy alert log, including notification status."""
        return self.read("alert_history")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if self.landing and name == "bar_feed":
            return read_landed(self.spark, self.landing).drop(
                "landed_on", "file_format"
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's files, oldest first. By default, each micro-batch reads all pending files."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        if self.landing and name == "bar_feed":
            return stream_landed(self.spark, self.landing, **options).drop(
                "landed_on", "file_format"
            )
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )
