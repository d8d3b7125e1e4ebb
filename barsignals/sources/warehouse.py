"""Warehouse table definitions: paths, schemas, keys and partitioning."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.sources import schemas
from barsignals.sources.inputs import Inputs
from barsignals.sources.periods import by_month
from barsignals.sources.scratch import new_shared_folder
from barsignals.sources.table import Table

BAR_KEY = ("ticker_id", "fetched_at")
ALERT_KEY = (*BAR_KEY, "alert_type")

BAR_TOTALS = """
    ticker_id BIGINT, watermark TIMESTAMP, stored_bars BIGINT, last_ingested_at TIMESTAMP, highest_id BIGINT"""
_RUN_LEDGER = """
    run_at TIMESTAMP, ticker_id BIGINT, watermark_was TIMESTAMP, outputsize INT, rows_upserted BIGINT,
    stored_bars BIGINT, watermark TIMESTAMP, last_ingested_at TIMESTAMP, freshness STRING"""
_INGEST_LOG = """
    run_at TIMESTAMP, symbol STRING, ticker_id BIGINT, status STRING, watermark_was TIMESTAMP,
    rows_dropped BIGINT, rows_upserted BIGINT, new_high_ts TIMESTAMP"""
_ALERT_LOG = f"{schemas.ALERT_MART}, logged_in_run INT"
_FEED_REJECTS = f"{schemas.BAR_FEED}, reason STRING, bad_columns STRING"
_LISTING_REJECTS = f"{schemas.TICKER_LISTINGS}, reason STRING"
_BACKFILL_PROBLEMS = (
    "response_id BIGINT, symbol STRING, problem STRING, error_message STRING"
)
_TEST_RESULTS = (
    "model STRING, test STRING, rows_checked BIGINT, failures BIGINT, passed BOOLEAN"
)
_VIOLATIONS = "model STRING, test STRING, record STRING"


class Warehouse:
    """The tables under a root directory, organized into raw, mart and audit layers.

    Transforms write only to ``mart`` and are its only writers, so a faulty transform
    can always be rerun from intact raw data. ``audit`` holds logs and quarantined rows. The
    raw and mart paths can be overridden, for example to use different storage.

    If ``root`` is omitted, an empty warehouse is created in the cluster's shared checkpoint
    directory, which is useful for trial runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        raw: str | None = None,
        mart: str | None = None,
    ):
        self.spark = spark
        self.root = root or new_shared_folder(spark, "warehouse")
        raw = raw or f"{self.root}/raw"
        mart = mart or f"{self.root}/mart"
        audit = f"{self.root}/audit"
        monthly = by_month("fetched_at")

        self.tickers = Table(
            spark, f"{raw}/dim_tickers", schemas.TICKERS, ("ticker_id",)
        )
        self.stored_bars = Table(
            spark, f"{raw}/stg_prices", schemas.RAW_PRICES, BAR_KEY, monthly
        )
        self.bar_totals = Table(spark, f"{raw}/bar_totals", BAR_TOTALS, ("ticker_id",))
        self.alert_history = Table(
            spark, f"{raw}/alert_history", schemas.ALERT_HISTORY, ("alert_id",)
        )

        self.prices = Table(
            spark, f"{mart}/fact_prices", schemas.PRICE_MART, BAR_KEY, monthly
        )
        self.indicators = Table(
            spark, f"{mart}/fact_indicators", schemas.INDICATOR_MART, BAR_KEY, monthly
        )
        self.alerts = Table(
            spark, f"{mart}/fact_alerts", schemas.ALERT_MART, ALERT_KEY, monthly
        )
        self.alert_log = Table(
            spark, f"{mart}/alert_log", _ALERT_LOG, ALERT_KEY, monthly
        )

        self.ingest_log = Table(
            spark, f"{audit}/ingest_log", _INGEST_LOG, ("run_at", "symbol")
        )
        self.run_ledger = Table(
            spark,
            f"{audit}/run_ledger",
            _RUN_LEDGER,
            ("run_at", "ticker_id"),
            by_month("run_at"),
        )
        self.outbox = Table(
            spark, f"{audit}/outbox", schemas.ALERT_HISTORY, ("alert_id",)
        )
        self.feed_rejects = Table(
            spark, f"{audit}/feed_rejects", _FEED_REJECTS, ("feed_id",)
        )
        self.listing_rejects = Table(
            spark, f"{audit}/listing_rejects", _LISTING_REJECTS, ("listing_id",)
        )
        self.backfill_problems = Table(
            spark, f"{audit}/backfill_problems", _BACKFILL_PROBLEMS, ("response_id",)
        )
        self.load_rejects = Table(
            spark, f"{audit}/load_rejects", _VIOLATIONS, ("model", "test", "record")
        )
        self.test_results = Table(
            spark, f"{audit}/test_results", _TEST_RESULTS, ("model", "test")
        )
        self.test_failures = Table(
            spark, f"{audit}/test_failures", _VIOLATIONS, ("model", "test", "record")
        )

    @classmethod
    def starting_from(
        cls, inputs: Inputs, root: str | None = None, **layer_paths: str | None
    ) -> "Warehouse":
        """Return a warehouse, initializing its raw ticker and bar tables from ``inputs`` if they do not exist."""
        warehouse = cls(inputs.spark, root, **layer_paths)
        warehouse.tickers.create(adopt=inputs.path("tickers"))
        warehouse.stored_bars.create(adopt=inputs.path("raw_prices"))
        return warehouse

    def has_marts(self) -> bool:
        return all(
            mart.exists() for mart in (self.prices, self.indicators, self.alerts)
        )

    def create_views(self) -> None:
        """Register a snapshot of each existing table as a temporary view named after its directory."""
        for table in vars(self).values():
            if isinstance(table, Table) and table.exists():
                table.read().createOrReplaceTempView(table.path.rpartition("/")[2])


def read_current_tickers(inputs: Inputs, root: str | None) -> DataFrame:
    """Read the tickers from the warehouse at ``root``, falling back to ``inputs``. Nothing is written."""
    return _read_table_or_input(
        root and Warehouse(inputs.spark, root).tickers, inputs, "tickers"
    )


def read_current_bars(inputs: Inputs, root: str | None) -> DataFrame:
    """Read the stored bars, with the same fallback as ``read_current_tickers``."""
    return _read_table_or_input(
        root and Warehouse(inputs.spark, root).stored_bars, inputs, "raw_prices"
    )


def read_current_alert_history(inputs: Inputs, root: str | None) -> DataFrame:
    """Read the alert history, with the same fallback as ``read_current_tickers``."""
    return _read_table_or_input(
        root and Warehouse(inputs.spark, root).alert_history, inputs, "alert_history"
    )


def _read_table_or_input(
    table: Table | None, inputs: Inputs, input_name: str
) -> DataFrame:
    return table.read() if table and table.exists() else inputs.read(input_name)
