"""Streaming jobs over the bar feed. Results are independent of batch boundaries and read order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import HOUR, interval_start
from barsignals.functions.fixed_point import relative_change
from barsignals.ingest.cleaning import clean_bars, parse_bars
from barsignals.ingest.loads import upsert_bars
from barsignals.ingest.tickers import with_ticker_id
from barsignals.ingest.totals import get_or_refresh_totals
from barsignals.ingest.watermarks import PAST_WATERMARK
from barsignals.marts.prices import BAR_VALUE_COLUMNS, RETURN_DECIMAL_PLACES
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import deduplicate_by_key, get_latest_bars
from barsignals.sources import schemas
from barsignals.sources.periods import by_day, by_month
from barsignals.sources.scratch import materialize, materialize_if_large
from barsignals.sources.warehouse import BAR_KEY, Warehouse
from barsignals.streaming.job import StreamJob


class ContinuousIngest(StreamJob):
    """Upserts incoming bars into the stored price table.

    Watermarks are fixed on the first run. Past the watermark, bars that were stored while still
    incomplete are updated and late bars are inserted. ``dropped`` counts rejected rows per batch.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "ingest")
        self.watermarks = self.table(
            "watermarks", "ticker_id BIGINT, watermark TIMESTAMP", ("ticker_id",)
        )
        self.applied = self.table(
            "applied",
            f"{schemas.BAR_KEY}, feed_id BIGINT",
            BAR_KEY,
            by_month("fetched_at"),
        )
        self.dropped = self.table(
            "dropped", "batch BIGINT, reason STRING, rows BIGINT", ("batch", "reason")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.watermarks.exists():
            self.watermarks.overwrite(get_or_refresh_totals(self.warehouse))
        return stream

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(self._judge(batch_df))
        reject_counts = (
            validated.filter("reason IS NOT NULL")
            .groupBy("reason")
            .agg(F.expr("count(DISTINCT feed_id) AS rows"))
        )
        self.dropped.append(
            reject_counts.withColumn("batch", F.lit(batch_id)), batch_id
        )

        valid_bars = validated.filter("reason IS NULL").drop("reason")
        updates = materialize(self._newer_than_applied(valid_bars))
        if not updates.isEmpty():
            upsert_bars(self.warehouse, updates)
            self.applied.append(updates, batch_id)

    def _judge(self, batch_df: DataFrame) -> DataFrame:
        """Return valid bars past their watermark, plus invalid rows tagged with a rejection ``reason``."""
        active_tickers = (
            self.warehouse.tickers.read()
            .filter("is_active")
            .selectExpr("symbol", "ticker_id")
        )
        watermarks = materialize_if_large(
            active_tickers.join(self.watermarks.read(), "ticker_id", "left")
        )
        reason = "CASE WHEN NOT is_clean THEN 'malformed' WHEN ticker_id IS NULL THEN 'unknown_symbol' END"
        return (
            join_dimension(
                parse_bars(batch_df), watermarks, "symbol", "left", spread_by="feed_id"
            )
            .filter(f"{reason} IS NOT NULL OR {PAST_WATERMARK}")
            .selectExpr(
                *BAR_KEY,
                "feed_id",
                "received_at AS ingested_at",
                *BAR_VALUE_COLUMNS,
                f"{reason} AS reason",
            )
        )

    def _newer_than_applied(self, bars: DataFrame) -> DataFrame:
        max_applied_ids = (
            self.applied.read_near(bars)
            .groupBy(*BAR_KEY)
            .agg(F.expr("max(feed_id) AS applied_id"))
        )
        candidates = deduplicate_by_key(bars, BAR_KEY, "feed_id").join(
            max_applied_ids, list(BAR_KEY), "left"
        )
        return candidates.filter("applied_id IS NULL OR feed_id > applied_id").drop(
            "applied_id"
        )


class PriceBoard(StreamJob):
    """Maintains ``board``: each active ticker's latest price in the feed and its return since the previous bar."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "price_board")
        quote_ddl = "fetched_at TIMESTAMP, received_at TIMESTAMP, close DECIMAL(12, 4), volume BIGINT"
        change_ddl = "prev_close DECIMAL(12, 4), bar_return DOUBLE"
        self.last_two = self.table(
            "last_two", f"ticker_id BIGINT, feed_id BIGINT, {quote_ddl}", BAR_KEY
        )
        self.board = self.table(
            "board",
            f"ticker_id BIGINT, symbol STRING, sector STRING, {quote_ddl}, {change_ddl}",
            ("ticker_id",),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        active_tickers = self.warehouse.tickers.read().filter("is_active")
        new_bars = with_ticker_id(clean_bars(batch_df), active_tickers).selectExpr(
            *self.last_two.columns
        )
        deduplicated = deduplicate_by_key(
            new_bars.unionByName(self.last_two.read()), BAR_KEY, "feed_id"
        )
        self.last_two.overwrite(get_latest_bars(deduplicated, 2), batch_id)

        newest_first = Window.partitionBy("ticker_id").orderBy(F.desc("fetched_at"))
        quotes = (
            self.last_two.read()
            .withColumns(
                {
                    "place": F.row_number().over(newest_first),
                    "prev_close": F.lead("close").over(newest_first),
                }
            )
            .filter("place = 1")
            .withColumn(
                "bar_return",
                relative_change("close", "prev_close", RETURN_DECIMAL_PLACES),
            )
        )
        self.board.overwrite(quotes.join(active_tickers, "ticker_id"), batch_id)


class FeedHealth(StreamJob):
    """Maintains ``figures``: counts of received, duplicate, dropped and clean rows per arrival hour.

    Each batch increments the metrics for its hours. A row or symbol can reappear in any later batch, so
    ``seen`` and ``seen_symbols`` store keys for deduplication; a batch reads only its own time range of them.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "feed_health")
        self.seen = self.table(
            "seen",
            "received_at TIMESTAMP, feed_id BIGINT",
            ("received_at", "feed_id"),
            by_day("received_at"),
        )
        self.seen_symbols = self.table(
            "seen_symbols",
            "hour_start TIMESTAMP, symbol STRING",
            ("hour_start", "symbol"),
            by_day("hour_start"),
        )
        self.figures = self.table(
            "figures",
            """hour_start TIMESTAMP, rows_received BIGINT, rows_repeated BIGINT, rows_dropped BIGINT,
               rows_clean BIGINT, symbols BIGINT, newest_bar_at TIMESTAMP""",
            ("hour_start",),
            by_month("hour_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("hour_start", interval_start("received_at", HOUR))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bar_at = "IF(is_clean, fetched_at, NULL) AS bar_at"
        parsed = parse_bars(batch_df).selectExpr(
            *self.seen.key, *self.seen_symbols.key, bar_at
        )
        seen_keys = self.seen.read_near(batch_df).selectExpr("*", "true AS was_seen")
        distinct_rows = materialize(
            parsed.groupBy(*parsed.columns)
            .count()
            .join(seen_keys, list(self.seen.key), "left")
        )
        batch_symbols = (
            distinct_rows.selectExpr(*self.seen_symbols.key).dropna().distinct()
        )
        new_symbols = materialize_if_large(
            batch_symbols.join(
                self.seen_symbols.read_near(distinct_rows),
                list(self.seen_symbols.key),
                "left_anti",
            )
        )

        row_metrics = distinct_rows.selectExpr(
            "hour_start",
            "count AS rows_received",
            "count - IF(was_seen, 0, 1) AS rows_repeated",
            "IF(was_seen OR bar_at IS NOT NULL, 0, 1) AS rows_dropped",
            "IF(was_seen OR bar_at IS NULL, 0, 1) AS rows_clean",
            "0 AS symbols",
            "bar_at AS newest_bar_at",
        )
        increments = row_metrics.unionByName(
            new_symbols.selectExpr("hour_start", "1 AS symbols"),
            allowMissingColumns=True,
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in row_metrics.drop("hour_start", "newest_bar_at").columns
        )
        hourly_metrics = (
            increments.unionByName(self.figures.read_near(distinct_rows))
            .groupBy("hour_start")
            .agg(*sum_exprs, F.max("newest_bar_at").alias("newest_bar_at"))
        )
        # Write order matters: each table depends on those written after it, so a replay reads them unchanged.
        self.figures.upsert(materialize(hourly_metrics), batch_id)
        self.seen_symbols.append(new_symbols, batch_id)
        self.seen.append(distinct_rows.filter("was_seen IS NULL"), batch_id)
