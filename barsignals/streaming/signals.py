"""Streaming jobs over stored bars. Each bar is expected to appear in the stream only once.

Indicators and alerts handle late bars differently: the mart is corrected, while the alert log is append-only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.clock import HOUR, to_micros, utc_month
from barsignals.ingest.totals import compute_totals
from barsignals.marts.alerts import evaluate, apply_alert_rules
from barsignals.marts.indicators import LOOKBACK, build_indicator_facts
from barsignals.marts.prices import IS_VALID_BAR, filter_valid_bars
from barsignals.marts.refresh import refresh_indicators
from barsignals.operators.ordering import flag_out_of_order, get_latest_bars
from barsignals.sources import schemas
from barsignals.sources.periods import by_month
from barsignals.sources.scratch import materialize, scratch_scope
from barsignals.sources.table import Table
from barsignals.sources.warehouse import ALERT_KEY, BAR_KEY, BAR_TOTALS, Warehouse
from barsignals.streaming.job import StreamJob

_BAR_SCHEMA = f"{schemas.BAR_KEY}, adj_close DECIMAL(12, 4), volume BIGINT"

# Number of slots (commit IDs) reserved per batch, one per arrival hour. Tables record their last
# committed slot, so an interrupted batch can resume with a different step size.
_SLOTS = 2**32


class LiveWatermarks(StreamJob):
    """Maintains ``marks``: each ticker's watermark and totals, so lookups avoid scanning the stored bars."""

    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "watermarks")
        self.marks = self.table("marks", BAR_TOTALS, ("ticker_id",))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_totals(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state when the batch is evaluated, so it must be evaluated exactly once.
        self.marks.upsert(materialize(batch_df), batch_id)


class LiveIndicators(StreamJob):
    """Incrementally updates the warehouse's indicator mart, regardless of how late a bar arrives.

    ``history`` holds the bars processed so far, and ``counts`` holds bar counts per ticker and month.
    A batch reads only the months within lookback range of its bars and rewrites only the files that change.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "indicators")
        self.history = self.table(
            "history", _BAR_SCHEMA, BAR_KEY, by_month("fetched_at")
        )
        self.counts = self.table(
            "counts",
            "ticker_id BIGINT, month STRING, bars BIGINT",
            ("ticker_id", "month"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_bars(stream).selectExpr(*self.history.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy(
            "ticker_id", utc_month("fetched_at").alias("month")
        ).agg(F.expr("count(1) AS bars"))
        if self.history.last_batch() < batch_id:
            if self.history.exists():
                existing_bars = self.history.read(self._months_in_reach(batch_counts))
                bars = batch_df.selectExpr("*", "true AS is_new").union(
                    existing_bars.selectExpr("*", "false")
                )
                refresh_indicators(self.warehouse.indicators, bars)
            else:
                self.warehouse.indicators.upsert(build_indicator_facts(batch_df))
            self.history.append(batch_df, batch_id)
        counts = (
            self.counts.read()
            .union(batch_counts)
            .groupBy(*self.counts.key)
            .agg(F.expr("sum(bars) AS bars"))
        )
        self.counts.overwrite(counts, batch_id)

    def _months_in_reach(self, batch_counts: DataFrame) -> list[str]:
        """Return the month partitions spanned by the new bars, extended on both sides to cover ``LOOKBACK`` bars."""
        month_ranges = batch_counts.groupBy("ticker_id").agg(
            F.expr("min(month) AS first"), F.expr("max(month) AS last")
        )
        monthly_counts = self.counts.read().join(month_ranges, "ticker_id")
        ticker_window = Window.partitionBy("ticker_id").orderBy("month")
        following_window = ticker_window.rowsBetween(1, Window.unboundedFollowing)
        preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        bars_between = F.greatest(
            F.expr("sum(IF(month < first, bars, 0))").over(following_window),
            F.expr("sum(IF(month > last, bars, 0))").over(preceding_window),
            F.lit(0),
        )
        required_months = monthly_counts.withColumn("in_between", bars_between).filter(
            f"in_between < {LOOKBACK}"
        )
        return [
            row.month for row in required_months.select("month").distinct().collect()
        ]


class LiveAlerts(StreamJob):
    """Processes bars in arrival order and appends their alerts to ``log``.

    A bar that arrives after a newer one goes to ``late_bars`` and is excluded from all windows.
    ``recent`` stores each ticker's latest accepted bars between steps.

    File order does not guarantee row order, so each micro-batch must include all pending files.
    With ``files_per_step``, the batch is then split by arrival time into steps of about that size.
    A batch fails if its bars arrived before ones already processed, because the log is append-only.
    """

    def __init__(self, warehouse: Warehouse, files_per_step: int | None = None):
        super().__init__(warehouse, "alerts")
        self.files_per_step = files_per_step
        self.recent = self.table(
            "recent", f"{_BAR_SCHEMA}, ingested_at TIMESTAMP", BAR_KEY
        )
        self.late_bars = self.table("late_bars", self.recent.ddl, BAR_KEY)
        self.log = self.table("log", schemas.ALERT_MART, ALERT_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        metadata_columns = ["_metadata.file_path"] if self.files_per_step else []
        return stream.filter(IS_VALID_BAR).selectExpr(
            *self.recent.columns, *metadata_columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_hour = F.floor(F.unix_micros("ingested_at") / to_micros(HOUR))
        slotted_bars = batch_df.withColumn(
            "slot", arrival_hour + (batch_id * _SLOTS + _SLOTS // 2)
        )
        end_slots = [(batch_id + 1) * _SLOTS - 1]
        if self.files_per_step:
            slotted_bars = materialize(slotted_bars.orderBy("slot"))
            end_slots = self._step_ends(slotted_bars)
        for end_slot in end_slots:
            if self.recent.last_batch() < end_slot:
                pending_bars = _filter_uncommitted(self.recent, slotted_bars).filter(
                    F.col("slot") <= end_slot
                )
                with scratch_scope():
                    self._raise(
                        pending_bars.select(*self.recent.columns, "slot"), end_slot
                    )

    def _step_ends(self, slotted_bars: DataFrame) -> list[int]:
        slot_counts = sorted(slotted_bars.groupBy("slot").count().collect())
        file_count = slotted_bars.select("file_path").distinct().count()
        total_rows = sum(count for _, count in slot_counts)
        end_slot_by_step = {}
        cumulative_rows = 0
        for slot, count in slot_counts:
            end_slot_by_step[
                cumulative_rows * file_count // (total_rows * self.files_per_step)
            ] = slot
            cumulative_rows += count
        return list(end_slot_by_step.values())

    def _raise(self, new_bars: DataFrame, end_slot: int) -> None:
        if self.recent.exists():
            _validate_arrival_order(new_bars, self.recent.read())
        bars = new_bars.unionByName(self.recent.read(), allowMissingColumns=True)
        flagged_bars = materialize(flag_out_of_order(bars, "ingested_at", "is_late"))
        accepted_bars = flagged_bars.filter("NOT is_late")
        self.late_bars.append(
            _filter_uncommitted(self.late_bars, flagged_bars.filter("is_late")),
            end_slot,
        )
        self.log.append(
            apply_alert_rules(_filter_uncommitted(self.log, evaluate(accepted_bars))),
            end_slot,
        )
        self.recent.overwrite(get_latest_bars(accepted_bars, LOOKBACK), end_slot)


def _filter_uncommitted(table: Table, slotted_bars: DataFrame) -> DataFrame:
    return slotted_bars.filter(F.col("slot") > table.last_batch())


def _validate_arrival_order(new_bars: DataFrame, accepted_bars: DataFrame) -> None:
    arrival_key = "struct(ingested_at, fetched_at)"
    earliest_new = new_bars.groupBy("ticker_id").agg(
        F.expr(f"min({arrival_key}) AS earliest")
    )
    latest_accepted = accepted_bars.groupBy("ticker_id").agg(
        F.expr(f"max({arrival_key}) AS latest")
    )
    if (
        violation := earliest_new.join(latest_accepted, "ticker_id")
        .filter("earliest < latest")
        .first()
    ):
        raise ValueError(
            f"Bars of ticker {violation.ticker_id} came out of arrival order, after later ones had raised alerts. "
            "Run the stream into a new warehouse to take them into account."
        )
