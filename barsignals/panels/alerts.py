"""Alert views: the paginated log, daily counts, episodes and notification queues."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import DAY, utc_date
from barsignals.ingest.tickers import with_ticker_details
from barsignals.marts.alerts import (
    ALERT_COLUMNS,
    ALL_BARS_RULE,
    ALERT_INDICATOR_FAMILIES,
    apply_alert_rules,
)
from barsignals.marts.indicators import with_histogram
from barsignals.operators.ordering import NEWEST_FIRST, with_global_row_number
from barsignals.operators.segments import SegmentedWindow
from barsignals.operators.throttle import throttle
from barsignals.panels.signals import Signals
from barsignals.sources.scratch import materialize_if_large
from barsignals.sources.warehouse import ALERT_KEY


def build_paged_log(signals: Signals, tickers: DataFrame) -> DataFrame:
    """Return all alerts with symbol and price, numbered newest first."""
    alerts = materialize_if_large(signals.priced_alerts())
    numbered = with_global_row_number(
        alerts, [NEWEST_FIRST, "ticker_id", "alert_type"], "position"
    )
    return with_ticker_details(numbered, tickers, "symbol", how="left").selectExpr(
        "position", "ticker_id", "symbol", *ALERT_COLUMNS[1:], "adj_close"
    )


def count_daily_alerts(signals: Signals) -> DataFrame:
    """Count alerts per ticker, UTC date and type, along with the number of bars evaluated that day."""
    daily_counts = (
        signals.alerts_and_bars()
        .groupBy("ticker_id", utc_date("fetched_at").alias("alert_date"), "alert_type")
        .agg(
            F.expr("count(1) AS alerts"),
            F.expr("min(fetched_at) AS first_at"),
            F.expr("max(fetched_at) AS last_at"),
            F.expr("min(metric_value) AS min_metric"),
            F.expr("max(metric_value) AS max_metric"),
        )
    )
    # ALL_BARS_RULE matches every bar, so the maximum count is the number of bars evaluated.
    bar_count = F.max("alerts").over(Window.partitionBy("ticker_id", "alert_date"))
    return (
        daily_counts.withColumn("bars", bar_count)
        .filter(f"alert_type != '{ALL_BARS_RULE.alert_type}'")
        .selectExpr(*daily_counts.columns[:4], "bars", *daily_counts.columns[4:])
    )


def find_alert_episodes(signals: Signals) -> DataFrame:
    """Find each ticker's runs of consecutive valid bars that trigger the same alert type."""

    def with_adjacent_times(df: DataFrame, window: WindowSpec) -> DataFrame:
        adjacent_times = {
            "_before": F.lag("fetched_at").over(window),
            "_after": F.lead("fetched_at").over(window),
        }
        return with_histogram(df, window).withColumns(adjacent_times)

    def with_continuation_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "_continues", F.lag("fetched_at").over(window) == F.expr("_before")
        )

    indicators = signals.along(
        with_adjacent_times, *ALERT_INDICATOR_FAMILIES, before=1, after=1
    )
    alerts = materialize_if_large(
        apply_alert_rules(indicators).selectExpr(
            *ALERT_KEY, "adj_close", "_before", "_after IS NULL AS _newest"
        )
    )
    by_type = SegmentedWindow(
        alerts, ["ticker_id", "alert_type"], ["fetched_at"], before=1
    )
    flagged = by_type.apply(alerts, with_continuation_flag, keep_segment=True)
    return (
        by_type.running(
            flagged, "max", "IF(_continues, NULL, fetched_at)", "started_at"
        )
        .groupBy("ticker_id", "alert_type", "started_at")
        .agg(
            F.expr("max(fetched_at) AS ended_at"),
            F.expr("count(1) AS bars"),
            F.expr("min_by(adj_close, fetched_at) AS start_price"),
            F.expr("max_by(adj_close, fetched_at) AS end_price"),
            F.expr("bool_or(_newest) AS ongoing"),
        )
    )


def get_unsent_alerts(alert_history: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return logged alerts that are pending notification, numbered newest first per ticker."""
    pending = alert_history.filter("NOT notified")
    newest_first = SegmentedWindow(
        pending, ["ticker_id"], ["-unix_micros(triggered_at)", "~alert_id"]
    )
    queued = newest_first.numbered(pending, "position", size="backlog")
    return with_ticker_details(
        queued, tickers, "symbol", how="left", spread_by="alert_id"
    ).selectExpr(
        "alert_id",
        "ticker_id",
        "symbol",
        "alert_type",
        "triggered_at",
        "metric_value",
        "position",
        "backlog",
    )


def throttle_notifications(alerts: DataFrame, silence: timedelta = DAY) -> DataFrame:
    """Return the alerts to send, at least ``silence`` apart for each ticker and alert type."""
    events = alerts.selectExpr(*ALERT_KEY, "metric_value")
    emitted = throttle(events, ["ticker_id", "alert_type"], "fetched_at", silence)
    return emitted.selectExpr(
        "ticker_id",
        "alert_type",
        "fetched_at",
        "sequence",
        "metric_value",
        "suppressed",
    )
