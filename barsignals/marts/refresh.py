"""Incremental refresh of the marts for new and late-arriving bars.

A bar affects its own row and a fixed number of following bars of the same ticker: one for returns,
``LOOKBACK`` for indicators and alerts. Only those rows are recomputed, using the same number of
preceding bars as history. Input bars must be valid and flagged by ``flag_new_bars``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import (
    DAY,
    timestamp_literal,
    interval_start,
    to_micros,
    utc_month,
)
from barsignals.marts.alerts import (
    ALERT_COLUMNS,
    build_alert_facts,
    evaluate,
    apply_alert_rules,
    with_tested_indicators,
)
from barsignals.marts.indicators import INDICATOR_COLUMNS, LOOKBACK, with_indicators
from barsignals.marts.prices import BAR_VALUE_COLUMNS, with_return
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import apply_ticker_window, top_n_per_key
from barsignals.operators.segments import WindowTransform
from barsignals.sources.scratch import materialize, materialize_if_large
from barsignals.sources.table import Table
from barsignals.sources.warehouse import ALERT_KEY, BAR_KEY

_SIGNAL_INPUTS = (*BAR_KEY, "is_new", "adj_close", "volume")


def flag_new_bars(bars: DataFrame, since: datetime) -> DataFrame:
    """Add ``is_new``: whether the bar was ingested at or after ``since``, regardless of its event time."""
    return bars.withColumn("is_new", F.expr("ingested_at") >= timestamp_literal(since))


def get_context_bars(bars: DataFrame, reach: int) -> DataFrame:
    """Return the new bars with ``reach`` bars of the same ticker on either side.

    The result may include extra bars from the same days. A first pass over a few columns counts
    bars per ticker and day to find the affected days. A second pass scans only their time range.
    Long gaps between new bars are excluded.
    """
    days = materialize(_get_affected_days(bars, reach))
    first, last = days.selectExpr(
        "nvl(min(unix_micros(_day)), 0)", "nvl(max(unix_micros(_day)), 0)"
    ).first()
    in_range = bars.filter(
        f"fetched_at BETWEEN timestamp_micros({first}) AND timestamp_micros({last + to_micros(DAY)})"
    )
    # A bar can follow a new bar (1), precede one (-1), or fall within its day's range of new bars (0).
    sides_sql = """CASE WHEN fetched_at BETWEEN _first AND _last THEN array(0)
                    ELSE array(IF(_follows OR fetched_at > _last, 1, NULL),
                               IF(_precedes OR fetched_at < _first, -1, NULL)) END"""
    candidates = (
        join_dimension(
            in_range.withColumn("_day", interval_start("fetched_at", DAY)),
            days,
            ["ticker_id", "_day"],
        )
        .selectExpr("*", f"explode({sides_sql}) AS _side")
        .filter("_side IS NOT NULL")
        .selectExpr(
            *bars.columns,
            "_side",
            "IF(_side = 0, fetched_at, IF(fetched_at > _last, _last, _day)) AS _run",
        )
    )
    nearest_bars = top_n_per_key(
        candidates,
        ["ticker_id", "_run", "_side"],
        ["_side * unix_micros(fetched_at)"],
        reach,
    )
    return nearest_bars.select(*bars.columns).distinct()


def _get_affected_days(bars: DataFrame, reach: int) -> DataFrame:
    """Return each ticker's days that contain a new bar or are within ``reach`` bars of one.

    ``_first`` and ``_last`` are the timestamps of the day's first and last new bar. ``_follows`` and
    ``_precedes`` flag days within ``reach`` bars after or before a new bar.
    """

    def is_near_new_bar(order_by: Column) -> Column:
        frame = (
            Window.partitionBy("ticker_id")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_count = F.coalesce(F.sum("bars").over(frame), F.lit(0))
        return (
            prior_count
            - F.max(
                F.when(F.col("_first").isNotNull(), prior_count + F.col("bars"))
            ).over(frame)
            < reach
        )

    days = bars.groupBy(
        "ticker_id", interval_start("fetched_at", DAY).alias("_day")
    ).agg(
        F.expr("count(1) AS bars"),
        F.expr("min(IF(is_new, fetched_at, NULL)) AS _first"),
        F.expr("max(IF(is_new, fetched_at, NULL)) AS _last"),
    )
    flags = days.withColumns(
        {
            "_follows": is_near_new_bar(F.asc("_day")),
            "_precedes": is_near_new_bar(F.desc("_day")),
        }
    )
    return flags.filter("_first IS NOT NULL OR _follows OR _precedes").drop("bars")


def recompute_affected(
    bars: DataFrame, transform: WindowTransform, reach: int
) -> DataFrame:
    """Evaluate ``transform`` for the new bars and the ``reach`` bars that follow each of them."""

    def transform_affected(context_bars: DataFrame, window: WindowSpec) -> DataFrame:
        is_affected = F.max("is_new").over(window.rowsBetween(-reach, 0))
        return (
            transform(context_bars.withColumn("_affected", is_affected), window)
            .filter("_affected")
            .drop("_affected")
        )

    return apply_ticker_window(
        materialize_if_large(get_context_bars(bars, reach)),
        transform_affected,
        before=reach,
    )


def refresh_prices(mart: Table, bars: DataFrame) -> DataFrame:
    """Rewrite the price mart's month partitions that have a new bar or a changed return.

    Returns one row per month of the mart with its total (``bars``), ``added`` and ``changed`` row counts.
    """
    prices = bars.selectExpr(*BAR_KEY, "is_new", *BAR_VALUE_COLUMNS)
    affected = materialize(recompute_affected(prices, with_return, reach=1))
    existing = mart.read_near(affected).selectExpr(
        *BAR_KEY, "true AS _stored", "daily_return AS _stored_return"
    )
    changes = materialize(
        affected.join(existing, list(BAR_KEY), "left").filter(
            "_stored IS NULL OR daily_return IS DISTINCT FROM _stored_return"
        )
    )
    mart.upsert(changes)
    mart_rows = mart.read().selectExpr("fetched_at", "'held' AS kind")
    upserted_rows = changes.selectExpr(
        "fetched_at", "IF(_stored, 'changed', 'added') AS kind"
    )
    return (
        mart_rows.union(upserted_rows)
        .groupBy(utc_month("fetched_at").alias("month"))
        .agg(
            F.expr("count_if(kind = 'held') AS bars"),
            F.expr("count_if(kind = 'added') AS added"),
            F.expr("count_if(kind = 'changed') AS changed"),
        )
        .selectExpr("*", "added + changed > 0 AS rewritten")
    )


def refresh_indicators(mart: Table, bars: DataFrame) -> DataFrame:
    """Upsert the indicators of all affected bars, and return them."""
    affected = recompute_affected(
        bars.selectExpr(*_SIGNAL_INPUTS), with_indicators, LOOKBACK
    )
    recomputed = materialize(
        affected.selectExpr(*BAR_KEY, "is_new", *INDICATOR_COLUMNS)
    )
    mart.upsert(recomputed)
    return recomputed


def compute_affected_alerts(bars: DataFrame) -> DataFrame:
    """Recompute the alerts of all affected bars. Alerts of other bars are unchanged."""
    affected = recompute_affected(
        bars.selectExpr(*_SIGNAL_INPUTS), with_tested_indicators, LOOKBACK
    )
    return materialize(apply_alert_rules(affected).selectExpr(*ALERT_COLUMNS))


def append_new_alerts(alert_log: Table, alerts: DataFrame, run_number: int) -> None:
    """Append the alerts that are not logged yet. Existing log entries are never updated."""
    alert_log.insert_missing(alerts.withColumn("logged_in_run", F.lit(run_number)))


def get_alert_corrections(bars: DataFrame) -> DataFrame:
    """Return the alerts on existing bars that late-arriving bars have ``raised``, ``retracted`` or ``changed``.

    The first bars of each context range have incomplete history. No new bar precedes them, so
    both evaluations give the same result and they are filtered out.
    """
    context_bars = materialize(
        get_context_bars(bars.selectExpr(*_SIGNAL_INPUTS), LOOKBACK)
    )
    alerts_before = build_alert_facts(context_bars.filter("NOT is_new"))
    alerts_after = apply_alert_rules(evaluate(context_bars).filter("NOT is_new"))
    old_metrics = alerts_before.selectExpr(
        *ALERT_KEY, "true AS _before", "metric_value AS old_metric"
    )
    new_metrics = alerts_after.selectExpr(
        *ALERT_KEY, "true AS _after", "metric_value AS new_metric"
    )
    change_sql = """CASE WHEN _before IS NULL THEN 'raised'
                     WHEN _after IS NULL THEN 'retracted'
                     WHEN old_metric IS DISTINCT FROM new_metric THEN 'changed' END AS change"""
    joined = old_metrics.join(new_metrics, list(ALERT_KEY), "full")
    return joined.selectExpr(*ALERT_KEY, change_sql, "old_metric", "new_metric").filter(
        "change IS NOT NULL"
    )
