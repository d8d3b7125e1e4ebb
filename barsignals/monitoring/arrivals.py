"""Bar arrival metrics: data freshness, ingest lag and ticker coverage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import (
    DAY,
    HOUR,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from barsignals.ingest.tickers import with_ticker_details
from barsignals.operators.ordering import flag_out_of_order
from barsignals.operators.segments import SegmentedWindow

# Maximum rank error of an approximate quantile, as a fraction of the group's row count.
LAG_RANK_ERROR = 0.001

# Distinct counts use HyperLogLog sketches with 2 ** 14 registers, giving a standard error of 0.8%.
SKETCH_BITS = 14
WEEK_DAYS = 7


def freshness(
    tickers: DataFrame, totals: DataFrame, now: datetime, stale_after: timedelta = DAY
) -> DataFrame:
    """Return each active ticker's last ingest time and its status: ``fresh``, ``stale`` or ``never``."""
    watermarks = totals.selectExpr(
        "ticker_id", "watermark AS last_bar_at", "last_ingested_at"
    )
    status_expr = f"""CASE WHEN age_seconds IS NULL THEN 'never'
                      WHEN age_seconds > {stale_after.total_seconds()} THEN 'stale'
                      ELSE 'fresh' END AS status"""
    return (
        tickers.filter("is_active")
        .join(
            watermarks.withColumn("_now", timestamp_literal(now)), "ticker_id", "left"
        )
        .withColumn("age_seconds", seconds_between("last_ingested_at", "_now"))
        .selectExpr(
            "ticker_id",
            "symbol",
            "last_bar_at",
            "last_ingested_at",
            "age_seconds",
            status_expr,
        )
    )


def build_lag_report(bars: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Compute exact ingest lag quantiles and counts of late and out-of-order bars per ticker.

    Spark's exact percentile holds a group's values in one task's memory. To avoid that, rows are
    ranked by lag and the quantiles are selected by row number.
    """
    lags = bars.select(
        "ticker_id", "id", seconds_between("fetched_at", "ingested_at").alias("lag")
    )
    ranked_lags = SegmentedWindow(lags, ["ticker_id"], ["lag", "id"]).numbered(
        lags, "position", size="size"
    )
    lag_stats = ranked_lags.groupBy("ticker_id").agg(
        F.expr("count(1) AS bars"),
        F.expr("min(lag) AS min_lag"),
        F.expr("min(lag) FILTER (WHERE 100 * position >= 50 * size) AS median_lag"),
        F.expr("min(lag) FILTER (WHERE 100 * position >= 95 * size) AS p95_lag"),
        F.expr("max(lag) AS max_lag"),
        F.expr(f"count_if(lag > {late_after.total_seconds()}) AS late_bars"),
    )
    flagged_bars = flag_out_of_order(bars, "ingested_at", "overtaken")
    out_of_order_counts = flagged_bars.groupBy("ticker_id").agg(
        F.expr("count_if(overtaken) AS out_of_order_bars")
    )
    return lag_stats.join(out_of_order_counts, "ticker_id")


def estimate_lag_quantiles(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Estimate ingest lag quantiles per exchange and ingest date."""
    lag = seconds_between("fetched_at", "ingested_at")
    quantiles = F.percentile_approx(lag, [0.5, 0.95, 0.99], round(1 / LAG_RANK_ERROR))
    return (
        with_ticker_details(bars, tickers, "exchange")
        .groupBy("exchange", utc_date("ingested_at").alias("ingest_date"))
        .agg(F.expr("count(1) AS bars"), quantiles.alias("lags"))
        .selectExpr(
            "exchange",
            "ingest_date",
            "bars",
            "lags[0] AS p50",
            "lags[1] AS p95",
            "lags[2] AS p99",
        )
    )


def estimate_daily_coverage(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers per day and trailing week. Weekly counts merge the daily sketches."""
    daily_sketches = bars.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.expr("count(1) AS day_bars"),
        F.expr(f"hll_sketch_agg(ticker_id, {SKETCH_BITS}) AS tickers"),
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS trade_date"))
        .agg(
            F.expr("max(IF(age = 0, day_bars, NULL)) AS bars"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(tickers), NULL)) AS tickers_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(tickers)) AS tickers_week"),
        )
        .filter("bars IS NOT NULL")
    )
