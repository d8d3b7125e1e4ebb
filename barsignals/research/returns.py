"""Cross-ticker return analysis: correlations and tail quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import utc_month
from barsignals.functions.fixed_point import unrounded_change
from barsignals.ingest.tickers import with_ticker_details
from barsignals.market.resampling import get_last_bar_per_day, with_previous_day
from barsignals.marts.prices import with_previous_close
from barsignals.operators.components import find_connected_components
from barsignals.operators.correlation import (
    build_condensed_edges,
    find_correlated_pairs,
)
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import apply_ticker_window
from barsignals.sources.scratch import materialize

MIN_CORRELATION = 0.8
MIN_SHARED_DAYS = 15

# The threshold applies to the rounded correlation, so a raw value this far below it still qualifies.
_ROUNDING_TOLERANCE = 0.00005

# Maximum rank error of a quantile estimate, as a fraction of the group's row count.
RETURN_RANK_ERROR = 0.0005


def find_correlated_peers(
    bars: DataFrame, tickers: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Return pairs of active tickers in the same industry with strongly correlated daily returns."""
    pairs = find_correlated_pairs(
        _compute_daily_returns(bars, tickers),
        min_correlation - _ROUNDING_TOLERANCE,
        MIN_SHARED_DAYS,
    )
    return pairs.selectExpr(
        "id_a AS ticker_a",
        "id_b AS ticker_b",
        "group AS industry",
        "days",
        "round(correlation, 4) AS correlation",
    )


def find_correlated_groups(
    bars: DataFrame, tickers: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Assign each active ticker to its connected component of correlated peers, labeled by the lowest ticker ID."""
    edges = materialize(
        build_condensed_edges(
            _compute_daily_returns(bars, tickers),
            min_correlation - _ROUNDING_TOLERANCE,
            MIN_SHARED_DAYS,
        )
    )
    members = find_connected_components(edges, "id", "hub").selectExpr(
        "node AS ticker_id", "root AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.expr("count(1) + 1 AS group_size"))
    link_counts = edges.groupBy(F.expr("id AS ticker_id")).agg(
        F.expr("sum(links) AS links")
    )
    ticker_groups = (
        tickers.filter("is_active")
        .join(members, "ticker_id", "left")
        .join(link_counts, "ticker_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "ticker_id"))
    )
    return join_dimension(
        ticker_groups, group_sizes, "group_id", "left", spread_by="ticker_id"
    ).selectExpr(
        "ticker_id",
        "symbol",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )


def estimate_return_quantiles(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of unrounded bar returns per sector and month."""
    lagged_bars = apply_ticker_window(bars, with_previous_close, before=1).filter(
        "previous_close IS NOT NULL"
    )
    bar_return = unrounded_change("adj_close", "previous_close")
    quantiles = F.percentile_approx(
        bar_return, [0.01, 0.5, 0.99], round(1 / RETURN_RANK_ERROR)
    )
    return (
        with_ticker_details(
            lagged_bars, tickers, "coalesce(sector, 'Unknown') AS sector"
        )
        .groupBy("sector", utc_month("fetched_at").alias("month"))
        .agg(F.expr("count(1) AS returns"), quantiles.alias("at"))
        .selectExpr(
            "sector", "month", "returns", "at[0] AS p01", "at[1] AS p50", "at[2] AS p99"
        )
    )


def _compute_daily_returns(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    daily_closes = with_previous_day(get_last_bar_per_day(bars, "adj_close")).filter(
        "previous_close IS NOT NULL"
    )
    eligible_tickers = tickers.filter("is_active AND industry IS NOT NULL")
    return daily_closes.join(eligible_tickers, "ticker_id").select(
        F.expr("industry AS group"),
        F.expr("ticker_id AS id"),
        F.expr("unix_date(trade_date) AS day"),
        unrounded_change("adj_close", "previous_close").alias("value"),
    )
