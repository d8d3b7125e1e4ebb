"""Order-dependent operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.operators.segments import WindowTransform, SegmentedWindow

NEWEST_FIRST = "-unix_micros(fetched_at)"


def apply_ticker_window(
    bars: DataFrame, transform: WindowTransform, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Apply ``transform(bars, window)`` to each ticker's bars in time order.

    Window frames may include up to ``before`` preceding and ``after`` following bars.
    """
    return SegmentedWindow(
        bars, ["ticker_id"], ["fetched_at"], before=before, after=after
    ).apply(bars, transform)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by``. Tied rows must be exact duplicates."""
    value_columns = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # One aggregate per column keeps the aggregation buffers fixed-width, which avoids a sort.
        latest_values = [
            F.expr(f"max_by({column}, {order_by[0]}) AS {column}")
            for column in value_columns
        ]
        return df.groupBy(*keys).agg(*latest_values)
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "winner.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    place: str = "_place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place`` if given.

    For small limits, Spark applies a window group limit in each task before the shuffle, so hot keys
    do not cause skew. Larger limits do not get this optimization and use a segmented window instead.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*map(F.expr, order_by))
        ranked = df.withColumn(place, F.row_number().over(window))
    else:
        ranked = SegmentedWindow(df, keys, order_by).numbered(df, place)
    return (
        ranked.filter(f"{place} <= {n}")
        .withColumn(place, F.expr(f"CAST({place} AS INT)"))
        .drop("_place")
    )


def get_latest_bars(bars: DataFrame, n: int, place: str = "_place") -> DataFrame:
    """Return the latest ``n`` bars for each ticker."""
    return top_n_per_key(bars, ["ticker_id"], [NEWEST_FIRST], n, place)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive 1-based row number without moving all rows to a single partition."""
    keyed = _with_single_series_key(df, order_by)
    return (
        SegmentedWindow(keyed, ["_series"], order_by)
        .numbered(keyed, output_column)
        .drop("_series")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Add the global cumulative sum of ``value``, including the current row."""
    keyed = _with_single_series_key(df, order_by)
    return (
        SegmentedWindow(keyed, ["_series"], order_by)
        .running(keyed, "sum", value, output_column)
        .drop("_series")
    )


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, existing: DataFrame
) -> DataFrame:
    """Assign consecutive ids sorted by ``order_by``, starting after the maximum id in ``existing``."""
    max_id = existing.selectExpr(f"coalesce(max({id_column}), 0)").scalar()
    return with_global_row_number(df, order_by, id_column).withColumn(
        id_column, F.expr(id_column) + max_id
    )


def flag_out_of_order(
    bars: DataFrame, arrival_column: str, output_column: str
) -> DataFrame:
    """Flag each bar for which a later bar of the same ticker arrived strictly earlier."""
    newest_first = SegmentedWindow(bars, ["ticker_id"], [NEWEST_FIRST])
    with_first_arrival = newest_first.running(
        bars, "min", arrival_column, "_first_arrival"
    )
    return with_first_arrival.selectExpr(
        *bars.columns, f"_first_arrival < {arrival_column} AS {output_column}"
    )


def asof_join_bars(
    events: DataFrame, bars: DataFrame, event_time: Column, tiebreak: str
) -> DataFrame:
    """Join each event to its ticker's latest bar starting at or before ``event_time``, as the struct ``bar``.

    Events and bars are unioned into one ordered series, so the cost is linear in both inputs.
    ``tiebreak`` is a non-null integer column that lets simultaneous events be split across segments.
    """
    value_columns_sql = ", ".join(
        column for column in bars.columns if column not in ("ticker_id", "fetched_at")
    )
    bar_structs = bars.selectExpr(
        "ticker_id",
        "fetched_at AS _at",
        f"struct(fetched_at, {value_columns_sql}) AS _bar",
    )
    timeline = bar_structs.unionByName(
        events.withColumn("_at", event_time), allowMissingColumns=True
    )
    # Bars have a null tiebreak, so they sort before events with the same timestamp.
    matched = SegmentedWindow(timeline, ["ticker_id"], ["_at", tiebreak]).running(
        timeline, "max", "_bar", "bar"
    )
    return matched.filter(f"{tiebreak} IS NOT NULL").selectExpr(*events.columns, "bar")


def _with_single_series_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # A literal key would be constant-folded, turning joins on it into nested loop joins.
    return df.selectExpr("*", f"({order_by[0]}) IS NULL AS _series")
