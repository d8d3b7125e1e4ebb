"""Event throttling: emit an event, then suppress its series for a silence period.

Whether an event is emitted depends on which earlier events were, so a window frame cannot express
this. Small series are scanned sequentially.

Large series are never collected into one task. Each event links to the first event eligible after its
silence period, and the emitted events form the chain starting at the first event. A later event with
no incoming link cannot be on that chain. Pointer jumping doubles the link length on each iteration,
pruning candidates until few enough remain to scan sequentially or the chain is complete.
"""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import to_micros
from barsignals.operators.joins import join_dimension
from barsignals.operators.segments import SegmentedWindow
from barsignals.sources.scratch import materialize, materialize_if_large

# Series with more events than this are never collected into a single array.
MAX_SEQUENTIAL_EVENTS = 500_000


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    silence: timedelta,
    max_sequential_events: int = MAX_SEQUENTIAL_EVENTS,
) -> DataFrame:
    """Keep events that occur at least ``silence`` after the last emitted event in their series.

    Adds ``sequence``, a 1-based position, and ``suppressed``, the count of events dropped after each one.
    Keys must be non-null, and timestamps must be unique within a series.
    """
    silence_micros = to_micros(silence)
    if silence_micros <= 0:
        raise ValueError("The silence must be positive.")
    timestamped = materialize(events).selectExpr(
        f"unix_micros({time_column}) AS _at", "*"
    )
    large_series = materialize_if_large(
        _find_large_series(timestamped, keys, max_sequential_events)
    )
    if large_series.isEmpty():
        return _throttle_sequentially(timestamped, keys, silence_micros).drop("_at")
    small, large = (
        join_dimension(timestamped, large_series, keys, how, spread_by="_at")
        for how in ("left_anti", "left_semi")
    )
    emitted = _find_emitted_times(
        large.selectExpr(*keys, "_at"), keys, silence_micros, max_sequential_events
    )
    return (
        _throttle_sequentially(small, keys, silence_micros)
        .unionByName(_count_suppressed(large, emitted, keys, silence_micros))
        .drop("_at")
    )


def _find_large_series(
    events: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    return events.groupBy(*keys).count().filter(f"count > {threshold}")


def _throttle_sequentially(
    events: DataFrame, keys: Sequence[str], silence_micros: int
) -> DataFrame:
    value_columns_sql = ", ".join(
        column for column in events.columns if column not in keys
    )

    @F.arrow_udf("array<int>")
    def find_emitted_indices(series: pa.Array) -> pa.Array:
        indices_per_series = []
        for times in (arrow_times.as_py() for arrow_times in series):
            indices = [0]
            while (
                next_index := bisect_left(
                    times, times[indices[-1]] + silence_micros, indices[-1]
                )
            ) < len(times):
                indices.append(next_index)
            indices_per_series.append(indices)
        return pa.array(indices_per_series, pa.list_(pa.int32()))

    emitted_events_sql = """transform(_passing, (here, nth) -> struct(
        _events[here] AS event,
        nth + 1 AS sequence,
        CAST(coalesce(get(_passing, nth + 1), size(_events)) - here - 1 AS BIGINT) AS suppressed))"""
    return (
        events.groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list(struct({value_columns_sql}))) AS _events")
        )
        .withColumn("_passing", find_emitted_indices("_events._at"))
        .selectExpr(*keys, f"inline({emitted_events_sql})")
        .selectExpr(*keys, "event.*", "sequence", "suppressed")
    )


def _find_emitted_times(
    times: DataFrame,
    keys: Sequence[str],
    silence_micros: int,
    max_sequential_events: int,
) -> DataFrame:
    event_key = [*keys, "_at"]
    emitted = materialize(times.groupBy(*keys).agg(F.expr("min(_at) AS _at")))
    links = materialize(_with_next_eligible_event(times, keys, silence_micros))
    while not links.isEmpty():
        candidates = materialize(
            links.selectExpr(*keys, "_next AS _at").union(emitted).distinct()
        )
        if _find_large_series(candidates, keys, max_sequential_events).isEmpty():
            return materialize(
                _throttle_sequentially(candidates, keys, silence_micros).selectExpr(
                    *event_key
                )
            )
        emitted = materialize(
            emitted.union(emitted.join(links, event_key).selectExpr(*keys, "_next"))
        )
        next_links = links.selectExpr(*keys, "_at AS _next", "_next AS _beyond")
        two_hop_links = join_dimension(
            links.join(candidates, event_key),
            next_links,
            [*keys, "_next"],
            spread_by="_at",
        )
        links = materialize(two_hop_links.selectExpr(*event_key, "_beyond AS _next"))
    return emitted


def _with_next_eligible_event(
    times: DataFrame, keys: Sequence[str], silence_micros: int
) -> DataFrame:
    """Add ``_next``, the first event time at or after each event's silence ends. Drop events without one."""
    # In descending order, the running minimum is the next eligible event. Doubling times keeps sort keys unique.
    events_and_ends = f"stack(2, 2 * _at, _at, 2 * (_at + {silence_micros}) - 1, NULL) AS (_tick, _event)"
    timeline = times.selectExpr("*", events_and_ends)
    linked = SegmentedWindow(timeline, keys, ["-_tick"]).running(
        timeline, "min", "_event", "_next"
    )
    return linked.filter("_event IS NULL AND _next IS NOT NULL").selectExpr(
        *keys, "_at", "_next"
    )


def _count_suppressed(
    events: DataFrame, emitted: DataFrame, keys: Sequence[str], silence_micros: int
) -> DataFrame:
    """Return each emitted event with its sequence number and the count of events it suppresses.

    With time buckets one silence period wide, the suppressing event is in the same or the previous bucket.
    """
    bucket_start = f"_at - pmod(_at, {silence_micros})"
    emitted_by_bucket = (
        emitted.selectExpr(
            "*",
            f"explode(array({bucket_start}, {bucket_start} + {silence_micros})) AS _period",
        )
        .groupBy(*keys, "_period")
        .agg(F.expr("min(_at) AS _earlier"), F.expr("max(_at) AS _later"))
    )
    aggregated = materialize(
        join_dimension(
            events.selectExpr("*", f"{bucket_start} AS _period"),
            emitted_by_bucket,
            [*keys, "_period"],
            spread_by="_at",
        )
        .groupBy(*keys, F.expr("IF(_at >= _later, _later, _earlier) AS _passed"))
        .agg(
            *(
                F.expr(f"min_by({column}, _at) AS {column}")
                for column in events.columns
                if column not in keys
            ),
            F.expr("count(1) - 1 AS suppressed"),
        )
    )
    numbered = SegmentedWindow(aggregated, keys, ["_at"]).numbered(
        aggregated, "sequence"
    )
    return numbered.selectExpr(
        *events.columns, "CAST(sequence AS INT) AS sequence", "suppressed"
    )
