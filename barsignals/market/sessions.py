"""Trading sessions: market hours and the expected bar schedule.

The calendar has one row per trading day, and both the open and the close fall on that date in
exchange time. Every lookup is therefore an equi-join on the exchange date.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import (
    HOUR,
    exchange_date,
    exchange_wall_clock,
    in_regular_hours,
    timestamp_literal,
    to_micros,
)
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import with_running_total


def is_market_open(calendar: DataFrame, as_of: datetime) -> bool:
    """Return whether ``as_of`` falls within a session, inclusive of the open and close."""
    return not calendar.filter(
        timestamp_literal(as_of).between(F.expr("open_utc"), F.expr("close_utc"))
    ).isEmpty()


def with_session(df: DataFrame, calendar: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a timestamp's ``session_date``, plus ``open_utc`` and ``close_utc`` (null on non-trading days)."""
    dated = df.withColumn("session_date", exchange_date(timestamp_col))
    return join_dimension(
        dated, calendar, "session_date", "left", spread_by=timestamp_col
    )


def flag_market_open_calls(calls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flag whether the market was open for each provider call, by regular hours and by the calendar."""
    return with_session(calls, calendar, "run_at").select(
        "call_id",
        exchange_wall_clock("run_at").alias("local_time"),
        in_regular_hours("run_at", include_close=True).alias("open_by_clock"),
        F.expr(
            "coalesce(run_at BETWEEN open_utc AND close_utc, false) AS open_by_calendar"
        ),
    )


class BarSlots:
    """Expected bar slots, numbered from 1 across all sessions in the calendar.

    A slot starts at the session open or a whole number of intervals later, and ends after one
    interval or at the close. The number of bars expected between two timestamps is the
    difference of their slot numbers.
    """

    def __init__(self, calendar: DataFrame, interval: timedelta = HOUR):
        self._step = to_micros(interval)
        self._first, self._last = calendar.selectExpr(
            "min(session_date)", "max(session_date)"
        ).first()
        n_days = (self._last - self._first).days + 1 if self._first else 0
        date_spine = calendar.sparkSession.range(n_days, numPartitions=1).select(
            F.date_add(F.lit(self._first), F.expr("CAST(id AS INT)")).alias(
                "session_date"
            )
        )
        duration_sql = "unix_micros(close_utc) - unix_micros(open_utc)"
        slot_counts = date_spine.join(calendar, "session_date", "left").selectExpr(
            "session_date AS _day",
            "unix_micros(open_utc) AS _open",
            "unix_micros(close_utc) AS _close",
            f"greatest(({duration_sql} + {self._step - 1}) div {self._step}, 0) AS _slots",
        )
        self._days = with_running_total(slot_counts, ["_day"], "_slots", "_last_slot")

    def starts(self) -> DataFrame:
        """Return one row per ``slot`` with its ``start`` timestamp."""
        slots = self._days.filter("_slots > 0").selectExpr(
            "*", "explode(sequence(1, _slots)) AS _nth"
        )
        return slots.selectExpr(
            "_last_slot - _slots + _nth AS slot",
            f"timestamp_micros(_open + (_nth - 1) * {self._step}) AS start",
        )

    def locate(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add ``slot``, the latest slot starting at or before the timestamp (0 if none).

        Also add ``in_slot``, which is true if the timestamp falls within that slot.
        """
        micros_sql = f"unix_micros({timestamp_col})"
        clamped_date = F.least(
            F.greatest(exchange_date(timestamp_col), F.lit(self._first)),
            F.lit(self._last),
        )
        slots_started_sql = f"IF({micros_sql} >= _open, least(({micros_sql} - _open) div {self._step} + 1, _slots), 0)"
        dated = join_dimension(
            df.withColumn("_day", clamped_date),
            self._days,
            "_day",
            "left",
            spread_by=timestamp_col,
        )
        return dated.selectExpr(
            *df.columns,
            f"coalesce(_last_slot - _slots + {slots_started_sql}, 0) AS slot",
            f"coalesce({micros_sql} >= _open AND {micros_sql} < _close, false) AS in_slot",
        )
