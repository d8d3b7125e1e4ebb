"""Date-based table partitioning and time ranges for filtering reads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import as_utc, to_micros, utc_date, utc_month

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Span:
    """An inclusive time range from ``first`` to ``last``, in microseconds since the epoch."""

    first: int
    last: int

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Span":
        """Create a span from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(
            to_micros(as_utc(start) - _EPOCH), to_micros(as_utc(end) - _EPOCH) - 1
        )

    @classmethod
    def of_period(cls, partition_value: str) -> "Span":
        """Create a span covering the month or day identified by a partition value."""
        period = np.datetime64(partition_value.replace("_", "-"))
        start, end = (
            np.array([period, period + 1], "datetime64[us]").astype(np.int64).tolist()
        )
        return cls(start, end - 1)

    def widened(self, before: timedelta, after: timedelta) -> "Span":
        return Span(self.first - to_micros(before), self.last + to_micros(after))

    def overlaps(self, other: "Span") -> bool:
        return self.first <= other.last and other.first <= self.last


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that derives a calendar period from a timestamp column."""

    name: str
    period_of: Callable[[str], Column]
    column: str

    def value(self) -> Column:
        return self.period_of(self.column).cast("string")

    def spans_of(self, df: DataFrame) -> list[Span]:
        """Return the span from the earliest to the latest timestamp for each period in ``df``."""
        epoch_micros = F.unix_micros(self.column)
        bounds = (
            df.filter(epoch_micros.isNotNull())
            .groupBy(self.value())
            .agg(F.min(epoch_micros), F.max(epoch_micros))
        )
        return [Span(first, last) for _, first, last in bounds.collect()]

    def within(self, spans: Sequence[Span]) -> str:
        """Build a SQL filter for ``spans`` on the untransformed column, allowing Parquet predicate pushdown."""
        predicates = (
            f"{self.column} BETWEEN timestamp_micros({span.first}) AND timestamp_micros({span.last})"
            for span in spans
        )
        return " OR ".join(predicates) or "false"


def by_month(column: str) -> Partitioning:
    return Partitioning("month", utc_month, column)


def by_day(column: str) -> Partitioning:
    return Partitioning("day", utc_date, column)
