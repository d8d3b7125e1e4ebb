"""Dates and times that do not depend on the session's time zone.

Everything is derived from microseconds since the epoch, so a cluster configured for any zone
puts a bar into the same hour, day and month.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular trading hours, Monday to Friday, on the exchange's own clock.
EXCHANGE_TIMEZONE = "America/New_York"
OPENING_TIME = time(9, 30)
CLOSING_TIME = time(16, 0)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """The length of a duration in microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a naive value is taken to be UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return F.lit(as_utc(moment))


def in_range(timestamp: str, start: datetime, end: datetime) -> Column:
    """Whether a timestamp lies from ``start`` up to but excluding ``end``."""
    return (F.expr(timestamp) >= timestamp_literal(start)) & (
        F.expr(timestamp) < timestamp_literal(end)
    )


def shift_timestamp(timestamp: str, duration: timedelta) -> Column:
    """A timestamp moved by elapsed time, regardless of clock changes."""
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})")


def seconds_between(start: str, end: str) -> Column:
    """Elapsed seconds, with their fraction."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def interval_start(
    timestamp: str, length: timedelta, origin: str = "timestamp_micros(0)"
) -> Column:
    """The start of the interval that holds a timestamp, on a grid anchored at ``origin``."""
    at = f"unix_micros({timestamp})"
    return F.expr(
        f"timestamp_micros({at} - pmod({at} - unix_micros({origin}), {to_micros(length)}))"
    )


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date."""
    return F.expr(_micros_to_date(f"unix_micros({timestamp})"))


def utc_month(timestamp: str) -> Column:
    """The UTC month as ``yyyy_MM``."""
    day = _micros_to_date(f"unix_micros({timestamp})")
    return F.expr(f"concat(lpad(year({day}), 4, '0'), '_', lpad(month({day}), 2, '0'))")


def format_month(day: date) -> str:
    """What ``utc_month`` gives for the timestamps of a date."""
    return f"{day.year:04d}_{day.month:02d}"


def month_start(day: date, months_ahead: int = 0) -> date:
    """The first day of a date's month, or of a later month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_ahead, 12)
    return date(year, month + 1, 1)


def exchange_date(timestamp: str) -> Column:
    """The calendar date at the exchange."""
    return F.expr(_micros_to_date(_exchange_micros(timestamp)))


def exchange_wall_clock(timestamp: str) -> Column:
    """The exchange's clock as ``yyyy-MM-dd HH:mm:ss``, with the fraction cut off."""
    local = f"timestampadd(MICROSECOND, {_exchange_micros(timestamp)}, TIMESTAMP_NTZ '1970-01-01')"
    return F.expr(f"left(CAST({local} AS STRING), 19)")


def exchange_second_of_day(timestamp: str) -> Column:
    """Whole seconds since midnight on the exchange's clock."""
    return F.expr(f"pmod({_exchange_micros(timestamp)}, {to_micros(DAY)}) div 1000000")


def in_regular_hours(timestamp: str, *, include_close: bool) -> Column:
    """The plain clock rule for an open market, which knows no holidays.

    With ``include_close`` the whole closing second still counts as open.
    """
    last_second = _second_of_day(CLOSING_TIME) - (0 if include_close else 1)
    on_weekday = F.weekday(exchange_date(timestamp)) < 5
    return on_weekday & exchange_second_of_day(timestamp).between(
        _second_of_day(OPENING_TIME), last_second
    )


def _exchange_micros(timestamp: str) -> str:
    return f"unix_micros(from_utc_timestamp({timestamp}, '{EXCHANGE_TIMEZONE}'))"


def _micros_to_date(at: str) -> str:
    days = f"({at} - pmod({at}, {to_micros(DAY)})) div {to_micros(DAY)}"
    return f"date_from_unix_date(CAST({days} AS INT))"


def _second_of_day(moment: time) -> int:
    return moment.hour * 3600 + moment.minute * 60 + moment.second
