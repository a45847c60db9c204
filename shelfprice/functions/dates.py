"""UTC date and time expressions. Epoch arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from shelfprice.clock import REFRESH_TIME, DateRange, to_utc

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_REFRESH_OFFSET_MICROS = (
    REFRESH_TIME.hour * 3_600 + REFRESH_TIME.minute * 60
) * _MICROS_PER_SECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(to_utc(timestamp))


def start_of_day(day: date) -> Column:
    """Return midnight UTC at the start of a date as a literal."""
    return timestamp_literal(datetime.combine(day, time.min))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(86_400)) / 3_600).cast("int")


def is_in_date_range(timestamp: Column, dates: DateRange) -> Column:
    """Check whether a timestamp is in the date range, in a form that allows predicate pushdown."""
    day_after = dates.last + timedelta(days=1)
    return (timestamp >= start_of_day(dates.first)) & (
        timestamp < start_of_day(day_after)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def end_of_day(day: Column | str) -> Column:
    """Return the exclusive end of a date: midnight UTC of the next day."""
    return timestamp_micros(_day_start_micros(day) + _MICROS_PER_DAY)


def refresh_timestamp(day: Column | str) -> Column:
    """Return the timestamp of the morning refresh on a date."""
    return timestamp_micros(_day_start_micros(day) + _REFRESH_OFFSET_MICROS)


def first_refresh_date(arrival: Column | str) -> Column:
    """Return the date of the first morning refresh at or after a row's arrival time."""
    return date_add(
        utc_date(timestamp_micros(unix_micros(arrival) - _REFRESH_OFFSET_MICROS - 1)), 1
    )


def compact_date(text: Column) -> Column:
    """Parse a strict ``yyyyMMdd`` date; return null for other formats or invalid dates."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for other formats or invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def format_erp_date(day: Column | str) -> Column:
    """Format a date in the ERP's ``yyyyMMdd`` format."""
    return date_format(day, "yyyyMMdd")


def shelf_life_hours(expiry_date: Column | str, as_of: Column) -> Column:
    """Return hours until the expiry date ends, for the ledger: truncated, negative once expired."""
    return _micros_to_hours(
        _day_start_micros(expiry_date) + _MICROS_PER_DAY - unix_micros(as_of)
    )


def upload_shelf_life_hours(
    expiry_date: Column | str, upload_ts: Column | str
) -> Column:
    """Return hours from upload to the expiry date's last millisecond: rounded, at least 0."""
    remaining = (
        _day_start_micros(expiry_date)
        + (_MICROS_PER_DAY - 1_000)
        - unix_micros(upload_ts)
    )
    return greatest(_micros_to_hours(remaining + _MICROS_PER_HOUR // 2), lit(0))


def _day_start_micros(day: Column | str) -> Column:
    return unix_date(day).cast("long") * _MICROS_PER_DAY


def _micros_to_hours(micros: Column) -> Column:
    return call_function("div", micros, lit(_MICROS_PER_HOUR))
