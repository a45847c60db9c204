"""Business dates and as-of timestamps.

Business logic never reads the wall clock: every job takes an ``as_of`` timestamp, so runs are
reproducible and past dates can be backfilled. Business dates are in UTC.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import cache

# Pricing timestamp used when a job is called from Python without ``as_of``.
DEFAULT_AS_OF = datetime(2026, 3, 4, 17, 20, tzinfo=timezone.utc)

# The ledger is refreshed every morning, after the nightly price extract has landed.
REFRESH_TIME = time(5, 45)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    if timestamp is DEFAULT_AS_OF:
        _warn_default_date()
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def get_business_date(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return to_utc(timestamp).date()


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        """Return the range of ``days`` dates up to and including ``last``."""
        return cls(last - timedelta(days=days - 1), last)

    def weeks(self) -> list[DateRange]:
        """Split the range into consecutive ranges of up to seven days."""
        starts = list(self)[::7]
        return [
            DateRange(first, min(first + timedelta(days=6), self.last))
            for first in starts
        ]

    def __iter__(self) -> Iterator[date]:
        if self is DEFAULT_WEEK:
            _warn_default_date()
        for offset in range((self.last - self.first).days + 1):
            yield self.first + timedelta(days=offset)


DEFAULT_WEEK = DateRange.ending(DEFAULT_AS_OF.date(), 7)


@cache
def _warn_default_date() -> None:
    logging.getLogger(__name__).warning(
        "No date was given, so jobs run for %s", DEFAULT_AS_OF
    )
