"""Calendar helpers. Run in a UTC session (``session.ensure_utc``): dates and hours are UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def hour_of(ts: Column | str) -> Column:
    """The UTC hour (0-23) of a timestamp."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts)


def utc_midnight(day: dt.date) -> Column:
    """A timestamp literal for 00:00 UTC of ``day``; comparing against it pushes into scans."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def as_date(value: dt.date | str | None) -> dt.date:
    """Parse a date parameter; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
