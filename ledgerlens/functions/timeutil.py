"""Time buckets and differences. The session time zone is UTC (see session.configure)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value) -> datetime:
    """Parse an as-of parameter. Text without a zone is read as UTC."""
    if isinstance(value, datetime):
        ts = value
    else:
        ts = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an as-of style parameter."""
    return F.lit(as_timestamp(value)).cast("timestamp")


def hour_bucket(c="event_timestamp") -> Column:
    return F.date_trunc("hour", _col(c))


def date_bucket(c="event_timestamp") -> Column:
    return F.to_date(_col(c))


def fractional_days(start, end) -> Column:
    """Days from `start` to `end` as a double, microsecond exact."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(86400e6)


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from `start` to `end`, truncated toward zero, as bigint."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # The remainder takes the dividend's sign, so this truncates toward zero;
    # the division is of an exact multiple and so exact in a double.
    return ((diff - diff % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
