"""Calendar periods in UTC, computed from epoch arithmetic.

``date_trunc`` follows the session time zone; these helpers do not, so a
"UTC day" stays a UTC day whatever the cluster is configured with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_literal(ts: dt.datetime | str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(ts.timestamp()))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def _date_start(day: Column) -> Column:
    """00:00:00 UTC of a DATE."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_day_start(ts: Column) -> Column:
    """00:00:00 UTC of the day of ``ts``."""
    return _date_start(utc_date(ts))


def utc_week_start(ts: Column) -> Column:
    """00:00:00 UTC of the Monday on or before the UTC date of ``ts``."""
    return _date_start(F.trunc(utc_date(ts), "week"))


def utc_month_start(ts: Column) -> Column:
    """00:00:00 UTC of the first day of the UTC month of ``ts``."""
    return _date_start(F.trunc(utc_date(ts), "month"))


PERIODS = {"day": utc_day_start, "week": utc_week_start, "month": utc_month_start}


def period_start(ts: Column, grain: str) -> Column:
    """Start of the ``grain`` ('day', 'week' or 'month') holding ``ts``."""
    try:
        return PERIODS[grain](ts)
    except KeyError:
        raise ValueError(f"grain must be one of {sorted(PERIODS)}, got {grain!r}") from None
