"""Time expressions: local wall-clock conversion and calendar labels."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(col: Column | str, zone: str = "UTC") -> Column:
    """An instant as local wall-clock time in ``zone``, whole seconds, ``timestamp_ntz``.

    The instant is first read as wall-clock time of the session zone, then moved
    from the session zone to ``zone``, so the result does not depend on the
    session setting.  Nulls stay null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("second", F.convert_timezone(None, F.lit(zone), c)).cast("timestamp_ntz")


def local_date(col: Column | str, zone: str = "UTC") -> Column:
    return F.to_date(local_time(col, zone))


def year_str(col: Column | str) -> Column:
    return F.date_format(col, "yyyy")


def month_str(col: Column | str) -> Column:
    return F.date_format(col, "MM")


def year_month(col: Column | str) -> Column:
    return F.date_format(col, "yyyy-MM")


def wall_clock(dt: datetime) -> Column:
    """A local wall-clock time as a ``timestamp_ntz`` literal, whatever the session or process zone."""
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_instant(dt: datetime) -> Column:
    """A datetime (naive ones read as UTC) as a ``timestamp`` instant literal."""
    aware = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    micros = calendar.timegm(aware.utctimetuple()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))


def midnight(col: Column | str) -> Column:
    """A date read as midnight local time (``timestamp_ntz``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")
