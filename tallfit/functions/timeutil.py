"""UTC calendar helpers that do not depend on the session time zone.

Days and hours are computed from epoch seconds, so a job gives the same UTC days
and hourly windows whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``'2026-03-23 00:00:00'``."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def utc_midnight(day: dt.date) -> Column:
    """The instant at which ``day`` begins in UTC."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))
