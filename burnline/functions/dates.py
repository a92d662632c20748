"""Local-day arithmetic. Stored timestamps hold UTC wall time; days are local calendar days."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnline import params


def local_date(ts_utc: Column, tz: str = params.LOCAL_TZ) -> Column:
    """Local calendar date of a UTC wall-time timestamp.

    A point exactly at local midnight belongs to the day that starts then, so days last 23, 24
    or 25 hours across daylight-saving changes.
    """
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), ts_utc.cast("timestamp_ntz")))


def local_midnight_ms(date_col: Column, tz: str = params.LOCAL_TZ) -> Column:
    """Epoch milliseconds of the local midnight that starts ``date_col``."""
    return F.unix_millis(
        F.make_timestamp(
            F.year(date_col),
            F.month(date_col),
            F.dayofmonth(date_col),
            F.lit(0),
            F.lit(0),
            F.lit(0),
            F.lit(tz),
        )
    )


def day_bounds(date_col: Column, tz: str = params.LOCAL_TZ) -> tuple[Column, Column]:
    """(start_ms, end_ms) of a local day: this midnight and the next one."""
    return local_midnight_ms(date_col, tz), local_midnight_ms(F.date_add(date_col, 1), tz)


def date_spine(start: Column, end: Column) -> Column:
    """Array of every date from ``start`` to ``end``, both included; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def lookback_window(today: dt.date, days: int = params.LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """The ``days`` full local days before ``today``; today itself is excluded."""
    if days < 1:
        raise ValueError("the lookback needs at least one day")
    return today - dt.timedelta(days=days), today - dt.timedelta(days=1)


def check_range(start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range given as two required ends."""
    if start is None or end is None:
        raise ValueError("a date range needs both a start and an end")
    if start > end:
        raise ValueError(f"the range starts after it ends: {start} > {end}")
    return start, end


def local_time_utc(day: dt.date, hour: int, tz: str = params.LOCAL_TZ) -> dt.datetime:
    """UTC wall time of a full local hour."""
    local = dt.datetime.combine(day, dt.time(hour), tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.UTC).replace(tzinfo=None)
