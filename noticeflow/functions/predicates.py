"""Row predicates of the feeds.

Day ranges are written so that the Parquet scan can skip data: besides the exact test on the
local calendar date, each range adds a plain comparison of the raw UTC timestamp with two
constants (the UTC instants of the local midnights, widened by a day to be safe across any zone
offset).  Catalyst pushes that comparison into the scan; the exact test keeps the answer right
across daylight-saving changes.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticeflow.functions.columns import UTC_NAMES, _c, local_date, ntz

_SLACK = dt.timedelta(days=1)


def as_of_date(as_of: dt.datetime, tz: str) -> dt.date:
    """Calendar date in ``tz`` of the naive UTC instant ``as_of``."""
    if tz in UTC_NAMES:
        return as_of.date()
    return as_of.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz)).date()


def local_midnight_utc(day: dt.date, tz: str) -> dt.datetime:
    """First UTC instant (naive) whose local date in ``tz`` is ``day`` or later."""
    if tz in UTC_NAMES:
        return dt.datetime.combine(day, dt.time())
    zone = ZoneInfo(tz)
    candidates = []
    for fold in (0, 1):
        local = dt.datetime.combine(day, dt.time(), tzinfo=zone).replace(fold=fold)
        utc = local.astimezone(dt.timezone.utc)
        if utc.astimezone(zone).date() >= day:
            candidates.append(utc)
    return min(candidates).replace(tzinfo=None)


def day_window(ts: Column | str, first_day: dt.date, last_day: dt.date, tz: str) -> Column:
    """Local date of ``ts`` lies in [first_day, last_day]; NULL never qualifies."""
    ts = _c(ts)
    lo = local_midnight_utc(first_day, tz) - _SLACK
    hi = local_midnight_utc(last_day + dt.timedelta(days=1), tz) + _SLACK
    coarse = (ts >= ntz(lo)) & (ts < ntz(hi))
    day = local_date(ts, tz)
    return coarse & day.between(F.lit(first_day), F.lit(last_day))


def due_days_between(ts: Column | str, as_of: dt.datetime, tz: str, lo: int, hi: int) -> Column:
    """``lo <= days_late <= hi`` where days_late = local as-of date minus local due date."""
    today = as_of_date(as_of, tz)
    return day_window(ts, today - dt.timedelta(days=hi), today - dt.timedelta(days=lo), tz)


def due_days_at_least(ts: Column | str, as_of: dt.datetime, tz: str, lo: int) -> Column:
    """``days_late >= lo``: the local due date is at most the as-of date minus ``lo`` days."""
    ts = _c(ts)
    last_day = as_of_date(as_of, tz) - dt.timedelta(days=lo)
    hi = local_midnight_utc(last_day + dt.timedelta(days=1), tz) + _SLACK
    return (ts < ntz(hi)) & (local_date(ts, tz) <= F.lit(last_day))


def settled(ts: Column | str, as_of: dt.datetime, age: dt.timedelta = dt.timedelta(hours=1)
            ) -> Column:
    """Last change strictly more than ``age`` before ``as_of``; NULL and later times fail."""
    return _c(ts) < ntz(as_of - age)


def prefers(col: Column | str, codes: tuple[str, ...]) -> Column:
    """The preference is exactly one of ``codes`` ('text' or 't ' do not match)."""
    return _c(col).isin(*codes)
