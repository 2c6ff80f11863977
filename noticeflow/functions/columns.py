"""Value formatting used by the notice feeds.

Each helper returns a Column built from ``pyspark.sql.functions`` so it stays inside whole-stage
code generation.  Timestamps are TIMESTAMP_NTZ values holding UTC; ``tz`` names the zone whose
calendar dates the notices speak in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_NAMES = frozenset({"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z"})


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; Python datetimes would otherwise become session-zone TIMESTAMPs."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clean_title(col: Column | str) -> Column:
    """Drop every trailing '/' and nothing else: 'Tide /' -> 'Tide ', 'Tide / ' is unchanged."""
    return F.rtrim(_c(col), F.lit("/"))


def record_no(prefix: str, num: Column | str) -> Column:
    """Public record number as notices print it: type letter, number, 'a'.  NULL stays NULL."""
    return F.concat(F.lit(prefix), _c(num).cast("string"), F.lit("a"))


def clean_barcode(col: Column | str) -> Column:
    """Remove every U+0020 space; tabs and other white space are kept."""
    return F.replace(_c(col), F.lit(" "), F.lit(""))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date in ``tz`` of a UTC TIMESTAMP_NTZ."""
    ts = _c(ts)
    if tz in UTC_NAMES:
        return ts.cast("date")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts).cast("date")


def notice_date(date: Column | str) -> Column:
    """A date written MM-DD-YYYY."""
    return F.date_format(_c(date), "MM-dd-yyyy")


def days_late(as_of_day, due_day: Column | str) -> Column:
    """Whole days from the due date to the as-of date; negative when due in the future."""
    return F.datediff(F.lit(as_of_day), _c(due_day))


def money(col: Column | str) -> Column:
    """Round a decimal amount to cents, halves away from zero (decimal(30,6) -> decimal(27,2))."""
    return F.round(_c(col), 2)


def zero_as_null(col: Column | str) -> Column:
    return F.nullif(_c(col), F.lit(0))


def phone_digits(col: Column | str) -> Column:
    """Only the ASCII digits of a phone number; NULL when none remain."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)
