"""Pipe-delimited rendering of feed rows.

Every value becomes text (decimals keep their two places), NULL becomes an empty field, and the
fields are joined by the separator with no quoting or escaping: the receiving service reads
fields by position.  A bare ``concat_ws`` would skip NULL fields and shift the columns, hence
the ``coalesce`` on each value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNSAFE_CHARACTERS = ("|", "\r", "\n")


def to_line(columns: Iterable[str], sep: str = "|") -> Column:
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def is_unsafe(columns: Iterable[str]) -> Column:
    """Any value holds a separator or a line break, so its record cannot be read back by position."""
    tests = [F.coalesce(F.col(c).cast("string").contains(ch), F.lit(False))
             for c in columns for ch in UNSAFE_CHARACTERS]
    out = F.lit(False)
    for test in tests:
        out = out | test
    return out


def export_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """One ``line`` per row of ``df``, its columns in order."""
    return df.select(to_line(df.columns, sep).alias("line"))
