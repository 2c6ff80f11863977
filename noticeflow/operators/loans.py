"""Loan notices: overdue and courtesy (renewal) feeds.

All four loan feeds share one plan and differ only in the due-date predicate:

* ``overdue_weekly``  loans exactly 7, 14, ... 49 days late, tagged with ``week`` (one pass for
  the seven weekly files instead of seven queries);
* ``overdue_window``  1 to 30 days late;
* ``renewal_exact``   due in exactly two days;
* ``renewal_window``  due today, tomorrow or the day after.

The plan starts from the loans that pass the predicate (pushed into the scan as a timestamp
range) and joins them to all that is known of the patron, then of the item, then of the bib: numbers,
balance, barcodes, links, title candidates and per-record hold counts.  It then aggregates per notice
group.  Groups are keyed by the raw record
numbers and local due date; the text forms are derived after the aggregation, which is the same
grouping because each formatting is one-to-one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import (
    days_late, local_date, money, notice_date, record_no, zero_as_null,
)
from noticeflow.functions.predicates import as_of_date, due_days_between
from noticeflow.operators.holdcounts import (
    inflated_bib_holds, inflated_item_holds, record_hold_counts, with_bib_holds, with_item_holds,
)
from noticeflow.operators.records import (
    item_barcodes, item_links, join_split, record_numbers_of, title_candidates, with_titles,
)
from noticeflow.sources.tables import Tables

GROUP_KEYS = ("patron_num", "item_barcode", "title", "due_day", "item_num", "money_owed",
              "loan_rule", "renewals", "bib_num")
NOTICE_KEYS = ("patron_no", "item_barcode", "title", "due_date", "item_no", "money_owed",
               "loan_rule", "renewals", "bib_no")

DuePredicate = Callable[[Column], Column]


def loan_notice_rows(t: Tables, tz: str, due: DuePredicate | None = None,
                     titles: DataFrame | None = None, barcodes: DataFrame | None = None,
                     counts: DataFrame | None = None) -> DataFrame:
    """Joined loan rows before grouping, with their multiplicities and hold counts.

    Columns: the group keys, ``item_record_id``, ``bib_record_id``, the multiplicities
    ``barcode_rows`` and ``title_rows``, the item's waiting holds ``a`` and the bib's holds ``b``.
    ``titles``, ``barcodes`` and ``counts`` may be supplied already computed (a stream computes them
    once instead of once per micro-batch).

    What belongs to a patron, an item or a bib is joined first, so the loans are shuffled once for each.
    """
    loans = t.checkout.select("patron_record_id", "item_record_id", "due_gmt",
                              F.col("loanrule_code_num").alias("loan_rule"),
                              F.col("renewal_count").alias("renewals"))
    if due is not None:
        loans = loans.where(due(F.col("due_gmt")))
    counts = counts if counts is not None else record_hold_counts(t)
    links = item_links(t, primary_only=False).select("item_record_id", "bib_record_id")
    patrons = (t.patron_record.select(F.col("id").alias("patron_record_id"), "owed_amt")
               .join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                     "patron_record_id"))
    items = (t.item_record.select(F.col("id").alias("item_record_id"))
             .join(record_numbers_of(t, S.ITEM, "item_record_id", "item_num"), "item_record_id")
             .join(barcodes if barcodes is not None else item_barcodes(t), "item_record_id")
             .join(links, "item_record_id"))
    bibs = (links.select("bib_record_id").distinct()
            .join(record_numbers_of(t, S.BIB, "bib_record_id", "bib_num"), "bib_record_id", "left"))
    bibs = with_titles(bibs, titles if titles is not None else title_candidates(t))
    rows = join_split(loans, patrons, "patron_record_id")
    rows = join_split(rows, with_item_holds(items, counts), "item_record_id")
    rows = join_split(rows, with_bib_holds(bibs, counts), "bib_record_id")
    return rows.select(
        "patron_num", "item_barcode", "title", local_date("due_gmt", tz).alias("due_day"),
        "item_num", money("owed_amt").alias("money_owed"), "loan_rule", "renewals", "bib_num",
        "item_record_id", "bib_record_id", "barcode_rows", "title_rows",
        *[c for c in ("a", "b", "rows_a", "rows_b") if c in rows.columns])


def inflated_sums() -> list[Column]:
    weight = F.col("barcode_rows") * F.col("title_rows")
    return [F.sum(inflated_item_holds(weight)).alias("item_holds"),
            F.sum(inflated_bib_holds(weight)).alias("bib_holds")]


def _exact(rows: DataFrame) -> DataFrame:
    """Each group counts the distinct holds of its distinct items and of its distinct bibs.

    Hold ids are unique to one record.  So each joined row gives an entry for its item and one for
    its bib, repeated entries are merged, and the rest are added up.  If the rows also have counts of
    repeated hold rows, ``reported_item_holds`` and ``reported_bib_holds`` are summed in the same pass.
    """
    both = "rows_a" in rows.columns
    weight = F.col("barcode_rows") * F.col("title_rows")
    reported = [of(weight, "rows_a", "rows_b") if both else F.lit(0).cast("long")
                for of in (inflated_item_holds, inflated_bib_holds)]
    entries = F.array(*[F.struct(F.lit(is_item).alias("is_item"), F.col(of).alias("id"),
                                 F.col(holds).alias("holds"), as_reported.alias("reported"))
                        for is_item, of, holds, as_reported in (
                            (True, "item_record_id", "a", reported[0]),
                            (False, "bib_record_id", "b", reported[1]))])
    per_record = (rows.select(*GROUP_KEYS, F.explode(entries).alias("entry"))
                  .groupBy(*GROUP_KEYS, "entry.is_item", "entry.id")
                  .agg(F.max("entry.holds").alias("holds"), F.sum("entry.reported").alias("reported")))

    def sums(of: str) -> list[Column]:
        return [F.sum(F.when(F.col("is_item"), F.col(of))), F.sum(F.when(~F.col("is_item"), F.col(of)))]

    names = ["item_holds", "bib_holds"]
    more = [c.alias(f"reported_{n}") for c, n in zip(sums("reported"), names, strict=True)] if both else []
    return per_record.groupBy(*GROUP_KEYS).agg(
        *[c.alias(n) for c, n in zip(sums("holds"), names, strict=True)], *more)


def notices_from_groups(groups: DataFrame, as_of: dt.datetime, tz: str,
                        with_days_late: bool, *more: str) -> DataFrame:
    """Text forms of aggregated notice groups, hold counts with zero as NULL, and ``more`` columns."""
    cols = [
        record_no(S.PATRON, "patron_num").alias("patron_no"),
        F.col("item_barcode"), F.col("title"),
        notice_date("due_day").alias("due_date"),
        record_no(S.ITEM, "item_num").alias("item_no"),
        F.col("money_owed"), F.col("loan_rule"),
        zero_as_null("item_holds").cast("long").alias("item_holds"),
        zero_as_null("bib_holds").cast("long").alias("bib_holds"),
        F.col("renewals"),
        record_no(S.BIB, "bib_num").alias("bib_no"),
    ]
    if with_days_late:
        cols.append(days_late(as_of_date(as_of, tz), "due_day").alias("days_late"))
    return groups.select(*cols, *more)


def loan_notices(t: Tables, as_of: dt.datetime, tz: str = "UTC", exact: bool = False,
                 due: DuePredicate | None = None, with_days_late: bool = True) -> DataFrame:
    """All loan notice groups (optionally restricted by ``due``), with ``days_late``."""
    rows = loan_notice_rows(t, tz, due, counts=record_hold_counts(t, exact))
    groups = _exact(rows) if exact else rows.groupBy(*GROUP_KEYS).agg(*inflated_sums())
    return notices_from_groups(groups, as_of, tz, with_days_late)


def differing_hold_counts(t: Tables, as_of: dt.datetime, tz: str, due: DuePredicate) -> DataFrame:
    """Notice groups whose reported hold counts differ from the exact ones, with both, from one pass."""
    rows = loan_notice_rows(t, tz, due, counts=record_hold_counts(t, exact=True, with_rows=True))
    groups = _exact(rows).where("item_holds <> reported_item_holds OR bib_holds <> reported_bib_holds")
    reported = [F.col(f"reported_{c}").alias(c) for c in ("item_holds", "bib_holds")]
    exact = [zero_as_null(c).cast("long").alias(f"exact_{c}") for c in ("item_holds", "bib_holds")]
    return notices_from_groups(groups.select(*GROUP_KEYS, *reported, *exact), as_of, tz, False,
                               "exact_item_holds", "exact_bib_holds")


def sort_notices(df: DataFrame) -> DataFrame:
    """File order of the loan feeds: patron number ascending, in binary text order."""
    return df.orderBy(F.col("patron_no").asc_nulls_last())


@dataclass(frozen=True)
class LateWindow:
    """Days late from ``lo`` to ``hi``, both inclusive, keeping every ``step``-th day from ``lo``.

    Negative days late are days before the due date.  ``due`` tests a raw due timestamp (and
    reaches the scan); ``holds`` tests a computed ``days_late``, for notices already grouped.
    """

    lo: int
    hi: int
    step: int = 1

    def due(self, as_of: dt.datetime, tz: str) -> DuePredicate:
        def test(c: Column) -> Column:
            inside = due_days_between(c, as_of, tz, self.lo, self.hi)
            if self.step == 1:
                return inside
            late = days_late(as_of_date(as_of, tz), local_date(c, tz))
            return inside & ((late - F.lit(self.lo)) % self.step == 0)
        return test

    def holds(self, late: Column) -> Column:
        inside = late.between(self.lo, self.hi)
        return inside if self.step == 1 else inside & ((late - F.lit(self.lo)) % self.step == 0)


def overdue_window_days(days: tuple[int, int] = (1, 30)) -> LateWindow:
    return LateWindow(days[0], days[1])


def renewal_window_days(days: tuple[int, int] = (0, 2)) -> LateWindow:
    return LateWindow(-days[1], -days[0])


def renewal_exact_days(days: int = 2) -> LateWindow:
    return LateWindow(-days, -days)


def overdue_weekly_days(weeks: int = 7) -> LateWindow:
    return LateWindow(7, 7 * weeks, 7)


def notices_in_windows(t: Tables, as_of: dt.datetime, tz: str, windows: list[LateWindow],
                       exact: bool = False) -> DataFrame:
    """Loan notices, with ``days_late``, of loans in any of ``windows``: one pass for several
    feeds.  A group has one due date, so ``window_notices`` on this result gives exactly the
    notices of each single window."""
    return loan_notices(t, as_of, tz, exact=exact, due=_in_any(windows, as_of, tz),
                        with_days_late=True)


def _in_any(windows: list[LateWindow], as_of: dt.datetime, tz: str) -> DuePredicate:
    tests = [w.due(as_of, tz) for w in windows]
    return lambda c: reduce(lambda a, b: a | b, [test(c) for test in tests])


def notified_patrons(t: Tables, as_of: dt.datetime, tz: str, windows: list[LateWindow]
                     ) -> DataFrame:
    """``(patron_no, days_late)`` of the loans that get a notice in any of ``windows``.

    Titles and hold counts never decide whether a loan gets a notice, so neither is read.
    """
    items = (t.item_record.select(F.col("id").alias("item_record_id"))
             .join(record_numbers_of(t, S.ITEM, "item_record_id", "item_num"), "item_record_id",
                   "left_semi")
             .join(item_barcodes(t), "item_record_id", "left_semi")
             .join(item_links(t, primary_only=False), "item_record_id", "left_semi"))
    patrons = (record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num")
               .join(t.patron_record.select(F.col("id").alias("patron_record_id")),
                     "patron_record_id", "left_semi"))
    late = days_late(as_of_date(as_of, tz), local_date("due_gmt", tz))
    return (t.checkout.where(_in_any(windows, as_of, tz)(F.col("due_gmt")))
            .select("patron_record_id", "item_record_id", late.alias("days_late"))
            .join(items, "item_record_id", "left_semi").join(patrons, "patron_record_id")
            .select(record_no(S.PATRON, "patron_num").alias("patron_no"), "days_late"))


def window_notices(notices: DataFrame, window: LateWindow, weekly: bool = False,
                   ordered: bool = True) -> DataFrame:
    """One feed's notices from ``notices_in_windows``: the window's rows, ``days_late`` dropped
    (or turned into ``week`` for the weekly feed)."""
    df = notices.where(window.holds(F.col("days_late")))
    if weekly:
        df = df.withColumn("week", (F.col("days_late") / 7).cast("int"))
    df = df.drop("days_late")
    return sort_notices(df) if ordered else df


def tag_windows(notices: DataFrame, windows: dict[str, LateWindow]) -> DataFrame:
    """``notices_in_windows`` rows with a ``feed`` column naming each window a row falls in.

    A row in two overlapping windows appears once per window; ``days_late`` is dropped.  Reports
    that aggregate over several feeds use this instead of a union of filtered copies, because
    Catalyst would push each copy's filter down to its own scan and plan the loans twice.
    """
    late = F.col("days_late")
    names = F.array(*[F.when(w.holds(late), F.lit(name)) for name, w in windows.items()])
    return (notices.withColumn("feed", F.explode(F.filter(names, lambda x: x.isNotNull())))
            .drop("days_late"))


def _feed(t, as_of, tz, exact, window, ordered):
    df = loan_notices(t, as_of, tz, exact=exact, due=window.due(as_of, tz), with_days_late=False)
    return sort_notices(df) if ordered else df


def overdue_window(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: tuple[int, int] = (1, 30),
                   exact: bool = False, ordered: bool = True) -> DataFrame:
    """Loans ``days[0]`` to ``days[1]`` days late, both inclusive."""
    return _feed(t, as_of, tz, exact, overdue_window_days(days), ordered)


def renewal_window(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: tuple[int, int] = (0, 2),
                   exact: bool = False, ordered: bool = True) -> DataFrame:
    """Loans due between ``days[0]`` and ``days[1]`` days from today, both inclusive."""
    return _feed(t, as_of, tz, exact, renewal_window_days(days), ordered)


def renewal_exact(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: int = 2,
                  exact: bool = False, ordered: bool = True) -> DataFrame:
    """Loans due in exactly ``days`` days."""
    return _feed(t, as_of, tz, exact, renewal_exact_days(days), ordered)


def overdue_weekly(t: Tables, as_of: dt.datetime, tz: str = "UTC", weeks: int = 7,
                   exact: bool = False, ordered: bool = True) -> DataFrame:
    """Loans exactly 1..``weeks`` whole weeks late, with ``week`` = days late / 7."""
    window = overdue_weekly_days(weeks)
    df = loan_notices(t, as_of, tz, exact=exact, due=window.due(as_of, tz), with_days_late=True)
    return window_notices(df, window, weekly=True, ordered=ordered)
