"""Monitoring reports over holds, loans and the notice feeds.

These answer the questions staff ask of the same data the feeds read: how the hold queue looks,
which cards carry most loans, what falls due when, how notices spread over branches and patrons,
and whether a patron can be reached at all.  All counts are partial aggregates (combined
map-side), so a hot key such as a blockbuster bib or an institutional card never sits whole in
one task.  Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import days_late, local_date, record_no
from noticeflow.functions.predicates import (
    as_of_date, day_window, due_days_at_least, due_days_between, prefers,
)
from noticeflow.operators import holds as hold_feeds
from noticeflow.operators import loans
from noticeflow.operators.contacts import attribute, sms_patrons
from noticeflow.operators.records import item_links, record_numbers_of
from noticeflow.sources.tables import Tables


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ranked(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows under ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _record_levels(t: Tables) -> DataFrame:
    """``(record_id, level)``: 'item' or 'bib' for each record that is one."""
    items = t.item_record.select(F.col("id").alias("record_id"), F.lit("item").alias("level"))
    bibs = t.record_metadata.where(F.col("record_type_code") == S.BIB).select(
        F.col("id").alias("record_id"), F.lit("bib").alias("level"))
    return items.unionByName(bibs).groupBy("record_id").agg(F.max("level").alias("level"))


def hold_status_summary(t: Tables) -> DataFrame:
    """Holds per status and target level: item, bib or unknown record.

    Holds meet the levels in a single join, which Spark can split for a record with very many.
    """
    level = F.coalesce("level", F.lit("unknown"))
    return (t.holds.join(_record_levels(t), "record_id", "left")
            .groupBy("status", level.alias("level"))
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.countDistinct("patron_record_id").alias("patrons"),
                 _count_if(F.col("is_frozen")).alias("frozen")))


def _holds_per_record(t: Tables, waiting_only: bool = False) -> DataFrame:
    h = t.holds.where(F.col("status") == S.WAITING) if waiting_only else t.holds
    return h.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))


def _bib_hold_totals(t: Tables, waiting_only: bool) -> DataFrame:
    """``(bib_record_id, bib_holds, item_holds, copies)`` for every linked bib."""
    per_record = _holds_per_record(t, waiting_only)
    pairs = item_links(t, primary_only=False).select("bib_record_id", "item_record_id").distinct()
    bibs = pairs.groupBy("bib_record_id").agg(F.count(F.lit(1)).alias("copies"))
    direct = per_record.select(F.col("record_id").alias("bib_record_id"),
                               F.col("n").alias("bib_holds"))
    via_items = (pairs.join(per_record.withColumnRenamed("record_id", "item_record_id"),
                            "item_record_id")
                 .groupBy("bib_record_id").agg(F.sum("n").alias("item_holds")))
    return (bibs.join(direct, "bib_record_id", "left").join(via_items, "bib_record_id", "left")
            .select("bib_record_id",
                    F.coalesce("bib_holds", F.lit(0).cast("long")).alias("bib_holds"),
                    F.coalesce("item_holds", F.lit(0).cast("long")).alias("item_holds"),
                    "copies"))


def top_held_titles(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` linked bibs with most holds on the bib or on its linked items."""
    totals = _bib_hold_totals(t, waiting_only=False).select(
        "bib_record_id", (F.col("bib_holds") + F.col("item_holds")).alias("holds"))
    top = _ranked(totals, [F.col("holds").desc(), F.col("bib_record_id").asc()], n)
    numbers = record_numbers_of(t, S.BIB, "bib_record_id", "bib_num")
    return top.join(numbers, "bib_record_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "bib_record_id",
        record_no(S.BIB, "bib_num").alias("bib_no"), "holds")


def hold_queue_pressure(t: Tables) -> DataFrame:
    """Waiting holds per linked copy for every bib with a waiting hold."""
    totals = _bib_hold_totals(t, waiting_only=True)
    waiting = F.col("bib_holds") + F.col("item_holds")
    return totals.where(waiting > 0).select(
        "bib_record_id", "bib_holds", "item_holds", "copies",
        (waiting / F.col("copies")).cast("double").alias("holds_per_copy"))


def patron_loan_load(t: Tables, as_of: dt.datetime, tz: str = "UTC", n: int = 20) -> DataFrame:
    """The ``n`` patron records with most open loans, with how many are overdue."""
    today = as_of_date(as_of, tz)
    c = t.checkout.where(F.col("patron_record_id").isNotNull())
    per_patron = c.groupBy("patron_record_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(local_date("due_gmt", tz) < F.lit(today)).alias("overdue"))
    top = _ranked(per_patron, [F.col("loans").desc(), F.col("patron_record_id").asc()], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "patron_record_id", "loans",
                      "overdue")


def due_calendar(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: int = 15) -> DataFrame:
    """Loans and borrowers due on each of the next ``days`` local days, today included."""
    today = as_of_date(as_of, tz)
    c = t.checkout.where(day_window("due_gmt", today, today + dt.timedelta(days=days - 1), tz))
    return (c.groupBy(local_date("due_gmt", tz).alias("due_date"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.countDistinct("patron_record_id").alias("patrons")))


def overdue_aging(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Overdue loan notices by whole weeks late (1-7 days is week 1) and loan rule."""
    def due(c: Column) -> Column:
        return due_days_at_least(c, as_of, tz, 1)

    rows = loans.loan_notices(t, as_of, tz, due=due)
    weeks = F.ceil(F.col("days_late") / F.lit(7)).cast("int")
    return (rows.groupBy(weeks.alias("weeks_late"), "loan_rule")
            .agg(F.countDistinct("item_no").alias("loans"),
                 F.countDistinct("patron_no").alias("patrons")))


def hold_shelf_aging(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """On-shelf hold notices by days since the item's last change."""
    rows = hold_feeds.hold_notice_rows(t, tz, item_statuses=(S.ON_HOLD_SHELF,))
    waiting = days_late(as_of_date(as_of, tz), "updated_day")
    return (rows.groupBy(waiting.alias("days_waiting"))
            .agg(F.count(F.lit(1)).alias("notices"), F.countDistinct("item_no").alias("items")))


def pickup_location_workload(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Ready-for-pickup notices per pickup location (exact text)."""
    rows = hold_feeds.holds_ready(t, as_of, tz)
    return (rows.groupBy("pickup_location")
            .agg(F.count(F.lit(1)).alias("notices"),
                 F.countDistinct("patron_no").alias("patrons"),
                 F.countDistinct("item_no").alias("items")))


def _overdue_and_due_soon(t: Tables, as_of: dt.datetime, tz: str) -> DataFrame:
    """Overdue-window and renewal-window notices from one pass over the loans, with ``feed``."""
    windows = {"overdue_window": loans.overdue_window_days(),
               "renewal_window": loans.renewal_window_days()}
    both = loans.notices_in_windows(t, as_of, tz, list(windows.values()))
    return loans.tag_windows(both, windows)


def patron_notice_digest(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Per patron number: ready holds, overdue loans and loans due soon in today's feeds."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    ready = hold_feeds.holds_ready(t, as_of, tz).select("patron_no", one.alias("r"),
                                                        zero.alias("o"), zero.alias("d"))
    feed = F.col("feed")
    due = _overdue_and_due_soon(t, as_of, tz).select(
        "patron_no", zero.alias("r"), (feed == "overdue_window").cast("long").alias("o"),
        (feed == "renewal_window").cast("long").alias("d"))
    return (ready.unionByName(due).groupBy("patron_no")
            .agg(F.sum("r").alias("ready_holds"), F.sum("o").alias("overdue_loans"),
                 F.sum("d").alias("due_soon_loans")))


def _patron_num(patron_no: str) -> Column:
    """Record number back from a 'p<number>a' patron number."""
    return F.expr(f"try_cast(substring({patron_no}, 2, length({patron_no}) - 2) AS INT)")


def reachable_numbers(t: Tables) -> DataFrame:
    """``(record_num, has_sms, has_voice)`` for patron record numbers with a usable contact."""
    cards = t.patron_view.select(F.col("id").alias("patron_record_id"), "record_num", "barcode")
    mobiles = attribute(t, S.VF_MOBILE).select("record_num").distinct()

    def pref(codes):
        v = attribute(t, S.VF_PREFERENCE).where(prefers("field_content", codes))
        return v.select("record_num").distinct()

    sms = (cards.select("record_num").distinct().join(mobiles, "record_num")
           .join(pref(S.SMS_CODES), "record_num").withColumn("has_sms", F.lit(True)))
    primary = (t.patron_record_phone
               .where(F.col("patron_record_phone_type_id") == S.PRIMARY_PHONE_TYPE)
               .select("patron_record_id").distinct())
    voice = (cards.where(F.col("barcode").isNotNull()).join(primary, "patron_record_id")
             .select("record_num").distinct().join(pref(S.VOICE_CODES), "record_num")
             .withColumn("has_voice", F.lit(True)))
    return (sms.join(voice, "record_num", "full")
            .select("record_num", F.coalesce("has_sms", F.lit(False)).alias("has_sms"),
                    F.coalesce("has_voice", F.lit(False)).alias("has_voice")))


def notice_reach(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Per loan feed and patron: notices, and whether a text or voice contact exists."""
    per = (_overdue_and_due_soon(t, as_of, tz).groupBy("feed", "patron_no")
           .agg(F.count(F.lit(1)).alias("notices"))
           .withColumn("record_num", _patron_num("patron_no")))
    reach = reachable_numbers(t)
    return per.join(reach, "record_num", "left").select(
        "feed", "patron_no", "notices",
        F.coalesce("has_sms", F.lit(False)).alias("has_sms"),
        F.coalesce("has_voice", F.lit(False)).alias("has_voice"))


def unreachable_patrons(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Patrons with loan notices but no text or voice contact: they need printed mail."""
    reach = notice_reach(t, as_of, tz)
    per = reach.groupBy("patron_no").agg(
        F.max(F.col("has_sms") | F.col("has_voice")).alias("reachable"),
        F.sum("notices").alias("notices"))
    return per.where(~F.col("reachable")).select("patron_no", "notices")


def newly_overdue_notices(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Today's overdue notices whose (patron, item) pair was not in yesterday's feed.

    Notice groups do not depend on the as-of instant, only the due-date window does, so both
    days come from one pass over the union of the two windows, and yesterday's pairs are marked
    within the same rows.
    """
    today = as_of_date(as_of, tz)
    shift = (today - as_of_date(as_of - dt.timedelta(days=1), tz)).days

    def due(c: Column) -> Column:
        return due_days_between(c, as_of, tz, 1 + min(shift, 0), 30 + max(shift, 0))

    rows = loans.loan_notices(t, as_of, tz, due=due)
    known = F.max((F.col("days_late") - shift).between(1, 30)).over(
        Window.partitionBy("patron_no", "item_no"))
    return (rows.withColumn("known", known)
            .where(F.col("days_late").between(1, 30) & ~F.col("known")).select(*S.LOAN_COLUMNS))


def sorted_loans(t: Tables, as_of: dt.datetime, tz: str = "UTC", n: int = 100) -> DataFrame:
    """First ``n`` overdue notices in file order, all columns breaking ties."""
    rows = loans.overdue_window(t, as_of, tz, ordered=False)
    order = [F.col(c).asc_nulls_last() for c in S.LOAN_COLUMNS]
    top = _ranked(rows, order, n, name="position")
    return top.select(F.col("position").cast("int").alias("position"), *S.LOAN_COLUMNS)


def sorted_contacts(t: Tables, n: int = 100) -> DataFrame:
    """First ``n`` text-message contacts in file order: barcode, then phone, nulls last."""
    rows = sms_patrons(t, ordered=False)
    order = [F.col("barcode").asc_nulls_last(), F.col("phone_number").asc_nulls_last()]
    top = _ranked(rows, order, n, name="position")
    return top.select(F.col("position").cast("int").alias("position"), "phone_number", "barcode")


def hold_expiry_notices(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: int = 7
                        ) -> DataFrame:
    """Waiting, unfrozen holds whose request lapses within ``days`` local days from today.

    One row per hold, so the patron can be told to act before the hold expires: the hold id,
    patron number, whether it asks for an item, a bib or an unknown record, the local expiry date
    (MM-DD-YYYY), the whole days left and the pickup location.  Holds of patrons without a patron record
    number are left out, as in every notice feed.
    """
    today = as_of_date(as_of, tz)
    h = t.holds.where((F.col("status") == S.WAITING) & ~F.col("is_frozen")
                      & day_window("expires_gmt", today, today + dt.timedelta(days=days - 1), tz))
    expires = local_date("expires_gmt", tz)
    return (h.join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                   "patron_record_id")
            .join(_record_levels(t), "record_id", "left")
            .select(F.col("id").alias("hold_id"),
                    record_no(S.PATRON, "patron_num").alias("patron_no"),
                    F.coalesce("level", F.lit("unknown")).alias("level"),
                    F.date_format(expires, "MM-dd-yyyy").alias("expires_date"),
                    F.datediff(expires, F.lit(today)).alias("days_left"),
                    F.col("pickup_location_code").alias("pickup_location")))


def loans_by_branch(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Open and overdue loans per patron home library and item location, for branch reports.

    A loan whose patron or item has no record is counted under a NULL code; overdue means the
    local due date is before today.
    """
    today = as_of_date(as_of, tz)
    patrons = t.patron_record.select(F.col("id").alias("patron_record_id"), "home_library_code")
    items = t.item_record.select(F.col("id").alias("item_record_id"), "location_code")
    loans_ = (t.checkout.select("patron_record_id", "item_record_id", "due_gmt")
              .join(patrons, "patron_record_id", "left").join(items, "item_record_id", "left"))
    return (loans_.groupBy("home_library_code", "location_code")
            .agg(F.count(F.lit(1)).alias("loans"),
                 _count_if(local_date("due_gmt", tz) < F.lit(today)).alias("overdue"),
                 F.countDistinct("patron_record_id").alias("patrons")))


def frozen_hold_backlog(t: Tables) -> DataFrame:
    """Per bib, waiting holds that are frozen against those that are active.

    Holds on a linked item count for each of its bibs.  They are counted per record before the
    links are joined.
    """
    frozen = F.coalesce("is_frozen", F.lit(False))
    per_record = (t.holds.where(F.col("status") == S.WAITING).groupBy("record_id")
                  .agg(_count_if(frozen).alias("frozen"), _count_if(~frozen).alias("active")))
    links = item_links(t, primary_only=False).select(
        "bib_record_id", F.col("item_record_id").alias("record_id"))
    bibs = (t.record_metadata.where(F.col("record_type_code") == S.BIB)
            .select(F.col("id").alias("bib_record_id"))
            .unionByName(links.select("bib_record_id")))
    asked = links.unionByName(bibs.select("bib_record_id", F.col("bib_record_id").alias("record_id")))
    total = F.col("frozen_holds") + F.col("active_holds")
    return (asked.distinct().join(per_record, "record_id").groupBy("bib_record_id")
            .agg(F.sum("frozen").alias("frozen_holds"), F.sum("active").alias("active_holds"))
            .withColumn("frozen_share", F.col("frozen_holds") / total))


def card_expiry_notices(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: int = 30
                        ) -> DataFrame:
    """Patrons with a notice today whose card has expired or expires within ``days`` days."""
    expires = local_date("expiration_date_gmt", tz)
    left = F.datediff(expires, F.lit(as_of_date(as_of, tz)))
    cards = t.patron_record.where(left <= days).select(
        F.col("id").alias("patron_record_id"), F.date_format(expires, "MM-dd-yyyy").alias(
            "expiration_date"), left.alias("days_left"))
    numbered = cards.join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                          "patron_record_id").withColumn("patron_no",
                                                         record_no(S.PATRON, "patron_num"))
    return numbered.join(patron_notice_digest(t, as_of, tz), "patron_no", "left_semi").select(
        "patron_record_id", "patron_no", "expiration_date", "days_left")
