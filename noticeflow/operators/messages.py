"""Notices with a memory: what was sent before, what is new today, and how borrowers answered.

The log of sent notices has one row per notice and channel (``schema.SENT_NOTICES``).  A notice is
known by its feed, patron number, item number and, for loans, due date, so a renewed loan is a new
notice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import local_date, notice_date, ntz, phone_digits, record_no
from noticeflow.functions.predicates import prefers
from noticeflow.operators import holds, loans
from noticeflow.operators.contacts import attribute
from noticeflow.operators.records import record_numbers_of
from noticeflow.sources.tables import Tables

HOLDS, OVERDUE, RENEW = "holds", "overdue", "renew"
NOTICE_KEY = ("feed", "patron_no", "item_no", "due_date")


def sent_before(t: Tables, sent: DataFrame, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Distinct notice keys that the log shows as sent before ``as_of`` and not failed.

    Repeats are merged before the record numbers are looked up.
    """
    due = F.when(F.col("feed") != HOLDS, notice_date(local_date("due_gmt", tz)))
    keys = (sent.where((F.col("sent_gmt") < ntz(as_of))
                       & ~F.col("outcome").eqNullSafe(F.lit("failed")))
            .select("feed", "patron_record_id", "item_record_id", due.alias("due_date")).distinct())
    return (keys.join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                      "patron_record_id")
            .join(record_numbers_of(t, S.ITEM, "item_record_id", "item_num"), "item_record_id")
            .select("feed", record_no(S.PATRON, "patron_num").alias("patron_no"),
                    record_no(S.ITEM, "item_num").alias("item_no"), "due_date").distinct())


def _not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    return rows.join(known, [rows[c].eqNullSafe(known[c]) for c in NOTICE_KEY], "left_anti")


def unsent_holds(t: Tables, known: DataFrame, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Rows of the ready-holds feed that are not ``known``, with ``feed`` and a null ``due_date``."""
    rows = holds.holds_ready(t, as_of, tz).withColumns(
        {"feed": F.lit(HOLDS), "due_date": F.lit(None).cast("string")})
    return _not_in(rows, known)


def unsent_loans(t: Tables, known: DataFrame, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Rows of the overdue and renewal windows that are not ``known``, with ``feed``."""
    windows = {OVERDUE: loans.overdue_window_days(), RENEW: loans.renewal_window_days()}
    both = loans.notices_in_windows(t, as_of, tz, list(windows.values()))
    return _not_in(loans.tag_windows(both, windows), known)


def notice_keys(held: DataFrame, lent: DataFrame) -> DataFrame:
    """The distinct notices behind the rows of ``unsent_holds`` and ``unsent_loans``."""
    return held.select(*NOTICE_KEY).unionByName(lent.select(*NOTICE_KEY)).distinct()


def message_numbers(t: Tables) -> DataFrame:
    """``patron_no, channel, phone_digits``: where each patron wants messages, one row a number."""
    cards = t.patron_view.select(F.col("id").alias("patron_record_id"), "record_num", "barcode")

    def choosing(codes: tuple[str, ...]) -> DataFrame:
        chosen = attribute(t, S.VF_PREFERENCE).where(prefers("field_content", codes))
        return cards.join(chosen.select("record_num").distinct(), "record_num")

    mobiles = attribute(t, S.VF_MOBILE).select("record_num", F.col("field_content").alias("number"))
    phones = (t.patron_record_phone
              .where(F.col("patron_record_phone_type_id") == S.PRIMARY_PHONE_TYPE)
              .select("patron_record_id", F.col("phone_number").alias("number")))
    texts = choosing(S.SMS_CODES).join(mobiles, "record_num").select(
        "record_num", F.lit("sms").alias("channel"), "number")
    calls = (choosing(S.VOICE_CODES).where(F.col("barcode").isNotNull())
             .join(phones, "patron_record_id")
             .select("record_num", F.lit("voice").alias("channel"), "number"))
    return (texts.unionByName(calls)
            .select(record_no(S.PATRON, "record_num").alias("patron_no"), "channel",
                    phone_digits("number").alias("phone_digits"))
            .where(F.col("phone_digits").isNotNull()).distinct())


def patron_messages(held: DataFrame, lent: DataFrame, numbers: DataFrame) -> DataFrame:
    """One message per patron, channel and number, listing the patron's unsent notices.

    Notices are gathered once per patron and then joined to the patron's numbers.
    """
    fields = ("feed", "item_no", "due_date", "title")
    rows = held.select("patron_no", *fields).unionByName(lent.select("patron_no", *fields))
    per_patron = rows.distinct().groupBy("patron_no").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("notices"))
    return per_patron.join(numbers, "patron_no").select(
        "patron_no", "channel", "phone_digits", "notices")


def printed_mail(held: DataFrame, lent: DataFrame, numbers: DataFrame) -> DataFrame:
    """Unsent notices of patrons whom no message can reach."""
    return notice_keys(held, lent).join(numbers, "patron_no", "left_anti").select(*NOTICE_KEY)


def notice_response(t: Tables, sent: DataFrame) -> DataFrame:
    """Loans behind past overdue and renewal notices by what became of them.

    Per feed, channel and outcome: the loans, those ``returned`` (no open loan of the patron and
    item), ``renewed`` (open with a later due date) and ``still_out`` (the rest).
    """
    noticed = (sent.where(F.col("feed").isin(OVERDUE, RENEW))
               .select("feed", "channel", "outcome", "patron_record_id", "item_record_id", "due_gmt")
               .distinct())
    still_open = t.checkout.groupBy("patron_record_id", "item_record_id").agg(
        F.max("due_gmt").alias("due_now"), F.lit(True).alias("is_open"))
    renewed = F.col("is_open") & F.coalesce(F.col("due_now") > F.col("due_gmt"), F.lit(False))
    return (noticed.join(still_open, ["patron_record_id", "item_record_id"], "left")
            .groupBy("feed", "channel", "outcome")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_if(F.col("is_open").isNull()).alias("returned"),
                 F.count_if(renewed).alias("renewed"),
                 F.count_if(F.col("is_open") & ~renewed).alias("still_out")))
