"""Contact lists for the messaging service: who gets a text message, who gets a call.

Preferences are attributes addressed by public record number (``varfield_view``).  Record
numbers are shared between patrons, items and bibs, so a lookup by number alone can pick up a
bib's attribute.  ``sms_patrons`` keeps that behaviour by default (the list the service has
always received); ``strict=True`` requires the preference to belong to a patron record and is the
safe choice for real patrons.  Attribute repeats repeat rows: nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.predicates import prefers
from noticeflow.operators.records import expand_rows
from noticeflow.sources.tables import Tables


def attribute(t: Tables, code: str, record_type: str | None = S.PATRON) -> DataFrame:
    """varfield_view rows of one attribute code, optionally of one record type."""
    v = t.varfield_view.where(F.col("varfield_type_code") == code)
    if record_type is not None:
        v = v.where(F.col("record_type_code") == record_type)
    return v


def preference_rows(t: Tables, codes: tuple[str, ...], record_type: str | None) -> DataFrame:
    """``(record_num, pref_rows)``: matching preference rows per record number."""
    v = attribute(t, S.VF_PREFERENCE, record_type).where(prefers("field_content", codes))
    return v.groupBy("record_num").agg(F.count(F.lit(1)).alias("pref_rows"))


def sort_contacts(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("barcode").asc_nulls_last())


def sms_patrons(t: Tables, strict: bool = False, ordered: bool = True) -> DataFrame:
    """Mobile number and card barcode of each patron whose preference is a text message."""
    cards = t.patron_view.select("record_num", "barcode")
    mobiles = attribute(t, S.VF_MOBILE).select(
        "record_num", F.col("field_content").alias("phone_number"))
    prefs = preference_rows(t, S.SMS_CODES, S.PATRON if strict else None)
    rows = cards.join(prefs, "record_num").join(mobiles, "record_num")
    out = expand_rows(rows, "pref_rows").select("phone_number", "barcode")
    return sort_contacts(out) if ordered else out


def voice_patrons(t: Tables, ordered: bool = True) -> DataFrame:
    """Primary phone and card barcode of patrons who chose calls and have a barcode."""
    cards = t.patron_view.where(F.col("barcode").isNotNull()).select(
        F.col("id").alias("patron_record_id"), "record_num", "barcode")
    phones = (t.patron_record_phone
              .where(F.col("patron_record_phone_type_id") == S.PRIMARY_PHONE_TYPE)
              .select("patron_record_id", "phone_number"))
    prefs = preference_rows(t, S.VOICE_CODES, S.PATRON)
    rows = cards.join(prefs, "record_num").join(phones, "patron_record_id")
    out = expand_rows(rows, "pref_rows").select("phone_number", "barcode")
    return sort_contacts(out) if ordered else out


def channel_preference(t: Tables) -> DataFrame:
    """Channel named by each patron preference row: 'sms' or 'voice'; other values give none."""
    v = attribute(t, S.VF_PREFERENCE, S.PATRON)
    channel = (F.when(prefers("field_content", S.SMS_CODES), F.lit("sms"))
               .when(prefers("field_content", S.VOICE_CODES), F.lit("voice")))
    return v.select("record_num", channel.alias("channel")).where(F.col("channel").isNotNull())
