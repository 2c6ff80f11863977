"""Data-quality reports: the dirt in the source tables that changes what patrons are told.

Each report names a failure the feeds would otherwise hide: references to missing records,
items whose two barcode sources disagree, bibs that repeat notices because they carry several
titles, record numbers shared across record types, shared phone numbers, and loan notices whose
hold counts are inflated by the notice query's double join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import clean_barcode, phone_digits
from noticeflow.functions.predicates import prefers
from noticeflow.operators import loans
from noticeflow.operators.records import title_candidates, with_titles
from noticeflow.sources.tables import Tables


def _orphans(name: str, left: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """One row: rows of ``left`` and those whose ``column`` is NULL or matches no target."""
    keys = targets.select(F.col(targets.columns[0]).alias("_k")).distinct().withColumn(
        "_hit", F.lit(True))
    joined = left.select(F.col(column).alias("_k")).join(keys, "_k", "left")
    return joined.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("orphans")
                      ).select(F.lit(name).alias("relation"), "rows", "orphans")


def referential_integrity(t: Tables) -> DataFrame:
    """Dangling references per relation the feeds join on."""
    patron_ids = t.patron_record.select("id")
    item_ids = t.item_record.select("id")
    meta_ids = t.record_metadata.select("id")
    bib_ids = (t.record_metadata.where(F.col("record_type_code") == S.BIB).select("id")
               .unionByName(t.bib_record_item_record_link.select(F.col("bib_record_id").alias("id"))))
    checks = [
        ("checkout.patron_record_id->patron_record.id", t.checkout, "patron_record_id", patron_ids),
        ("checkout.item_record_id->item_record.id", t.checkout, "item_record_id", item_ids),
        ("holds.patron_record_id->patron_record.id", t.holds, "patron_record_id", patron_ids),
        ("holds.record_id->item_record.id|bib", t.holds, "record_id", item_ids.unionByName(bib_ids)),
        ("bib_record_item_record_link.item_record_id->item_record.id",
         t.bib_record_item_record_link, "item_record_id", item_ids),
        ("bib_record_item_record_link.bib_record_id->record_metadata.id",
         t.bib_record_item_record_link, "bib_record_id", meta_ids),
        ("item_record.id->record_metadata.id", t.item_record, "id", meta_ids),
        ("patron_record_phone.patron_record_id->patron_record.id", t.patron_record_phone,
         "patron_record_id", patron_ids),
        ("varfield.record_id->record_metadata.id", t.varfield, "record_id", meta_ids),
    ]
    out = None
    for name, left, column, targets in checks:
        one = _orphans(name, left, column, targets)
        out = one if out is None else out.unionByName(one)
    return out


def _sorted_set(col) -> F.Column:
    return F.array_sort(F.collect_set(col))


def barcode_disagreement(t: Tables) -> DataFrame:
    """Items whose attribute barcodes (spaces removed) and property barcodes differ as sets."""
    empty = F.array().cast("array<string>")
    attr = (t.varfield.where(F.col("varfield_type_code") == S.VF_BARCODE)
            .groupBy(F.col("record_id").alias("item_record_id"))
            .agg(_sorted_set(clean_barcode("field_content")).alias("varfield_barcodes")))
    prop = (t.item_record_property.groupBy("item_record_id")
            .agg(_sorted_set("barcode").alias("property_barcodes")))
    both = attr.join(prop, "item_record_id", "full").select(
        "item_record_id",
        F.coalesce("varfield_barcodes", empty).alias("varfield_barcodes"),
        F.coalesce("property_barcodes", empty).alias("property_barcodes"))
    return both.where(F.col("varfield_barcodes") != F.col("property_barcodes"))


def multi_title_bibs(t: Tables) -> DataFrame:
    """Linked bibs with two or more distinct display titles, and their candidate row count."""
    bibs = t.bib_record_item_record_link.select("bib_record_id").distinct()
    titled = with_titles(bibs, title_candidates(t))
    per_bib = titled.groupBy("bib_record_id").agg(
        _sorted_set("title").alias("titles"), F.sum("title_rows").alias("candidate_rows"))
    return per_bib.where(F.size("titles") >= 2)


def record_number_collisions(t: Tables) -> DataFrame:
    """Record numbers used by several record types, and whether a non-patron record holds a
    text-message preference under that number (which the text list would pick up)."""
    per_num = (t.record_metadata.groupBy("record_num")
               .agg(F.array_join(_sorted_set("record_type_code"), "").alias("type_codes"),
                    F.count(F.lit(1)).alias("records"),
                    F.countDistinct("record_type_code").alias("_types")))
    foreign = (t.varfield_view
               .where((F.col("record_type_code") != S.PATRON)
                      & (F.col("varfield_type_code") == S.VF_PREFERENCE)
                      & prefers("field_content", S.SMS_CODES))
               .select("record_num").distinct().withColumn("_sms", F.lit(True)))
    return (per_num.where(F.col("_types") >= 2).join(foreign, "record_num", "left")
            .select("record_num", "type_codes", "records",
                    F.coalesce("_sms", F.lit(False)).alias("foreign_sms_preference")))


def shared_phone_numbers(t: Tables) -> DataFrame:
    """Phone numbers, compared by digits, on file for two or more patrons."""
    phones = t.patron_record_phone.select(
        "patron_record_id", phone_digits("phone_number").alias("phone_digits")).where(
        F.col("phone_digits").isNotNull())
    per = phones.groupBy("phone_digits").agg(
        F.countDistinct("patron_record_id").alias("patrons"), F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("patrons") >= 2)


def hold_count_inflation(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Overdue notice groups whose reported hold counts differ from the distinct-hold counts."""
    found = loans.differing_hold_counts(t, as_of, tz, loans.overdue_window_days().due(as_of, tz))
    return found.select(
        *loans.NOTICE_KEYS, F.col("item_holds").alias("reported_item_holds"),
        F.col("bib_holds").alias("reported_bib_holds"), "exact_item_holds", "exact_bib_holds")
