"""Lookups shared by every feed: public record numbers, item-to-bib links, titles and barcodes.

Attribute tables are entity-attribute-value rows that may repeat.  A plain join multiplies the
notice rows by every repeat, and the hold counts of the loan notices are multiplied with them.
Titles and barcodes are therefore pre-aggregated here to one row per (record, value) carrying
``*_rows``, the number of joined rows that value stands for.  Feeds that list rows expand the
multiplicity back into rows; feeds that aggregate use it as a weight, which gives the same
answer without materialising the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import (
    clean_barcode, clean_title, days_late, local_date, money, notice_date, record_no,
)
from noticeflow.functions.predicates import as_of_date, settled
from noticeflow.sources.tables import Tables


def record_numbers_of(t: Tables, type_code: str, id_col: str, num_col: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """``(id_col, num_col, *extra)`` from record_metadata rows of one record type."""
    meta = t.record_metadata.where(F.col("record_type_code") == type_code)
    return meta.select(F.col("id").alias(id_col), F.col("record_num").alias(num_col), *extra)


def item_links(t: Tables, primary_only: bool) -> DataFrame:
    """Item-to-bib pairs; ``primary_only`` keeps the links with display order 0."""
    link = t.bib_record_item_record_link
    if primary_only:
        link = link.where(F.col("bibs_display_order") == 0)
    return link.select("item_record_id", "bib_record_id", "bibs_display_order")


def join_split(rows: DataFrame, side: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``side`` on ``key`` so that Spark can split a value that very many rows have.

    Spark splits a skewed value only where it shuffles both sides for the join.  A side put together by
    joins on ``key`` is dealt out by it already and would not be shuffled again.  A second condition,
    true whenever the keys are equal, asks for another deal.
    """
    def with_check(df: DataFrame) -> DataFrame:
        return df.withColumn("key_check", F.col(key) % 1024)

    return with_check(rows).join(with_check(side), [key, "key_check"], how).drop("key_check")


def _count_rows() -> Column:
    return F.count(F.lit(1))


def title_candidates(t: Tables) -> DataFrame:
    return t.derived("title_candidates", lambda: _title_candidates(t))


def _title_candidates(t: Tables) -> DataFrame:
    """``(bib_record_id, title, title_rows)`` for bibs with a MARC or plain title row.

    The notices pair every MARC 245$a subfield row of a bib with every plain title varfield row
    (type 't', no MARC tag); a side with no rows contributes one NULL.  The title of a pair is the
    MARC content, else the plain content, with trailing '/' removed.  Instead of building the
    pairs, this counts them: a non-null MARC value stands for max(#plain, 1) pairs per row, and
    each NULL MARC row (or the missing MARC side) pairs with every plain row.  Bibs without any
    title row are absent; ``with_titles`` gives them one NULL title.
    """
    marc = (t.subfield
            .where((F.col("marc_tag") == S.MARC_TITLE_TAG) & (F.col("tag") == S.MARC_TITLE_SUBFIELD))
            .select(F.col("record_id").alias("bib_record_id"), F.lit(True).alias("is_marc"),
                    F.col("content").alias("raw")))
    plain = (t.varfield
             .where((F.col("varfield_type_code") == S.VF_TITLE) & F.col("marc_tag").isNull())
             .select(F.col("record_id").alias("bib_record_id"), F.lit(False).alias("is_marc"),
                     F.col("field_content").alias("raw")))
    values = (marc.unionByName(plain).groupBy("bib_record_id", "is_marc", "raw")
              .agg(_count_rows().alias("n")))
    sides = values.groupBy("bib_record_id").agg(
        F.sum(F.when(F.col("is_marc"), F.col("n")).otherwise(F.lit(0))).alias("k"),
        F.sum(F.when(F.col("is_marc") & F.col("raw").isNull(), F.col("n"))
              .otherwise(F.lit(0))).alias("z"),
        F.sum(F.when(~F.col("is_marc"), F.col("n")).otherwise(F.lit(0))).alias("m"))
    # MARC rows without content pair with the plain rows; no MARC row at all counts as one.
    sides = sides.withColumn("zp", F.when(F.col("k") == 0, F.lit(1)).otherwise(F.col("z")))
    rows = (F.when(F.col("is_marc"), F.col("n") * F.greatest("m", F.lit(1)))
            .otherwise(F.col("zp") * F.col("n")))
    paired = (values.join(sides, "bib_record_id")
              .where((F.col("is_marc") & F.col("raw").isNotNull())
                     | (~F.col("is_marc") & (F.col("zp") > 0)))
              .select("bib_record_id", "raw", rows.alias("rows")))
    untitled = (sides.where((F.col("zp") > 0) & (F.col("m") == 0))
                .select("bib_record_id", F.lit(None).cast("string").alias("raw"),
                        F.col("zp").cast("long").alias("rows")))
    return (paired.unionByName(untitled)
            .select("bib_record_id", clean_title("raw").alias("title"),
                    F.col("rows").alias("title_rows")))


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join title candidates on ``bib_record_id``; an untitled bib gets one NULL title."""
    return (df.join(titles, "bib_record_id", "left")
            .withColumn("title_rows", F.coalesce("title_rows", F.lit(1).cast("long"))))


def expand_rows(df: DataFrame, *weights: str) -> DataFrame:
    """Repeat each row by the product of its multiplicity columns, then drop them."""
    n = F.lit(1).cast("long")
    for w in weights:
        n = n * F.col(w)
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), n)))
            .drop("_copy", *weights))


def item_barcodes(t: Tables) -> DataFrame:
    """``(item_record_id, item_barcode, barcode_rows)``: type 'b' attributes with spaces removed.

    Barcodes that differ only in spaces merge into one value, as the notices group them.
    """
    return t.derived("item_barcodes", lambda: _item_barcodes(t))


def _item_barcodes(t: Tables) -> DataFrame:
    return (t.varfield.where(F.col("varfield_type_code") == S.VF_BARCODE)
            .groupBy(F.col("record_id").alias("item_record_id"),
                     clean_barcode("field_content").alias("item_barcode"))
            .agg(_count_rows().alias("barcode_rows")))


# ---------------------------------------------------------------------------------------------
# Queries over the lookups themselves.

def record_numbers(t: Tables) -> DataFrame:
    """Public patron, item and bib numbers of each loan and each bib linked to its item."""
    loans = t.checkout.select(F.col("id").alias("checkout_id"), "patron_record_id",
                              "item_record_id")
    rows = (loans
            .join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                  "patron_record_id")
            .join(record_numbers_of(t, S.ITEM, "item_record_id", "item_num"), "item_record_id")
            .join(item_links(t, primary_only=False), "item_record_id")
            .join(record_numbers_of(t, S.BIB, "bib_record_id", "bib_num"), "bib_record_id", "left"))
    return rows.select("checkout_id", "bib_record_id",
                       record_no(S.PATRON, "patron_num").alias("patron_no"),
                       record_no(S.ITEM, "item_num").alias("item_no"),
                       record_no(S.BIB, "bib_num").alias("bib_no"))


def item_primary_bib(t: Tables) -> DataFrame:
    items = t.item_record.select(F.col("id").alias("item_record_id"))
    return items.join(item_links(t, primary_only=True), "item_record_id").select(
        "item_record_id", "bib_record_id")


def item_all_bibs(t: Tables) -> DataFrame:
    items = t.item_record.select(F.col("id").alias("item_record_id"))
    return items.join(item_links(t, primary_only=False), "item_record_id").select(
        "item_record_id", "bib_record_id", "bibs_display_order")


def bib_titles(t: Tables) -> DataFrame:
    """Every title candidate row of each linked bib, one row per MARC/plain pairing."""
    bibs = t.bib_record_item_record_link.select("bib_record_id").distinct()
    return expand_rows(with_titles(bibs, title_candidates(t)), "title_rows").select(
        "bib_record_id", "title")


def item_barcode_rows(t: Tables) -> DataFrame:
    """Each type 'b' attribute row with its spaces removed (repeats kept)."""
    return (t.varfield.where(F.col("varfield_type_code") == S.VF_BARCODE)
            .select(F.col("record_id"), clean_barcode("field_content").alias("barcode")))


def item_property_barcodes(t: Tables) -> DataFrame:
    items = t.item_record.select(F.col("id").alias("item_record_id"))
    prop = t.item_record_property.select("item_record_id", "barcode")
    return items.join(prop, "item_record_id", "left")


def settled_items(t: Tables, as_of, tz: str = "UTC") -> DataFrame:
    meta = t.record_metadata.where((F.col("record_type_code") == S.ITEM)
                                   & settled("record_last_updated_gmt", as_of))
    return meta.select("id", notice_date(local_date("record_last_updated_gmt", tz)).alias(
        "last_update"))


def patron_balances(t: Tables) -> DataFrame:
    return t.patron_record.select("id", money("owed_amt").alias("money_owed"))


def due_dates(t: Tables, as_of, tz: str) -> DataFrame:
    day = local_date("due_gmt", tz)
    return t.checkout.select(F.col("id").alias("checkout_id"), "item_record_id",
                             notice_date(day).alias("due_date"),
                             days_late(as_of_date(as_of, tz), day).alias("days_late"))
