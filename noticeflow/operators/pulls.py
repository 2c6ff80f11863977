"""The pull list: which copy on the shelf to fetch for which waiting hold.

Holds and copies of a bib are numbered and matched by number.  Numbering runs in parts (a day of
holds, a share of the copies), each offset by the size of the parts before it, so a bib with very
many holds is numbered by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import ntz
from noticeflow.sources.tables import Tables

ON_SHELF = "-"
_COPY_PARTS = 64


def numbered(df: DataFrame, group: str, part: Column, order: tuple[str, ...]) -> DataFrame:
    """``df`` with each row's ``turn`` within its ``group``, by ``part``, then ``order``, and the
    group's number of rows, ``turns``.  ``group`` and ``part`` must not be null."""
    dealt = df.withColumn("part", part)
    own = Window.partitionBy(group)
    before = (dealt.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
              .select(group, "part", F.sum("n").over(own).alias("turns"),
                      (F.sum("n").over(own.orderBy("part")) - F.col("n")).alias("before")))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (dealt.withColumn("within", within).join(before, [group, "part"])
            .withColumn("turn", F.col("before") + F.col("within")).drop("part", "before", "within"))


def active_holds(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Holds that wait for a copy: not ready yet, not frozen and not lapsed."""
    return t.holds.where(
        (F.col("status") == S.WAITING) & ~F.coalesce("is_frozen", F.lit(False))
        & (F.col("expires_gmt").isNull() | (F.col("expires_gmt") > ntz(as_of))))


def primary_bibs(t: Tables) -> DataFrame:
    """``item_record_id, bib_record_id``: each item's primary bib, the smallest if it has several."""
    return (t.bib_record_item_record_link.where(F.col("bibs_display_order") == 0)
            .groupBy("item_record_id").agg(F.min("bib_record_id").alias("bib_record_id")))


def hold_pull_list(t: Tables, as_of: dt.datetime) -> DataFrame:
    """``hold_id, item_record_id, pickup_location, location_code, call_number`` per hold served.

    Copies are items with status '-' that nobody has on loan.  Each first goes to the earliest
    active hold on the item itself; those left go to the earliest holds on their bib.
    """
    copies = (t.item_record.where(F.col("item_status_code") == ON_SHELF)
              .groupBy(F.col("id").alias("item_record_id"))
              .agg(F.min("location_code").alias("location_code"))
              .join(t.checkout.select("item_record_id"), "item_record_id", "left_anti"))
    waiting = active_holds(t, as_of).select("record_id", "placed_gmt", F.col("id").alias("hold_id"),
             F.col("pickup_location_code").alias("pickup_location")).dropDuplicates(["hold_id"])
    first = waiting.groupBy(F.col("record_id").alias("item_record_id")).agg(
        F.min(F.struct("placed_gmt", "hold_id", "pickup_location")).alias("first"))
    asked_for = copies.join(first, "item_record_id").select(
        "item_record_id", "location_code", "first.hold_id", "first.pickup_location")

    spare = copies.join(first, "item_record_id", "left_anti").join(primary_bibs(t), "item_record_id")
    queue = (waiting.withColumnRenamed("record_id", "bib_record_id")
             .join(spare.select("bib_record_id").distinct(), "bib_record_id", "left_semi"))
    served = numbered(queue, "bib_record_id", F.to_date("placed_gmt"), ("placed_gmt", "hold_id")).join(
        numbered(spare, "bib_record_id", F.pmod(F.xxhash64("item_record_id"), F.lit(_COPY_PARTS)),
                 ("item_record_id",)).drop("turns"), ["bib_record_id", "turn"])
    columns = ("hold_id", "item_record_id", "pickup_location", "location_code")
    shelf = t.item_record_property.groupBy("item_record_id").agg(
        F.min("call_number").alias("call_number"))
    return (asked_for.select(*columns).unionByName(served.select(*columns))
            .join(shelf, "item_record_id", "left").select(*columns, "call_number"))
