"""Hold notices: copies waiting on the hold shelf for the patron who asked for them.

``holds_on_shelf`` lists every item-level hold whose item has status '!', whatever the hold's
own status.  ``holds_ready`` is the stricter feed: item status '!' or '#', hold status 'b', 'i'
or '0', a pickup location, an item record unchanged for over an hour (so copies still being
processed are not announced), plus the item's property barcode.  Rows are never deduplicated:
repeated matches, such as a bib with several title rows, repeat the notice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import local_date, notice_date, record_no
from noticeflow.functions.predicates import settled
from noticeflow.operators.records import (
    expand_rows, item_links, join_split, record_numbers_of, title_candidates, with_titles,
)
from noticeflow.sources.tables import Tables


def hold_notice_rows(t: Tables, tz: str, item_statuses: tuple[str, ...],
                     hold_statuses: tuple[str, ...] | None = None,
                     need_pickup: bool = False, as_of: dt.datetime | None = None,
                     settle: dt.timedelta | None = None, holds: DataFrame | None = None
                     ) -> DataFrame:
    """Hold notice rows with the item's property barcode and helper columns ``updated_day`` and
    ``item_record_id``.

    ``holds`` replaces the hold table, e.g. with a micro-batch of a hold stream.  What belongs to a
    patron or an item is joined first, so the holds are shuffled once for each, and once for the bib.
    """
    h = holds if holds is not None else t.holds
    h = h.select("patron_record_id", F.col("record_id").alias("item_record_id"), "status",
                 "pickup_location_code")
    if hold_statuses is not None:
        h = h.where(F.col("status").isin(*hold_statuses))
    if need_pickup:
        h = h.where(F.col("pickup_location_code").isNotNull())
    item_meta = record_numbers_of(t, S.ITEM, "item_record_id", "item_num",
                                  extra=("record_last_updated_gmt",))
    if settle is not None:
        item_meta = item_meta.where(settled("record_last_updated_gmt", as_of, settle))
    items = (t.item_record.where(F.col("item_status_code").isin(*item_statuses))
             .select(F.col("id").alias("item_record_id"))
             .join(item_meta, "item_record_id")
             .join(t.item_record_property.select("item_record_id", F.col("barcode").alias("item_barcode")),
                   "item_record_id", "left")
             .join(item_links(t, primary_only=True).select("item_record_id", "bib_record_id"),
                   "item_record_id"))
    patrons = (t.patron_record.select(F.col("id").alias("patron_record_id"))
               .join(record_numbers_of(t, S.PATRON, "patron_record_id", "patron_num"),
                     "patron_record_id"))
    rows = join_split(join_split(h, items, "item_record_id"), patrons, "patron_record_id")
    rows = expand_rows(with_titles(rows, title_candidates(t)), "title_rows")
    updated_day = local_date("record_last_updated_gmt", tz)
    return rows.select(
        "title",
        notice_date(updated_day).alias("last_update"),
        record_no(S.ITEM, "item_num").alias("item_no"),
        record_no(S.PATRON, "patron_num").alias("patron_no"),
        F.col("pickup_location_code").alias("pickup_location"),
        updated_day.alias("updated_day"),
        "item_record_id", "item_barcode")


def holds_on_shelf(t: Tables, tz: str = "UTC") -> DataFrame:
    """Item-level holds whose item sits on the hold shelf (status '!')."""
    rows = hold_notice_rows(t, tz, item_statuses=(S.ON_HOLD_SHELF,))
    return rows.select(*S.HOLD_COLUMNS)


def ready_hold_rows(t: Tables, as_of: dt.datetime, tz: str = "UTC",
                    settle: dt.timedelta = dt.timedelta(hours=1),
                    holds: DataFrame | None = None) -> DataFrame:
    return hold_notice_rows(t, tz, item_statuses=S.READY_ITEM_STATUSES,
                            hold_statuses=S.NOTIFIABLE_HOLD_STATUSES, need_pickup=True,
                            as_of=as_of, settle=settle, holds=holds)


def holds_ready(t: Tables, as_of: dt.datetime, tz: str = "UTC",
                settle: dt.timedelta = dt.timedelta(hours=1),
                holds: DataFrame | None = None) -> DataFrame:
    """Holds ready for pickup and settled for over ``settle``, with the property barcode."""
    return ready_hold_rows(t, as_of, tz, settle, holds).select(*S.READY_HOLD_COLUMNS)
