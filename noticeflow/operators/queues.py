"""Hold queues: who is next, and which loans have to come back for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.columns import local_date
from noticeflow.functions.predicates import as_of_date
from noticeflow.operators.pulls import active_holds, hold_pull_list, numbered, primary_bibs
from noticeflow.sources.tables import Tables


def hold_queue_positions(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Each active hold's place in the queue of its item or bib, first placed first.

    A queue is numbered by days, so a title that very many patrons wait for is spread over many tasks.
    """
    queue = active_holds(t, as_of).select(F.col("id").alias("hold_id"), "patron_record_id", "record_id",
                                          "placed_gmt")
    return numbered(queue, "record_id", F.to_date("placed_gmt"), ("placed_gmt", "hold_id")).select(
        "hold_id", "patron_record_id", "record_id", F.col("turn").cast("long").alias("queue_position"),
        F.col("turns").cast("long").alias("queue_length"))


def renewal_decisions(t: Tables, as_of: dt.datetime, tz: str = "UTC", days: int = 2) -> DataFrame:
    """Whether each loan due within ``days`` can be renewed, or must come back for a waiting patron.

    Holds that a copy on the shelf will serve (``hold_pull_list``) need no loan back.  A hold on an item
    calls that item back.  The holds on a bib call back as many of its other loans, those due first.
    """
    today, due_day = F.lit(as_of_date(as_of, tz)), local_date("due_gmt", tz)
    unserved = (active_holds(t, as_of).select(F.col("id").alias("hold_id"), "record_id")
                .join(hold_pull_list(t, as_of).select("hold_id"), "hold_id", "left_anti")
                .groupBy("record_id").agg(F.count(F.lit(1)).alias("unserved")))
    current = (t.checkout.where(due_day >= today)
               .select(F.col("id").alias("checkout_id"), "patron_record_id", "item_record_id", "due_gmt"))
    asked_for = unserved.select(F.col("record_id").alias("item_record_id"))
    of_bibs = (current.join(asked_for, "item_record_id", "left_anti").join(primary_bibs(t), "item_record_id")
               .join(unserved.withColumnRenamed("record_id", "bib_record_id"), "bib_record_id"))
    called = (numbered(of_bibs, "bib_record_id", F.to_date("due_gmt"), ("due_gmt", "checkout_id"))
              .where("turn <= unserved").select("checkout_id")
              .unionByName(current.join(asked_for, "item_record_id", "left_semi").select("checkout_id")))
    return (current.where(due_day <= F.date_add(today, days))
            .join(called.withColumn("called", F.lit(True)), "checkout_id", "left")
            .select("checkout_id", "patron_record_id", "item_record_id",
                    F.col("called").isNull().alias("can_renew")))
