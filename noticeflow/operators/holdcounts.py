"""Waiting-hold counts per record, aggregated before they are joined to loans.

The loan notices report, per notice group, ``count(item hold id)`` and ``count(bib hold id)``
taken after two independent left joins to the hold table, so each count is multiplied by the
other side's matches.  Joining the holds row by row makes a popular title explode the loan rows;
counting per record first and joining one row per record gives the same numbers:

    item_holds = sum(a * max(b, 1)),   bib_holds = sum(b * max(a, 1))

with ``a`` the item's waiting holds and ``b`` the bib's holds (0 when missing).  The counts are
partial aggregates, so a record holding a large share of all holds is combined map-side and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import zero_as_null
from noticeflow.operators.records import item_links
from noticeflow.sources.tables import Tables


def record_hold_counts(t: Tables, exact: bool = False, with_rows: bool = False) -> DataFrame:
    """``(record_id, a, b)``: waiting holds and all holds per record, from one pass over the holds.

    ``exact`` counts each hold id once, should the table repeat rows; ``with_rows`` then adds the counts
    of all rows as ``rows_a`` and ``rows_b``.  Nothing is joined before the first aggregation, so
    however many holds one record has, each task sends on a single row for it.
    """
    waiting = (F.col("status") == S.WAITING).alias("waiting")
    holds = t.holds.select("record_id", "id", waiting)
    more = []
    if exact:
        holds = holds.groupBy("record_id", "id").agg(
            F.max("waiting").alias("waiting"), F.count(F.when(F.col("waiting"), 1)).alias("waiting_rows"),
            F.count(F.lit(1)).alias("rows"))
        more = [F.sum("waiting_rows").alias("rows_a"), F.sum("rows").alias("rows_b")]
    return holds.groupBy("record_id").agg(
        F.count(F.when(F.col("waiting"), F.lit(1))).alias("a"), F.count(F.lit(1)).alias("b"),
        *(more if with_rows else []))


def _with_counts(df: DataFrame, counts: DataFrame, key: str, names: tuple[str, ...]) -> DataFrame:
    # Asking for both counts on both sides keeps the two joins on one and the same aggregate,
    # which Spark then computes once.
    names = tuple(n for n in names if n in counts.columns)
    own = counts.where("a <= b").select(F.col("record_id").alias(key), *names)
    return df.join(own, key, "left").withColumns(
        {n: F.coalesce(n, F.lit(0).cast("long")) for n in names})


def with_item_holds(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``a``, the waiting holds of ``item_record_id`` (0 where there are none)."""
    return _with_counts(df, counts, "item_record_id", ("a", "rows_a"))


def with_bib_holds(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``b``, the holds of ``bib_record_id`` (0 where there are none)."""
    return _with_counts(df, counts, "bib_record_id", ("b", "rows_b"))


def inflated_item_holds(weight=None, a="a", b="b"):
    return F.col(a) * F.greatest(F.col(b), F.lit(1)) * (F.lit(1) if weight is None else weight)


def inflated_bib_holds(weight=None, a="a", b="b"):
    return F.col(b) * F.greatest(F.col(a), F.lit(1)) * (F.lit(1) if weight is None else weight)


def hold_counts(t: Tables, exact: bool = False) -> DataFrame:
    """Per distinct (loan, linked bib): waiting item holds and bib holds, zero as NULL.

    By default the counts are as the notices report them (inflated by the double join);
    ``exact=True`` counts each distinct hold once.
    """
    pairs = (t.checkout.select(F.col("id").alias("checkout_id"), "item_record_id")
             .join(item_links(t, primary_only=False).select("item_record_id", "bib_record_id"),
                   "item_record_id")
             .distinct())
    counts = record_hold_counts(t, exact)
    counted = with_item_holds(with_bib_holds(pairs, counts), counts)
    if exact:
        item_holds, bib_holds = F.col("a"), F.col("b")
    else:
        item_holds, bib_holds = inflated_item_holds(), inflated_bib_holds()
    return counted.select("checkout_id", "bib_record_id",
                          zero_as_null(item_holds).alias("item_holds"),
                          zero_as_null(bib_holds).alias("bib_holds"))
