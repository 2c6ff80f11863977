"""Approximate monitoring figures from mergeable sketches.

Distinct patrons per feed use HyperLogLog sketches (``hll_sketch_agg``): each task builds a
small sketch and the sketches merge, so the cost does not grow with the number of patrons and a
day's figures can be merged across runs.  Small counts stay exact because the sketch keeps
individual hashes until it fills.  Queue quantiles use ``percentile_approx``, a mergeable
quantile summary.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.operators import contacts, holds, loans
from noticeflow.sources.tables import Tables

# log2 of the sketch size: 4096 buckets, about 1.6% relative standard error.
HLL_LG_K = 12
QUANTILES = (0.5, 0.9, 0.99)


def _estimates(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per feed, from one pass over ``df``: the distinct non-null values of its column."""
    sketches = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")
                        .alias(feed) for feed, column in columns.items()])
    return sketches.unpivot([], list(columns), "feed", "patrons_estimate")


def approx_notified_patrons(t: Tables, as_of: dt.datetime, tz: str = "UTC") -> DataFrame:
    """Estimated distinct patrons in each notice feed (patron number, or card barcode).

    The four loan feeds share one pass over the loans.
    """
    windows = {"overdue_weekly": loans.overdue_weekly_days(),
               "overdue_window": loans.overdue_window_days(),
               "renewal_exact": loans.renewal_exact_days(),
               "renewal_window": loans.renewal_window_days()}
    lent = loans.notified_patrons(t, as_of, tz, list(windows.values()))
    patron, card = F.col("patron_no"), F.col("barcode")
    return reduce(DataFrame.unionByName, [
        _estimates(holds.holds_on_shelf(t, tz), {"holds_on_shelf": patron}),
        _estimates(holds.holds_ready(t, as_of, tz), {"holds_ready": patron}),
        _estimates(lent, {feed: F.when(window.holds(F.col("days_late")), patron)
                          for feed, window in windows.items()}),
        _estimates(contacts.sms_patrons(t, ordered=False), {"sms_patrons": card}),
        _estimates(contacts.voice_patrons(t, ordered=False), {"voice_patrons": card})])


def approx_hold_queue_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of waiting bib-level holds per bib (bibs with none excluded)."""
    bibs = (t.record_metadata.where(F.col("record_type_code") == S.BIB)
            .select(F.col("id").alias("record_id")).distinct())
    per_bib = (t.holds.where(F.col("status") == S.WAITING)
               .groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
               .join(bibs, "record_id", "left_semi"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = per_bib.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return (values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
                          .alias("z"))
            .select(F.col("z.q").cast("double").alias("q"),
                    F.col("z.value").cast("long").alias("value")))
