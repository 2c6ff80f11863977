"""Approximate figures against exact counts."""

import os

from pyspark.sql import functions as F

from noticeflow import jobs
from noticeflow.operators import contacts, holds, loans, sketches
from noticeflow.sources.tables import read_tables
from tests.tables import AS_OF


def test_notified_patron_estimates(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    exact = {
        "holds_ready": holds.holds_ready(t, AS_OF).select("patron_no").distinct().count(),
        "overdue_window": loans.overdue_window(t, AS_OF).select("patron_no").distinct().count(),
        "sms_patrons": contacts.sms_patrons(t).where(F.col("barcode").isNotNull())
        .select("barcode").distinct().count(),
    }
    got = {r.feed: r.patrons_estimate
           for r in sketches.approx_notified_patrons(t, AS_OF).collect()}
    assert len(got) == 8
    for feed, n in exact.items():
        if n <= 100:
            assert got[feed] == n
        else:
            assert abs(got[feed] - n) <= 0.05 * n


def test_queue_quantiles_are_exact_ranks_on_small_populations(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = read_tables(spark, root)
    bibs = {r.id for r in t.record_metadata.where("record_type_code = 'b'").collect()}
    counts = {}
    for r in t.holds.where("status = '0'").collect():
        if r.record_id in bibs:
            counts[r.record_id] = counts.get(r.record_id, 0) + 1
    values = sorted(counts.values())
    got = {r.q: r.value for r in jobs.approx_hold_queue_quantiles(spark, root).collect()}
    import math
    for q in (0.5, 0.9, 0.99):
        rank = math.ceil(q * len(values))
        allowed = values[max(rank - 1 - len(values) // 100, 0): rank + len(values) // 100]
        assert got[q] in allowed
