"""Conforming database columns to the declared schemas (no database is started here)."""

import datetime as dt

import pytest

from noticeflow.schema import SCHEMAS
from noticeflow.sources.jdbc import conform, even_ranges
from noticeflow.sources.tables import SchemaMismatch


def test_conform_casts_types_and_keeps_wall_clock(spark):
    # A driver returning zoned timestamps reads the stored wall clock in the session zone.
    df = spark.sql(
        "SELECT 7 AS ID, 1 AS patron_record_id, 2 AS item_record_id, "
        "to_timestamp('2024-01-02 03:04:05') AS checkout_gmt, "
        "CAST(NULL AS TIMESTAMP) AS due_gmt, 5L AS loanrule_code_num, 0L AS renewal_count")
    out = conform(df, SCHEMAS["checkout"])
    assert [(f.name, f.dataType) for f in out.schema] == [
        (f.name, f.dataType) for f in SCHEMAS["checkout"]]
    row = out.collect()[0]
    assert row.id == 7 and row.checkout_gmt == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(SchemaMismatch, match="item_status_code"):
        conform(df, SCHEMAS["item_record"])


def test_ranges_follow_the_rows_of_narrow_bands():
    # Three narrow bands of a wide id space hold 60,000, 30,000 and 10,000 rows.
    starts, sizes = (10**9, 5 * 10**11, 9 * 10**11), (60_000, 30_000, 10_000)
    ranges = even_ranges([(a, a + n - 1, n) for a, n in zip(starts, sizes)], 20)
    held = [sum(max(0, min(hi, a + n - 1) - max(lo, a) + 1) for a, n in zip(starts, sizes))
            for lo, hi in ranges]
    assert sum(held) == 100_000 and len(ranges) == 20
    assert max(held) <= 5_000


def test_small_bands_share_a_range():
    assert even_ranges([(k * 100, k * 100 + 9, 10) for k in range(8)], 2) == [(0, 309), (400, 709)]
    assert even_ranges([], 4) == []
