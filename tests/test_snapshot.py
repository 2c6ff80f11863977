"""Loading a snapshot: declared schemas, quarantine and counts."""

import datetime as dt
import os

import pytest

from noticeflow.schema import SCHEMAS, TABLE_NAMES
from noticeflow.sources import snapshot
from noticeflow.sources.tables import SchemaMismatch, read_tables
from tests.tables import make_tables, ts, write_tables


def test_counts_and_quarantine(spark, out_dir):
    src = os.path.join(out_dir, "src")
    t = write_tables(
        spark, src,
        holds=[(1, 1, 10, ts("2024-01-01 00:00:00"), "0", "x"),
               (None, 1, 10, ts("2024-01-01 00:00:00"), "0", "x"),
               (1, 1, 10, ts("2024-01-01 00:00:00"), "0", "x")],
        bib_record_item_record_link=[(1, 2, 0), (None, 2, 0), (1, None, 0)])
    result = snapshot.snapshot_load(spark, t, os.path.join(out_dir, "out"), dt.date(2024, 2, 1))
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
              for r in result.counts.collect()}
    assert counts["holds"] == (3, 2, 1)
    assert counts["bib_record_item_record_link"] == (3, 1, 2)
    assert counts["checkout"] == (0, 0, 0)
    assert len(counts) == 12
    loaded = snapshot.read_snapshot(spark, os.path.join(out_dir, "out"), dt.date(2024, 2, 1))
    assert loaded.holds.count() == 2
    assert loaded.holds.schema["placed_gmt"].dataType == SCHEMAS["holds"]["placed_gmt"].dataType


def test_wrong_type_fails_the_table(spark, out_dir):
    src = os.path.join(out_dir, "src")
    write_tables(spark, src)
    bad = os.path.join(src, "item_record.parquet")
    spark.createDataFrame([("1", "!")], "id string, item_status_code string").write.mode(
        "overwrite").parquet(bad)
    t = read_tables(spark, src)
    with pytest.raises(SchemaMismatch, match="id is string"):
        t.item_record
    result = snapshot.snapshot_load(spark, t, os.path.join(out_dir, "out"), dt.date(2024, 2, 1))
    assert list(result.failures) == ["item_record"]
    assert result.counts.count() == len(TABLE_NAMES) - 1


def test_source_row_counts(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    got = {r.table_name: r.row_count for r in snapshot.source_row_counts(t).collect()}
    assert got["holds"] == 1350 and got["checkout"] == 320 and len(got) == 12


def test_rerun_with_repaired_or_no_rows_reports_the_new_counts(spark, out_dir):
    day = dt.date(2024, 2, 1)

    def counts(rows):
        loaded = snapshot.snapshot_load(
            spark, make_tables(spark, item_record=rows), out_dir, day).counts
        return next(tuple(r)[1:] for r in loaded.collect() if r.table_name == "item_record")

    assert counts([(1, "-"), (2, "-"), (None, "-")]) == (3, 2, 1)
    assert counts([(1, "-"), (2, "-")]) == (2, 2, 0)
    assert counts([]) == (0, 0, 0)
