"""Feed files: exact bytes, order, empty feeds, reruns, history and failure isolation."""

import datetime as dt
import glob
import os

import pytest

from noticeflow.plans import export, runs
from tests.tables import AS_OF, make_tables, ts

RUN = dt.date(2024, 2, 1)


def tables(spark, title="Tide /", extra_loans=()):
    loans = [(1, 1, 100, ts("2024-01-01 00:00:00"), ts("2024-01-25 04:00:00"), 5, 1),
             (2, 2, 101, ts("2024-01-01 00:00:00"), ts("2024-01-18 04:00:00"), 5, 0),
             (3, 3, 102, ts("2024-01-01 00:00:00"), ts("2024-02-03 04:00:00"), 7, 0)]
    return make_tables(
        spark,
        checkout=loans + list(extra_loans),
        patron_record=[{"id": 1}, {"id": 2}, {"id": 3}],
        item_record=[(100, "-"), (101, "-"), (102, "-"), (103, "!")],
        record_metadata=[(1, "p", 9), (2, "p", 10), (3, "p", 11), (100, "i", 1), (101, "i", 2),
                         (102, "i", 3), (103, "i", 4, None, ts("2024-01-30 00:00:00")),
                         (900, "b", 7)],
        bib_record_item_record_link=[(900, 100, 0), (900, 101, 0), (900, 102, 0), (900, 103, 0)],
        subfield=[{"record_id": 900, "marc_tag": "245", "tag": "a", "content": title}],
        varfield=[{"record_id": i, "varfield_type_code": "b", "field_content": f"3 {i}"}
                  for i in (100, 101, 102)],
        holds=[(1, 1, 103, ts("2024-01-05 00:00:00"), "i", "main ")],
        patron_view=[(1, 9, "PB9"), (2, 10, None)],
        varfield_view=[(9, "p", "o", None, 0, "555 0109"), (9, "p", "e", None, 0, "t"),
                       (10, "p", "o", None, 0, "555-0110"), (10, "p", "e", None, 0, "T")])


def file_bytes(root, run_date, destination, name):
    folder = os.path.join(root, "files", f"run_date={run_date}", f"destination={destination}",
                          f"file={name}")
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert parts, folder
    return b"".join(open(p, "rb").read() for p in parts)


LOAN_HEADER = (b"patron_no|item_barcode|title|due_date|item_no|money_owed|loan_rule|item_holds|"
               b"bib_holds|renewals|bib_no\n")


def test_daily_run_writes_nine_files_in_file_order(spark, out_dir):
    result = runs.daily_notice_export(spark, tables(spark), AS_OF, out_dir)
    assert result.failures == {}
    week1 = file_bytes(out_dir, RUN, "Overdue", "overdue020124_1.txt")
    assert week1 == LOAN_HEADER + b"p9a|3100|Tide |01-25-2024|i1a||5|||1|b7a\n"
    week2 = file_bytes(out_dir, RUN, "Overdue", "overdue020124_2.txt")
    assert week2 == LOAN_HEADER + b"p10a|3101|Tide |01-18-2024|i2a||5|||0|b7a\n"
    for w in range(3, 8):
        assert file_bytes(out_dir, RUN, "Overdue", f"overdue020124_{w}.txt") == LOAN_HEADER
    assert file_bytes(out_dir, RUN, "Renew", "renew020124.txt") == (
        LOAN_HEADER + b"p11a|3102|Tide |02-03-2024|i3a||7|||0|b7a\n")
    assert file_bytes(out_dir, RUN, "Holds", "holds020124.txt") == (
        b"title|last_update|item_no|patron_no|pickup_location\nTide |01-30-2024|i4a|p9a|main \n")
    records = result.records.collect()
    assert len(records) == 9 + 4
    assert sum(r.is_header for r in records) == 9


def test_loan_files_sort_patron_numbers_as_text(spark, out_dir):
    extra = [(4, 1, 100, ts("2024-01-01 00:00:00"), ts("2024-01-20 04:00:00"), 5, 0)]
    t = tables(spark, extra_loans=extra)
    runs.overdue_renewal_export(spark, t, AS_OF, out_dir)
    lines = file_bytes(out_dir, RUN, "Overdue", "overdue020124.txt").decode().splitlines()
    assert [line.split("|")[0] for line in lines[1:]] == ["p10a", "p9a", "p9a"]


def test_contact_files_put_missing_barcodes_last_and_keep_text(spark, out_dir):
    result = runs.contact_list_export(spark, tables(spark), AS_OF, out_dir)
    assert result.failures == {}
    assert file_bytes(out_dir, RUN, "text_patrons", "sms020124.txt") == (
        b"phone|barcode\n555 0109|PB9\n555-0110|\n")
    assert file_bytes(out_dir, RUN, "voice_patrons", "voice020124.txt") == b"phone|barcode\n"


def test_line_breaks_stay_inside_records_and_count_as_unsafe(spark, out_dir):
    # A made-up title holding a line break and a pipe.
    t = tables(spark, title="Two\nlines | here")
    result = export.run_feeds(spark, t, ["overdue_weekly"], AS_OF, out_dir)
    manifest = {r.file: (r.data_rows, r.unsafe_rows) for r in result.manifest.collect()}
    assert manifest["overdue020124_1.txt"] == (1, 1)
    assert manifest["overdue020124_3.txt"] == (0, 0)
    data = [r.line for r in result.records.collect() if not r.is_header]
    assert "p9a|3100|Two\nlines | here|01-25-2024|i1a||5|||1|b7a" in data
    physical = export.read_lines(spark, out_dir, RUN).where("file = 'overdue020124_1.txt'")
    assert physical.count() == 3


def test_non_ascii_is_utf8_without_byte_order_mark(spark, out_dir):
    t = tables(spark, title="Ünïcode — ｆｕｌｌ")
    export.run_feeds(spark, t, ["holds_on_shelf"], AS_OF, out_dir)
    raw = file_bytes(out_dir, RUN, "Holds", "holds020124.txt")
    assert not raw.startswith(b"\xef\xbb\xbf")
    assert "Ünïcode — ｆｕｌｌ|01-30-2024".encode() in raw


def test_two_feeds_with_one_file_name_are_rejected(spark, out_dir):
    with pytest.raises(ValueError, match="holds020124.txt"):
        export.run_feeds(spark, tables(spark), ["holds_on_shelf", "holds_ready"], AS_OF, out_dir)


def test_failed_feed_commits_nothing_and_others_go_on(spark, out_dir):
    def broken(t, as_of, tz):
        from pyspark.sql import functions as F
        df = export.BUILDERS["overdue_window"](t, as_of, tz)
        return df.withColumn("title", F.raise_error(F.lit("feed query failed")))

    t = tables(spark)
    result = export.run_feeds(spark, t, ["overdue_window", "renewal_window"], AS_OF, out_dir,
                              builders={"overdue_window": broken})
    assert list(result.failures) == ["overdue_window"]
    assert result.written == ["renewal_window"]
    assert not os.path.exists(os.path.join(out_dir, "files", f"run_date={RUN}",
                                           "destination=Overdue"))
    assert file_bytes(out_dir, RUN, "Renew", "renew020124.txt").startswith(LOAN_HEADER)


def test_rerun_replaces_only_its_date(spark, out_dir):
    t = tables(spark)
    runs.overdue_renewal_export(spark, t, AS_OF, out_dir)
    runs.overdue_renewal_export(spark, t, AS_OF + dt.timedelta(days=1), out_dir)
    before = file_bytes(out_dir, dt.date(2024, 2, 2), "Overdue", "overdue020224.txt")
    runs.overdue_renewal_export(spark, t, AS_OF, out_dir)
    present = sorted((str(r.run_date), r.file, r.lines)
                     for r in export.files_present(spark, out_dir).collect())
    assert present == [("2024-02-01", "overdue020124.txt", 3), ("2024-02-01", "renew020124.txt", 2),
                       ("2024-02-02", "overdue020224.txt", 3), ("2024-02-02", "renew020224.txt", 2)]
    assert file_bytes(out_dir, dt.date(2024, 2, 2), "Overdue", "overdue020224.txt") == before
    assert export.expired_run_dates(spark, out_dir, dt.date(2024, 3, 5)).count() == 2


def test_full_header_names_the_sixth_field(spark, out_dir):
    t = tables(spark)
    t = t.replace(item_record=t.item_record.replace("!", "#"))
    export.run_feeds(spark, t, ["holds_ready"], AS_OF, out_dir, full_header=True)
    raw = file_bytes(out_dir, RUN, "Holds", "holds020124.txt")
    assert raw.startswith(b"title|last_update|item_no|patron_no|pickup_location|item_barcode\n")


def test_crlf_line_endings_on_request(spark, out_dir):
    export.run_feeds(spark, tables(spark), ["renewal_exact"], AS_OF, out_dir, line_sep="\r\n")
    assert file_bytes(out_dir, RUN, "Renew", "renew020124.txt").startswith(
        LOAN_HEADER.replace(b"\n", b"\r\n"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_shared_loan_pass_gives_each_feed_its_own_notices(spark, data_dir, folder, tz):
    from noticeflow.operators import loans
    from noticeflow.sources.tables import read_declared
    from tests.compare import assert_same

    t = read_declared(spark, os.path.join(data_dir, folder))
    as_of = dt.datetime(2024, 2, 1, 12, 0, 0)
    shared = loans.notices_in_windows(t, as_of, tz, list(export.LOAN_WINDOWS.values()))
    for feed, window in export.LOAN_WINDOWS.items():
        alone = export.BUILDERS[feed](t, as_of, tz)
        taken = loans.window_notices(shared, window, weekly=feed == "overdue_weekly",
                                     ordered=False)
        assert taken.columns == alone.columns, feed
        assert_same(taken.collect(), alone.collect())


def test_window_tags_match_each_window_taken_alone(spark, data_dir):
    from noticeflow.operators import loans
    from noticeflow.sources.tables import read_declared
    from tests.compare import assert_same

    t = read_declared(spark, os.path.join(data_dir, "odd"))
    as_of = dt.datetime(2024, 2, 1, 12, 0, 0)
    # The weekly and 1-30 day windows overlap on days 7 to 28.
    windows = {k: export.LOAN_WINDOWS[k] for k in ("overdue_weekly", "overdue_window",
                                                     "renewal_window")}
    both = loans.notices_in_windows(t, as_of, "UTC", list(windows.values()))
    tagged = loans.tag_windows(both, windows)
    for name, window in windows.items():
        alone = loans.window_notices(both, window, ordered=False)
        assert_same(tagged.where(tagged.feed == name).drop("feed").collect(), alone.collect())


def test_unreadable_titles_fail_only_the_feeds_that_need_them(spark, out_dir):
    def load(name):
        if name == "subfield":
            raise OSError("titles can't be read")
        return t[name]

    t = tables(spark)
    feeds = runs.DAILY + runs.CONTACTS
    result = export.run_feeds(spark, export.Tables(load), feeds, AS_OF, out_dir)
    assert sorted(result.written) == sorted(runs.CONTACTS)
    assert sorted(result.failures) == sorted(runs.DAILY)
    assert "titles can't be read" in result.not_shared["lookups"]


def test_missing_due_dates_publish_no_loan_file(spark, data_dir, out_dir):
    from noticeflow import jobs
    source, copy = os.path.join(data_dir, "sf0.001"), os.path.join(out_dir, "in")
    os.mkdir(copy)
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(copy, name))
    other = os.path.join(out_dir, "other")
    spark.read.parquet(os.path.join(source, "checkout.parquet")).drop("due_gmt").write.parquet(other)
    os.unlink(os.path.join(copy, "checkout.parquet"))
    os.symlink(other, os.path.join(copy, "checkout.parquet"))
    with pytest.raises(Exception, match="due_gmt"):
        jobs.overdue_renewal_export(spark, copy)
