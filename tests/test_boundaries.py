"""Edges of the date windows, time zones, rounding, missing values and repeated attributes."""

import datetime as dt
import decimal

import pytest

from noticeflow.functions.predicates import local_midnight_utc
from noticeflow.operators import contacts, holds, loans, records
from noticeflow.plans.render import export_lines
from tests.tables import AS_OF, make_tables, ts

DAY = dt.timedelta(days=1)


def loan_tables(spark, due_times, owed=None, barcodes=True, titles=None, links=None):
    """One patron with one loan per due time; each item has its own bib."""
    n = len(due_times)
    checkout = [(k, 1, 100 + k, ts("2024-01-01 00:00:00"), due, 1, 0)
                for k, due in enumerate(due_times)]
    meta = [(1, "p", 1)] + [(100 + k, "i", 500 + k) for k in range(n)]
    varfield = [{"record_id": 100 + k, "varfield_type_code": "b", "field_content": f"B {k}"}
                for k in range(n)] if barcodes else []
    varfield += titles or []
    return make_tables(
        spark,
        checkout=checkout,
        patron_record=[{"id": 1, "owed_amt": owed}],
        item_record=[(100 + k, "-") for k in range(n)],
        record_metadata=meta,
        bib_record_item_record_link=links or [(900 + k, 100 + k, 0) for k in range(n)],
        varfield=varfield)


def days_late_of(rows):
    return sorted((dt.date(2024, 2, 1) - dt.datetime.strptime(r.due_date, "%m-%d-%Y").date()).days
                  for r in rows)


def at(days_late, hour=10):
    return dt.datetime(2024, 2, 1, hour) - days_late * DAY


def test_overdue_window_edges(spark):
    t = loan_tables(spark, [at(0), at(1), at(30), at(31), None])
    assert days_late_of(loans.overdue_window(t, AS_OF).collect()) == [1, 30]


def test_weekly_steps(spark):
    t = loan_tables(spark, [at(d) for d in (-7, 0, 7, 8, 49, 56)])
    rows = loans.overdue_weekly(t, AS_OF).collect()
    assert days_late_of(rows) == [7, 49]
    assert sorted(r.week for r in rows) == [1, 7]


def test_renewal_edges(spark):
    t = loan_tables(spark, [at(1), at(0), at(-2), at(-3)])
    assert days_late_of(loans.renewal_window(t, AS_OF).collect()) == [-2, 0]
    assert days_late_of(loans.renewal_exact(t, AS_OF).collect()) == [-2]


def test_loan_due_earlier_today_is_a_courtesy_notice(spark):
    t = loan_tables(spark, [ts("2024-02-01 07:59:59")])
    assert days_late_of(loans.renewal_window(t, AS_OF).collect()) == [0]
    assert loans.overdue_window(t, AS_OF).count() == 0


def test_local_due_date_in_los_angeles(spark):
    t = loan_tables(spark, [ts("2024-02-01 03:00:00")])
    row = records.due_dates(t, AS_OF, "America/Los_Angeles").collect()[0]
    assert (row.due_date, row.days_late) == ("01-31-2024", 1)
    rows = loans.overdue_window(t, AS_OF, "America/Los_Angeles").collect()
    assert [r.due_date for r in rows] == ["01-31-2024"]


def test_weekly_in_los_angeles_is_eight_days(spark):
    t = loan_tables(spark, [ts("2024-01-25 03:00:00")])
    assert loans.overdue_weekly(t, AS_OF, "America/Los_Angeles").count() == 0
    assert loans.overdue_weekly(t, AS_OF, "UTC").count() == 1


@pytest.mark.parametrize("tz", ["America/Los_Angeles", "Europe/Berlin", "Australia/Lord_Howe",
                                "America/Santiago"])
def test_day_ranges_across_daylight_saving_agree_with_date_subtraction(spark, tz):
    # Hourly due instants over the spring and autumn changes of each zone.
    starts = [dt.datetime(2024, 3, 5), dt.datetime(2024, 10, 20), dt.datetime(2024, 3, 28)]
    due = [s + dt.timedelta(hours=h) for s in starts for h in range(0, 24 * 16, 5)]
    for as_of in (dt.datetime(2024, 3, 20, 12), dt.datetime(2024, 11, 4, 12),
                  dt.datetime(2024, 4, 12, 12)):
        t = loan_tables(spark, due)
        got = sorted(r.due_date for r in loans.overdue_window(t, as_of, tz, days=(1, 9)).collect())
        all_rows = records.due_dates(t, as_of, tz).collect()
        want = sorted(r.due_date for r in all_rows if r.days_late is not None
                      and 1 <= r.days_late <= 9)
        assert got == want


def test_local_midnight_is_first_instant_of_the_day():
    # Santiago moves its clocks at midnight; the day starts at 01:00 local.
    first = local_midnight_utc(dt.date(2024, 9, 8), "America/Santiago")
    assert first == dt.datetime(2024, 9, 8, 4, 0)


def test_money_rounds_half_away_from_zero(spark):
    t = make_tables(spark, patron_record=[{"id": 1, "owed_amt": decimal.Decimal("2.345")},
                                          {"id": 2, "owed_amt": decimal.Decimal("-2.345")},
                                          {"id": 3}])
    got = {r.id: r.money_owed for r in records.patron_balances(t).collect()}
    assert got == {1: decimal.Decimal("2.35"), 2: decimal.Decimal("-2.35"), 3: None}


def test_null_due_date_in_no_feed_and_null_pickup_only_on_shelf(spark):
    t = loan_tables(spark, [None])
    for feed in (loans.overdue_window, loans.renewal_window, loans.overdue_weekly):
        assert feed(t, AS_OF).count() == 0
    h = make_tables(
        spark,
        holds=[(1, 1, 10, ts("2024-01-01 00:00:00"), "0", None)],
        patron_record=[{"id": 1}],
        item_record=[(10, "!")],
        record_metadata=[(1, "p", 1), (10, "i", 2, None, ts("2024-01-01 00:00:00"))],
        bib_record_item_record_link=[(20, 10, 0)])
    assert holds.holds_on_shelf(h).count() == 1
    assert holds.holds_ready(h, AS_OF).count() == 0


def test_loan_without_barcode_is_dropped(spark):
    assert loans.overdue_window(loan_tables(spark, [at(3)], barcodes=False), AS_OF).count() == 0


def test_untitled_bib_is_kept_and_two_marc_titles_give_two_rows(spark):
    t = loan_tables(spark, [at(3)])
    assert [r.title for r in loans.overdue_window(t, AS_OF).collect()] == [None]
    two = make_tables(
        spark,
        checkout=[(1, 1, 100, ts("2024-01-01 00:00:00"), at(3), 1, 0)],
        patron_record=[{"id": 1}], item_record=[(100, "-")],
        record_metadata=[(1, "p", 1), (100, "i", 5)],
        bib_record_item_record_link=[(900, 100, 0)],
        varfield=[{"record_id": 100, "varfield_type_code": "b", "field_content": "B"}],
        subfield=[{"record_id": 900, "marc_tag": "245", "tag": "a", "content": "One /"},
                  {"record_id": 900, "marc_tag": "245", "tag": "a", "content": "Two"}])
    assert sorted(r.title for r in loans.overdue_window(two, AS_OF).collect()) == ["One ", "Two"]


def test_repeated_titles_and_barcodes_multiply_counts(spark):
    # Two identical plain titles and a barcode that merges with another once spaces go.
    t = make_tables(
        spark,
        checkout=[(1, 1, 100, ts("2024-01-01 00:00:00"), at(3), 1, 0)],
        patron_record=[{"id": 1}], item_record=[(100, "-")],
        record_metadata=[(1, "p", 1), (100, "i", 5)],
        bib_record_item_record_link=[(900, 100, 0)],
        varfield=[{"record_id": 100, "varfield_type_code": "b", "field_content": "B 1"},
                  {"record_id": 100, "varfield_type_code": "b", "field_content": "B1"},
                  {"record_id": 900, "varfield_type_code": "t", "field_content": "T/"},
                  {"record_id": 900, "varfield_type_code": "t", "field_content": "T"}],
        holds=[(1, 1, 100, ts("2024-01-01 00:00:00"), "0", "x"),
               (2, 1, 900, ts("2024-01-01 00:00:00"), "b", "x")])
    rows = loans.overdue_window(t, AS_OF).collect()
    assert [(r.item_barcode, r.title, r.item_holds, r.bib_holds) for r in rows] == [
        ("B1", "T", 4, 4)]
    exact = loans.overdue_window(t, AS_OF, exact=True).collect()
    assert [(r.item_holds, r.bib_holds) for r in exact] == [(1, 1)]


def test_preference_must_be_exactly_one_letter(spark):
    t = make_tables(
        spark,
        patron_view=[(1, 11, "A"), (2, 12, "B"), (3, 13, "C")],
        varfield_view=[(n, "p", "o", None, 0, f"55{n}") for n in (11, 12, 13)]
        + [(11, "p", "e", None, 0, "text"), (12, "p", "e", None, 0, "t "),
           (13, "p", "e", None, 0, "t")])
    assert [r.barcode for r in contacts.sms_patrons(t).collect()] == ["C"]
    assert [(r.record_num, r.channel) for r in contacts.channel_preference(t).collect()] == [
        (13, "sms")]


def test_values_are_written_unchanged(spark):
    # Made-up titles holding a pipe, a quote and non-ASCII text.
    title = 'Ça "va" | très bien'
    t = loan_tables(spark, [at(3)], titles=[
        {"record_id": 900, "varfield_type_code": "t", "field_content": title}])
    line = export_lines(loans.overdue_window(t, AS_OF)).collect()[0].line
    assert line.split("|")[2:4] == ['Ça "va" ', " très bien"]
    assert line.count("|") == 11


def test_cluster_settings_size_partitions_to_the_input():
    from noticeflow.session import cluster_settings
    s = cluster_settings(100 << 40, 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert cluster_settings(1 << 20, 16)["spark.sql.shuffle.partitions"] == "48"
