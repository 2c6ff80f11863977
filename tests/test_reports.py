"""Reports and lookups over the hand-made snapshot, with their rows worked out by hand."""

import pytest

from noticeflow.operators import analytics, holdcounts, holds, loans, quality, records
from tests.tables import AS_OF, make_tables
from tests.test_golden import GOLDEN, _money_rows


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(spark, **GOLDEN | {
        "patron_record": _money_rows([dict(r) for r in GOLDEN["patron_record"]])})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hold_counts_multiply_each_other_unless_exact(t):
    # Item 11 has two waiting holds, its bib 21 three holds; item 12 and bib 22 have none.
    assert rows(holdcounts.hold_counts(t)) == [(1, 21, 6, 6), (2, 22, None, None)]
    assert rows(holdcounts.hold_counts(t, exact=True)) == [(1, 21, 2, 3), (2, 22, None, None)]


def test_repeated_hold_rows_count_once_if_exact(spark):
    tables = make_tables(spark, holds=[GOLDEN["holds"][0]] * 3 + GOLDEN["holds"][1:])
    assert (11, 4, 4) in rows(holdcounts.record_hold_counts(tables))
    assert (11, 2, 2) in rows(holdcounts.record_hold_counts(tables, exact=True))


def test_loan_notices_cover_all_loans(t):
    found = {r.patron_no: (r.title, r.item_holds, r.bib_holds, r.days_late)
             for r in loans.loan_notices(t, AS_OF).collect()}
    assert found == {"p101a": ("Tide ", 6, 6, 7), "p102a": ("Moss", None, None, -2)}


def test_titles_prefer_the_catalogue_field(t):
    assert {(r["bib_record_id"], r["title"]) for r in records.bib_titles(t).collect()} == {
        (21, "Tide "), (22, "Moss")}


def test_hold_count_inflation_lists_the_notice_that_differs(t):
    found = quality.hold_count_inflation(t, AS_OF).collect()
    assert [r.patron_no for r in found] == ["p101a"]


def test_on_shelf_and_ready_holds_per_place(t):
    assert [r.pickup_location for r in holds.holds_on_shelf(t).collect()] == ["main"]
    assert [tuple(r)[:2] for r in analytics.pickup_location_workload(t, AS_OF).collect()] == [
        ("east", 1)]


def test_hold_on_an_unknown_record_is_labelled_so(spark):
    import datetime as dt
    hold = {"patron_record_id": 1, "status": "0", "expires_gmt": dt.datetime(2024, 2, 3)}
    tables = make_tables(
        spark, record_metadata=[(1, "p", 101), (21, "b", 7)], item_record=[(11, "-")],
        holds=[{"id": k, "record_id": r, **hold} for k, r in enumerate((11, 21, 99))])
    assert {(r.hold_id, r.level) for r in analytics.hold_expiry_notices(tables, AS_OF).collect()} == {
        (0, "item"), (1, "bib"), (2, "unknown")}
