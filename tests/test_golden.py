"""A hand-made circulation snapshot with the exact lines every feed must produce."""

import pytest

from noticeflow.operators import contacts, holds, loans
from noticeflow.plans.render import export_lines
from tests.tables import AS_OF, make_tables, ts

GOLDEN = dict(
    checkout=[(1, 1, 11, ts("2024-01-01 00:00:00"), ts("2024-01-25 04:00:00"), 5, 1),
              (2, 2, 12, ts("2024-01-01 00:00:00"), ts("2024-02-03 04:00:00"), 7, 0)],
    holds=[(1, 2, 11, ts("2024-01-05 00:00:00"), "0", "main"),
           (2, 3, 11, ts("2024-01-05 00:00:00"), "0", "main"),
           (3, 1, 21, ts("2024-01-05 00:00:00"), "0", "main"),
           (4, 2, 21, ts("2024-01-05 00:00:00"), "0", "main"),
           (5, 3, 21, ts("2024-01-05 00:00:00"), "t", "main"),
           (6, 1, 13, ts("2024-01-05 00:00:00"), "i", "east"),
           (7, 2, 14, ts("2024-01-05 00:00:00"), "b", "main")],
    patron_record=[{"id": 1, "owed_amt": "3.5"}, {"id": 2, "owed_amt": "0"}, {"id": 3}],
    item_record=[(11, "-"), (12, "-"), (13, "#"), (14, "!")],
    item_record_property=[(13, "IB13")],
    record_metadata=[(1, "p", 101), (2, "p", 102), (3, "p", 103), (11, "i", 201), (12, "i", 202),
                     (13, "i", 203, None, ts("2024-02-01 10:30:00")),
                     (14, "i", 204, None, ts("2024-02-01 11:00:00")), (21, "b", 102)],
    bib_record_item_record_link=[(21, 11, 0), (22, 12, 0), (22, 13, 0), (21, 14, 0)],
    subfield=[{"record_id": 21, "marc_tag": "245", "tag": "a", "content": "Tide /"},
              {"record_id": 21, "marc_tag": "245", "tag": "b", "content": "a subtitle"}],
    varfield=[{"record_id": 22, "varfield_type_code": "t", "field_content": "Moss//"},
              {"record_id": 11, "varfield_type_code": "b", "field_content": "30 011"},
              {"record_id": 12, "varfield_type_code": "b", "field_content": "30012"}],
    patron_view=[(1, 101, "PB1"), (2, 102, "PB2"), (3, 103, None)],
    varfield_view=[(101, "p", "o", None, 0, "555-0101"), (101, "p", "e", None, 0, "T"),
                   (102, "p", "o", None, 0, "555-0102"), (102, "p", "e", None, 0, "p"),
                   (102, "b", "e", None, 0, "t"), (103, "p", "o", None, 0, "555-0103"),
                   (103, "p", "e", None, 0, "t")],
    patron_record_phone=[(2, 1, "555-0122"), (2, 2, "555-0132")],
)


def _money_rows(rows):
    import decimal
    for row in rows:
        if isinstance(row, dict) and isinstance(row.get("owed_amt"), str):
            row["owed_amt"] = decimal.Decimal(row["owed_amt"])
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    tables = dict(GOLDEN)
    tables["patron_record"] = _money_rows([dict(r) for r in GOLDEN["patron_record"]])
    return make_tables(spark, **tables)


def lines(df):
    return sorted(r.line for r in export_lines(df).collect())


def test_holds_on_shelf(golden):
    assert lines(holds.holds_on_shelf(golden)) == ["Tide |02-01-2024|i204a|p102a|main"]


def test_holds_ready_keeps_ninety_minutes_and_drops_exactly_one_hour(golden):
    assert lines(holds.holds_ready(golden, AS_OF)) == ["Moss|02-01-2024|i203a|p101a|east|IB13"]


OVERDUE = "p101a|30011|Tide |01-25-2024|i201a|3.50|5|6|6|1|b102a"
RENEWAL = "p102a|30012|Moss|02-03-2024|i202a|0.00|7|||0|"


def test_overdue_window_reports_inflated_counts(golden):
    assert lines(loans.overdue_window(golden, AS_OF)) == [OVERDUE]


def test_overdue_window_exact_counts_each_hold_once(golden):
    assert lines(loans.overdue_window(golden, AS_OF, exact=True)) == [
        "p101a|30011|Tide |01-25-2024|i201a|3.50|5|2|3|1|b102a"]


def test_overdue_weekly_is_week_one(golden):
    rows = loans.overdue_weekly(golden, AS_OF).collect()
    assert [r.week for r in rows] == [1]
    assert lines(loans.overdue_weekly(golden, AS_OF).drop("week")) == [OVERDUE]


def test_renewals_show_fallback_title_blank_counts_and_missing_bib(golden):
    assert lines(loans.renewal_exact(golden, AS_OF)) == [RENEWAL]
    assert lines(loans.renewal_window(golden, AS_OF)) == [RENEWAL]


def test_contact_lists(golden):
    sms = [tuple(r) for r in contacts.sms_patrons(golden).collect()]
    assert sms == [("555-0101", "PB1"), ("555-0102", "PB2"), ("555-0103", None)]
    strict = [tuple(r) for r in contacts.sms_patrons(golden, strict=True).collect()]
    assert strict == [("555-0101", "PB1"), ("555-0103", None)]
    assert [tuple(r) for r in contacts.voice_patrons(golden).collect()] == [("555-0122", "PB2")]
