"""Reports on who is told what, over the hand-made snapshot with two more loans; rows worked out by hand."""

import pytest

from noticeflow.operators import analytics, quality
from tests.tables import AS_OF, make_tables, ts
from tests.test_golden import GOLDEN, _money_rows

MORE = dict(
    # One day late, by a patron without card view or numbers; eight days late, by the first patron.
    checkout=[(3, 4, 15, ts("2024-01-01 00:00:00"), ts("2024-01-31 04:00:00"), 5, 0),
              {"id": 4, "patron_record_id": 1, "item_record_id": 16, "due_gmt": ts("2024-01-24 04:00:00")}],
    patron_record=[{"id": 4}], item_record=[(15, "-"), (16, "-")],
    record_metadata=[(4, "p", 104), (15, "i", 205), (16, "i", 206)],
    bib_record_item_record_link=[(22, 15, 0), (21, 16, 0)],
    varfield=[{"record_id": k, "varfield_type_code": "b", "field_content": f"300{k}"} for k in (15, 16)])


@pytest.fixture(scope="module")
def t(spark):
    rows = {name: [*own, *MORE.get(name, [])] for name, own in GOLDEN.items()}
    rows["patron_record"] = _money_rows([dict(r) for r in rows["patron_record"]])
    return make_tables(spark, **rows)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_newly_overdue_loans_were_not_late_yesterday(t):
    found = analytics.newly_overdue_notices(t, AS_OF, "UTC")
    assert rows(found, "patron_no", "item_no", "due_date") == [("p104a", "i205a", "01-31-2024")]


def test_reach_by_text_and_by_voice(t):
    assert rows(analytics.notice_reach(t, AS_OF, "UTC")) == [
        ("overdue_window", "p101a", 2, True, False), ("overdue_window", "p104a", 1, False, False),
        ("renewal_window", "p102a", 1, False, True)]
    assert rows(analytics.unreachable_patrons(t, AS_OF, "UTC")) == [("p104a", 1)]


def test_digest_counts_each_feed(t):
    assert rows(analytics.patron_notice_digest(t, AS_OF, "UTC")) == [
        ("p101a", 1, 2, 0), ("p102a", 0, 0, 1), ("p104a", 0, 1, 0)]


def test_file_order(t):
    found = analytics.sorted_loans(t, AS_OF, "UTC").select("position", "patron_no", "item_barcode")
    assert rows(found) == [(1, "p101a", "30011"), (2, "p101a", "30016"), (3, "p104a", "30015")]


def test_aging(t):
    # Seven days are the first week, eight the second; the second loan has no rule.
    assert rows(analytics.overdue_aging(t, AS_OF, "UTC")) == [(1, 5, 2, 2), (2, None, 1, 1)]
    assert rows(analytics.hold_shelf_aging(t, AS_OF, "UTC")) == [(0, 1, 1)]


def test_bibs_with_several_titles(spark):
    again = {"record_id": 21, "marc_tag": "245", "tag": "a"}
    t = make_tables(spark, **GOLDEN | {"patron_record": [], "subfield": [
        again | {"content": c} for c in ("Tide /", "Tide /", "Low tide", None)]})
    assert rows(quality.multi_title_bibs(t)) == [(21, ["Low tide", "Tide "], 4)]
