"""Notices with a memory, messages, the pull list and the hold backlog, by hand-worked rows."""

import dataclasses
import datetime as dt

import pytest

from noticeflow import schema as S
from noticeflow.operators import analytics, messages, pulls
from noticeflow.plans import unsent
from tests.tables import AS_OF, make_tables, ts
from tests.test_golden import GOLDEN, _money_rows

DUE = ts("2024-01-25 04:00:00")


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(spark, **GOLDEN | {
        "patron_record": _money_rows([dict(r) for r in GOLDEN["patron_record"]])})


def log(spark, *rows):
    """Made-up log rows: (sent_gmt, feed, patron, item, due_gmt, outcome)."""
    return spark.createDataFrame(
        [(k, sent, feed, "sms", patron, item, due, outcome)
         for k, (sent, feed, patron, item, due, outcome) in enumerate(rows)], S.SENT_NOTICES)


def unsent_keys(t, sent):
    known = messages.sent_before(t, sent, AS_OF)
    held, lent = messages.unsent_holds(t, known, AS_OF), messages.unsent_loans(t, known, AS_OF)
    return {tuple(r) for r in messages.notice_keys(held, lent).collect()}


HOLD = ("holds", "p101a", "i203a", None)
LATE = ("overdue", "p101a", "i201a", "01-25-2024")
SOON = ("renew", "p102a", "i202a", "02-03-2024")


def test_only_notices_that_reached_nobody_are_sent_again(spark, t):
    day = ts("2024-01-31 12:00:00")
    assert unsent_keys(t, log(spark)) == {HOLD, LATE, SOON}
    assert unsent_keys(t, log(spark, (day, "holds", 1, 13, None, None),
                              (day, "overdue", 1, 11, DUE, "failed"),
                              (AS_OF, "renew", 2, 12, ts("2024-02-03 04:00:00"), None))) == {LATE, SOON}
    # A renewed loan has another due date, so its notice is new; repeats in the log change nothing.
    assert unsent_keys(t, log(spark, *[(day, "overdue", 1, 11, DUE, "delivered")] * 2,
                              (day, "renew", 2, 12, ts("2024-01-20 04:00:00"), "delivered"))) == {
        HOLD, SOON}


def test_a_rerun_replaces_its_log(spark, t, out_dir, monkeypatch):
    everything = log(spark, *[(ts("2024-01-31 12:00:00"), feed, patron, item, due, "delivered")
                              for feed, patron, item, due in (("holds", 1, 13, None), ("overdue", 1, 11, DUE),
                                                              ("renew", 2, 12, ts("2024-02-03 04:00:00")))])

    def run(sent):
        return {tuple(r) for r in unsent.unsent_notice_export(spark, t, sent, AS_OF, out_dir).logged.collect()}

    assert run(log(spark)) == {HOLD, LATE, SOON}
    real = unsent.run_feeds

    def without_overdue(*args, **options):
        files = real(*args, **options)
        return dataclasses.replace(files, written=[f for f in files.written if f != "overdue_window"])

    monkeypatch.setattr(unsent, "run_feeds", without_overdue)
    assert run(everything) == {LATE}
    monkeypatch.undo()
    assert run(everything) == set()


def test_a_run_remembers_what_it_sent(spark, t, out_dir):
    def run(as_of):
        found = unsent.unsent_notice_export(spark, t, log(spark), as_of, out_dir)
        assert not found.files.failures
        return {tuple(r) for r in found.logged.collect()}

    assert run(AS_OF) == {HOLD, LATE, SOON}
    assert run(AS_OF) == {HOLD, LATE, SOON}
    # Item 14 has settled by the next day, so its hold is ready; all else was sent.
    assert run(AS_OF + dt.timedelta(days=1)) == {("holds", "p102a", "i204a", None)}
    assert unsent.read_log(spark, out_dir).count() == 4


def test_messages_list_all_notices_of_a_patron(spark, t):
    known = messages.sent_before(t, log(spark), AS_OF)
    held, lent = messages.unsent_holds(t, known, AS_OF), messages.unsent_loans(t, known, AS_OF)
    numbers = messages.message_numbers(t)
    found = {(r.patron_no, r.channel, r.phone_digits): [tuple(n) for n in r.notices]
             for r in messages.patron_messages(held, lent, numbers).collect()}
    assert found == {
        ("p101a", "sms", "5550101"): [("holds", "i203a", None, "Moss"),
                                      ("overdue", "i201a", "01-25-2024", "Tide ")],
        ("p102a", "voice", "5550122"): [("renew", "i202a", "02-03-2024", "Moss")]}
    nobody = numbers.where("patron_no != 'p102a'")
    assert [tuple(r) for r in messages.printed_mail(held, lent, nobody).collect()] == [SOON]


def test_notice_response(spark, t):
    day = ts("2024-01-20 12:00:00")
    sent = log(spark, *[(day, "overdue", 1, 11, DUE, None)] * 2,
               (day, "overdue", 1, 11, ts("2024-01-18 04:00:00"), None),
               (day, "overdue", 2, 99, DUE, None), (day, "overdue", 2, 12, None, None),
               (day, "holds", 1, 13, None, None))
    assert [tuple(r) for r in messages.notice_response(t, sent).collect()] == [
        ("overdue", "sms", None, 4, 1, 1, 2)]


def test_each_copy_goes_to_one_hold(spark):
    def hold(key, record, day, **more):
        return {"id": key, "patron_record_id": 1, "record_id": record, "status": "0",
                "placed_gmt": dt.datetime(2024, 1, day), "pickup_location_code": f"p{key}"} | more

    t = make_tables(
        spark, item_record=[(11, "-", 0, "a"), (12, "-", 0, "b"), (13, "-", 0, "c"), (14, "m"),
                            (15, "-")],
        checkout=[(1, 1, 15, None, None)], item_record_property=[(12, None, "QA 1")],
        bib_record_item_record_link=[(21, k, 0) for k in range(11, 16)],
        holds=[hold(1, 11, 5), hold(2, 11, 4), hold(3, 21, 9), hold(4, 21, 2, is_frozen=True),
               hold(5, 21, 3, expires_gmt=AS_OF), hold(6, 21, 8), hold(7, 21, 9), hold(8, 14, 1)])
    found = pulls.hold_pull_list(t, AS_OF).collect()
    # Hold 2 is first for item 11; items 12 and 13 go to the bib's holds 6 and 3 in some order.
    assert {r.hold_id for r in found} == {2, 3, 6} and len(found) == 3
    assert {r.item_record_id for r in found} == {11, 12, 13}
    assert next(r.item_record_id for r in found if r.hold_id == 2) == 11
    assert {r.item_record_id: r.call_number for r in found} == {11: None, 12: "QA 1", 13: None}


def test_backlog_counts_a_hold_once_per_bib(spark):
    t = make_tables(
        spark, record_metadata=[(22, "b", 2), (23, "b", 3)],
        bib_record_item_record_link=[(21, 11, 0), (21, 11, 1), (22, 11, 1)],
        holds=[{"id": k, "patron_record_id": 1, "record_id": r, "status": s, "is_frozen": f}
               for k, (r, s, f) in enumerate([(11, "0", True), (22, "0", False), (22, "t", False),
                                              (23, "0", True), (99, "0", True)])])
    assert {tuple(r) for r in analytics.frozen_hold_backlog(t).collect()} == {
        (21, 1, 0, 1.0), (22, 1, 1, 0.5), (23, 1, 0, 1.0)}


def test_expiring_cards_of_notified_patrons(spark):
    def cards(first, second):
        rows = [{"id": 1, "owed_amt": "0", "expiration_date_gmt": first},
                {"id": 2, "owed_amt": "0", "expiration_date_gmt": second},
                {"id": 3, "expiration_date_gmt": ts("2024-02-02 00:00:00")}]
        t = make_tables(spark, **GOLDEN | {"patron_record": _money_rows(rows)})
        return {tuple(r) for r in analytics.card_expiry_notices(t, AS_OF).collect()}

    # Patron 3 has no notice today.
    assert cards(ts("2024-03-02 23:00:00"), ts("2024-03-03 00:00:00")) == {
        (1, "p101a", "03-02-2024", 30)}
    assert cards(None, ts("2020-02-01 00:00:00")) == {(2, "p102a", "02-01-2020", -1461)}
