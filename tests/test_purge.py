"""Lapsed patrons leave every table, and nobody else does."""

import decimal

from noticeflow import schema as S
from noticeflow.plans import purge
from noticeflow.sources.tables import Tables
from tests.tables import AS_OF, make_tables, ts

OLD, RECENT = ts("2023-08-05 11:59:59"), ts("2023-08-05 12:00:00")


def test_lapsed_patrons_leave_every_table(spark, out_dir):
    people = range(1, 7)
    lapsed = {1: OLD, 2: RECENT, 3: OLD, 4: OLD, 5: None, 6: OLD}  # 3 owes money, 4 has a loan
    t = make_tables(
        spark, patron_record=[{"id": k, "expiration_date_gmt": lapsed[k], "owed_amt": decimal.Decimal(k == 3)}
                              for k in people],
        patron_view=[(k, 100 + k, "x") for k in people], checkout=[{"id": 1, "patron_record_id": 4, "item_record_id": 9}],
        # Patron 6 shares a public number with patron 5, and patron 1 with a bib.
        record_metadata=[(k, "p", 100 + min(k, 5)) for k in people] + [(21, "b", 101)],
        varfield=[{"record_id": k, "varfield_type_code": "x"} for k in (1, 1, 2, 21)],
        varfield_view=[(101, "p", "x", None, 0, "a"), (101, "b", "x", None, 0, "b"), (105, "p", "x", None, 0, "c")],
        patron_record_phone=[(1, 1, "555-0101"), (2, 1, "555-0102")],
        holds=[{"id": k, "patron_record_id": k, "record_id": 21, "status": "0"} for k in (1, 2, 99)])
    sent = spark.createDataFrame([(1, OLD, "holds", "sms", 6, 9, None, None)], S.SENT_NOTICES)
    found = purge.purge_patrons(spark, t, sent, AS_OF, f"{out_dir}/copy")
    assert {r["table_name"]: (r["rows_kept"], r["rows_removed"]) for r in found.collect()} == {
        "patron_record": (4, 2), "patron_view": (4, 2), "record_metadata": (5, 2), "varfield": (2, 2),
        "varfield_view": (2, 1), "patron_record_phone": (1, 1), "holds": (2, 1), "sent_notices": (0, 1)}
    copy = {n: spark.read.parquet(f"{out_dir}/copy/{n}.parquet") for n in [*purge.PATRON_COLUMNS, "varfield_view"]}
    again = purge.purge_patrons(spark, Tables.from_frames(copy | {"checkout": t.checkout}), copy["sent_notices"],
                                AS_OF, f"{out_dir}/again")
    assert {r["rows_removed"] for r in again.collect()} == {0}
