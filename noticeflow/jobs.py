"""Ready-to-run jobs: each takes a session and a snapshot folder and returns its DataFrame.

The folder holds one Parquet dataset per circulation table (``<table>.parquet``).  Jobs compute
as of ``SNAPSHOT_AS_OF`` in ``TZ`` unless told otherwise; feeds, exports and streams write into
a fresh folder under the session's shared work root (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from noticeflow import schema as S
from noticeflow.operators import (
    analytics, borrowing, contacts, deliveries, duplicates, holdcounts, holds, households, loans, messages, pulls,
    quality, queues, records, sketches,
)
from noticeflow.plans import export, purge, runs, unsent
from noticeflow.plans.render import export_lines as render_lines
from noticeflow.session import scratch_path, work_root
from noticeflow.sources import snapshot
from noticeflow.sources.tables import SchemaMismatch, read_declared, read_tables, table_path
from noticeflow.streaming import feeds as streams
from noticeflow.streaming.sources import stream_table

# The instant the circulation snapshot was taken; notices are computed as of it.
SNAPSHOT_AS_OF = dt.datetime(2024, 2, 1, 12, 0, 0)
TZ = "UTC"
# Zone used to show due dates in a zone other than UTC.
DISPLAY_TZ = "America/Los_Angeles"


def _t(spark: SparkSession, root: str):
    """Tables read with their declared schemas: a column stored with another type fails the scan.

    ``snapshot_load`` is the strict entry point that checks every stored schema up front.
    """
    return read_declared(spark, root)


def _checked(spark: SparkSession, root: str):
    """Tables for jobs that publish files: a missing column fails the feeds that need the table
    instead of reading as NULL and leaving them empty."""
    return read_tables(spark, root)


def _run_date(as_of: dt.datetime = SNAPSHOT_AS_OF) -> dt.date:
    return as_of.date()


# Feeds -----------------------------------------------------------------------------------------

def holds_on_shelf(spark, root):
    return holds.holds_on_shelf(_t(spark, root), TZ)


def holds_ready(spark, root):
    return holds.holds_ready(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def loan_notices(spark, root):
    return loans.loan_notices(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def overdue_weekly(spark, root):
    return loans.overdue_weekly(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def overdue_window(spark, root):
    return loans.overdue_window(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def overdue_window_exact(spark, root):
    return loans.overdue_window(_t(spark, root), SNAPSHOT_AS_OF, TZ, exact=True)


def renewal_exact(spark, root):
    return loans.renewal_exact(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def renewal_window(spark, root):
    return loans.renewal_window(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def sms_patrons(spark, root):
    return contacts.sms_patrons(_t(spark, root))


def sms_patrons_strict(spark, root):
    return contacts.sms_patrons(_t(spark, root), strict=True)


def voice_patrons(spark, root):
    return contacts.voice_patrons(_t(spark, root))


def channel_preference(spark, root):
    return contacts.channel_preference(_t(spark, root))


# Building blocks -------------------------------------------------------------------------------

def record_numbers(spark, root):
    return records.record_numbers(_t(spark, root))


def item_primary_bib(spark, root):
    return records.item_primary_bib(_t(spark, root))


def item_all_bibs(spark, root):
    return records.item_all_bibs(_t(spark, root))


def bib_titles(spark, root):
    return records.bib_titles(_t(spark, root))


def item_barcodes(spark, root):
    return records.item_barcode_rows(_t(spark, root))


def item_property_barcodes(spark, root):
    return records.item_property_barcodes(_t(spark, root))


def hold_counts(spark, root):
    return holdcounts.hold_counts(_t(spark, root))


def hold_counts_exact(spark, root):
    return holdcounts.hold_counts(_t(spark, root), exact=True)


def patron_balances(spark, root):
    return records.patron_balances(_t(spark, root))


def due_dates(spark, root):
    return records.due_dates(_t(spark, root), SNAPSHOT_AS_OF, DISPLAY_TZ)


def settled_items(spark, root):
    return records.settled_items(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def sorted_loans(spark, root):
    return analytics.sorted_loans(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def sorted_contacts(spark, root):
    return analytics.sorted_contacts(_t(spark, root))


# Sources ---------------------------------------------------------------------------------------

def source_row_counts(spark, root):
    return snapshot.source_row_counts(_t(spark, root))


def snapshot_load(spark, root):
    result = snapshot.snapshot_load(spark, read_tables(spark, root), scratch_path(spark, "snapshot"),
                                    _run_date())
    if result.failures:
        raise SchemaMismatch("; ".join(result.failures.values()))
    return result.counts


# Exports ---------------------------------------------------------------------------------------

def _records(result: export.RunResult) -> DataFrame:
    if result.failures:
        raise RuntimeError("; ".join(f"{k}: {v}" for k, v in result.failures.items()))
    return result.records


def export_lines(spark, root):
    return render_lines(loans.overdue_window(_t(spark, root), SNAPSHOT_AS_OF, TZ,
                                             ordered=False))


def daily_notice_export(spark, root):
    return _records(runs.daily_notice_export(spark, _checked(spark, root), SNAPSHOT_AS_OF,
                                             scratch_path(spark, "exports"), TZ))


def ready_holds_export(spark, root):
    return _records(runs.ready_holds_export(spark, _checked(spark, root), SNAPSHOT_AS_OF,
                                            scratch_path(spark, "exports"), TZ))


def overdue_renewal_export(spark, root):
    return _records(runs.overdue_renewal_export(spark, _checked(spark, root), SNAPSHOT_AS_OF,
                                                scratch_path(spark, "exports"), TZ))


def contact_list_export(spark, root):
    return _records(runs.contact_list_export(spark, _checked(spark, root), SNAPSHOT_AS_OF,
                                             scratch_path(spark, "exports"), TZ))


def _written_lines(spark, root, feeds) -> DataFrame:
    out = scratch_path(spark, "exports")
    result = export.run_feeds(spark, _checked(spark, root), feeds, SNAPSHOT_AS_OF, out, TZ)
    _records(result)
    return export.read_lines(spark, out, result.run_date).select("file", "line")


def export_file(spark, root):
    return _written_lines(spark, root, ["holds_ready"])


def export_weekly_split(spark, root):
    return _written_lines(spark, root, ["overdue_weekly"])


def export_manifest(spark, root):
    out = scratch_path(spark, "exports")
    result = export.run_feeds(spark, _checked(spark, root), runs.DAILY + runs.CONTACTS,
                              SNAPSHOT_AS_OF, out, TZ)
    _records(result)
    return result.manifest.select("file", "feed", "destination", "data_rows", "unsafe_rows")


def export_history_rerun(spark, root):
    out = scratch_path(spark, "exports")
    t = _t(spark, root)
    for as_of in (SNAPSHOT_AS_OF, SNAPSHOT_AS_OF + dt.timedelta(days=1), SNAPSHOT_AS_OF):
        _records(runs.overdue_renewal_export(spark, t, as_of, out, TZ))
    return export.files_present(spark, out).select("run_date", "file", "lines")


# Reports ---------------------------------------------------------------------------------------

def hold_status_summary(spark, root):
    return analytics.hold_status_summary(_t(spark, root))


def top_held_titles(spark, root):
    return analytics.top_held_titles(_t(spark, root))


def patron_loan_load(spark, root):
    return analytics.patron_loan_load(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def due_calendar(spark, root):
    return analytics.due_calendar(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def overdue_aging(spark, root):
    return analytics.overdue_aging(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def hold_shelf_aging(spark, root):
    return analytics.hold_shelf_aging(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def pickup_location_workload(spark, root):
    return analytics.pickup_location_workload(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def patron_notice_digest(spark, root):
    return analytics.patron_notice_digest(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def notice_reach(spark, root):
    return analytics.notice_reach(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def unreachable_patrons(spark, root):
    return analytics.unreachable_patrons(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def hold_queue_pressure(spark, root):
    return analytics.hold_queue_pressure(_t(spark, root))


def newly_overdue_notices(spark, root):
    return analytics.newly_overdue_notices(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def referential_integrity(spark, root):
    return quality.referential_integrity(_t(spark, root))


def barcode_disagreement(spark, root):
    return quality.barcode_disagreement(_t(spark, root))


def multi_title_bibs(spark, root):
    return quality.multi_title_bibs(_t(spark, root))


def record_number_collisions(spark, root):
    return quality.record_number_collisions(_t(spark, root))


def shared_phone_numbers(spark, root):
    return quality.shared_phone_numbers(_t(spark, root))


def hold_count_inflation(spark, root):
    return quality.hold_count_inflation(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def phone_household_groups(spark, root):
    return households.phone_household_groups(_t(spark, root))


def approx_notified_patrons(spark, root):
    return sketches.approx_notified_patrons(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def approx_hold_queue_quantiles(spark, root):
    return sketches.approx_hold_queue_quantiles(_t(spark, root))


# Streams ---------------------------------------------------------------------------------------

def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def holds_ready_stream(spark, root):
    paths = streams.StreamPaths(scratch_path(spark, "holds-ready-stream"))
    rows = stream_table(spark, "holds", table_path(root, "holds"))
    _drain(streams.holds_ready_stream(_t(spark, root), rows, SNAPSHOT_AS_OF, paths, TZ,
                                      available_now=True))
    return streams.read_holds_ready(spark, paths)


def overdue_window_stream(spark, root):
    paths = streams.StreamPaths(scratch_path(spark, "overdue-stream"))
    rows = stream_table(spark, "checkout", table_path(root, "checkout"))
    _drain(streams.overdue_window_stream(_t(spark, root), rows, SNAPSHOT_AS_OF, paths, TZ,
                                         available_now=True))
    return streams.read_overdue_window(spark, paths, SNAPSHOT_AS_OF, TZ)


def checkout_hourly_stream(spark, root):
    paths = streams.StreamPaths(scratch_path(spark, "checkout-hourly-stream"))
    rows = stream_table(spark, "checkout", table_path(root, "checkout"))
    _drain(streams.checkout_hourly_stream(rows, paths, available_now=True))
    return streams.read_checkout_hourly(spark, paths)


def hold_placement_daily_stream(spark, root):
    paths = streams.StreamPaths(scratch_path(spark, "hold-placement-stream"))
    rows = stream_table(spark, "holds", table_path(root, "holds"))
    _drain(streams.hold_placement_daily_stream(rows, paths, available_now=True))
    return streams.read_hold_placement_daily(spark, paths)


def notice_bursts_stream(spark, root):
    paths = streams.StreamPaths(scratch_path(spark, "notice-bursts-stream"))
    rows = stream_table(spark, "sent_notices", table_path(root, "sent_notices"))
    _drain(streams.notice_bursts_stream(rows, paths, available_now=True))
    return streams.read_notice_bursts(spark, paths)


# Reports beyond the notice feeds ---------------------------------------------------------------

def hold_expiry_notices(spark, root):
    return analytics.hold_expiry_notices(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def loans_by_branch(spark, root):
    return analytics.loans_by_branch(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def frozen_hold_backlog(spark, root):
    return analytics.frozen_hold_backlog(_t(spark, root))


def card_expiry_notices(spark, root):
    return analytics.card_expiry_notices(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def hold_pull_list(spark, root):
    return pulls.hold_pull_list(_t(spark, root), SNAPSHOT_AS_OF)


def hold_queue_positions(spark, root):
    return queues.hold_queue_positions(_t(spark, root), SNAPSHOT_AS_OF)


def renewal_decisions(spark, root):
    return queues.renewal_decisions(_t(spark, root), SNAPSHOT_AS_OF, TZ)


def duplicate_bibs(spark, root):
    return duplicates.duplicate_bibs(_t(spark, root))


def co_borrowed_titles(spark, root):
    work_root(spark)
    return borrowing.co_borrowed_titles(_t(spark, root))


# Notices with a memory -------------------------------------------------------------------------

def _sent(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.SENT_NOTICES).parquet(table_path(root, "sent_notices"))


def notice_response(spark, root):
    return messages.notice_response(_t(spark, root), _sent(spark, root))


def contact_repair_list(spark, root):
    return deliveries.contact_repair_list(_t(spark, root), _sent(spark, root))


def unusual_notice_days(spark, root):
    work_root(spark)
    return deliveries.unusual_notice_days(_sent(spark, root))


def patron_purge(spark, root):
    """Write the patron data without long-lapsed patrons to a new folder and count what went."""
    return purge.purge_patrons(spark, _checked(spark, root), _sent(spark, root), SNAPSHOT_AS_OF,
                               scratch_path(spark, "purged"))


def unsent_notices(spark, root):
    run = unsent.unsent_notice_export(spark, _checked(spark, root), _sent(spark, root),
                                      SNAPSHOT_AS_OF, scratch_path(spark, "exports"), TZ)
    _records(run.files)
    return run.logged


def patron_messages(spark, root):
    """Today's messages; notices that need printed mail are written beside them."""
    t = _checked(spark, root)
    known = messages.sent_before(t, _sent(spark, root), SNAPSHOT_AS_OF, TZ)
    held, lent = unsent.stage_unsent(spark, t, known, SNAPSHOT_AS_OF, TZ)
    numbers = messages.message_numbers(t).checkpoint()
    messages.printed_mail(held, lent, numbers).write.parquet(scratch_path(spark, "printed-mail"))
    return messages.patron_messages(held, lent, numbers)
