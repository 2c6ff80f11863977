"""The scheduled export runs: which feeds go out together.

* ``daily_notice_export``   on-shelf holds, the seven weekly overdue files, two-day renewals;
* ``ready_holds_export``    holds ready for pickup (stricter rules, with the item barcode);
* ``overdue_renewal_export``  1-30 days overdue and due within two days;
* ``contact_list_export``   the text-message and voice-call contact lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from noticeflow.plans.export import RunResult, run_feeds
from noticeflow.sources.tables import Tables

DAILY = ("holds_on_shelf", "overdue_weekly", "renewal_exact")
READY_HOLDS = ("holds_ready",)
OVERDUE_RENEWAL = ("overdue_window", "renewal_window")
CONTACTS = ("sms_patrons", "voice_patrons")


def daily_notice_export(spark: SparkSession, t: Tables, as_of: dt.datetime, root: str,
                        tz: str = "UTC", run_date: dt.date | None = None) -> RunResult:
    return run_feeds(spark, t, DAILY, as_of, root, tz, run_date)


def ready_holds_export(spark: SparkSession, t: Tables, as_of: dt.datetime, root: str,
                       tz: str = "UTC", run_date: dt.date | None = None) -> RunResult:
    return run_feeds(spark, t, READY_HOLDS, as_of, root, tz, run_date)


def overdue_renewal_export(spark: SparkSession, t: Tables, as_of: dt.datetime, root: str,
                           tz: str = "UTC", run_date: dt.date | None = None) -> RunResult:
    return run_feeds(spark, t, OVERDUE_RENEWAL, as_of, root, tz, run_date)


def contact_list_export(spark: SparkSession, t: Tables, as_of: dt.datetime, root: str,
                        tz: str = "UTC", run_date: dt.date | None = None) -> RunResult:
    return run_feeds(spark, t, CONTACTS, as_of, root, tz, run_date)
