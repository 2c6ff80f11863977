"""A daily run that sends each notice once.

It writes the holds, overdue and renewal files with only those notices that neither the service's
log nor an earlier run of this library has sent, and adds them to its own log::

    sent/run=YYYYMMDDTHHMMSS/*.parquet   the notices that the run of that instant sent

A rerun of the same instant looks only at earlier runs, so it finds the same notices and replaces
its own part of the log.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.operators import messages
from noticeflow.plans.export import RunResult, run_feeds
from noticeflow.session import folder_names, scratch_path
from noticeflow.sources.tables import Tables

FEEDS = {"holds_ready": messages.HOLDS, "overdue_window": messages.OVERDUE,
         "renewal_window": messages.RENEW}
_LOG_SCHEMA = "feed string, patron_no string, item_no string, due_date string, run string"


@dataclass
class UnsentRun:
    """The staged rows of a run's notices (``held``, ``lent``), its files and what it logged."""

    held: DataFrame
    lent: DataFrame
    files: RunResult
    logged: DataFrame


def log_path(root: str) -> str:
    return os.path.join(root, "sent")


def _run_key(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Notices logged under ``root`` with their ``run``; none before the first run."""
    if not folder_names(spark, log_path(root)):
        return spark.createDataFrame([], _LOG_SCHEMA)
    return spark.read.schema(_LOG_SCHEMA).parquet(log_path(root))


def stage_unsent(spark: SparkSession, t: Tables, known: DataFrame, as_of: dt.datetime,
                 tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Today's hold and loan notice rows that are not ``known``, each written once."""
    path = scratch_path(spark, "unsent")
    staged = []
    for name, rows in (("holds", messages.unsent_holds(t, known, as_of, tz)),
                       ("loans", messages.unsent_loans(t, known, as_of, tz))):
        rows.write.parquet(os.path.join(path, name))
        staged.append(spark.read.parquet(os.path.join(path, name)))
    return staged[0], staged[1]


def unsent_notice_export(spark: SparkSession, t: Tables, sent: DataFrame, as_of: dt.datetime,
                         root: str, tz: str = "UTC") -> UnsentRun:
    """Write and log the notices not sent before.

    A rerun replaces what its instant has logged, also if it finds nothing.  A feed whose files fail
    logs nothing new and keeps what it had logged.
    """
    earlier = read_log(spark, root).where(F.col("run") < _run_key(as_of))
    known = messages.sent_before(t, sent, as_of, tz).unionByName(
        earlier.select(*messages.NOTICE_KEY)).distinct()
    held, lent = stage_unsent(spark, t, known, as_of, tz)

    def of_feed(name: str):
        return lambda _t, _as_of, _tz: lent.where(F.col("feed") == name).select(*S.LOAN_COLUMNS)

    files = run_feeds(spark, t, FEEDS, as_of, root, tz, builders={
        "holds_ready": lambda _t, _as_of, _tz: held.select(*S.READY_HOLD_COLUMNS),
        "overdue_window": of_feed(messages.OVERDUE), "renewal_window": of_feed(messages.RENEW)})
    run, feed = _run_key(as_of), F.col("feed")
    written = [FEEDS[f] for f in files.written]
    # Written apart before the run's folder is replaced, as the old part of a failed feed is read from it.
    part = messages.notice_keys(held, lent).where(feed.isin(written)).unionByName(
        read_log(spark, root).where((F.col("run") == run) & ~feed.isin(written))
        .select(*messages.NOTICE_KEY)).checkpoint()
    part.write.mode("overwrite").parquet(os.path.join(log_path(root), f"run={run}"))
    logged = read_log(spark, root).where(F.col("run") == _run_key(as_of))
    return UnsentRun(held, lent, files, logged.select(*messages.NOTICE_KEY))
