"""Continuously maintained feeds and arrival reports.

* ``holds_ready_stream``: ready-for-pickup notices for hold rows as they arrive, appended to a
  Parquet table (file sink: exactly once through the checkpoint).  Each notice depends on its
  own hold row only, so the other tables are joined as static reference data.
* ``overdue_window_stream``: overdue notice groups maintained as loan rows arrive.  Each
  micro-batch joins its loans to the lookups and merges its groups' hold sums into a
  ``MergedTable``, which has one row per group.
* ``checkout_hourly_stream`` and ``hold_placement_daily_stream``: counts per hour of checkout
  and per placement day and branch, written to an ``AdditiveTable``, so a row arriving weeks late
  still adds to its window and no state grows with the history.  Distinct patrons per hour stay exact:
  batches write counts per (hour, patron), and patrons are counted when the table is read.
* ``notice_bursts_stream``: several notices to one patron within hours.  Batches write the first and
  last notice per (hour, patron), and bursts are put together when the table is read, so a late notice
  can still join two of them.

Static lookups (titles, barcodes, hold counts) are checkpointed once when a stream starts, so
micro-batches read them instead of recomputing them from the source tables.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noticeflow import schema as S
from noticeflow.functions.predicates import due_days_between
from noticeflow.operators import holdcounts, holds, loans
from noticeflow.operators.records import item_barcodes, title_candidates
from noticeflow.session import work_root
from noticeflow.sources.tables import Tables
from noticeflow.streaming.sinks import AdditiveTable, MergedTable


@dataclass
class StreamPaths:
    """Where a stream keeps its result table and its checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "table")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def holds_ready_stream(t: Tables, hold_rows: DataFrame, as_of: dt.datetime, paths: StreamPaths,
                       tz: str = "UTC", available_now: bool = False,
                       interval: str | None = None) -> StreamingQuery:
    """Append ready-for-pickup notices of arriving holds to ``paths.table``."""
    work_root(hold_rows.sparkSession)
    t = t.with_derived(title_candidates=title_candidates(t).checkpoint())
    notices = holds.holds_ready(t, as_of, tz, holds=hold_rows)
    writer = (notices.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.table))
    return _trigger(writer, available_now, interval).start()


def read_holds_ready(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table).select(*S.READY_HOLD_COLUMNS)


def _overdue_groups(t: Tables, as_of: dt.datetime, tz: str, days: tuple[int, int]):
    """Per-batch aggregation of arriving loans into overdue notice groups."""
    titles = title_candidates(t).checkpoint()
    barcodes = item_barcodes(t).checkpoint()
    counts = holdcounts.record_hold_counts(t).checkpoint()

    def due(c):
        return due_days_between(c, as_of, tz, days[0], days[1])

    def aggregate(batch: DataFrame) -> DataFrame:
        rows = loans.loan_notice_rows(t.replace(checkout=batch), tz, due, titles=titles,
                                      barcodes=barcodes, counts=counts)
        return rows.groupBy(*loans.GROUP_KEYS).agg(*loans.inflated_sums())

    return aggregate


def overdue_window_stream(t: Tables, loan_rows: DataFrame, as_of: dt.datetime,
                          paths: StreamPaths, tz: str = "UTC", days: tuple[int, int] = (1, 30),
                          available_now: bool = False, interval: str | None = None
                          ) -> StreamingQuery:
    """Maintain overdue notice groups of arriving loans, one row per group."""
    work_root(loan_rows.sparkSession)
    sink = MergedTable(paths.table, loans.GROUP_KEYS)
    writer = (loan_rows.writeStream.foreachBatch(sink.writer(_overdue_groups(t, as_of, tz, days)))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_overdue_window(spark: SparkSession, paths: StreamPaths, as_of: dt.datetime,
                        tz: str = "UTC") -> DataFrame:
    groups = MergedTable(paths.table, loans.GROUP_KEYS).read(spark)
    return loans.sort_notices(loans.notices_from_groups(groups, as_of, tz, False))


_HOURLY_KEYS = ("window_start", "patron_record_id")


def _hourly(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("checkout_gmt").isNotNull())
            .groupBy(F.window("checkout_gmt", "1 hour").start.alias("window_start"),
                     "patron_record_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def checkout_hourly_stream(loan_rows: DataFrame, paths: StreamPaths,
                           available_now: bool = False, interval: str | None = None
                           ) -> StreamingQuery:
    """Checkouts per (hour, patron), kept current as loan rows arrive."""
    sink = AdditiveTable(paths.table, _HOURLY_KEYS)
    writer = (loan_rows.writeStream.foreachBatch(sink.writer(_hourly))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_checkout_hourly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    per_patron = AdditiveTable(paths.table, _HOURLY_KEYS).read(spark)
    return per_patron.groupBy("window_start").agg(
        F.sum("rows").alias("checkouts"), F.count("patron_record_id").alias("patrons"))


_DAILY_KEYS = ("placed_date", "pickup_location_code")


def _placed_daily(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("placed_gmt").isNotNull())
            .groupBy(F.to_date("placed_gmt").alias("placed_date"), "pickup_location_code")
            .agg(F.count(F.lit(1)).alias("placed"),
                 F.count(F.when(F.col("is_frozen"), F.lit(1))).alias("frozen")))


def hold_placement_daily_stream(hold_rows: DataFrame, paths: StreamPaths,
                                available_now: bool = False, interval: str | None = None
                                ) -> StreamingQuery:
    """Holds placed per UTC day and pickup location, kept current as hold rows arrive."""
    sink = AdditiveTable(paths.table, _DAILY_KEYS)
    writer = (hold_rows.writeStream.foreachBatch(sink.writer(_placed_daily))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_hold_placement_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return AdditiveTable(paths.table, _DAILY_KEYS).read(spark)


_BURST_KEYS = ("patron_record_id", "window_start")


def _sent_hourly(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("sent_gmt").isNotNull())
            .groupBy("patron_record_id", F.window("sent_gmt", "1 hour").start.alias("window_start"))
            .agg(F.min("sent_gmt").alias("first_sent_gmt"), F.max("sent_gmt").alias("last_sent_gmt"),
                 F.count(F.lit(1)).alias("notices")))


def notice_bursts_stream(sent_rows: DataFrame, paths: StreamPaths, available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """First, last and number of notices per (patron, hour), kept current as notices are logged."""
    sink = AdditiveTable(paths.table, _BURST_KEYS)
    writer = (sent_rows.writeStream.foreachBatch(sink.writer(_sent_hourly))
              .option("checkpointLocation", paths.checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_notice_bursts(spark: SparkSession, paths: StreamPaths, hours: int = 6, least: int = 3) -> DataFrame:
    """Bursts of ``least`` notices or more, each sent less than ``hours`` after the one before it.

    Notices of one hour always belong together (``hours`` is at least 1), so a patron has at most 24 rows a
    day to put in order, however many notices a card gets.
    """
    hourly = (spark.read.parquet(paths.table).groupBy(*_BURST_KEYS)
              .agg(F.min("first_sent_gmt").alias("first_sent_gmt"), F.max("last_sent_gmt").alias("last_sent_gmt"),
                   F.sum("notices").alias("notices")))
    in_order = Window.partitionBy("patron_record_id").orderBy("window_start")
    begins = F.col("first_sent_gmt") >= F.lag("last_sent_gmt").over(in_order) + F.expr(f"INTERVAL {hours} HOURS")
    return (hourly.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
            .withColumn("burst", F.sum("begins").over(in_order))
            .groupBy("patron_record_id", "burst")
            .agg(F.min("first_sent_gmt").alias("first_sent_gmt"), F.max("last_sent_gmt").alias("last_sent_gmt"),
                 F.sum("notices").alias("notices"))
            .where(F.col("notices") >= least).drop("burst"))
