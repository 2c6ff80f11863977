"""Dated feed files for the messaging service.

Layout under an export root::

    files/run_date=YYYY-MM-DD/destination=<D>/file=<name>/part-*.txt    the feed files
    manifest/run_date=YYYY-MM-DD/destination=<D>/file=<name>/*.parquet  one row per file

A feed file is the folder ``file=<name>``: its parts, concatenated in name order, are the file's
bytes (header line first, then the records in file order, each ending in LF, UTF-8).  Lines are
globally sorted with a range partitioning, so a large feed is written by many tasks and no task
or driver ever holds a whole file; a small feed is one part.

A run writes each feed on its own: records are staged once in the session's work folder (the feed
query runs once), then the files and the manifest are written from the staged records with dynamic partition overwrite.
So a rerun of a date replaces only that date's files, earlier dates stay as history, and a
failed feed commits nothing (Spark's commit protocol publishes a file only when its job
succeeds) while the other feeds of the run go on.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticeflow import schema as S
from noticeflow.functions.predicates import as_of_date
from noticeflow.operators import contacts, holds, loans, records
from noticeflow.plans.render import is_unsafe, to_line
from noticeflow.session import scratch_path
from noticeflow.sources.tables import Tables


@dataclass(frozen=True)
class FeedSpec:
    """How one feed becomes files: name, routing, header, record columns and file order."""

    feed: str
    prefix: str
    destination: str
    header: tuple[str, ...]
    columns: tuple[str, ...]
    order: tuple[str, ...] = ()
    split_by: str | None = None
    parts: int = 0

    def file_names(self, run_date: dt.date) -> list[str]:
        stem = self.prefix + run_date.strftime("%m%d%y")
        if self.split_by is None:
            return [stem + ".txt"]
        return [f"{stem}_{p}.txt" for p in range(1, self.parts + 1)]

    def file_column(self, run_date: dt.date):
        stem = self.prefix + run_date.strftime("%m%d%y")
        if self.split_by is None:
            return F.lit(stem + ".txt")
        return F.concat(F.lit(stem + "_"), F.col(self.split_by).cast("string"), F.lit(".txt"))


FeedBuilder = Callable[[Tables, dt.datetime, str], DataFrame]

SPECS: dict[str, FeedSpec] = {
    "holds_on_shelf": FeedSpec("holds_on_shelf", "holds", "Holds", S.HOLD_HEADER,
                               S.HOLD_COLUMNS),
    # Six fields under the five-name header the service has always received.
    "holds_ready": FeedSpec("holds_ready", "holds", "Holds", S.HOLD_HEADER,
                            S.READY_HOLD_COLUMNS),
    "overdue_weekly": FeedSpec("overdue_weekly", "overdue", "Overdue", S.LOAN_HEADER,
                               S.LOAN_COLUMNS, ("patron_no",), split_by="week", parts=7),
    "overdue_window": FeedSpec("overdue_window", "overdue", "Overdue", S.LOAN_HEADER,
                               S.LOAN_COLUMNS, ("patron_no",)),
    "renewal_exact": FeedSpec("renewal_exact", "renew", "Renew", S.LOAN_HEADER,
                              S.LOAN_COLUMNS, ("patron_no",)),
    "renewal_window": FeedSpec("renewal_window", "renew", "Renew", S.LOAN_HEADER,
                               S.LOAN_COLUMNS, ("patron_no",)),
    "sms_patrons": FeedSpec("sms_patrons", "sms", "text_patrons", S.CONTACT_HEADER,
                            S.CONTACT_COLUMNS, ("barcode",)),
    "voice_patrons": FeedSpec("voice_patrons", "voice", "voice_patrons", S.CONTACT_HEADER,
                              S.CONTACT_COLUMNS, ("barcode",)),
}

BUILDERS: dict[str, FeedBuilder] = {
    "holds_on_shelf": lambda t, as_of, tz: holds.holds_on_shelf(t, tz),
    "holds_ready": lambda t, as_of, tz: holds.holds_ready(t, as_of, tz),
    "overdue_weekly": lambda t, as_of, tz: loans.overdue_weekly(t, as_of, tz, ordered=False),
    "overdue_window": lambda t, as_of, tz: loans.overdue_window(t, as_of, tz, ordered=False),
    "renewal_exact": lambda t, as_of, tz: loans.renewal_exact(t, as_of, tz, ordered=False),
    "renewal_window": lambda t, as_of, tz: loans.renewal_window(t, as_of, tz, ordered=False),
    "sms_patrons": lambda t, as_of, tz: contacts.sms_patrons(t, ordered=False),
    "voice_patrons": lambda t, as_of, tz: contacts.voice_patrons(t, ordered=False),
}

RECORD_COLUMNS = ("destination", "file", "is_header", "line")
# Feeds that read the title and barcode lookups, which a run computes once and shares.
_TITLE_FEEDS = {"holds_on_shelf", "holds_ready", "overdue_weekly", "overdue_window",
                "renewal_exact", "renewal_window"}
_BARCODE_FEEDS = _TITLE_FEEDS - {"holds_on_shelf", "holds_ready"}
# Days-late window of each loan feed as its builder above runs it.
LOAN_WINDOWS: dict[str, loans.LateWindow] = {
    "overdue_weekly": loans.overdue_weekly_days(),
    "overdue_window": loans.overdue_window_days(),
    "renewal_exact": loans.renewal_exact_days(),
    "renewal_window": loans.renewal_window_days(),
}
_OVERWRITE = {"partitionOverwriteMode": "dynamic"}
_PARTITIONS = ("run_date", "destination", "file")


def files_path(root: str) -> str:
    return os.path.join(root, "files")


def manifest_path(root: str) -> str:
    return os.path.join(root, "manifest")


def check_file_names(specs: Sequence[FeedSpec], run_date: dt.date) -> None:
    """Reject a run whose feeds would write the same file twice."""
    seen: dict[str, str] = {}
    for spec in specs:
        for name in spec.file_names(run_date):
            if name in seen:
                raise ValueError(f"feeds {seen[name]} and {spec.feed} both write {name}")
            seen[name] = spec.feed


def feed_records(spark: SparkSession, df: DataFrame, spec: FeedSpec, run_date: dt.date
                 ) -> DataFrame:
    """Header and data records of a feed, with the keys that put them in file order."""
    sort_fields = []
    for c in spec.order:
        sort_fields += [F.col(c).isNull(), F.col(c)]
    line = to_line(spec.columns)
    data = df.select(
        F.lit(run_date).alias("run_date"), F.lit(spec.destination).alias("destination"),
        spec.file_column(run_date).alias("file"), F.lit(False).alias("is_header"),
        line.alias("line"), is_unsafe(spec.columns).alias("unsafe"),
        *[f.alias(f"k{i}") for i, f in enumerate(sort_fields)])
    if spec.split_by is None:
        parts = spark.range(1)
    else:
        parts = spark.range(1, spec.parts + 1).select(F.col("id").alias(spec.split_by))
    header = parts.select(
        F.lit(run_date).alias("run_date"), F.lit(spec.destination).alias("destination"),
        spec.file_column(run_date).alias("file"), F.lit(True).alias("is_header"),
        F.lit("|".join(spec.header)).alias("line"), F.lit(False).alias("unsafe"),
        *[F.lit(None).cast(data.schema[f"k{i}"].dataType).alias(f"k{i}")
          for i in range(len(sort_fields))])
    return header.unionByName(data)


def write_files(records: DataFrame, root: str, line_sep: str = "\n") -> None:
    """Write staged records as feed files, replacing only the files they belong to."""
    keys = [c for c in records.columns if c.startswith("k") and c[1:].isdigit()]
    ordered = records.orderBy(*_PARTITIONS, F.col("is_header").desc(),
                              *[F.col(k).asc_nulls_last() for k in keys], "line")
    (ordered.select(*_PARTITIONS, "line").write.mode("overwrite").options(**_OVERWRITE)
     .option("lineSep", line_sep).partitionBy(*_PARTITIONS).text(files_path(root)))


def write_manifest(records: DataFrame, spec: FeedSpec, root: str) -> None:
    manifest = records.groupBy(*_PARTITIONS).agg(
        F.count(F.when(~F.col("is_header"), F.lit(1))).alias("data_rows"),
        F.count(F.when(F.col("unsafe"), F.lit(1))).alias("unsafe_rows")
    ).withColumn("feed", F.lit(spec.feed))
    (manifest.write.mode("overwrite").options(**_OVERWRITE).partitionBy(*_PARTITIONS)
     .parquet(manifest_path(root)))


@dataclass
class RunResult:
    """What a run wrote: its records, its manifest rows and the feeds that failed.

    ``not_shared`` says why a computation that several feeds share was left to each of them.
    """

    run_id: str
    run_date: dt.date
    records: DataFrame | None
    manifest: DataFrame | None
    written: list[str] = field(default_factory=list)
    failures: dict[str, str] = field(default_factory=dict)
    not_shared: dict[str, str] = field(default_factory=dict)


def share_lookups(spark: SparkSession, t: Tables, feeds: Sequence[str], path: str,
                  loan_pass: Sequence[str] = ()) -> Tables:
    """Write the lookups two or more computations of a run read, and hand them to all of them.

    Titles and barcodes come from the large attribute tables; writing them once per run means
    those tables are scanned once however many feeds the run exports.  The loan feeds in
    ``loan_pass`` share one computation (``share_loan_notices``) and count as one reader.
    """
    def readers(kind: set[str]) -> int:
        alone = [f for f in feeds if f in kind and f not in loan_pass]
        return len(alone) + (1 if kind.intersection(loan_pass) else 0)

    shared = {}
    if readers(_TITLE_FEEDS) >= 2:
        shared["title_candidates"] = records.title_candidates(t)
    if readers(_BARCODE_FEEDS) >= 2:
        shared["item_barcodes"] = records.item_barcodes(t)
    written = {}
    for key, df in shared.items():
        df.write.parquet(os.path.join(path, key))
        written[key] = spark.read.parquet(os.path.join(path, key))
    return t.with_derived(**written) if written else t


def loan_pass_feeds(feeds: Sequence[str]) -> list[str]:
    """The loan feeds of a run that share one pass over the loans: all of them, if two or more."""
    loan = [f for f in feeds if f in LOAN_WINDOWS]
    return loan if len(loan) >= 2 else []


def share_loan_notices(spark: SparkSession, t: Tables, feeds: Sequence[str],
                       as_of: dt.datetime, tz: str, path: str) -> dict[str, FeedBuilder]:
    """Builders for the run's loan feeds that read one shared pass over the loans.

    With two or more loan feeds in a run, the notices of all their windows are computed in one
    scan of the loans and one set of joins, written once under the run's folder, and each feed
    takes its own days from them.  With fewer, nothing is shared.
    """
    shared = loan_pass_feeds(feeds)
    if not shared:
        return {}
    notices = loans.notices_in_windows(t, as_of, tz, [LOAN_WINDOWS[f] for f in shared])
    notices.write.parquet(path)
    staged = spark.read.parquet(path)

    def builder(feed: str) -> FeedBuilder:
        return lambda _t, _as_of, _tz: loans.window_notices(
            staged, LOAN_WINDOWS[feed], weekly=feed == "overdue_weekly", ordered=False)

    return {f: builder(f) for f in shared}


def run_feeds(spark: SparkSession, t: Tables, feeds: Iterable[str], as_of: dt.datetime,
              root: str, tz: str = "UTC", run_date: dt.date | None = None,
              builders: dict[str, FeedBuilder] | None = None, line_sep: str = "\n",
              full_header: bool = False) -> RunResult:
    """Export ``feeds`` for one run date; a failing feed is reported and the others go on.

    ``full_header`` names every written field in the header line (the ready-holds file
    otherwise keeps the five-name header its receiver expects above six fields).  Lookups used
    by several of the feeds are written once under the run's own folder (``share_lookups``),
    and so are the notices of two or more default loan feeds (``share_loan_notices``).
    """
    feeds = list(feeds)
    run_date = run_date or as_of_date(as_of, tz)
    specs = [SPECS[f] for f in feeds]
    if full_header:
        specs = [replace(spec, header=spec.columns) if len(spec.columns) > len(spec.header)
                 else spec for spec in specs]
    check_file_names(specs, run_date)
    custom = builders or {}
    builders = {**BUILDERS, **custom}
    run_id = uuid.uuid4().hex
    staged: list[str] = []
    result = RunResult(run_id, run_date, None, None)
    run_path = scratch_path(spark, "feed-run")
    loan_pass = loan_pass_feeds([f for f in feeds if f not in custom])
    try:
        t = share_lookups(spark, t, [f for f in feeds if f not in custom],
                          os.path.join(run_path, "_lookups"), loan_pass)
    except Exception as exc:
        # Each feed then computes its own, so only those that need the broken lookup fail.
        result.not_shared["lookups"] = f"{type(exc).__name__}: {exc}"
    try:
        builders.update(share_loan_notices(spark, t, loan_pass, as_of, tz,
                                           os.path.join(run_path, "_loan_notices")))
    except Exception as exc:
        result.not_shared["loan_notices"] = f"{type(exc).__name__}: {exc}"
    for spec in specs:
        path = os.path.join(run_path, spec.feed)
        try:
            df = builders[spec.feed](t, as_of, tz)
            feed_records(spark, df, spec, run_date).write.parquet(path)
            records = spark.read.parquet(path)
            write_files(records, root, line_sep)
            write_manifest(records, spec, root)
        except Exception as exc:
            result.failures[spec.feed] = f"{type(exc).__name__}: {exc}"
            continue
        staged.append(path)
        result.written.append(spec.feed)
    if staged:
        records = spark.read.parquet(*staged)
        result.records = records.select(*RECORD_COLUMNS)
        result.manifest = read_manifest(spark, root, run_date).where(
            F.col("feed").isin(*result.written))
    return result


def read_manifest(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    m = spark.read.parquet(manifest_path(root))
    if run_date is not None:
        m = m.where(F.col("run_date") == F.lit(run_date))
    return m.select("run_date", "file", "feed", "destination", "data_rows", "unsafe_rows")


_LINE_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("destination", T.StringType()), T.StructField("file", T.StringType())])


def read_lines(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Physical lines of the written files (split at LF only), with their partition values."""
    lines = (spark.read.schema(_LINE_SCHEMA).option("lineSep", "\n")
             .option("wholetext", False).text(files_path(root)))
    if run_date is not None:
        lines = lines.where(F.col("run_date") == F.lit(run_date))
    return lines


def files_present(spark: SparkSession, root: str) -> DataFrame:
    """``(run_date, destination, file, lines)`` for every feed file now in the export root.

    ``lines`` is the header plus the data records, from the manifest committed with the file.
    """
    present = read_lines(spark, root).select(*_PARTITIONS).distinct()
    manifest = spark.read.parquet(manifest_path(root))
    return present.join(manifest, list(_PARTITIONS)).select(
        *_PARTITIONS, (F.col("data_rows") + 1).alias("lines"))


def expired_run_dates(spark: SparkSession, root: str, run_date: dt.date, keep_days: int = 30
                      ) -> DataFrame:
    """Run dates older than the retention window, for the storage's lifecycle rules to purge."""
    limit = run_date - dt.timedelta(days=keep_days)
    return (spark.read.parquet(manifest_path(root)).select("run_date").distinct()
            .where(F.col("run_date") < F.lit(limit)))
