"""Staging a dated snapshot of the circulation tables.

A live database changes between the scans of one run, so runs read a snapshot: each table is
checked against its declared schema, rows without an identifier are set aside in a quarantine
table (as JSON, with their table name) and the rest is written as that date's partition of the
table's snapshot.  Repeats, orphans and odd codes load unchanged; they are the feeds' business.
Counts come back from the written data, so they describe what was committed.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from noticeflow.schema import ID_COLUMNS, SCHEMAS, TABLE_NAMES
from noticeflow.sources.tables import SchemaMismatch, Tables

_QUARANTINE = T.StructType([
    T.StructField("row", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("table_name", T.StringType())])


def _with_date(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("snapshot_date", T.DateType())])


def snapshot_path(root: str, name: str) -> str:
    return os.path.join(root, "snapshot", name)


def quarantine_path(root: str) -> str:
    return os.path.join(root, "quarantine")


@dataclass
class LoadResult:
    counts: DataFrame | None
    failures: dict[str, str] = field(default_factory=dict)


def source_row_counts(t: Tables) -> DataFrame:
    """Rows of each circulation table as scanned, repeats and NULLs included."""
    counts = [t[name].groupBy().count().select(F.lit(name).alias("table_name"),
                                               F.col("count").alias("row_count"))
              for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, counts)


def snapshot_load(spark: SparkSession, t: Tables, root: str, snapshot_date: dt.date
                  ) -> LoadResult:
    """Write ``snapshot_date``'s snapshot of every table and report counts per table."""
    result = LoadResult(None)
    loaded = []
    for name in TABLE_NAMES:
        try:
            df = t[name]
        except SchemaMismatch as exc:
            result.failures[name] = str(exc)
            continue
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ID_COLUMNS[name]])
        # The date's own folder is written, so a rerun without rows also replaces the old ones.
        day = f"snapshot_date={snapshot_date.isoformat()}"
        (df.where(~missing).write.mode("overwrite")
         .parquet(os.path.join(snapshot_path(root, name), day)))
        (df.where(missing).select(F.to_json(F.struct(*df.columns)).alias("row"))
         .write.mode("overwrite")
         .parquet(os.path.join(quarantine_path(root), day, f"table_name={name}")))
        loaded.append(name)
    if not loaded:
        return result
    quarantine = (spark.read.schema(_QUARANTINE).parquet(quarantine_path(root))
                  .where(F.col("snapshot_date") == F.lit(snapshot_date))
                  .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined")))
    kept = [spark.read.schema(_with_date(SCHEMAS[name])).parquet(snapshot_path(root, name))
            .where(F.col("snapshot_date") == F.lit(snapshot_date)).groupBy().count()
            .select(F.lit(name).alias("table_name"), F.col("count").alias("rows_loaded"))
            for name in loaded]
    counts = (reduce(DataFrame.unionByName, kept).join(quarantine, "table_name", "left")
              .select("table_name",
                      (F.col("rows_loaded") + F.coalesce("rows_quarantined", F.lit(0)))
                      .alias("rows_read"),
                      "rows_loaded",
                      F.coalesce("rows_quarantined", F.lit(0).cast("long"))
                      .alias("rows_quarantined")))
    result.counts = counts
    return result


def read_snapshot(spark: SparkSession, root: str, snapshot_date: dt.date) -> Tables:
    """The tables of one snapshot date, as written by ``snapshot_load``."""

    def load(name: str) -> DataFrame:
        df = spark.read.schema(_with_date(SCHEMAS[name])).parquet(snapshot_path(root, name))
        return df.where(F.col("snapshot_date") == F.lit(snapshot_date)).drop("snapshot_date")

    return Tables(load, check=False)
