"""Streaming reads of circulation tables stored as Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from noticeflow.schema import SCHEMAS, SENT_NOTICES


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, name: str, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` as they arrive as Parquet files under ``path``.

    ``path`` is a folder new files land in, or a single file (read once, as one batch).
    The declared schema is applied, so files of another layout fail instead of streaming.
    """
    reader = spark.readStream.schema(SENT_NOTICES if name == "sent_notices" else SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, base = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)
