"""A copy of the patron data without patrons whose cards lapsed long ago.

Personal data must not be kept for ever.  The purge writes the rows to keep as a new snapshot folder and
leaves the source as it is; swapping the folders, and deleting the old one, is up to whoever runs it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow import schema as S
from noticeflow.functions.columns import ntz
from noticeflow.session import work_root
from noticeflow.sources.tables import Tables, table_path

#: The column that names a row's patron, by table.  Ids of items and bibs never equal a patron's.
PATRON_COLUMNS = {
    "patron_record": "id", "patron_view": "id", "record_metadata": "id", "varfield": "record_id",
    "patron_record_phone": "patron_record_id", "holds": "patron_record_id",
    "sent_notices": "patron_record_id"}


def lapsed_patrons(t: Tables, as_of: dt.datetime, days: int = 180) -> DataFrame:
    """``patron``: ids whose card lapsed more than ``days`` ago, who owe nothing and have nothing on loan."""
    lapsed = t.patron_record.where(
        (F.col("expiration_date_gmt") < ntz(as_of - dt.timedelta(days=days)))
        & (F.col("owed_amt").isNull() | (F.col("owed_amt") <= 0)))
    return lapsed.select(F.col("id").alias("patron")).distinct().join(
        t.checkout.select(F.col("patron_record_id").alias("patron")), "patron", "left_anti")


def purge_patrons(spark: SparkSession, t: Tables, sent: DataFrame, as_of: dt.datetime, root: str,
                  days: int = 180) -> DataFrame:
    """Write what is kept under ``root`` and return ``table_name, rows_kept, rows_removed``.

    Attributes filed by public number go if the number belongs to purged patrons only; items and bibs with
    the same number keep theirs.
    """
    work_root(spark)
    purged = lapsed_patrons(t, as_of, days).checkpoint()
    sources = {name: sent if name == "sent_notices" else t[name] for name in PATRON_COLUMNS}
    kept = {name: rows.join(purged, rows[PATRON_COLUMNS[name]] == purged["patron"], "left_anti")
            for name, rows in sources.items()}
    numbers = t.record_metadata.where(F.col("record_type_code") == S.PATRON).select(
        F.col("id").alias("patron"), F.col("record_num").alias("number"))
    gone = (numbers.join(purged, "patron", "left_semi").select("number").distinct()
            .join(numbers.join(purged, "patron", "left_anti").select("number"), "number", "left_anti"))
    sources["varfield_view"] = view = t.varfield_view
    kept["varfield_view"] = view.join(gone, (view["record_num"] == gone["number"])
                                      & (view["record_type_code"] == S.PATRON), "left_anti")
    counts = []
    for name, rows in kept.items():
        rows.write.parquet(table_path(root, name))
        for of, rows_of in (("kept", spark.read.parquet(table_path(root, name))), ("all", sources[name])):
            counts.append(rows_of.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(of).alias("of"), "n"))
    found = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum(F.when(F.col("of") == "kept", F.col("n"))).alias("rows_kept"),
        F.sum(F.when(F.col("of") == "all", F.col("n"))).alias("rows_all"))
    return found.select("table_name", "rows_kept", (F.col("rows_all") - F.col("rows_kept")).alias("rows_removed"))
