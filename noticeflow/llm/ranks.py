"""Places of rows within their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_places(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``pos``, a row's place in its ``group`` from 0 by ``order``, and the group's ``size``.

    Rows are sorted in ranges, so a group with very many rows is spread over many tasks.  ``group``
    must not be null.  The session needs a checkpoint folder.
    """
    lines = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
             .select("*", F.spark_partition_id().alias("part"),
                     F.monotonically_increasing_id().alias("line")).checkpoint())
    own = Window.partitionBy(group)
    runs = (lines.groupBy(group, "part").agg(F.min("line").alias("start"), F.count("line").alias("n"))
            .select(group, "part", F.sum("n").over(own).alias("size"),
                    (F.sum("n").over(own.orderBy("part")) - F.col("n") - F.col("start")).alias("shift")))
    return (lines.join(runs, [group, "part"]).withColumn("pos", F.col("line") + F.col("shift"))
            .drop("part", "line", "shift"))
