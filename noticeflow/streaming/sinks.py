"""Tables of streaming counts, in which every micro-batch counts exactly once.

``MergedTable`` keeps one row per key: each micro-batch writes a new version, the one before it plus
its own sums.  It suits results of bounded size, such as the notices of a few weeks.

``AdditiveTable`` suits results that grow with the history.  Each micro-batch is aggregated on its own (partial, then final, inside the batch) and its
partial sums are written as the batch's own partition (``batch_id=N``).  A batch replayed after
a failure has the same input offsets and replaces its own partition, so a restart neither loses
nor repeats rows.  Readers add the partial sums up per key.

No totals are kept in the streaming state store.  The streams must count rows however late
they arrive, so no watermark could ever let state go; keeping only per-batch sums means state
does not grow with the history, each write is proportional to its batch, and a late row simply
adds to its key when the table is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.session import folder_names

BatchAggregate = Callable[[DataFrame], DataFrame]


class AdditiveTable:
    """Per-batch sums of additive measures under ``path``, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = tuple(keys)

    def writer(self, aggregate: BatchAggregate) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``aggregate(batch)`` as the batch's partition."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # A batch without groups leaves an empty partition, which still tells the columns.
            aggregate(batch).write.mode("overwrite").parquet(
                os.path.join(self.path, f"batch_id={batch_id}"))
        return write_batch

    def read(self, spark: SparkSession) -> DataFrame:
        """Every key with its measures summed over all batches."""
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])


class MergedTable:
    """One row per key, with its measures summed over all batches, in ``version=N`` of ``path``.

    A batch replayed after a failure starts from the version before its own again.  Versions that
    this writer made are removed once two later ones exist.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = tuple(keys)

    def _version(self, number: int) -> str:
        return os.path.join(self.path, f"version={number}")

    def _latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last version that was written to its end."""
        found = sorted((int(name.split("=")[1]) for name in folder_names(spark, self.path)
                        if name.startswith("version=")), reverse=True)
        return next((n for n in found if (before is None or n < before)
                     and "_SUCCESS" in folder_names(spark, self._version(n))), None)

    def _summed(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])

    def writer(self, aggregate: BatchAggregate) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function merging ``aggregate(batch)`` into the table."""
        made: list[int] = []

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            rows = aggregate(batch)
            last = self._latest(spark, before=batch_id)
            if last is not None:
                rows = spark.read.parquet(self._version(last)).unionByName(rows)
            self._summed(rows).write.mode("overwrite").parquet(self._version(batch_id))
            made.append(batch_id)
            while len(made) > 2:
                old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._version(made.pop(0)))
                old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

        return write_batch

    def read(self, spark: SparkSession) -> DataFrame:
        last = self._latest(spark)
        if last is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return spark.read.parquet(self._version(last))
