"""Where jobs keep what they write for themselves: checkpoints, staged records, stream state.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh temporary folder, so tests and single-machine runs work
unchanged while a cluster job never falls back to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring one only for an unconfigured local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="noticeflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, unique to this call."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system Spark can reach; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 128 << 20
                     ) -> dict[str, str]:
    """Session settings for a cluster run over ``input_bytes`` of snapshot on ``cores`` cores.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of the largest input
    (adaptive execution then coalesces the small ones), and never fewer than three waves of
    tasks.  Adaptive execution splits skewed join partitions, such as an institutional card's
    loans or a blockbuster bib's holds.  Scan splits are capped so a task's input fits in
    executor memory.
    """
    partitions = max(3 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }
