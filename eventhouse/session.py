"""Session settings and the shared folder the jobs write to.

Jobs write their tables and stream checkpoints under the folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary folder unless
the session runs in local mode and names no folder at all.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on for correct results (UTC dates, strict casts, byte-order
# string comparison is Spark's default) and for skew handling at scale.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a heavily covered event also where the rows are shuffled again afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Parquet files of events are many times smaller than their rows in memory. Without this, Spark would take
    # millions of them for a small table, and gather them on the driver to broadcast them.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason a task gets no more than this of files or of a shuffle. Four times as much could fill its memory when the
    # rows are shuffled or sorted, and then spill.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # The warehouse repeats long descriptions and addresses, which this packs closer than the default.
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows with few partition values are written without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Named tables find the batch dates in their folders, without registering each one.
    "spark.sql.hive.manageFilesourcePartitions": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse jobs need to a running session."""
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or a directory set on the context).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="eventhouse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder, for one run's outputs."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/eventhouse/{app}/{name}-{uuid.uuid4().hex[:12]}"
