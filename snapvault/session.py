"""Session helpers: table loading, shared work folders and size-checked broadcasts.

Every job in the library reads its inputs through :func:`read_table` and writes
intermediate results only under :func:`work_dir`, a folder below the cluster's
``spark.checkpoint.dir``.  Only a session with a local master may do without that
setting; it gets a temporary folder.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may have before it is broadcast; beyond it Spark's own join
# selection (sort-merge, or a runtime broadcast chosen by AQE) takes over.
BROADCAST_ROW_LIMIT = 100_000


log = logging.getLogger("snapvault")


def report_errors(errors: DataFrame, shown: int = 20) -> None:
    """Log the (cluster, error) rows of a job that went on without these clusters."""
    rows = errors.select("cluster", "error").limit(shown + 1).collect()
    for row in rows[:shown]:
        log.error("%s: %s", row["cluster"], row["error"])
    if len(rows) > shown:
        log.error("more clusters have errors")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="snapvault-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/snapvault-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then reuse the rows instead of computing them again, a lost executor costs
    only its own tasks, and joins see the table's real size.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to filesystem libraries."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the choice to Spark.

    Use for configuration-sized inputs (volumes, filters, a snapshot listing).
    The count is one cheap job over a small table.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def scalar(df: DataFrame):
    """Collect the single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in fewer partitions.

    A table stored as one large row group is read by a single task; per-row work on it
    (hashing, gzip) would then run on one core.  Inputs that already have enough
    partitions, as any large table has, are returned unchanged, so no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    # Fan out by at most 64 times, so a small table on a very large cluster does not turn
    # into thousands of near-empty tasks.
    target = min(cores, current * 64)
    if current * 2 <= target:
        return df.repartition(target)
    return df
