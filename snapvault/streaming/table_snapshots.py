"""Snapshot a table continuously: one committed table-mode snapshot per micro-batch.

The first batch becomes a full snapshot; every later batch becomes an incremental
snapshot of the previous snapshot's table plus the batch's rows, storing only the
partitions the batch touched.  Snapshot names are derived from the batch id
(``start`` plus that many seconds), so a replayed batch maps to the same name and
is skipped when that name is already committed: no batch is committed twice, and a
restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapvault.plans import table_snapshots as ts

START = dt.datetime(2026, 7, 1, 0, 0, 0)


def batch_name(start: dt.datetime, batch_id: int, full: bool) -> str:
    stamp = (start + dt.timedelta(seconds=batch_id)).strftime("%Y%m%d_%H%M%S")
    return stamp + ("F" if full else "I")


def _batch_writer(repo: str, start: dt.datetime, partition_by: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = ts.latest_committed(spark, repo, before=batch_name(start, batch_id, True))
        name = batch_name(start, batch_id, previous is None)
        if ts.committed_snapshots(spark, repo).where(f"snapshot = '{name}'").limit(1).count():
            return
        if batch.limit(1).count() == 0:
            return
        if previous is None:
            ts.snapshot_table(spark, batch, repo, name, partition_by)
        else:
            ts.snapshot_appended(spark, batch, repo, name, previous, partition_by)
    return write


def start_stream(rows: DataFrame, repo: str, checkpoint: str, start: dt.datetime = START,
                 partition_by: str = "date", available_now: bool = True) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(_batch_writer(repo, start, partition_by)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def row_stream(spark: SparkSession, folder: str, schema, pattern: str = "visits*.parquet",
               files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(spark: SparkSession, folder: str, schema, repo: str, checkpoint: str, **kw) -> DataFrame:
    """Snapshot everything that has arrived; return the newest snapshot's manifest."""
    query = start_stream(row_stream(spark, folder, schema, **kw), repo, checkpoint)
    query.awaitTermination()
    newest = ts.latest_committed(spark, repo)
    return ts.manifest(spark, repo, newest).drop("snapshot")
