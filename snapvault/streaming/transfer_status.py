"""Per-run transfer status maintained continuously while outcomes arrive.

Per micro-batch:

1. outcome rows are normalized and keyed by a digest of the whole row; rows already
   stored by earlier batches (repeated deliveries) are dropped with an anti join;
2. the new rows are appended to an outcome store, in the folder of their batch;
3. every run touched by the batch is recomputed from the store (a semi join limits
   the work to those runs) and its new status is published in the batch's folder of
   the status log.

The current status of a run is its row from the latest batch.  Late rows simply
touch their run again.  A replayed batch rewrites its own folders and excludes them
from the "already seen" side, so nothing is lost or counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapvault.operators.transfers import fold_runs, file_outcomes

LOG_SCHEMA = (
    "cluster string, snapshot string, op string, db string, table string, name string, storage string, "
    "attempt int, status int, observed_size bigint, observed_sha1 string, logged_at timestamp, message string"
)
STATUS_SCHEMA = "cluster string, snapshot string, op string, files bigint, failed bigint, retried bigint, mask int, batch bigint"
LOG_COLUMNS = [c.split()[0] for c in LOG_SCHEMA.split(", ")]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _row_key(cols: list[str]):
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _batch_writer(store: str, status: str):
    store_schema = LOG_SCHEMA + ", row_key string, batch bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*LOG_COLUMNS).distinct().withColumn("row_key", _row_key(LOG_COLUMNS))
        seen = _read(spark, store, store_schema).where(F.col("batch") != batch_id).select("row_key")
        new = rows.join(seen, "row_key", "left_anti")
        new.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch_id}")
        stored = _read(spark, store, store_schema)
        touched = stored.where(F.col("batch") == batch_id).select("cluster", "snapshot", "op").distinct()
        affected = stored.join(touched, ["cluster", "snapshot", "op"], "left_semi").select(*LOG_COLUMNS)
        fold_runs(file_outcomes(affected)).write.mode("overwrite").parquet(f"{status.rstrip('/')}/batch={batch_id}")
    return write


def start(outcomes: DataFrame, store: str, status: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = outcomes.writeStream.foreachBatch(_batch_writer(store, status)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_status(spark: SparkSession, status: str) -> DataFrame:
    """Each run's latest published status."""
    log = _read(spark, status, STATUS_SCHEMA)
    latest = log.groupBy("cluster", "snapshot", "op").agg(
        F.max(F.struct("batch", "files", "failed", "retried", "mask")).alias("s")
    )
    return latest.select("cluster", "snapshot", "op", "s.files", "s.failed", "s.retried", "s.mask")


def outcome_stream(spark: SparkSession, folder: str, pattern: str = "transfer_log*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(spark: SparkSession, folder: str, store: str, status: str, checkpoint: str, **kw) -> DataFrame:
    query = start(outcome_stream(spark, folder, **kw), store, status, checkpoint)
    query.awaitTermination()
    return current_status(spark, status)
