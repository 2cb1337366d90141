"""Checksum frozen files continuously as they land, each file exactly once.

A Structured Streaming query reads arriving file rows and, per micro-batch:

1. reduces them to (cluster, path, size, sha1, readable) with JVM-side ``sha1``;
2. drops paths already checksummed by earlier batches (an anti join with the
   result table, so no unbounded state lives in the stream);
3. writes the new rows to the result folder of that batch, replacing it whole.

Progress is committed in the query's checkpoint; a restarted query replays at most
the last uncommitted batch, whose folder is simply rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapvault.operators.files import checksum_files

RESULT_SCHEMA = "cluster string, path string, size bigint, sha1 string, readable boolean, batch bigint"


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """All checksums written so far (one row per cluster and path)."""
    try:
        return spark.read.schema(RESULT_SCHEMA).option("basePath", output).parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], RESULT_SCHEMA)
        raise


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = checksum_files(batch)
        seen = read_results(spark, output).where(F.col("batch") != batch_id).select("cluster", "path")
        new = rows.join(seen, ["cluster", "path"], "left_anti")
        new.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")
    return write


def start(file_rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the checksum stream over a streaming frame of file rows (cluster, path, content)."""
    writer = file_rows.writeStream.foreachBatch(_batch_writer(output)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def file_stream(spark: SparkSession, folder: str, pattern: str = "volume_files*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Arriving file rows: Parquet files in ``folder`` whose names match ``pattern``."""
    schema = "cluster string, storage string, path string, size bigint, modified_at timestamp, content binary"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(spark: SparkSession, folder: str, output: str, checkpoint: str, **kw) -> DataFrame:
    """Process everything that has arrived, then return the result table."""
    query = start(file_stream(spark, folder, **kw), output, checkpoint)
    query.awaitTermination()
    return read_results(spark, output).drop("batch")
