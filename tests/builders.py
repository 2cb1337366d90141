"""Write small service tables into a folder, so jobs can run on rows a test builds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "storage_volumes": "storage string, root string, kind string",
    "repo_snapshots": ("cluster string, snapshot string, type string, version int, started_at timestamp, "
                       "stopped_at timestamp, filter map<string,array<string>>, committed boolean, manifest string"),
    "snapshot_tables": ("cluster string, snapshot string, db string, table string, status string, engine string, "
                        "uuid string, db_dir string, table_dir string, partition_by array<string>, "
                        "partitions array<string>, definition string, definition_sha1 string"),
    "snapshot_entries": ("cluster string, snapshot string, db string, table string, name string, partition string, "
                         "storage string, size bigint, bsize bigint, sha1 string, reference string"),
    "v1_manifests": "cluster string, snapshot string, path string, content binary, modified_at timestamp",
    "parts_catalog": ("cluster string, db string, table string, partition string, part_name string, active boolean, "
                      "storage string, rows bigint, bytes_on_disk bigint, modified_at timestamp, path string"),
    "volume_files": "cluster string, storage string, path string, size bigint, modified_at timestamp, content binary",
    "transfer_log": ("cluster string, snapshot string, op string, db string, table string, name string, "
                     "storage string, attempt int, status int, observed_size bigint, observed_sha1 string, "
                     "logged_at timestamp, message string"),
    "visits": ("request_id string, date date, datetime timestamp, target string, ga_id string, ip string, "
               "referrer string, type string, campaign_id int, partner_id int, manager_id int"),
}


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write every service table into ``folder``; tables not given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet.dir")
        )
        part = [f for f in os.listdir(os.path.join(folder, f"{name}.parquet.dir")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(folder, f"{name}.parquet.dir", part), os.path.join(folder, f"{name}.parquet"))
    return folder


def name_time(name: str) -> dt.datetime:
    return dt.datetime.strptime(name[:15], "%Y%m%d_%H%M%S")


def listed(cluster: str, name: str, manifest: str | None = "parquet", committed: bool = True, stopped: bool = True):
    """A repository listing row for snapshot ``name``."""
    start = name_time(name)
    words = {"F": "full", "D": "diff", "I": "incr", "P": "part"}
    return (cluster, name, words.get(name[-1]), 1, start, start + dt.timedelta(minutes=2) if stopped else None,
            None, committed, manifest)


def entry(cluster: str, snapshot: str, name: str, sha1: str, reference: str | None = None, bsize: int = 10,
          size: int = 20, db: str = "db", table: str = "t", storage: str | None = "default", partition: str = "1"):
    return (cluster, snapshot, db, table, name, partition, storage, size, bsize, sha1, reference)
