"""The service's raw tables, read from one folder of Parquet files.

``Inputs`` reads each table once per job and hands the same DataFrame to every
operator that needs it, so Spark can reuse scans and exchanges within a plan.  The
tables that grow with the fleet (entries, files, outcomes, user rows) are spread over
the cores when they arrive in fewer partitions than that.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapvault.session import read_table, spread

TABLES = [
    "storage_volumes", "repo_snapshots", "snapshot_tables", "snapshot_entries",
    "v1_manifests", "parts_catalog", "volume_files", "transfer_log", "visits",
]


class Inputs:
    """Lazily loaded tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def storage_volumes(self) -> DataFrame:
        return self.table("storage_volumes")

    @cached_property
    def repo_snapshots(self) -> DataFrame:
        return self.table("repo_snapshots")

    @cached_property
    def snapshot_tables(self) -> DataFrame:
        return self.table("snapshot_tables")

    @cached_property
    def snapshot_entries(self) -> DataFrame:
        return spread(self.table("snapshot_entries"))

    @cached_property
    def v1_manifests(self) -> DataFrame:
        return self.table("v1_manifests")

    @cached_property
    def parts_catalog(self) -> DataFrame:
        return self.table("parts_catalog")

    @cached_property
    def volume_files(self) -> DataFrame:
        return spread(self.table("volume_files"))

    @cached_property
    def transfer_log(self) -> DataFrame:
        return spread(self.table("transfer_log"))

    @cached_property
    def visits(self) -> DataFrame:
        return spread(self.table("visits"))
