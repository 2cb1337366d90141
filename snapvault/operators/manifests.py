"""Repository listing, manifest entries and snapshot states.

These frames are the shared vocabulary of every job:

* ``listing``: one row per validly named snapshot folder of a cluster;
* ``entries``: manifest entry rows with exact repeats removed, a null volume read
  as ``default`` and SHA-1 text lower-cased;
* ``states``: the state of every snapshot (``ok``, ``partial``, ``unreadable`` or
  ``missing``), including names that entries reference but the listing lacks;
* ``edges``: which snapshot references which, from current and legacy manifests.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapvault.functions.names import is_valid_name, name_time, type_of_name
from snapvault.session import bounded_broadcast
from snapvault.sources import legacy
from snapvault.sources.tables import Inputs

# Names of snapshots (some 50 bytes each) that may be sent to all tasks.
SNAPSHOT_LIMIT = 1_000_000

ENTRY_COLUMNS = [
    "cluster", "snapshot", "db", "table", "name", "partition", "storage",
    "size", "bsize", "sha1", "reference",
]


def without_repeats(entries: DataFrame) -> DataFrame:
    """Entry rows with exact repeats removed.

    Nearly all rows differ, so they are dealt out by file before they are compared: a task that
    compared the rows it reads first would hold all of them.
    """
    return entries.repartition("cluster", "snapshot", "db", "table", "name").distinct()


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Read a null volume as 'default', lower-case SHA-1 text and drop exact repeats."""
    cols = [c for c in ENTRY_COLUMNS if c in entries.columns]
    return without_repeats(entries.select(
        *[
            F.coalesce(F.col("storage"), F.lit("default")).alias("storage") if c == "storage"
            else F.lower(F.col("sha1")).alias("sha1") if c == "sha1"
            else F.col(c)
            for c in cols
        ]
    ))


def valid_listing(repo_snapshots: DataFrame) -> DataFrame:
    """Validly named folders, one row per (cluster, snapshot), with the type from the letter."""
    return (
        repo_snapshots.where(is_valid_name("snapshot"))
        .dropDuplicates(["cluster", "snapshot"])
        .select(
            "cluster", "snapshot", type_of_name("snapshot").alias("type"), "started_at", "stopped_at",
            "filter", "committed", "manifest", F.col("type").alias("listed_type"),
        )
    )


def readable(listing: DataFrame) -> DataFrame:
    """Snapshots that can be used as a chain or restore point: committed Parquet manifests."""
    return listing.where(F.col("committed") & (F.col("manifest") == "parquet"))


class Repository:
    """Derived frames over the raw tables of one folder."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs
        self.spark = inputs.spark

    @cached_property
    def listing(self) -> DataFrame:
        return valid_listing(self.inputs.repo_snapshots)

    @cached_property
    def readable(self) -> DataFrame:
        return readable(self.listing)

    @cached_property
    def entries(self) -> DataFrame:
        return normalize_entries(self.inputs.snapshot_entries)

    @cached_property
    def documents(self) -> DataFrame:
        return legacy.decoded_documents(self.inputs.v1_manifests)

    @cached_property
    def legacy_entries(self) -> DataFrame:
        rows = legacy.document_entries(self.documents).withColumn(
            "partition", F.lit(None).cast("string")
        )
        return normalize_entries(rows)

    @cached_property
    def all_entries(self) -> DataFrame:
        """Current and decoded legacy entries together."""
        return self.entries.unionByName(self.legacy_entries)

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct (cluster, snapshot, reference) where reference is a valid name."""
        refs = self.inputs.snapshot_entries.select("cluster", "snapshot", "reference").unionByName(
            legacy.document_entries(self.documents).select("cluster", "snapshot", "reference")
        )
        return refs.where(is_valid_name("reference")).distinct()

    @cached_property
    def states(self) -> DataFrame:
        """read_manifests: one row per listed snapshot plus referenced-but-unlisted names."""
        decoded = self.documents.select("cluster", "snapshot", "decoded")
        listed = self.listing.join(decoded, ["cluster", "snapshot"], "left").select(
            "cluster", "snapshot", "type", "started_at", "stopped_at",
            F.when((F.col("manifest") == "parquet") & F.col("committed"), "ok")
            .when(F.col("manifest") == "parquet", "partial")
            .when(F.col("manifest").isin("json.gz", "json"),
                  F.when(F.coalesce(F.col("decoded"), F.lit(False)), "ok").otherwise("unreadable"))
            .when(F.col("manifest").isNull(), "missing")
            .otherwise("unreadable")
            .alias("state"),
        )
        referenced = self.edges.select("cluster", F.col("reference").alias("snapshot")).distinct()
        unlisted = referenced.join(
            self.listing.select("cluster", "snapshot"), ["cluster", "snapshot"], "left_anti"
        ).select(
            "cluster", "snapshot", type_of_name("snapshot").alias("type"),
            F.lit(None).cast("timestamp").alias("started_at"),
            F.lit(None).cast("timestamp").alias("stopped_at"),
            F.lit("missing").alias("state"),
        )
        return listed.unionByName(unlisted)

    @cached_property
    def ok_snapshots(self) -> DataFrame:
        """Listed snapshots whose state is 'ok'."""
        return self.states.where(F.col("state") == "ok").select("cluster", "snapshot", "type")

    @cached_property
    def ok_with_entries(self) -> DataFrame:
        """Entries of snapshots in state 'ok' that have Parquet entry rows."""
        # Joined without sorting the entries, which would take a task's memory for whole rows.
        wanted = bounded_broadcast(self.ok_snapshots.select("cluster", "snapshot"), SNAPSHOT_LIMIT)
        return self.entries.join(wanted, ["cluster", "snapshot"], "left_semi")

    def name_times(self, df: DataFrame, column: str = "snapshot") -> DataFrame:
        return df.withColumn(f"{column}_time", name_time(column))
