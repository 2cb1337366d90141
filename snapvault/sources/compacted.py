"""Manifest entries written once in a clean form, for reports that would otherwise clean them each time.

The table is partitioned by cluster and snapshot.  Folder names hold encoded keys and the files hold
the real ones, so any text survives and a reader of one snapshot opens only its folder.

Every run writes a new edition next to the earlier ones, and readers take the newest complete one.
So a rerun replaces the rows but removes no files, and running reports keep the edition they opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapvault.operators.manifests import ENTRY_COLUMNS, normalize_entries
from snapvault.sources import storage

KEYS = {"cluster": "_cluster", "snapshot": "_snapshot"}
SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("size", "bsize") else T.StringType()) for c in (*ENTRY_COLUMNS, *KEYS.values())])


def _encoded(value: Column) -> Column:
    return F.concat(F.lit("="), value)


def write_entries(entries: DataFrame, path: str) -> None:
    """Write normalized entries without repeats as the newest edition below ``path``."""
    edition = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    keyed = normalize_entries(entries).withColumns({key: _encoded(F.col(column)) for column, key in KEYS.items()})
    keyed.hint("rebalance", *KEYS.values()).write.partitionBy(*KEYS.values()).parquet(f"{path.rstrip('/')}/{edition}")


def newest_edition(path: str) -> str:
    """The folder of the newest edition that was written to its end."""
    editions = sorted((f"{path.rstrip('/')}/{found.base_name}" for found in storage.listed(path)), reverse=True)
    whole = next((edition for edition in editions if storage.exists(f"{edition}/_SUCCESS")), None)
    if whole is None:
        raise FileNotFoundError(f"no compacted entries in {path}")
    return whole


def read_entries(spark: SparkSession, path: str, **wanted: str) -> DataFrame:
    """The written entries, all or those of one ``cluster`` or ``snapshot``."""
    rows = spark.read.schema(SCHEMA).parquet(newest_edition(path))
    for column, value in wanted.items():
        rows = rows.where(F.col(KEYS[column]) == _encoded(F.lit(value)))
    return rows.select(*ENTRY_COLUMNS)


# Reference query (DuckDB dialect).
COMPACT_MANIFESTS_SQL = """
SELECT DISTINCT cluster, snapshot, db, "table", name, "partition", coalesce(storage, 'default') AS storage,
       size, bsize, lower(sha1) AS sha1, reference
FROM snapshot_entries
"""
