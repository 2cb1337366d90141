"""Legacy (version 1) nested JSON manifests.

Older snapshots describe themselves with one JSON document, gzipped
(``backup.json.gz``, with a spare ``backup.json.copy.gz``) or plain
(``backup.json``).  Decompression and the UTF-8/JSON validity check run in an
Arrow-batched pandas UDF, one small document per row; parsing into columns and
flattening the nested maps into entry rows run in the JVM with ``from_json`` and
``explode``.
"""

from __future__ import annotations

import gzip
import json
import zlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapvault.session import bounded_broadcast
from snapvault.sources import repository, storage, volumes

# Manifest file names in the order they are tried.
MANIFEST_FILES = ["backup.json.gz", "backup.json.copy.gz", "backup.json"]

V1_FILE = T.StructType([
    T.StructField("size", T.LongType()),
    T.StructField("bsize", T.LongType()),
    T.StructField("sha1", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("storage", T.StringType()),
])

_COUNTERS = [
    T.StructField("size", T.LongType()),
    T.StructField("bsize", T.LongType()),
    T.StructField("repo_size", T.LongType()),
    T.StructField("repo_bsize", T.LongType()),
]

V1_TABLE = T.StructType(_COUNTERS + [
    T.StructField("db_dir", T.StringType()),
    T.StructField("table_dir", T.StringType()),
    T.StructField("backup_status", T.StringType()),
    T.StructField("partitions", T.ArrayType(T.StringType())),
    T.StructField("dirs", T.ArrayType(T.StringType())),
    T.StructField("files", T.MapType(T.StringType(), V1_FILE)),
    T.StructField("metadata", V1_FILE),
    T.StructField("reference", T.ArrayType(T.StringType())),
    T.StructField("storages", T.ArrayType(T.StringType())),
])

V1_DATABASE = T.StructType(_COUNTERS + [
    T.StructField("tables", T.MapType(T.StringType(), V1_TABLE)),
    T.StructField("metadata", T.MapType(T.StringType(), V1_FILE)),
    T.StructField("reference", T.ArrayType(T.StringType())),
])

V1_MANIFEST = T.StructType(_COUNTERS + [
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("stop_date", T.StringType()),
    T.StructField("reference", T.ArrayType(T.StringType())),
    T.StructField("dbs", T.MapType(T.StringType(), V1_DATABASE)),
    T.StructField("filter", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def _decode_one(content, gzipped: bool):
    if content is None:
        return None
    data = bytes(content)
    try:
        if gzipped:
            data = gzip.decompress(data)
        text = data.decode("utf-8")
        doc = json.loads(text)
    except (OSError, EOFError, zlib.error, UnicodeDecodeError, ValueError):
        return None
    return text if isinstance(doc, dict) else None


@F.pandas_udf(T.StringType())
def decode_manifest(content: pd.Series, gzipped: pd.Series) -> pd.Series:
    """JSON text of a manifest file, or null when it does not decompress or parse to an object."""
    return pd.Series([_decode_one(c, bool(g)) for c, g in zip(content, gzipped)], dtype=object)


def _content_batches(batches):
    for batch in batches:
        for row, location in enumerate(batch.column("location").to_pylist()):
            content = pa.array([b"".join(storage.chunks(location))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).select(["cluster", "snapshot", "path"]).columns, content],
                                             ["cluster", "snapshot", "path", "content"])


def manifest_files(spark: SparkSession, repo: str) -> DataFrame:
    """The manifest files in the folders ``repo``/cluster/snapshot, as rows for :func:`decoded_documents`.

    Tasks list these folders and read the manifests.  A search through the whole repository by a
    file source of Spark would bring the name of every archive to the driver.
    """
    if not storage.exists(repo):
        raise FileNotFoundError(repo)
    folders = repository.archive_folders(spark, repo).select("cluster", F.lit("").alias("storage"), F.col("snapshot").alias("path"), "location")
    found = volumes.children(folders).where(~F.col("is_folder") & F.substring_index("path", "/", -1).isin(MANIFEST_FILES))
    return found.select("cluster", F.substring_index("path", "/", 1).alias("snapshot"), "path", "location").repartition(
        spark.sparkContext.defaultParallelism, "location").mapInArrow(_content_batches, "cluster string, snapshot string, path string, content binary")


def decoded_documents(v1_manifests: DataFrame) -> DataFrame:
    """One row per (cluster, snapshot) found in legacy files: the chosen document, or null.

    The first file in :data:`MANIFEST_FILES` order that decodes wins.
    """
    files = v1_manifests.dropDuplicates(["cluster", "path"])
    file_name = F.substring_index("path", "/", -1)
    rank = F.when(file_name == MANIFEST_FILES[0], 1).when(file_name == MANIFEST_FILES[1], 2).when(
        file_name == MANIFEST_FILES[2], 3
    )
    ranked = files.select(
        "cluster", "snapshot", rank.alias("rank"), "content"
    ).where(F.col("rank").isNotNull())
    decoded = ranked.select(
        "cluster", "snapshot", "rank",
        decode_manifest(F.col("content"), F.col("rank") <= 2).alias("text"),
    )
    chosen = decoded.groupBy("cluster", "snapshot").agg(
        F.min_by(F.col("text"), F.when(F.col("text").isNotNull(), F.col("rank"))).alias("text"),
        F.max(F.col("text").isNotNull()).alias("decoded"),
    )
    return chosen.select(
        "cluster", "snapshot", "decoded",
        F.when(F.col("decoded"), F.from_json("text", V1_MANIFEST)).alias("doc"),
    )


def document_tables(documents: DataFrame) -> DataFrame:
    """One row per table of each decoded document, with the table struct ``t``."""
    dbs = documents.where("decoded").select(
        "cluster", "snapshot", F.explode("doc.dbs").alias("db", "d")
    )
    return dbs.select("cluster", "snapshot", "db", F.explode("d.tables").alias("table", "t"))


def document_entries(documents: DataFrame) -> DataFrame:
    """Flatten decoded documents into entry rows in the current manifest layout."""
    tables = document_tables(documents)
    files = tables.select(
        "cluster", "snapshot", "db", "table", F.explode("t.files").alias("name", "f")
    )
    return files.select(
        "cluster", "snapshot", "db", "table", "name",
        F.col("f.size").alias("size"),
        F.col("f.bsize").alias("bsize"),
        F.col("f.sha1").alias("sha1"),
        F.nullif(F.col("f.reference"), F.lit("")).alias("reference"),
        F.coalesce(F.nullif(F.col("f.storage"), F.lit("")), F.lit("default")).alias("storage"),
    )


def import_v1_manifests(v1_manifests: DataFrame) -> DataFrame:
    """Entry rows of every decodable legacy manifest, plus one 'unreadable' row per snapshot
    where no file decodes."""
    documents = decoded_documents(v1_manifests)
    entries = document_entries(documents).withColumn("state", F.lit("ok"))
    unreadable = documents.where(~F.col("decoded")).select(
        "cluster", "snapshot",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("db", "string"), ("table", "string"), ("name", "string"), ("size", "long"),
            ("bsize", "long"), ("sha1", "string"), ("reference", "string"), ("storage", "string"),
        ]],
        F.lit("unreadable").alias("state"),
    )
    return entries.unionByName(unreadable)


def _counters(stored):
    return [
        F.sum("size").cast("long").alias("size"),
        F.sum("bsize").cast("long").alias("bsize"),
        F.coalesce(F.sum(F.when(stored, F.col("size"))), F.lit(0)).cast("long").alias("repo_size"),
        F.coalesce(F.sum(F.when(stored, F.col("bsize"))), F.lit(0)).cast("long").alias("repo_bsize"),
    ]


def export_documents(snapshots: DataFrame, snapshot_tables: DataFrame, entries: DataFrame) -> DataFrame:
    """Legacy JSON documents of current-format manifests: one row per (cluster, snapshot).

    ``snapshots`` has cluster, snapshot, type, started_at, stopped_at and filter; ``entries``
    are normalized entry rows.  A ``metadata`` column of the tables (size, bsize and sha1 of the
    definition's archive) goes into the documents too.  Every level carries the four size counters.  A snapshot
    listing one file name twice with different values gets a null document, since the
    legacy layout cannot hold both.
    """
    key = ["cluster", "snapshot"]
    listed = bounded_broadcast(snapshots.select(*key))
    more = [c for c in ("metadata",) if c in snapshot_tables.columns]
    described = snapshot_tables.dropDuplicates([*key, "db", "table"]).join(listed, key, "left_semi").select(
        *key, "db", "table", "db_dir", "table_dir", "status", "partitions", *more)
    files = entries.join(listed, key, "left_semi").select(*key, "db", "table", "size", "bsize", "reference", F.struct("name", F.struct(
        "size", "bsize", "sha1", "reference", F.when(F.col("storage") != "default", F.col("storage")).alias("storage"))).alias("file"))
    # A document is one row in the end, so its parts are brought together once and grouped where they are.
    parts = files.unionByName(described, allowMissingColumns=True).repartition(*key)
    counters = ["size", "bsize", "repo_size", "repo_bsize"]
    names = F.transform("files", lambda f: f["name"])
    tables = parts.groupBy(*key, "db", "table").agg(
        *_counters(F.col("file").isNotNull() & F.col("reference").isNull()), F.collect_list("file").alias("files"),
        *[F.max(c).alias(c) for c in ("db_dir", "table_dir", *more, "status", "partitions")],
    ).withColumn("conflict", F.size(F.array_distinct(names)) < F.size("files")).select(
        *key, "db", "table", "conflict",
        F.struct(
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters],
            "db_dir", "table_dir", *more, F.col("status").alias("backup_status"),
            F.coalesce("partitions", F.array().cast("array<string>")).alias("partitions"),
            F.array_sort(F.array_distinct(F.transform(names, lambda n: F.substring_index(n, "/", 1)))).alias("dirs"),
            F.when(~F.col("conflict"), F.map_from_entries("files")).alias("files"),
        ).alias("t"),
    )
    sums = lambda level: [F.sum(f"{level}.{c}").cast("long").alias(c) for c in counters]
    per_db = tables.groupBy(*key, "db").agg(
        *sums("t"), F.max("conflict").alias("conflict"), F.map_from_entries(F.collect_list(F.struct("table", "t"))).alias("tables"))
    top = per_db.select(*key, "db", "conflict", F.struct(*counters, "tables").alias("d")).groupBy(*key).agg(
        *sums("d"), F.max("conflict").alias("conflict"), F.map_from_entries(F.collect_list(F.struct("db", "d"))).alias("dbs"))
    when = "yyyy-MM-dd HH:mm:ss"
    doc = F.to_json(F.struct(
        F.col("snapshot").alias("name"), "type", F.lit(1).alias("version"),
        F.coalesce(F.date_format("started_at", when), F.lit("")).alias("start_date"),
        F.coalesce(F.date_format("stopped_at", when), F.lit("")).alias("stop_date"),
        "filter", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("size", "bsize", "repo_size", "repo_bsize")],
        F.coalesce("dbs", F.create_map()).alias("dbs"),
    ))
    return snapshots.join(top, key, "left").select(*key, F.when(F.coalesce("conflict", F.lit(False)), None).otherwise(doc).alias("document"))
