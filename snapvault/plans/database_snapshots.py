"""Snapshots of a whole database of tables under one manifest, and their restore into catalog tables.

Layout below a repository ``D``::

    D/data/<table>/_holder=<snapshot>/_part=<partition>/*.parquet   rows stored by <snapshot>
    D/_manifest/entries/snapshot=<s>/    table, partition, rows, size, sha1, reference
    D/_manifest/tables/snapshot=<s>/     schema, partition column, options and definition SHA-1
    D/_manifest/commits/snapshot=<s>/    one commit marker for all tables, written last

The rows of a table lie below one folder whatever snapshot stored them.  A restore therefore reads
each table in one scan and opens only the folders of the partitions it needs.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapvault.functions.digest import digest_aggregates, with_row_hash
from snapvault.functions.names import letter
from snapvault.functions.text import percent_escape
from snapvault.operators.tables import finish_digest, partition_text, table_row_diff
from snapvault.plans.table_snapshots import SnapshotError, definition, folder_key
from snapvault.session import bounded_broadcast, checkpoint_root

HOLDER, PART = "_holder", "_part"
WHOLE = "tuple()"  # the partition of an unpartitioned table
# Options of a table that make sense only where it came from.
SOURCE_OPTIONS = ("location", "path")

# Partitions that a task may write side by side, and the bytes of rows each of its files should have.
OPEN_PARTITIONS, FILE_BYTES = 64, 16 << 20

MANIFEST = {
    "entries": "table string, partition string, rows bigint, size bigint, sha1 string, reference string, snapshot string",
    "tables": "table string, schema_json string, partition_by string, options map<string,string>, definition_sha1 string, snapshot string",
    "commits": "tables bigint, partitions bigint, committed_at timestamp, snapshot string",
}


@dataclass
class Table:
    """A table to snapshot: its rows, the column it is partitioned by (or none) and its options."""

    rows: DataFrame
    partition_by: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _partition(df: DataFrame, column: str | None) -> Column:
    return F.lit(WHOLE) if column is None else partition_text(df, column)


def _fingerprints(name: str, df: DataFrame, column: str | None) -> DataFrame:
    """Rows, size and digest of each partition of one table."""
    hashed = with_row_hash(df).withColumn("partition", _partition(df, column))
    return finish_digest(hashed.groupBy("partition").agg(*digest_aggregates())).select(
        F.lit(name).alias("table"), "partition", "rows", "size", "sha1")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)


def read_manifest(spark: SparkSession, repo: str, part: str) -> DataFrame:
    path = f"{repo.rstrip('/')}/_manifest/{part}"
    try:
        return spark.read.schema(MANIFEST[part]).option("basePath", path).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], MANIFEST[part])
        raise


def _write_manifest(rows: DataFrame, repo: str, part: str) -> None:
    rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(
        f"{repo.rstrip('/')}/_manifest/{part}")


def _data_path(repo: str, table: str) -> str:
    return f"{repo.rstrip('/')}/data/{percent_escape(table)}"


def _stored_rows(spark: SparkSession, repo: str, table: str, schema: T.StructType, wanted: DataFrame) -> DataFrame:
    """A table's rows in the ``wanted`` (holder, part) folders, with those two columns."""
    path = _data_path(repo, table)
    full = T.StructType([*schema.fields, T.StructField(HOLDER, T.StringType()), T.StructField(PART, T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path).join(
        bounded_broadcast(wanted.select(HOLDER, PART)), [HOLDER, PART], "left_semi")


@contextmanager
def _open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write up to OPEN_PARTITIONS partitions side by side, instead of sorting their rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _store(rows: DataFrame, own: DataFrame, path: str) -> None:
    """Write the rows of the partitions in ``own``.

    Few and large partitions are written by the tasks that read them.  Rows of others are first
    brought together by partition, as every task would leave a small file in each.
    """
    spark = rows.sparkSession
    rows = rows.join(bounded_broadcast(own.select(PART)), PART, "left_semi")
    parts, size = own.agg(F.count("*"), F.sum("size")).first()
    direct = parts <= OPEN_PARTITIONS and size >= parts * spark.sparkContext.defaultParallelism * FILE_BYTES
    with _open_partitions(spark):
        (rows if direct else rows.hint("rebalance", PART)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            HOLDER, PART).parquet(path)


def _differing(expected: DataFrame, observed: DataFrame) -> list[str]:
    """The tables whose partitions or digests differ."""
    key = lambda df, sha1: df.select("table", folder_key(F.col("partition")).alias(PART), F.col("sha1").alias(sha1))
    both = key(expected, "expected").join(key(observed, "observed"), ["table", PART], "full_outer")
    return sorted(r["table"] for r in both.where("expected IS DISTINCT FROM observed").select("table").distinct().collect())


def _chain(spark: SparkSession, repo: str, name: str) -> DataFrame:
    """Committed snapshots that ``name`` may reuse: the newest full, and for an incremental what came after it."""
    done = read_manifest(spark, repo, "commits").select("snapshot").where(F.col("snapshot") < name)
    full = done.where(letter("snapshot") == "F").agg(F.max("snapshot")).first()[0]
    if full is None:
        raise SnapshotError(f"no committed full snapshot before {name} in {repo}")
    later = (F.col("snapshot") > full) & letter("snapshot").isin("D", "I") & F.lit(name[-1] == "I")
    return done.where((F.col("snapshot") == full) | later)


def snapshot_database(spark: SparkSession, tables: dict[str, Table], repo: str, name: str) -> DataFrame:
    """Take snapshot ``name`` of all tables together; return its manifest entries.

    A full snapshot stores every partition, a diff or incremental one only those that no snapshot
    of its chain holds with the same rows under the same definition.  What was written is compared
    with the source for all tables before the one commit marker; on any failure nothing is committed.
    """
    checkpoint_root(spark)
    if read_manifest(spark, repo, "commits").where(F.col("snapshot") == name).limit(1).count():
        raise SnapshotError(f"snapshot {name} is already committed")
    clash = sorted(t for t, x in tables.items() if {HOLDER, PART} & set(x.rows.columns))
    if clash:
        raise SnapshotError(f"columns named {HOLDER} or {PART} in {', '.join(clash)}")
    definitions = spark.createDataFrame(
        [(t, x.rows.schema.json(), x.partition_by, x.options, definition(x.rows, x.partition_by or WHOLE)[1], name) for t, x in tables.items()],
        MANIFEST["tables"])
    current = _union([_fingerprints(t, x.rows, x.partition_by) for t, x in tables.items()]).withColumn(PART, folder_key(F.col("partition")))
    if name[-1] in "DI":
        same = read_manifest(spark, repo, "tables").join(definitions.select("table", "definition_sha1"), ["table", "definition_sha1"], "left_semi")
        holders = read_manifest(spark, repo, "entries").where("reference IS NULL").join(_chain(spark, repo, name), "snapshot", "left_semi").join(
            same.select("table", "snapshot"), ["table", "snapshot"], "left_semi")
        oldest = holders.groupBy("table", folder_key(F.col("partition")).alias(PART), "sha1").agg(F.min("snapshot").alias("reference"))
        current = current.join(oldest, ["table", PART, "sha1"], "left")
    else:
        current = current.withColumn("reference", F.lit(None).cast("string"))
    planned = current.withColumn("snapshot", F.lit(name)).checkpoint(eager=True)

    new = planned.where("reference IS NULL").withColumn(HOLDER, F.lit(name))
    written = []
    for t in sorted(r["table"] for r in new.select("table").distinct().collect()):
        rows, column = tables[t].rows, tables[t].partition_by
        own = new.where(F.col("table") == t)
        _store(rows.withColumns({HOLDER: F.lit(name), PART: folder_key(_partition(rows, column))}), own, _data_path(repo, t))
        written.append(_fingerprints(t, _stored_rows(spark, repo, t, rows.schema, own).drop(HOLDER, PART), column))
    if written and (wrong := _differing(new, _union(written))):
        raise SnapshotError(f"stored rows of {', '.join(wrong)} differ from their source; {name} is not committed")

    _write_manifest(planned.select("table", "partition", "rows", "size", "sha1", "reference", "snapshot"), repo, "entries")
    _write_manifest(definitions, repo, "tables")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _write_manifest(planned.agg(F.count_distinct("table").alias("tables"), F.count("*").alias("partitions")).select(
        "*", F.lit(now).alias("committed_at"), F.lit(name).alias("snapshot")), repo, "commits")
    return database_manifest(spark, repo, name)


def database_manifest(spark: SparkSession, repo: str, name: str) -> DataFrame:
    """Entries of a committed snapshot."""
    committed = read_manifest(spark, repo, "commits").where(F.col("snapshot") == name)
    return read_manifest(spark, repo, "entries").join(committed, "snapshot", "left_semi").select("table", "partition", "rows", "sha1", "reference")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _create_table(spark: SparkSession, target: str, stored, portable: bool) -> None:
    """Create an empty table with the stored columns, in their order.

    The partition column is a table property: partition folders would move it behind the other
    columns and could not tell an empty text from null.
    """
    options = {k: v for k, v in (stored["options"] or {}).items() if not (portable and k.lower() in SOURCE_OPTIONS)}
    text = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    location = next((f" LOCATION {text(v)}" for k, v in options.items() if k.lower() in SOURCE_OPTIONS), "")
    properties = {k: v for k, v in options.items() if k.lower() not in SOURCE_OPTIONS} | {"partition_by": stored["partition_by"] or ""}
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in T.StructType.fromJson(json.loads(stored["schema_json"])))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}) USING parquet{location} TBLPROPERTIES ("
              + ", ".join(f"{text(k)} = {text(v)}" for k, v in properties.items()) + ")")


def restore_database(spark: SparkSession, repo: str, name: str, database: str, portable: bool = True,
                     location: str | None = None) -> dict[str, str]:
    """Restore snapshot ``name`` into the catalog database ``database``; return each table's outcome.

    The database is created, below ``location`` if given, and so is every table, from its stored
    definition.  A table's rows are compared with the manifest where they are stored, and loaded
    only if all its partitions are right.  Outcomes are 'restored', 'refused' for a table that
    already has rows and stays as it is, and 'damaged'.
    """
    checkpoint_root(spark)
    entries = read_manifest(spark, repo, "entries").join(
        read_manifest(spark, repo, "commits").where(F.col("snapshot") == name), "snapshot", "left_semi").withColumns(
        {HOLDER: F.coalesce("reference", "snapshot"), PART: folder_key(F.col("partition"))}).checkpoint(eager=True)
    stored = read_manifest(spark, repo, "tables").where(F.col("snapshot") == name).collect()
    if not stored or not read_manifest(spark, repo, "commits").where(F.col("snapshot") == name).count():
        raise SnapshotError(f"snapshot {name} is not committed in {repo}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}" + (f" LOCATION '{location}'" if location else ""))
    outcomes = {}
    for table in stored:
        target = f"{_quoted(database)}.{_quoted(table['table'])}"
        _create_table(spark, target, table, portable)
        if spark.table(target).limit(1).count():
            outcomes[table["table"]] = "refused"
            continue
        own = entries.where(F.col("table") == table["table"])
        if own.limit(1).count():
            schema = T.StructType.fromJson(json.loads(table["schema_json"]))
            try:
                rows = _stored_rows(spark, repo, table["table"], schema, own)
                damaged = bool(_differing(own, _fingerprints(table["table"], rows.drop(HOLDER, PART), table["partition_by"])))
            except Exception as error:
                if not any(cause in str(error) for cause in ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE")):
                    raise
                damaged = True
            if damaged:
                outcomes[table["table"]] = "damaged"
                continue
            # Tasks copy stored files one after another.  Rows of a partition so stay together without
            # a shuffle, and readers can skip row groups by their statistics.
            rows.select(*[_quoted(c) for c in schema.names]).write.insertInto(target)
        outcomes[table["table"]] = "restored"
    return outcomes


def compare_database(spark: SparkSession, source: dict[str, Table], repo: str, name: str, database: str) -> DataFrame:
    """Per table and partition of a restored database: rows, the snapshot they came from, and rows that differ from ``source``.

    ``differing`` counts the distinct rows that stand another number of times in the source.
    """
    found = []
    for t, x in source.items():
        restored = spark.table(f"{_quoted(database)}.{_quoted(t)}")
        part = folder_key(_partition(restored, x.partition_by)).alias(PART)
        counts = restored.groupBy(part, _partition(restored, x.partition_by).alias("partition")).agg(F.count("*").alias("rows"))
        differing = table_row_diff(x.rows, restored).groupBy(part).agg(F.count("*").alias("differing"))
        found.append(counts.join(differing, PART, "full_outer").withColumn("table", F.lit(t)))
    holders = database_manifest(spark, repo, name).select(
        "table", folder_key(F.col("partition")).alias(PART), F.coalesce("reference", F.lit(name)).alias("holder"))
    return _union(found).join(holders, ["table", PART], "left").select(
        "table", "partition", F.coalesce("rows", F.lit(0)).alias("rows"), "holder", F.coalesce("differing", F.lit(0)).alias("differing"))
