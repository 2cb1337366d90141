"""The on-disk repository written by this library.

Layout below a repository root ``R``::

    R/<cluster>/<snapshot>/data/<db_dir>/<table_dir>/<name>.gz   file archives
    R/_manifest/entries/cluster=<c>/snapshot=<s>/*.parquet       entry rows
    R/_manifest/tables/cluster=<c>/snapshot=<s>/*.parquet        table rows with definitions
    R/_manifest/outcomes/cluster=<c>/snapshot=<s>/*.parquet      per-file run outcomes
    R/_manifest/commits/cluster=<c>/snapshot=<s>/*.json          commit markers, written last

Manifests of all clusters are written by one distributed write each, with dynamic
partition overwrite, so a rerun replaces exactly the snapshots it rewrites.  A
snapshot is restorable only when its commit marker exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapvault.functions.text import percent_escape
from snapvault.sources import storage, volumes

ENTRY_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("storage", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("bsize", T.LongType()),
    T.StructField("sha1", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

TABLE_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("db_dir", T.StringType()),
    T.StructField("table_dir", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
    T.StructField("partitions", T.ArrayType(T.StringType())),
    T.StructField("definition", T.StringType()),
    T.StructField("definition_sha1", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("storage", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("observed_size", T.LongType()),
    T.StructField("observed_sha1", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("files", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("mask", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("stopped_at", T.TimestampType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

PARTS = {"entries": ENTRY_SCHEMA, "tables": TABLE_SCHEMA, "outcomes": OUTCOME_SCHEMA, "commits": COMMIT_SCHEMA}


# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))

# Repositories that did not exist before this process wrote to them.
_made: set[str] = set()


def _place(repo: str) -> str:
    fs, path = storage.filesystem(repo)
    return f"{fs.type_name}:{path.rstrip('/')}"


def begin_writing(repo: str) -> None:
    """Take note of a repository that this process is about to make; call it before the first write."""
    if not storage.exists(repo):
        _made.add(_place(repo))


def made_here(repo: str) -> bool:
    """Whether this process made the repository, and so may delete from it."""
    return _place(repo) in _made


def manifest_path(repo: str, part: str) -> str:
    return f"{repo.rstrip('/')}/_manifest/{part}"


def _partition_value(value: Column) -> Column:
    """A text as it stands in the name of a partition folder."""
    for character in ESCAPED:
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return value


def snapshot_folders(repo: str, snapshots: DataFrame) -> DataFrame:
    """(cluster, snapshot, part, path): the folders of each snapshot, 'archives' and one for every manifest part."""
    cluster, snapshot = _partition_value(F.col("cluster")), _partition_value(F.col("snapshot"))
    places = [F.struct(F.lit("archives").alias("part"), F.concat_ws("/", F.lit(repo.rstrip("/")), "cluster", "snapshot").alias("path"))]
    places += [F.struct(F.lit(part).alias("part"), F.concat(
        F.lit(manifest_path(repo, part) + "/cluster="), cluster, F.lit("/snapshot="), snapshot).alias("path")) for part in PARTS]
    return snapshots.select("cluster", "snapshot", F.inline(F.array(*places)))


@F.pandas_udf(T.StringType())
def escape_dir(names):
    """Percent-escape every byte but ASCII letters, digits and '_' (folder names of databases and tables)."""
    return names.map(lambda s: None if s is None else percent_escape(s))


def with_folder_names(files: DataFrame) -> DataFrame:
    """Add ``db_dir`` and ``table_dir``, the folder names of each row's database and table, found once a table."""
    tables = files.select("db", "table").distinct().select(
        "db", "table", escape_dir(F.col("db")).alias("db_dir"), escape_dir(F.col("table")).alias("table_dir"))
    return files.join(tables, ["db", "table"])


def archive_path(repo: str, cluster, snapshot, db_dir, table_dir, name):
    """Column with the archive location of a file: R/cluster/snapshot/data/db_dir/table_dir/name.gz."""
    return F.concat_ws("/", F.lit(repo.rstrip("/")), cluster, snapshot, F.lit("data"), db_dir, table_dir,
                       F.concat(name, F.lit(".gz")))


def write_manifest_part(df: DataFrame, repo: str, part: str) -> None:
    """Write rows of one manifest part, replacing only the (cluster, snapshot) folders present."""
    begin_writing(repo)
    schema = PARTS[part]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    # Rebalance on the folder keys: small snapshots share a task and a file, a snapshot
    # holding a large share of the rows is split over several tasks.
    rows = df.select(*cols).hint("rebalance", "cluster", "snapshot")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cluster", "snapshot")
    if part == "commits":
        writer.json(manifest_path(repo, part))
    else:
        writer.parquet(manifest_path(repo, part))


def read_manifest_part(spark: SparkSession, repo: str, part: str) -> DataFrame:
    """Read one manifest part; partition folders are read back as strings under the fixed schema."""
    path = manifest_path(repo, part)
    reader = spark.read.schema(PARTS[part]).option("basePath", path)
    try:
        return reader.json(path) if part == "commits" else reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], PARTS[part])
        raise


def committed(spark: SparkSession, repo: str) -> DataFrame:
    """(cluster, snapshot, type, state) of every snapshot with a commit marker whose manifest could be read."""
    return read_manifest_part(spark, repo, "commits").select("cluster", "snapshot", "type", "state").where(
        "state IS DISTINCT FROM 'unreadable'")


def committed_entries(spark: SparkSession, repo: str) -> DataFrame:
    """Entry rows of committed snapshots only."""
    commits = committed(spark, repo).select("cluster", "snapshot")
    return read_manifest_part(spark, repo, "entries").join(commits, ["cluster", "snapshot"], "left_semi")


def manifest_entries(entries: DataFrame) -> DataFrame:
    """Entry rows of manifests with exact repeats removed."""
    return entries.select(
        "cluster", "snapshot", "db", "table", "name", "partition", "storage", "size", "bsize",
        F.lower("sha1").alias("sha1"), "reference",
    ).distinct()


def archive_folders(spark: SparkSession, repo: str) -> DataFrame:
    """(cluster, snapshot, location) of the folders R/<cluster>/<snapshot>, found without listing what is in them."""
    root = spark.createDataFrame([(repo.rstrip("/"),)], "location string").select(
        F.lit("").alias("cluster"), F.lit("").alias("storage"), F.lit("").alias("path"), "location")
    below = volumes.children(volumes.children(root).where("is_folder AND path <> '/_manifest'")).where("is_folder")
    names = F.split("path", "/")
    return below.select(names[1].alias("cluster"), names[2].alias("snapshot"), "location")


def begun_snapshots(spark: SparkSession, repo: str) -> DataFrame:
    """(cluster, snapshot) of all that the repository holds anything of, committed or not."""
    return archive_folders(spark, repo).select("cluster", "snapshot").union(
        read_manifest_part(spark, repo, "tables").select("cluster", "snapshot")).distinct()


def chain_frames(spark: SparkSession, repo: str) -> tuple[DataFrame, DataFrame]:
    """(entries, readable) of this repository, in the shape the backup chain expects.

    Entries are the committed entry rows with exact repeats removed; readable snapshots
    are those with a commit marker.  A marker whose state is 'partial' records files that
    could not be read; the snapshot is still complete for every file it lists.
    """
    entries = manifest_entries(committed_entries(spark, repo))
    readable = committed(spark, repo).select("cluster", "snapshot")
    return entries, readable


def publish_catalog(repo: str, listing: DataFrame, snapshot_tables: DataFrame, entries: DataFrame) -> None:
    """Write recorded snapshot metadata into this repository layout.

    Entry and table rows become the manifests of their snapshots; every listed snapshot
    with a committed Parquet manifest gets a commit marker.  Used to bring an existing
    catalog under the library's management (retention, purge, restore planning).
    """
    write_manifest_part(entries.join(listing.select("cluster", "snapshot"), ["cluster", "snapshot"], "left_semi"),
                        repo, "entries")
    write_manifest_part(
        snapshot_tables.dropDuplicates(["cluster", "snapshot", "db", "table"]).join(
            listing.select("cluster", "snapshot"), ["cluster", "snapshot"], "left_semi"
        ), repo, "tables",
    )
    commits = listing.where(F.col("committed") & (F.col("manifest") == "parquet")).select(
        "cluster", "snapshot", "type", F.lit("ok").alias("state"),
        F.lit(None).cast("long").alias("files"), F.lit(None).cast("long").alias("failed"),
        F.lit(0).alias("mask"), "started_at", "stopped_at",
    )
    write_manifest_part(commits, repo, "commits")
