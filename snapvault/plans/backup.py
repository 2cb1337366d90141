"""File-mode backups: full, differential, incremental and partition snapshots of frozen files.

One call backs up every cluster at once.  ``runs`` names, per cluster, the new
snapshot and its kind (F, D, I or P; for P also the database, table and LIKE
pattern).  The steps:

1. hash the files where they are read, scan the newest freeze of every table
   (system excluded) and attach each file's partition from the parts catalog;
2. for D and I runs, match the digests against the chain's holders;
3. fetch the bytes of the files that must be stored, and gzip them into the
   repository (``mapInArrow``); the outcome frame is checkpointed so archives are
   written exactly once;
4. write the entry, table and outcome manifests, then the commit markers.

A cluster whose D or I run has no readable full is left out and reported in the
returned ``errors`` frame; so is a P run whose table has no file.  Files that cannot be read are reported with status 16
and make the snapshot ``partial``.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.functions.names import letter, type_of_name
from snapvault.operators import chain, files
from snapvault.operators.live import SYSTEM_DB
from snapvault.session import bounded_broadcast, checkpoint_root
from snapvault.sources import repository as repo_io
from snapvault.sources.volumes import shadow_files

FILE_ERROR = 16


@dataclass
class BackupResult:
    """Entries written per committed snapshot, plus clusters that could not be backed up."""

    entries: DataFrame
    errors: DataFrame
    outcomes: DataFrame


def same_name_runs(clusters: DataFrame, name: str, db: str | None = None, table: str | None = None,
                   pattern: str | None = None) -> DataFrame:
    """One run per cluster, all under the same snapshot name."""
    return clusters.select("cluster").distinct().select(
        "cluster", F.lit(name).alias("run"), F.lit(name[-1]).alias("kind"),
        F.lit(db).cast("string").alias("run_db"), F.lit(table).cast("string").alias("run_table"),
        F.lit(pattern).cast("string").alias("pattern"),
    )


def like_column(value, pattern):
    """SQL LIKE against a pattern column with no escape character: backslashes are doubled."""
    return F.expr(f"`{value}` LIKE replace(`{pattern}`, '\\\\', '\\\\\\\\')")


def files_to_back_up(volume_files: DataFrame, storage_volumes: DataFrame, parts_catalog: DataFrame,
                     runs: DataFrame, digests: bool = True) -> DataFrame:
    """Scanned non-system files of the runs' clusters with their partition, but without their bytes.

    ``digests`` adds ``content_size`` and ``content_sha1``.  Of a P run the files of its table are
    listed; ``selected`` tells which match its pattern.
    """
    keep = tuple(c for c in ("location",) if c in volume_files.columns)
    if digests:
        volume_files, keep = files.with_digests(volume_files), (*keep, "content_size", "content_sha1")
    scanned = files.scan_files(volume_files, storage_volumes, parts_catalog, keep).where(F.col("db") != SYSTEM_DB)
    parts = parts_catalog.dropDuplicates(["cluster", "db", "table", "part_name"]).select(
        "cluster", "db", "table", F.col("part_name").alias("part"), "partition"
    )
    located = scanned.withColumn("part", F.substring_index("name", "/", 1)).join(
        parts, ["cluster", "db", "table", "part"], "left"
    ).join(runs, "cluster")
    whole = F.col("kind") != "P"
    of_table = (F.col("db") == F.col("run_db")) & (F.col("table") == F.col("run_table"))
    return located.where(whole | F.coalesce(of_table, F.lit(False))).select(
        "cluster", F.col("run").alias("snapshot"), "kind", "db", "table", "name", "partition", "storage", "path",
        (whole | F.coalesce(like_column("partition", "pattern"), F.lit(False))).alias("selected"), *keep)


def store(spark: SparkSession, todo: DataFrame, volume_files: DataFrame, repo: str, keep_matching: bool = False) -> DataFrame:
    """Archive the files in ``todo`` below ``repo``; their bytes join the rows here and are gone after it."""
    todo = repo_io.with_folder_names(todo)
    if "content" in volume_files.columns:
        todo = todo.join(volume_files.select("cluster", "path", "content"), ["cluster", "path"])
    target = repo_io.archive_path(repo, F.col("cluster"), F.col("snapshot"), F.col("db_dir"), F.col("table_dir"), F.col("name"))
    with small_arrow_batches(spark):
        done = files.write_archives(todo.withColumn("target", target), keep_matching).checkpoint(eager=True)
    return done.dropDuplicates(["cluster", "path"])


def plan_backup(candidates: DataFrame, entries: DataFrame, readable: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the chain holder (reference, holder size and stored size) to every candidate file."""
    members = chain.chain_for_runs(readable, runs)
    holders = entries.join(members, ["cluster", "snapshot"], "left_semi").where(
        F.col("reference").isNull() & F.col("sha1").isNotNull()
    )
    key = ["cluster", "db", "table", "name", "sha1"]
    oldest = holders.groupBy(*key).agg(F.min(F.struct("snapshot", "size", "bsize")).alias("h"))
    return candidates.join(
        oldest.withColumnRenamed("sha1", "content_sha1"), ["cluster", "db", "table", "name", "content_sha1"], "left"
    ).select(
        "*",
        F.when(F.col("kind").isin("D", "I"), F.col("h.snapshot")).alias("reference"),
        F.col("h.bsize").alias("holder_bsize"),
    ).drop("h")


def newest_definitions(snapshot_tables: DataFrame) -> DataFrame:
    """Each table's newest recorded definition in its cluster."""
    rows = snapshot_tables.dropDuplicates(["cluster", "snapshot", "db", "table"])
    newest = rows.groupBy("cluster", "db", "table").agg(
        F.max(F.struct("snapshot", "engine", "uuid", "partition_by", "definition")).alias("d")
    )
    return newest.select(
        "cluster", "db", "table", F.col("d.engine").alias("engine"), F.col("d.uuid").alias("uuid"),
        F.col("d.partition_by").alias("partition_by"), F.col("d.definition").alias("definition"),
    )


@contextmanager
def small_arrow_batches(spark: SparkSession, rows: int = 64):
    """Limit Arrow batches to a few files, so large file contents never pile up in one batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def run_backup(spark: SparkSession, repo: str, runs: DataFrame, volume_files: DataFrame,
               storage_volumes: DataFrame, parts_catalog: DataFrame, snapshot_tables: DataFrame,
               entries: DataFrame, readable: DataFrame, keep_matching: bool = False,
               selected_tables: DataFrame | None = None) -> BackupResult:
    """Back up the files of every cluster in ``runs`` into ``repo`` and commit each snapshot.

    ``selected_tables`` (cluster, db, table), when given, limits the backup to those tables.
    """
    checkpoint_root(spark)
    repo_io.begin_writing(repo)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # One row per cluster: materialize it once and broadcast it behind a row count, so the
    # file rows of a cluster holding most of the data are never shuffled to meet it.
    runs = bounded_broadcast(runs.checkpoint(eager=True))
    errors = chain.runs_without_full(readable, runs).withColumn("error", F.lit("no readable full")).checkpoint(eager=True)
    runs = runs.join(errors.select("cluster"), "cluster", "left_anti")
    chained = bool(runs.where(F.col("kind").isin("D", "I")).limit(1).count())
    candidates = files_to_back_up(volume_files, storage_volumes, parts_catalog, runs, chained or keep_matching)
    if selected_tables is not None:
        candidates = candidates.join(selected_tables, ["cluster", "db", "table"], "left_semi")
    planned = plan_backup(candidates, entries, readable, runs) if chained else candidates.withColumns(
        {"reference": F.lit(None).cast("string"), "holder_bsize": F.lit(None).cast("long")})
    if "content_sha1" not in planned.columns:
        planned = planned.withColumns({"content_size": F.lit(None).cast("long"), "content_sha1": F.lit(None).cast("string")})
    candidates = planned.checkpoint(eager=True)
    planned = candidates.where("selected")
    stored = store(spark, planned.where("reference IS NULL"), volume_files, repo, keep_matching)

    key = ["cluster", "snapshot", "db", "table", "name"]
    columns = [*key, "partition", "storage", "size", "bsize", "sha1", "reference", "outcome"]
    archived = stored.withColumns({"size": F.col("stored_size"), "sha1": F.col("stored_sha1")}).select(*columns).unionByName(
        planned.where("reference IS NOT NULL").select(
            *key, "partition", "storage", F.col("content_size").alias("size"), F.col("holder_bsize").alias("bsize"),
            F.col("content_sha1").alias("sha1"), "reference", F.lit("reused").alias("outcome")))
    failed = F.col("outcome") == "failed"
    manifest = archived.where(~failed).drop("outcome")
    outcome_rows = archived.select(
        "cluster", "snapshot", F.lit("backup").alias("op"), "db", "table", "name", "storage",
        F.lit(1).alias("attempt"),
        F.when(failed, F.lit(FILE_ERROR)).otherwise(F.lit(0)).alias("status"),
        F.col("size").alias("observed_size"), F.col("sha1").alias("observed_sha1"),
        F.lit(started).cast("timestamp").alias("logged_at"),
        F.when(failed, F.lit("file content could not be read")).alias("message"),
    )

    definitions = newest_definitions(snapshot_tables)
    table_status = outcome_rows.groupBy("cluster", "snapshot", "db", "table").agg(
        F.max("status").alias("worst")
    )
    tables = table_status.join(runs.select("cluster", "pattern", "kind"), "cluster").join(
        definitions, ["cluster", "db", "table"], "left"
    ).select(
        "cluster", "snapshot", "db", "table",
        F.when(F.col("worst") == 0, "OK").otherwise("FAILED").alias("status"),
        "engine", "uuid", repo_io.escape_dir(F.col("db")).alias("db_dir"),
        repo_io.escape_dir(F.col("table")).alias("table_dir"), "partition_by",
        F.when(F.col("kind") == "P", F.array("pattern")).alias("partitions"),
        "definition", F.sha1(F.col("definition").cast("binary")).alias("definition_sha1"),
    )

    repo_io.write_manifest_part(manifest, repo, "entries")
    repo_io.write_manifest_part(tables, repo, "tables")
    repo_io.write_manifest_part(outcome_rows, repo, "outcomes")

    stopped = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    per_run = outcome_rows.groupBy("cluster", "snapshot").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.count(F.when(F.col("status") != 0, True)).cast("long").alias("failed"),
        F.bit_or("status").cast("int").alias("mask"),
    )
    empty_parts = runs.where((F.col("kind") == "P")).select("cluster", F.col("run").alias("snapshot")).join(
        candidates, ["cluster", "snapshot"], "left_anti"
    )
    errors = errors.unionByName(
        empty_parts.select("cluster", F.col("snapshot").alias("run"), F.lit("no file of the table").alias("error"))
    )
    commits = runs.select("cluster", F.col("run").alias("snapshot")).join(
        empty_parts, ["cluster", "snapshot"], "left_anti"
    ).join(per_run, ["cluster", "snapshot"], "left").select(
        "cluster", "snapshot", type_of_name("snapshot").alias("type"),
        F.when(F.coalesce("failed", F.lit(0)) > 0, "partial").otherwise("ok").alias("state"),
        F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("mask", F.lit(0)).alias("mask"),
        F.lit(started).cast("timestamp").alias("started_at"), F.lit(stopped).cast("timestamp").alias("stopped_at"),
    )
    repo_io.write_manifest_part(commits, repo, "commits")

    written = repo_io.read_manifest_part(spark, repo, "entries").join(
        runs.select("cluster", F.col("run").alias("snapshot")), ["cluster", "snapshot"], "left_semi"
    )
    outcomes = repo_io.read_manifest_part(spark, repo, "outcomes").join(
        runs.select("cluster", F.col("run").alias("snapshot")), ["cluster", "snapshot"], "left_semi"
    )
    return BackupResult(entries=written, errors=errors, outcomes=outcomes)


def back_up_folders(spark: SparkSession, repo: str, name: str, clusters: DataFrame, storage_volumes: DataFrame,
                    parts_catalog: DataFrame, snapshot_tables: DataFrame, base: str = "") -> BackupResult:
    """Take snapshot ``name`` of the frozen files that stand in the clusters' volume folders.

    The folders are walked for files, and each file is read piece by piece, so its size has no
    limit.  ``base`` is as in :func:`snapvault.sources.volumes.shadow_files`; diff and incremental
    snapshots build on ``repo``.
    """
    found = shadow_files(storage_volumes, clusters, base)
    entries, readable = repo_io.chain_frames(spark, repo)
    return run_backup(spark, repo, same_name_runs(clusters, name), found, storage_volumes, parts_catalog, snapshot_tables, entries, readable)


def stopped_runs(listing: DataFrame, snapshot_tables: DataFrame) -> DataFrame:
    """Each cluster's newest validly named folder when it is uncommitted and never stopped."""
    newest = listing.groupBy("cluster").agg(F.max("snapshot").alias("snapshot"))
    stopped = listing.join(newest, ["cluster", "snapshot"], "left_semi").where(
        ~F.coalesce("committed", F.lit(False)) & F.col("stopped_at").isNull()
    ).select("cluster", "snapshot")
    part_target = snapshot_tables.where(F.col("partitions").isNotNull()).groupBy("cluster", "snapshot").agg(
        F.min(F.struct("db", "table", F.col("partitions")[0].alias("pattern"))).alias("p")
    )
    return stopped.join(part_target, ["cluster", "snapshot"], "left").select(
        "cluster", F.col("snapshot").alias("run"), letter("snapshot").alias("kind"),
        F.when(letter("snapshot") == "P", F.col("p.db")).alias("run_db"),
        F.when(letter("snapshot") == "P", F.col("p.table")).alias("run_table"),
        F.when(letter("snapshot") == "P", F.col("p.pattern")).alias("pattern"),
    )


def _backup_rows_sql(where: str = "") -> str:
    return "WITH " + files.SCANNED_FILES_SQL + f""",
pc AS (SELECT DISTINCT ON (cluster, db, "table", part_name) cluster, db, "table", part_name, "partition" FROM parts_catalog),
cur AS (SELECT s.cluster, s.db, s."table", s.name, pc."partition", s.storage,
               octet_length(s.content)::BIGINT AS size, sha1(s.content) AS sha1
        FROM scanned s LEFT JOIN pc ON s.cluster = pc.cluster AND s.db = pc.db AND s."table" = pc."table"
             AND split_part(s.name, '/', 1) = pc.part_name
        WHERE s.db <> 'system' AND s.content IS NOT NULL {where})
"""


def full_backup_sql() -> str:
    """Reference rows of a full file-mode backup (DuckDB dialect)."""
    return _backup_rows_sql() + """
SELECT cluster, db, "table", name, "partition", storage, size, sha1, NULL::VARCHAR AS reference FROM cur
"""


def chained_backup_sql(name: str) -> str:
    """Reference rows of a diff or incremental file-mode backup named ``name``."""
    return _backup_rows_sql() + f""",
d AS ({chain.dedup_against_chain_sql(name, only_chained=True)})
SELECT cur.cluster, cur.db, cur."table", cur.name, cur."partition", cur.storage, cur.size, cur.sha1, d.reference
FROM cur JOIN d USING (cluster, db, "table", name, sha1)
"""


def partition_backup_sql(db: str, table: str, pattern: str) -> str:
    """Reference rows of a part snapshot of one table's partitions matching ``pattern``."""
    quoted = pattern.replace("'", "''")
    return _backup_rows_sql(f"""AND s.db = '{db}' AND s."table" = '{table}'""") + f"""
SELECT cluster, db, "table", name, "partition", storage, size, sha1, NULL::VARCHAR AS reference FROM cur
WHERE "partition" LIKE '{quoted}' ESCAPE ''
"""
