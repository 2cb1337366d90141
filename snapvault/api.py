"""The three working modes: backup, restore and info, composed from the library's jobs.

``backup`` selects objects, takes a full, diff, incremental or part snapshot of every
cluster's frozen files into a repository, commits it and only then runs retention
(a dry run unless asked otherwise).  ``restore`` chooses the snapshot, filters,
plans, extracts into staging, verifies and attaches.  ``info`` reports every committed
snapshot of a repository with its sizes, references and partitions.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.functions.names import NAME_PATTERN, type_of_name
from snapvault.operators import live, retention, sizes
from snapvault.operators.restore import choose_restore_point, point_errors
from snapvault.plans import backup as file_backup
from snapvault.plans import restore as file_restore
from snapvault.plans import retention as retention_runs
from snapvault.session import checkpoint_root, report_errors
from snapvault.sources import repository as repo_io
from snapvault.sources.tables import Inputs

LETTERS = {"full": "F", "diff": "D", "incr": "I", "part": "P"}


class BackupError(RuntimeError):
    """The backup was refused before anything was written."""


class RestoreError(RuntimeError):
    """No cluster has the snapshot to restore; nothing was written."""


@dataclass
class BackupRun:
    name: str
    entries: DataFrame
    errors: DataFrame
    outcomes: DataFrame
    retention: DataFrame | None


def snapshot_name(kind: str, at: dt.datetime | None = None) -> str:
    """A new snapshot name: the time as yyyyMMdd_HHmmss (UTC) and the type letter."""
    if kind not in LETTERS:
        raise ValueError(f"unknown snapshot type {kind!r}; use one of {sorted(LETTERS)}")
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.strftime("%Y%m%d_%H%M%S") + LETTERS[kind]


def _check_name(spark: SparkSession, repo: str, name: str) -> None:
    if not re.fullmatch(r"[0-9]{8}_[0-9]{6}[FDIP]", name):
        raise BackupError(f"invalid snapshot name {name!r}")
    taken = repo_io.read_manifest_part(spark, repo, "commits").where(F.col("snapshot") == name).limit(1).count()
    if taken:
        raise BackupError(f"snapshot {name} already exists in {repo}")


def backup(spark: SparkSession, folder: str, repo: str, kind: str = "full", name: str | None = None,
           object_filter: dict | None = None, db: str | None = None, table: str | None = None,
           pattern: str | None = None, keep_full: int | None = None, dry_run: bool = True) -> BackupRun:
    """Back up every cluster's frozen files into ``repo``; retention runs after the commit."""
    name = name or snapshot_name(kind)
    _check_name(spark, repo, name)
    inputs = Inputs(spark, folder)
    if name[-1] == "P":
        if not (db and table and pattern is not None) or db == live.SYSTEM_DB:
            raise BackupError("a part snapshot needs exactly one non-system database, table and pattern")
    selection = live.select_for_backup(inputs.parts_catalog, object_filter)
    unknown = selection.where(F.col("status") == "unknown")
    if object_filter is not None and unknown.limit(1).count():
        names = [f"{r.cluster}:{r.db}.{r.table or '*'}" for r in unknown.collect()]
        raise BackupError(f"object filter names match nothing: {', '.join(names)}")
    entries, readable = repo_io.chain_frames(spark, repo)
    runs = file_backup.same_name_runs(inputs.volume_files, name, db, table, pattern)
    selected = selection.where(F.col("status") == "selected").select("cluster", "db", "table")
    result = file_backup.run_backup(
        spark, repo, runs, inputs.volume_files, inputs.storage_volumes, inputs.parts_catalog,
        inputs.snapshot_tables, entries, readable, selected_tables=selected if object_filter is not None else None,
    )
    plan = None
    if keep_full is not None:
        plan = retention_runs.retention_cleanup(spark, repo, plan_repository_retention(spark, repo, keep_full), dry_run)
    return BackupRun(name, result.entries, result.errors, result.outcomes, plan)


def restore(spark: SparkSession, repo: str, storage_volumes: DataFrame, staging: str, attach_root: str | None = None,
            name: str | None = None, object_filter: dict | None = None, fallback: bool = True,
            strict: bool = False, partition_pattern: str | None = None,
            kinds: list[str] | None = None) -> file_restore.RestoreResult:
    """Restore the named (or newest) snapshot of every cluster; safe to rerun after a stop.

    ``partition_pattern`` (LIKE) restores only matching partitions; ``kinds`` (for example
    ["full", "diff", "incr"]) limits which types may be chosen as the newest snapshot.
    """
    letters = "".join(LETTERS[k] for k in kinds) if kinds else None
    marked, readable = repo_io.read_manifest_part(spark, repo, "commits"), file_restore.readable_snapshots(spark, repo)
    if not choose_restore_point(readable, name, letters).limit(1).count():
        raise RestoreError(f"snapshot {name} is absent or unreadable in {repo}" if name else f"no readable snapshot in {repo}")
    report_errors(point_errors(readable, marked, name, letters))
    return file_restore.run_restore(spark, repo, storage_volumes, staging, attach_root, name, object_filter,
                                    fallback, strict, partition_pattern, letters)


def repository_states(spark: SparkSession, repo: str) -> DataFrame:
    """One row per committed snapshot of the repository with its type, times and state ('ok' or 'unreadable')."""
    commits = repo_io.read_manifest_part(spark, repo, "commits")
    return commits.select(
        "cluster", "snapshot", type_of_name("snapshot").alias("type"), "started_at", "stopped_at",
        F.when(F.col("state") == "unreadable", "unreadable").otherwise("ok").alias("state"),
    )


def info(spark: SparkSession, repo: str) -> DataFrame:
    """Every committed snapshot of the repository with sizes, references, partitions and size text."""
    entries, _ = repo_io.chain_frames(spark, repo)
    tables = repo_io.read_manifest_part(spark, repo, "tables").select("cluster", "snapshot", "db", "table", "partitions")
    no_legacy = spark.createDataFrame([], "cluster string, snapshot string, partitions array<string>")
    return sizes.repository_info(repository_states(spark, repo), entries, tables, no_legacy).orderBy("cluster", "snapshot")


def plan_repository_retention(spark: SparkSession, repo: str, keep_full: int, now=None,
                              grace_seconds: int = 86400) -> DataFrame:
    """Retention plan over all snapshots of the repository, those that stopped runs left unfinished included.

    Of an unfinished snapshot only the name tells when it began.
    """
    checkpoint_root(spark)
    entries = repo_io.manifest_entries(repo_io.read_manifest_part(spark, repo, "entries"))
    key = ["cluster", "snapshot"]
    valid = F.col("snapshot").rlike(NAME_PATTERN)
    marked = repository_states(spark, repo).select(*key, "type", "started_at", "state")
    begun = repo_io.begun_snapshots(spark, repo).where(valid).join(marked, key, "left_anti").select(
        *key, type_of_name("snapshot").alias("type"),
        F.try_to_timestamp(F.substring("snapshot", 1, 15), F.lit("yyyyMMdd_HHmmss")).alias("started_at"), F.lit("partial").alias("state"))
    listed = marked.unionByName(begun).checkpoint(eager=True)
    edges = entries.where(F.col("reference").rlike(NAME_PATTERN)).select(*key, "reference").distinct()
    gone = edges.select("cluster", F.col("reference").alias("snapshot")).distinct().join(listed, key, "left_anti").select(
        *key, type_of_name("snapshot").alias("type"), F.lit(None).cast("timestamp").alias("started_at"), F.lit("missing").alias("state"))
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    facts = retention.retention_facts(listed.select(*key, "started_at"), listed.unionByName(gone), edges, entries, now, grace_seconds)
    return retention.plan_retention(facts, keep_full)
