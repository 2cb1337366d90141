"""Ready-to-run jobs over a folder of the service's tables.

Each function takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame.  Parameters that a caller would normally choose (snapshot
names, filters, the current time) have documented defaults here; the operators
they call take them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.operators import audit, chain, files, graph, live, restore, retention, sizes, tables, transfers
from snapvault.operators.manifests import Repository, without_repeats
from snapvault.functions.names import type_of_name
from snapvault.plans import backup, table_snapshots
from snapvault.plans import retention as retention_runs
from snapvault.sources import compacted, legacy
from snapvault.session import report_errors, scalar, stored, work_dir
from snapvault.sources import repository as repo_io
from snapvault.sources.tables import Inputs
from snapvault.streaming import table_snapshots as stream_snapshots
from snapvault.streaming import transfer_status, volume_checksums


def _repo(spark: SparkSession, folder: str) -> Repository:
    return Repository(Inputs(spark, folder))


def rollup_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Four size counters of manifest entries per table, database and snapshot."""
    return sizes.rollup_sizes(_repo(spark, folder).entries)


def snapshot_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct references per table, database and snapshot."""
    return sizes.snapshot_lineage(Inputs(spark, folder).snapshot_entries)


def repository_info(spark: SparkSession, folder: str) -> DataFrame:
    """The info report: every readable snapshot with type, times, sizes, references and partitions."""
    repo = _repo(spark, folder)
    legacy_tables = legacy.document_tables(repo.documents).select("cluster", "snapshot", "t.partitions")
    return sizes.repository_info(repo.states, repo.all_entries, repo.inputs.snapshot_tables, legacy_tables)


def repository_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes newly stored per cluster and day, with the running total."""
    return sizes.repository_growth_daily(_repo(spark, folder).ok_with_entries)


def volume_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bytes by source volume, flagging unconfigured volumes."""
    repo = _repo(spark, folder)
    return sizes.volume_usage(repo.ok_with_entries, repo.inputs.storage_volumes)


def top_tables_by_stored_bytes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The K tables per cluster that take the most stored bytes."""
    return sizes.top_tables_by_stored_bytes(_repo(spark, folder).ok_with_entries, k)


def content_dedup_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What content-addressed storage would save over name-based reuse."""
    return sizes.content_dedup_savings(_repo(spark, folder).ok_with_entries)


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identical contents under several names in the newest readable full."""
    repo = _repo(spark, folder)
    return sizes.duplicate_content_groups(repo.entries, repo.ok_snapshots)


def distinct_contents_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct contents per cluster."""
    return sizes.distinct_contents_approx(Inputs(spark, folder).snapshot_entries)


def snapshot_size_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental snapshots with unusual stored bytes."""
    repo = _repo(spark, folder)
    return sizes.snapshot_size_anomalies(repo.ok_with_entries, repo.ok_snapshots)


def repo_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear forecast of each repository's size."""
    daily = sizes.repository_growth_daily(_repo(spark, folder).ok_with_entries)
    return sizes.repo_growth_forecast(daily)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per snapshot with its type, times and state."""
    return _repo(spark, folder).states


# --- audits, transfers and the live side -------------------------------------------------

# Reference time used when a job is run without an explicit "now": the latest
# start or stop recorded in the repository listing.
DEFAULT_NOW_SQL = "SELECT max(coalesce(stopped_at, started_at))::TIMESTAMP FROM repo_snapshots"


def default_now(inputs: Inputs):
    return scalar(inputs.repo_snapshots.select(F.max(F.coalesce("stopped_at", "started_at"))))


def validate_snapshot_listing(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Problem codes per repository folder; folders with problems go to a quarantine table."""
    checked = audit.validate_snapshot_listing(Inputs(spark, folder).repo_snapshots)
    audit.quarantine(checked.where(~F.col("ok")), quarantine_path or work_dir(spark, "quarantine-folders"))
    return checked


def duplicate_entry_keys(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Entry keys listed more than once, as repeats or conflicts; conflicting keys are quarantined."""
    keys = audit.duplicate_entry_keys(Inputs(spark, folder).snapshot_entries)
    audit.quarantine(keys.where(F.col("kind") == "conflict"), quarantine_path or work_dir(spark, "quarantine-keys"))
    return keys


def definition_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored definitions checked against their recorded SHA-1."""
    return audit.definition_checksum_audit(Inputs(spark, folder).snapshot_tables)


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Definition changes between consecutive readable snapshots of a table."""
    repo = _repo(spark, folder)
    return audit.schema_changes(repo.inputs.snapshot_tables, repo.ok_snapshots)


def stale_uncommitted_snapshots(spark: SparkSession, folder: str, now=None, grace_seconds: int = 86400) -> DataFrame:
    """Uncommitted folders older than the grace period."""
    repo = _repo(spark, folder)
    now = now or default_now(repo.inputs)
    return audit.stale_uncommitted_snapshots(repo.listing, repo.entries, now, grace_seconds)


def run_status_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run file counts, failures, retries and status mask."""
    return transfers.run_status_mask(Inputs(spark, folder).transfer_log)


def transfer_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts per status bit and how many files recovered."""
    return transfers.transfer_failure_summary(Inputs(spark, folder).transfer_log)


def late_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Backup outcomes logged after their run stopped."""
    inputs = Inputs(spark, folder)
    return transfers.late_outcomes(inputs.transfer_log, inputs.repo_snapshots)


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Backup run durations per cluster and type."""
    return transfers.run_durations(Inputs(spark, folder).repo_snapshots)


def duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per snapshot type."""
    return transfers.duration_quantiles_approx(Inputs(spark, folder).repo_snapshots)


def verify_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded digests of restored snapshots against the digests observed while restoring."""
    repo = _repo(spark, folder)
    return transfers.verify_snapshot(repo.entries, repo.inputs.transfer_log)


def select_for_backup(spark: SparkSession, folder: str, object_filter: dict | None = None) -> DataFrame:
    """Live tables selected by an object filter, and filter names that match nothing."""
    return live.select_for_backup(Inputs(spark, folder).parts_catalog, object_filter)


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active partitions with part counts and sizes."""
    return live.list_partitions(Inputs(spark, folder).parts_catalog)


def backup_freshness(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Last readable capture of every live table and its age."""
    repo = _repo(spark, folder)
    now = now or default_now(repo.inputs)
    return live.backup_freshness(repo.inputs.parts_catalog, repo.ok_with_entries, now)


def unbacked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Live partitions missing from the newest readable non-part snapshot."""
    repo = _repo(spark, folder)
    return live.unbacked_tables(repo.inputs.parts_catalog, repo.entries, repo.ok_snapshots)


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen table files of the newest freeze on every known volume."""
    inputs = Inputs(spark, folder)
    return files.scan_files(inputs.volume_files, inputs.storage_volumes, inputs.parts_catalog)


def checksum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Byte length and SHA-1 of every file."""
    return files.checksum_files(Inputs(spark, folder).volume_files)


def current_files(inputs: Inputs, include_system: bool = False) -> DataFrame:
    """Scanned files with their content's length and SHA-1 (null when unreadable)."""
    digests = ("content_size", "content_sha1")
    scanned = files.scan_files(files.with_digests(inputs.volume_files), inputs.storage_volumes, inputs.parts_catalog, digests)
    if not include_system:
        scanned = scanned.where(F.col("db") != live.SYSTEM_DB)
    return scanned.withColumnRenamed("content_sha1", "sha1")


def part_inventory_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog parts against part folders found in the latest freeze."""
    inputs = Inputs(spark, folder)
    scanned = files.scan_files(inputs.volume_files, inputs.storage_volumes, inputs.parts_catalog)
    return live.part_inventory_reconcile(scanned, inputs.parts_catalog)


def verify_live_against_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current files against the newest readable non-part snapshot."""
    repo = _repo(spark, folder)
    return live.verify_live_against_snapshot(current_files(repo.inputs), repo.entries, repo.ok_snapshots)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Files changed between the newest readable full and the newest readable snapshot."""
    repo = _repo(spark, folder)
    return live.snapshot_diff(repo.ok_with_entries, repo.ok_snapshots)


# --- reference graph, retention, chains and restore planning ------------------------------

def find_broken_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that reach an absent or incomplete snapshot through references."""
    repo = _repo(spark, folder)
    return graph.find_broken_snapshots(repo.listing, repo.states, repo.edges)


def snapshot_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """All direct and transitive dependents of every snapshot."""
    return graph.snapshot_dependents(graph.reference_closure(_repo(spark, folder).edges))


def leaf_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Readable snapshots nothing references."""
    repo = _repo(spark, folder)
    return graph.leaf_snapshots(repo.states, repo.edges, repo.all_entries)


def chain_depth_report(spark: SparkSession, folder: str) -> DataFrame:
    """The longest chain of references per cluster, and the snapshots that need the most holders."""
    repo = _repo(spark, folder)
    return graph.chain_depth_report(repo.ok_snapshots, repo.all_entries, repo.edges)


def compact_manifests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every snapshot's entries once, normalized and without repeats, and read them back."""
    target = target or work_dir(spark, "compacted-entries")
    compacted.write_entries(Inputs(spark, folder).snapshot_entries, target)
    return compacted.read_entries(spark, target)


def holder_fanin(spark: SparkSession, folder: str) -> DataFrame:
    """How much every referenced snapshot is relied upon."""
    repo = _repo(spark, folder)
    return graph.holder_fanin(repo.entries, repo.states)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose reference leads to no holder of the same file."""
    repo = _repo(spark, folder)
    return graph.dangling_references(repo.entries, repo.all_entries, repo.states, repo.listing)


def _retention_facts(repo: Repository, now, grace_seconds: int) -> DataFrame:
    return retention.retention_facts(repo.listing, repo.states, repo.edges, repo.all_entries, now, grace_seconds)


def plan_retention(spark: SparkSession, folder: str, keep: int = 10, now=None, grace_seconds: int = 86400) -> DataFrame:
    """Which snapshots retention deletes and why."""
    repo = _repo(spark, folder)
    now = now or default_now(repo.inputs)
    return retention.plan_retention(_retention_facts(repo, now, grace_seconds), keep)


def retention_what_if(spark: SparkSession, folder: str, now=None, grace_seconds: int = 86400) -> DataFrame:
    """Snapshots and bytes freed for each number of kept fulls from 1 to 10."""
    repo = _repo(spark, folder)
    now = now or default_now(repo.inputs)
    return retention.retention_what_if(_retention_facts(repo, now, grace_seconds))


# Snapshot names used when a job creates a new snapshot without being given one: the
# day after the history recorded in the tables ends.
NEXT_FULL = "20260701_000000F"
NEXT_DIFF = "20260701_000000D"
NEXT_INCR = "20260701_000000I"


def baseline_entries(spark: SparkSession, folder: str, name: str = NEXT_INCR) -> DataFrame:
    """Holder entries a new diff or incremental snapshot may reuse; clusters without a full are reported."""
    repo = _repo(spark, folder)
    report_errors(chain.chain_errors(repo.readable, repo.inputs.repo_snapshots, name))
    return chain.baseline_entries(repo.entries, repo.readable, name)


def dedup_against_chain(spark: SparkSession, folder: str, name: str = NEXT_INCR) -> DataFrame:
    """Current files matched against the chain: reference, size and stored size."""
    repo = _repo(spark, folder)
    return chain.dedup_against_chain(current_files(repo.inputs), chain.baseline_entries(repo.entries, repo.readable, name))


def incremental_preview_files(spark: SparkSession, folder: str, name: str = NEXT_INCR) -> DataFrame:
    """What the next incremental snapshot would store and reuse, per table; nothing for clusters without a full."""
    fulls = chain.clusters_with_full(_repo(spark, folder).readable, name)
    return chain.incremental_preview(dedup_against_chain(spark, folder, name).join(fulls, "cluster", "left_semi"))


def restore_point(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Entries of the snapshot each cluster would restore; clusters that cannot restore are reported."""
    repo = _repo(spark, folder)
    report_errors(restore.point_errors(repo.readable, repo.inputs.repo_snapshots, name))
    return restore.restore_point(repo.entries, repo.readable, name)


def select_for_restore(spark: SparkSession, folder: str, object_filter: dict | None = None) -> DataFrame:
    """Restore-point entries selected by an object filter."""
    repo = _repo(spark, folder)
    return restore.select_for_restore(restore.restore_point(repo.entries, repo.readable), object_filter)


def _plan(repo: Repository, name=None, fallback=True, strict=False) -> DataFrame:
    point = restore.restore_point(repo.entries, repo.readable, name)
    return restore.plan_restore(point, repo.inputs.snapshot_tables, repo.inputs.storage_volumes, fallback, strict)


def plan_restore(spark: SparkSession, folder: str, name: str | None = None, fallback: bool = True,
                 strict: bool = False) -> DataFrame:
    """Source archive and target path of every restore-point entry."""
    return _plan(_repo(spark, folder), name, fallback, strict).select(*restore.PLAN_COLUMNS)


def restore_read_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Holders each readable snapshot's restore reads, and whether it can be restored."""
    repo = _repo(spark, folder)
    return restore.restore_read_plan(repo.entries, repo.readable, repo.states)


def restore_size_estimate(spark: SparkSession, folder: str, fallback: bool = True, strict: bool = False) -> DataFrame:
    """Files and bytes a restore of the newest readable snapshot writes per volume."""
    return restore.restore_size_estimate(_plan(_repo(spark, folder), None, fallback, strict))


# Defaults of the point-in-time job: a table and a moment inside the recorded history.
PIT_DB = "analytics"
PIT_TABLE = "events_local"
PIT_AT = "2026-04-15 00:00:00"


def point_in_time_restore(spark: SparkSession, folder: str, at: str = PIT_AT, db: str = PIT_DB,
                          table: str = PIT_TABLE) -> DataFrame:
    """Files of one table in the newest readable snapshot at or before a moment."""
    repo = _repo(spark, folder)
    return restore.point_in_time_restore(repo.entries, repo.readable, at, db, table)


# --- file-mode backups ---------------------------------------------------------------------

BACKUP_COLUMNS = ["cluster", "db", "table", "name", "partition", "storage", "size", "sha1", "reference"]

# Defaults of the partition-snapshot job: one table and a LIKE pattern over its partitions.
PART_NAME = "20260701_000000P"
PART_DB = "analytics"
PART_TABLE = "events_local"
PART_PATTERN = "2026%"


def backup_files(spark: SparkSession, folder: str, repo: str, name: str, db: str | None = None,
                 table: str | None = None, pattern: str | None = None, keep_matching: bool = False) -> backup.BackupResult:
    """Back up every cluster's frozen files into ``repo`` as snapshot ``name``."""
    r = _repo(spark, folder)
    if name[-1] == "P" and (db is None or table is None or pattern is None):
        raise ValueError("a partition snapshot needs exactly one database, table and pattern")
    runs = backup.same_name_runs(r.inputs.volume_files, name, db, table, pattern)
    result = backup.run_backup(
        spark, repo, runs, r.inputs.volume_files, r.inputs.storage_volumes, r.inputs.parts_catalog,
        r.inputs.snapshot_tables, r.entries, r.readable, keep_matching,
    )
    report_errors(result.errors)
    return result


def backup_full_files(spark: SparkSession, folder: str, repo: str | None = None, name: str = NEXT_FULL) -> DataFrame:
    """Full file-mode snapshot of every cluster, committed into a fresh repository."""
    repo = repo or work_dir(spark, "repository")
    return backup_files(spark, folder, repo, name).entries.select(*BACKUP_COLUMNS)


def backup_incremental_files(spark: SparkSession, folder: str, repo: str | None = None, name: str = NEXT_INCR) -> DataFrame:
    """Incremental file-mode snapshot storing only what the chain does not hold."""
    repo = repo or work_dir(spark, "repository")
    return backup_files(spark, folder, repo, name).entries.select(*BACKUP_COLUMNS)


def backup_differential_files(spark: SparkSession, folder: str, repo: str | None = None, name: str = NEXT_DIFF) -> DataFrame:
    """Differential file-mode snapshot reusing only the newest readable full."""
    repo = repo or work_dir(spark, "repository")
    return backup_files(spark, folder, repo, name).entries.select(*BACKUP_COLUMNS)


def backup_partition_files(spark: SparkSession, folder: str, repo: str | None = None, name: str = PART_NAME,
                           db: str = PART_DB, table: str = PART_TABLE, pattern: str = PART_PATTERN) -> DataFrame:
    """Part snapshot of the partitions of one table that match a LIKE pattern."""
    if db == live.SYSTEM_DB:
        raise ValueError("the system database is never backed up")
    repo = repo or work_dir(spark, "repository")
    return backup_files(spark, folder, repo, name, db, table, pattern).entries.select(*BACKUP_COLUMNS)


def resume_interrupted_backup(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Finish each cluster's stopped backup run under its original name.

    Archives that the stopped run left in ``repo`` stay where they hold the files' bytes.
    """
    r = _repo(spark, folder)
    repo = repo or work_dir(spark, "repository")
    runs = backup.stopped_runs(r.listing, r.inputs.snapshot_tables)
    result = backup.run_backup(
        spark, repo, runs, r.inputs.volume_files, r.inputs.storage_volumes, r.inputs.parts_catalog,
        r.inputs.snapshot_tables, r.entries, r.readable, keep_matching=True,
    )
    report_errors(result.errors)
    return result.entries.select(*BACKUP_COLUMNS)


def archive_files(spark: SparkSession, folder: str, repo: str | None = None, name: str = NEXT_FULL) -> DataFrame:
    """Compress every scanned non-system file into a repository; raw size, stored size and SHA-1."""
    inputs = Inputs(spark, folder)
    repo = repo or work_dir(spark, "repository")
    runs = backup.same_name_runs(inputs.volume_files, name)
    candidates = backup.files_to_back_up(inputs.volume_files, inputs.storage_volumes, inputs.parts_catalog, runs, digests=False)
    return backup.store(spark, candidates, inputs.volume_files, repo).select(
        "cluster", "db", "table", "name", F.col("stored_size").alias("size"), "bsize", F.col("stored_sha1").alias("sha1"), "outcome")


# --- table mode ----------------------------------------------------------------------------

TABLE_FULL_NAME = "20260701_000000F"
SELECT_PATTERN = "2026-03-%"


def fingerprint_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, size and digest of every date partition of the visits table."""
    return tables.fingerprint_partitions(Inputs(spark, folder).visits, "date")


def table_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One digest, row count and size of the whole visits table."""
    return tables.table_digest(Inputs(spark, folder).visits)


def snapshot_table_full(spark: SparkSession, folder: str, repo: str | None = None,
                        name: str = TABLE_FULL_NAME) -> DataFrame:
    """Full table-mode snapshot of visits, partitioned by date, committed into a repository."""
    repo = repo or work_dir(spark, "table-repository")
    return table_snapshots.snapshot_table(spark, Inputs(spark, folder).visits, repo, name, "date")


def select_partitions(spark: SparkSession, folder: str, pattern: str = SELECT_PATTERN) -> DataFrame:
    """Visits rows whose date matches a LIKE pattern."""
    return tables.select_partitions(Inputs(spark, folder).visits, pattern, "date")


# --- streams -------------------------------------------------------------------------------

def stream_volume_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Checksum files as they arrive, each exactly once; the result after all have arrived."""
    base = work_dir(spark, "volume-checksums")
    return volume_checksums.run_to_end(spark, folder, f"{base}/result", f"{base}/checkpoint")


def stream_transfer_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run transfer status maintained while outcomes arrive; the status after all arrived."""
    base = work_dir(spark, "transfer-status")
    return transfer_status.run_to_end(spark, folder, f"{base}/store", f"{base}/status", f"{base}/checkpoint")


def stream_table_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One committed table-mode snapshot of visits per micro-batch; the newest manifest."""
    base = work_dir(spark, "table-stream")
    schema = Inputs(spark, folder).visits.schema
    return stream_snapshots.run_to_end(spark, folder, schema, f"{base}/repository", f"{base}/checkpoint")


# --- legacy manifests and retention runs ------------------------------------------------------

def import_v1_manifests(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Import legacy manifests into the current layout; unreadable snapshots are recorded, not dropped."""
    inputs = Inputs(spark, folder)
    repo = repo or work_dir(spark, "repository")
    imported = legacy.import_v1_manifests(inputs.v1_manifests).checkpoint(eager=True)
    ok = imported.where(F.col("state") == "ok")
    repo_io.write_manifest_part(ok.withColumn("partition", F.lit(None).cast("string")), repo, "entries")
    listed = inputs.repo_snapshots.dropDuplicates(["cluster", "snapshot"]).select("cluster", "snapshot", "started_at", "stopped_at")
    markers = imported.groupBy("cluster", "snapshot").agg(F.max(F.col("state") == "ok").alias("decoded")).join(
        listed, ["cluster", "snapshot"], "left"
    ).select(
        "cluster", "snapshot", F.lit(None).cast("string").alias("type"),
        F.when(F.col("decoded"), "ok").otherwise("unreadable").alias("state"),
        F.lit(None).cast("long").alias("files"), F.lit(None).cast("long").alias("failed"),
        F.lit(0).alias("mask"), "started_at", "stopped_at",
    )
    repo_io.write_manifest_part(markers, repo, "commits")
    return imported


def export_v1_manifests(spark: SparkSession, folder: str, repo: str | None = None) -> DataFrame:
    """Write every committed Parquet manifest also as a legacy JSON document (gzip and copy)."""
    r = _repo(spark, folder)
    repo = repo or work_dir(spark, "repository")
    snaps = r.inputs.repo_snapshots.dropDuplicates(["cluster", "snapshot"]).where(
        F.col("committed") & (F.col("manifest") == "parquet")
    ).select("cluster", "snapshot", type_of_name("snapshot").alias("type"), "started_at", "stopped_at", "filter")
    # Entry values go out as stored (exact repeats once, a null volume read as 'default').
    rows = without_repeats(r.inputs.snapshot_entries.withColumn("storage", F.coalesce("storage", F.lit("default"))))
    documents = stored(legacy.export_documents(snaps, r.inputs.snapshot_tables, rows), "documents")
    files.write_documents(documents, repo, ["backup.json.gz", "backup.json.copy.gz"]).agg(F.sum("files")).collect()
    return documents


def retention_cleanup(spark: SparkSession, folder: str, keep: int = 10, now=None, grace_seconds: int = 86400,
                      dry_run: bool = True, repo: str | None = None) -> DataFrame:
    """Plan retention and, unless it is a dry run, purge the planned snapshots from ``repo``."""
    plan = plan_retention(spark, folder, keep, now, grace_seconds)
    return retention_runs.retention_cleanup(spark, repo, plan, dry_run)
