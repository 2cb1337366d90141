"""Checks over the repository listing and manifests: names, headers, duplicate keys,
definition checksums, schema history and stale folders.

Duplicate keys are found with one aggregate keyed by the full entry key, so its groups
stay small however the entries are skewed; schema history windows over one table's
definition rows, which grow with the number of snapshots, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapvault.functions.names import NAME_PATTERN, name_time, type_of_name
from snapvault.operators.sizes import ENTRY_ROWS_SQL


def validate_snapshot_listing(repo_snapshots: DataFrame) -> DataFrame:
    """Problem codes per repository folder; ``ok`` when there are none."""
    rows = repo_snapshots.dropDuplicates(["cluster", "snapshot"])
    t = name_time("snapshot")
    good_name = F.coalesce(F.col("snapshot").rlike(NAME_PATTERN), F.lit(False)) & t.isNotNull()
    word = type_of_name("snapshot")
    checks = [
        F.when(~good_name, F.lit("bad_name")),
        F.when(good_name & F.col("type").isNotNull() & (F.lower("type") != word), F.lit("type_mismatch")),
        F.when(good_name & F.col("manifest").isNull(), F.lit("no_manifest")),
        F.when(good_name & (F.col("manifest") == "parquet") & ~F.col("committed"), F.lit("uncommitted")),
        F.when(good_name & F.col("stopped_at").isNull(), F.lit("unfinished")),
        F.when(
            good_name & (~F.col("started_at").eqNullSafe(t) | F.coalesce(F.col("stopped_at") < F.col("started_at"), F.lit(False))),
            F.lit("bad_times"),
        ),
    ]
    problems = F.array_sort(F.array_compact(F.array(*checks)))
    return rows.select("cluster", "snapshot", problems.alias("problems")).withColumn(
        "ok", F.size("problems") == 0
    )


VALIDATE_SNAPSHOT_LISTING_SQL = """
WITH r AS (SELECT DISTINCT ON (cluster, snapshot) * FROM repo_snapshots),
n AS (SELECT *, regexp_full_match(snapshot, '[0-9]{8}_[0-9]{6}[FDIP]')
                AND try_strptime(left(snapshot, 15), '%Y%m%d_%H%M%S') IS NOT NULL AS good,
             try_strptime(left(snapshot, 15), '%Y%m%d_%H%M%S') AS t,
             CASE right(snapshot, 1) WHEN 'F' THEN 'full' WHEN 'D' THEN 'diff' WHEN 'I' THEN 'incr' WHEN 'P' THEN 'part' END AS word
      FROM r),
p AS (SELECT cluster, snapshot, list_sort(list_filter([
        CASE WHEN NOT good THEN 'bad_name' END,
        CASE WHEN good AND type IS NOT NULL AND lower(type) <> word THEN 'type_mismatch' END,
        CASE WHEN good AND manifest IS NULL THEN 'no_manifest' END,
        CASE WHEN good AND manifest = 'parquet' AND NOT committed THEN 'uncommitted' END,
        CASE WHEN good AND stopped_at IS NULL THEN 'unfinished' END,
        CASE WHEN good AND (started_at::TIMESTAMP IS DISTINCT FROM t OR coalesce(stopped_at < started_at, false)) THEN 'bad_times' END
      ], lambda x: x IS NOT NULL)) AS problems FROM n)
SELECT cluster, snapshot, problems, len(problems) = 0 AS ok FROM p
"""


def duplicate_entry_keys(snapshot_entries: DataFrame) -> DataFrame:
    """Entry keys listed more than once: harmless repeats or conflicting rows."""
    normalized = F.struct(
        "partition", F.coalesce("storage", F.lit("default")), "size", "bsize", F.lower("sha1"), "reference"
    )
    keys = snapshot_entries.groupBy("cluster", "snapshot", "db", "table", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(normalized).alias("distinct_rows"),
        F.array_sort(F.collect_set(F.coalesce("storage", F.lit("default")))).alias("storages"),
    )
    return keys.where(F.col("rows") >= 2).select(
        "cluster", "snapshot", "db", "table", "name",
        F.col("rows").cast("long").alias("rows"), F.col("distinct_rows").cast("long").alias("distinct_rows"),
        "storages",
        F.when(F.col("distinct_rows") == 1, "repeat").otherwise("conflict").alias("kind"),
    )


DUPLICATE_ENTRY_KEYS_SQL = """
WITH k AS (
  SELECT cluster, snapshot, db, "table", name, count(*) AS rows,
         count(DISTINCT ("partition", coalesce(storage, 'default'), size, bsize, lower(sha1), reference)) AS distinct_rows,
         list_sort(list_distinct(list(coalesce(storage, 'default')))) AS storages
  FROM snapshot_entries GROUP BY ALL)
SELECT cluster, snapshot, db, "table", name, rows::BIGINT AS rows, distinct_rows::BIGINT AS distinct_rows, storages,
       CASE WHEN distinct_rows = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM k WHERE rows >= 2
"""


def definition_checksum_audit(snapshot_tables: DataFrame) -> DataFrame:
    """Recomputed SHA-1 of every stored definition against the recorded one."""
    rows = snapshot_tables.dropDuplicates(["cluster", "snapshot", "db", "table"])
    computed = F.sha1(F.col("definition").cast("binary"))
    return rows.select(
        "cluster", "snapshot", "db", "table", computed.alias("computed"),
        F.col("definition_sha1").alias("recorded"),
        F.coalesce(computed == F.lower("definition_sha1"), F.lit(False)).alias("ok"),
    )


DEFINITION_CHECKSUM_AUDIT_SQL = """
SELECT DISTINCT ON (cluster, snapshot, db, "table") cluster, snapshot, db, "table",
       sha1(definition) AS computed, definition_sha1 AS recorded,
       coalesce(sha1(definition) = lower(definition_sha1), false) AS ok
FROM snapshot_tables
"""


def schema_changes(snapshot_tables: DataFrame, ok_snapshots: DataFrame) -> DataFrame:
    """Consecutive readable snapshots of a table whose definitions differ."""
    rows = snapshot_tables.dropDuplicates(["cluster", "snapshot", "db", "table"]).join(
        ok_snapshots.select("cluster", "snapshot"), ["cluster", "snapshot"], "left_semi"
    ).select("cluster", "db", "table", "snapshot", F.sha1(F.col("definition").cast("binary")).alias("digest"))
    w = Window.partitionBy("cluster", "db", "table").orderBy("snapshot")
    paired = rows.select(
        "cluster", "db", "table",
        F.lag("snapshot").over(w).alias("before_snapshot"), F.col("snapshot").alias("after_snapshot"),
        F.lag("digest").over(w).alias("before_sha1"), F.col("digest").alias("after_sha1"),
    )
    return paired.where(F.col("before_snapshot").isNotNull() & (F.col("before_sha1") != F.col("after_sha1")))


SCHEMA_CHANGES_SQL = "WITH " + ENTRY_ROWS_SQL + """,
t AS (SELECT DISTINCT ON (cluster, snapshot, db, "table") cluster, snapshot, db, "table", sha1(definition) AS digest
      FROM snapshot_tables WHERE (cluster, snapshot) IN (SELECT cluster, snapshot FROM okp)),
p AS (SELECT cluster, db, "table",
             lag(snapshot) OVER w AS before_snapshot, snapshot AS after_snapshot,
             lag(digest) OVER w AS before_sha1, digest AS after_sha1
      FROM t WINDOW w AS (PARTITION BY cluster, db, "table" ORDER BY snapshot))
SELECT * FROM p WHERE before_snapshot IS NOT NULL AND before_sha1 <> after_sha1
"""


def stale_uncommitted_snapshots(listing: DataFrame, entries: DataFrame, now, grace_seconds: int = 86400) -> DataFrame:
    """Folders of runs that never committed, older than the grace period, with the space they hold."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(grace_seconds))
    stale = listing.where(
        (((F.col("manifest") == "parquet") & ~F.col("committed")) | F.col("manifest").isNull())
        & (F.col("started_at") < cutoff)
    ).select("cluster", "snapshot", "started_at")
    held = entries.groupBy("cluster", "snapshot").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(F.col("reference").isNull(), F.col("bsize"))).alias("bytes"),
    )
    age = F.floor((F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("started_at")) / 1_000_000)
    return stale.join(held, ["cluster", "snapshot"], "left").select(
        "cluster", "snapshot", "started_at", age.cast("long").alias("age_seconds"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )


def stale_uncommitted_sql(now_sql: str, grace_seconds: int = 86400) -> str:
    """Reference query for :func:`stale_uncommitted_snapshots` at a given time."""
    return "WITH " + ENTRY_ROWS_SQL + f""",
l AS (SELECT DISTINCT ON (cluster, snapshot) * FROM repo_snapshots
      WHERE regexp_full_match(snapshot, '[0-9]{{8}}_[0-9]{{6}}[FDIP]')),
s AS (SELECT cluster, snapshot, started_at FROM l
      WHERE ((manifest = 'parquet' AND NOT committed) OR manifest IS NULL)
        AND started_at::TIMESTAMP < ({now_sql}) - INTERVAL {grace_seconds} SECOND),
h AS (SELECT cluster, snapshot, count(*) AS entries, sum(bsize) FILTER (WHERE reference IS NULL) AS bytes
      FROM e GROUP BY ALL)
SELECT s.cluster, s.snapshot, s.started_at,
       floor(epoch_us(({now_sql})) / 1e6 - epoch_us(s.started_at::TIMESTAMP) / 1e6)::BIGINT AS age_seconds,
       coalesce(entries, 0)::BIGINT AS entries, coalesce(bytes, 0)::BIGINT AS bytes
FROM s LEFT JOIN h USING (cluster, snapshot)
"""


def quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a quarantine table at ``path``, which must not exist yet, and return them as read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
