"""Per-file transfer outcomes of backup and restore runs, folded into run statistics.

A file of a run is (db, table, name, volume); its final attempt is the row with
the highest attempt number.  Rows delivered more than once count once.  Status
values are bit masks: 1 job, 2 database, 4 table, 8 partition, 16 file,
32 metadata, 64 source access.

Every statistic is two grouped aggregates: per file (fine-grained keys), then per run
or bit, with partial aggregation on both, so a run with millions of files is folded
map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapvault.functions.names import is_valid_name, type_of_name

# Status bits of a transfer outcome, lowest first.
STATUS_BITS = [1, 2, 4, 8, 16, 32, 64]

FILE_KEY = ["cluster", "snapshot", "op", "db", "table", "name", "storage"]


def outcomes(transfer_log: DataFrame) -> DataFrame:
    """Distinct log rows with a null volume read as 'default'."""
    return transfer_log.distinct().withColumn("storage", F.coalesce("storage", F.lit("default")))


def file_outcomes(transfer_log: DataFrame) -> DataFrame:
    """One row per file of a run: final status, attempts seen."""
    final = F.max(F.struct("attempt", "logged_at", "status"))
    return outcomes(transfer_log).groupBy(*FILE_KEY).agg(
        final.alias("last"), F.countDistinct("attempt").alias("attempts")
    ).select(*FILE_KEY, F.col("last.status").alias("final_status"), "attempts")


def run_status_mask(transfer_log: DataFrame) -> DataFrame:
    """Files, failures, retries and the OR of final statuses per run and operation."""
    return fold_runs(file_outcomes(transfer_log))


def fold_runs(files: DataFrame) -> DataFrame:
    return files.groupBy("cluster", "snapshot", "op").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.count(F.when(F.col("final_status") != 0, True)).cast("long").alias("failed"),
        F.count(F.when(F.col("attempts") > 1, True)).cast("long").alias("retried"),
        F.bit_or("final_status").cast("int").alias("mask"),
    )


RUN_STATUS_MASK_SQL = """
WITH o AS (SELECT DISTINCT cluster, snapshot, op, db, "table", name, coalesce(storage, 'default') AS storage,
                  attempt, status, observed_size, observed_sha1, logged_at, message FROM transfer_log),
f AS (SELECT cluster, snapshot, op, db, "table", name, storage,
             arg_max(status, (attempt, logged_at, status)) AS final_status, count(DISTINCT attempt) AS attempts
      FROM o GROUP BY ALL)
SELECT cluster, snapshot, op, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE final_status <> 0)::BIGINT AS failed,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
       bit_or(final_status)::INT AS mask
FROM f GROUP BY ALL
"""


def transfer_failure_summary(transfer_log: DataFrame, message_chars: int = 80) -> DataFrame:
    """Failed attempts per cluster, operation and status bit, and how many files recovered."""
    rows = outcomes(transfer_log)
    final = file_outcomes(transfer_log).select(*FILE_KEY, "final_status")
    bits = F.filter(F.array(*[F.lit(b) for b in STATUS_BITS]), lambda b: (F.col("status").bitwiseAND(b)) != 0)
    failing = rows.where(F.col("status") != 0).select(
        *FILE_KEY, "message", F.explode(bits).alias("bit")
    ).join(final, FILE_KEY, "left")
    file_id = F.struct("snapshot", "db", "table", "name", "storage")
    return failing.groupBy("cluster", "op", "bit").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.countDistinct(file_id).cast("long").alias("files"),
        F.countDistinct(F.when(F.col("final_status") == 0, file_id)).cast("long").alias("recovered"),
        F.array_sort(F.collect_set(F.substring("message", 1, message_chars))).alias("messages"),
    ).select("cluster", "op", F.col("bit").cast("int").alias("bit"), "attempts", "files", "recovered", "messages")


TRANSFER_FAILURE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT cluster, snapshot, op, db, "table", name, coalesce(storage, 'default') AS storage,
                  attempt, status, observed_size, observed_sha1, logged_at, message FROM transfer_log),
f AS (SELECT cluster, snapshot, op, db, "table", name, storage,
             arg_max(status, (attempt, logged_at, status)) AS final_status FROM o GROUP BY ALL),
b AS (SELECT o.*, unnest([1, 2, 4, 8, 16, 32, 64]) AS bit FROM o),
x AS (SELECT b.*, f.final_status FROM b JOIN f USING (cluster, snapshot, op, db, "table", name, storage)
      WHERE (status & bit) <> 0)
SELECT cluster, op, bit::INT AS bit, count(*)::BIGINT AS attempts,
       count(DISTINCT (snapshot, db, "table", name, storage))::BIGINT AS files,
       count(DISTINCT (snapshot, db, "table", name, storage)) FILTER (WHERE final_status = 0)::BIGINT AS recovered,
       coalesce(list_sort(list_distinct(list(left(message, 80)) FILTER (WHERE message IS NOT NULL))), []) AS messages
FROM x GROUP BY ALL
"""


def late_outcomes(transfer_log: DataFrame, repo_snapshots: DataFrame) -> DataFrame:
    """Backup outcomes logged after their run stopped, with the delay in whole seconds."""
    stops = repo_snapshots.dropDuplicates(["cluster", "snapshot"]).where(F.col("stopped_at").isNotNull()).select(
        "cluster", "snapshot", "stopped_at"
    )
    rows = transfer_log.distinct().where(F.col("op") == "backup").join(stops, ["cluster", "snapshot"])
    late = rows.where(F.col("logged_at") > F.col("stopped_at"))
    delay = F.floor((F.unix_micros("logged_at") - F.unix_micros("stopped_at")) / 1_000_000).cast("long")
    return late.select(
        "cluster", "snapshot", "db", "table", "name", "storage", "attempt", "status", "logged_at",
        delay.alias("delay_seconds"),
    ).distinct()


LATE_OUTCOMES_SQL = """
WITH s AS (SELECT DISTINCT ON (cluster, snapshot) cluster, snapshot, stopped_at FROM repo_snapshots),
o AS (SELECT DISTINCT * FROM transfer_log WHERE op = 'backup')
SELECT DISTINCT o.cluster, o.snapshot, db, "table", name, storage, attempt, status, logged_at,
       floor((epoch_us(logged_at) - epoch_us(stopped_at)) / 1e6)::BIGINT AS delay_seconds
FROM o JOIN s USING (cluster, snapshot) WHERE logged_at > stopped_at
"""


def durations(repo_snapshots: DataFrame) -> DataFrame:
    """Finished, validly named runs with their type and duration in seconds."""
    runs = repo_snapshots.where(is_valid_name("snapshot")).dropDuplicates(["cluster", "snapshot"]).where(
        F.col("started_at").isNotNull() & F.col("stopped_at").isNotNull()
    )
    micros = F.unix_micros("stopped_at") - F.unix_micros("started_at")
    return runs.select(
        "cluster", "snapshot", type_of_name("snapshot").alias("type"),
        F.floor(micros / 1_000_000).cast("long").alias("seconds"), (micros / 1e6).alias("exact_seconds"),
    )


def run_durations(repo_snapshots: DataFrame) -> DataFrame:
    return durations(repo_snapshots).groupBy("cluster", "type").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("exact_seconds").cast("double").alias("avg_seconds"),
    )


RUN_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (cluster, snapshot) * FROM repo_snapshots
           WHERE regexp_full_match(snapshot, '[0-9]{8}_[0-9]{6}[FDIP]')),
d AS (SELECT cluster, CASE right(snapshot, 1) WHEN 'F' THEN 'full' WHEN 'D' THEN 'diff' WHEN 'I' THEN 'incr' ELSE 'part' END AS type,
             epoch_us(stopped_at) - epoch_us(started_at) AS us
      FROM r WHERE started_at IS NOT NULL AND stopped_at IS NOT NULL)
SELECT cluster, type, count(*)::BIGINT AS runs, min(floor(us / 1e6))::BIGINT AS min_seconds,
       max(floor(us / 1e6))::BIGINT AS max_seconds, avg(us / 1e6)::DOUBLE AS avg_seconds
FROM d GROUP BY ALL
"""


def duration_quantiles_approx(repo_snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 run durations per type (rank error about 1/accuracy)."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return durations(repo_snapshots).groupBy("type").agg(
        F.count(F.lit(1)).cast("long").alias("runs"), q.alias("q")
    ).select(
        "type", "runs",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def verify_snapshot(entries: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Recorded digests of restored snapshots against the digests the restore observed."""
    key = ["cluster", "snapshot", "db", "table", "name", "storage"]
    restored = outcomes(transfer_log).where(F.col("op") == "restore")
    observed = restored.groupBy(*key).agg(
        F.max(F.struct("attempt", "logged_at", "observed_sha1", "observed_size")).alias("o")
    ).select(*key, F.col("o.observed_sha1").alias("observed_sha1"), F.col("o.observed_size").alias("observed_size"))
    checked = restored.select("cluster", "snapshot").distinct()
    expected = entries.join(checked, ["cluster", "snapshot"], "left_semi").select(*key, "sha1", "size")
    joined = expected.join(observed, key, "full_outer").withColumn("has_entry", F.col("sha1").isNotNull() | F.col("size").isNotNull())
    expected_flag = joined.groupBy(*key).agg(
        F.count(F.when(F.col("has_entry"), True)).alias("n_entries"),
        F.max(F.col("observed_sha1").isNotNull()).alias("has_obs_sha1"),
        F.count(F.when(
            F.col("has_entry")
            & F.coalesce(F.lower("observed_sha1") == F.col("sha1"), F.lit(False))
            & F.coalesce(F.col("observed_size") == F.col("size"), F.lit(False)), True)).alias("n_ok"),
        F.max(F.col("observed_size").isNotNull() | F.col("observed_sha1").isNotNull()).alias("has_obs"),
    )
    status = (
        F.when(F.col("n_entries") == 0, "unexpected")
        .when(~F.col("has_obs_sha1"), "missing")
        .when(F.col("n_ok") == F.col("n_entries"), "ok")
        .otherwise("mismatch")
    )
    return expected_flag.select(*key, status.alias("status"))


VERIFY_SNAPSHOT_SQL = """
WITH e AS (
  SELECT DISTINCT cluster, snapshot, db, "table", name, "partition",
         coalesce(storage, 'default') AS storage, size, bsize, lower(sha1) AS sha1, reference
  FROM snapshot_entries),
o AS (SELECT DISTINCT cluster, snapshot, op, db, "table", name, coalesce(storage, 'default') AS storage,
             attempt, status, observed_size, observed_sha1, logged_at, message FROM transfer_log WHERE op = 'restore'),
obs AS (SELECT cluster, snapshot, db, "table", name, storage,
               arg_max(observed_sha1, (attempt, logged_at, observed_sha1, observed_size)) AS osha,
               arg_max(observed_size, (attempt, logged_at, observed_sha1, observed_size)) AS osize
        FROM o GROUP BY ALL),
ex AS (SELECT cluster, snapshot, db, "table", name, storage, sha1, size FROM e
       WHERE (cluster, snapshot) IN (SELECT DISTINCT cluster, snapshot FROM o)),
k AS (SELECT cluster, snapshot, db, "table", name, storage FROM ex UNION SELECT cluster, snapshot, db, "table", name, storage FROM obs),
j AS (SELECT k.*, ex.size AS esize, ex.sha1 AS esha, obs.osha, obs.osize FROM k
      LEFT JOIN ex USING (cluster, snapshot, db, "table", name, storage)
      LEFT JOIN obs USING (cluster, snapshot, db, "table", name, storage))
SELECT cluster, snapshot, db, "table", name, storage,
       CASE WHEN count(esize) = 0 THEN 'unexpected'
            WHEN bool_or(osha IS NOT NULL) IS NOT TRUE THEN 'missing'
            WHEN count(*) FILTER (WHERE esize IS NOT NULL AND lower(osha) = esha AND osize = esize) = count(esize) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM j GROUP BY ALL
"""
