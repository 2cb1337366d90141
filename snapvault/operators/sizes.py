"""Size accounting over manifests: rollups, lineage, the info report and growth statistics.

All sums are ordinary partial/final hash aggregates; per-entry work never leaves
the JVM.  Rollups aggregate to table level first and expand the much smaller
table-level result, so the grouping-set expansion does not multiply entry rows.
Windows and medians run over per-snapshot or per-day summaries, never over entry
rows, so a cluster or table holding most of the entries is still combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapvault.functions.names import is_valid_name, name_day
from snapvault.functions.text import bytes_text
from snapvault.session import bounded_broadcast

COUNTERS = ["size", "bsize", "repo_size", "repo_bsize"]

# Common SQL prelude for reference queries: normalized entry rows and the
# snapshots that are readable with a Parquet manifest and have entry rows.
ENTRY_ROWS_SQL = """
e AS (
  SELECT DISTINCT cluster, snapshot, db, "table", name, "partition",
         coalesce(storage, 'default') AS storage, size, bsize, lower(sha1) AS sha1, reference
  FROM snapshot_entries),
okp AS (
  SELECT DISTINCT cluster, snapshot FROM repo_snapshots
  WHERE regexp_full_match(snapshot, '[0-9]{8}_[0-9]{6}[FDIP]') AND committed AND manifest = 'parquet'),
oe AS (SELECT * FROM e WHERE (cluster, snapshot) IN (SELECT cluster, snapshot FROM okp))
"""


def counter_sums() -> list:
    stored = F.col("reference").isNull()
    return [
        F.sum("size").cast("long").alias("size"),
        F.sum("bsize").cast("long").alias("bsize"),
        F.coalesce(F.sum(F.when(stored, F.col("size"))), F.lit(0)).cast("long").alias("repo_size"),
        F.coalesce(F.sum(F.when(stored, F.col("bsize"))), F.lit(0)).cast("long").alias("repo_bsize"),
    ]


def rollup_sizes(entries: DataFrame) -> DataFrame:
    """Four counters per table, database and snapshot (no grand total)."""
    per_table = entries.groupBy("cluster", "snapshot", "db", "table").agg(*counter_sums())
    rolled = per_table.rollup("cluster", "snapshot", "db", "table").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "table").when(F.col("gid") == 1, "database").when(
        F.col("gid") == 3, "snapshot"
    )
    return rolled.select(
        "cluster", "snapshot", "db", "table", level.alias("level"), *COUNTERS
    ).where(F.col("level").isNotNull())


ROLLUP_SIZES_SQL = "WITH " + ENTRY_ROWS_SQL + """,
t AS (SELECT cluster, snapshot, db, "table", sum(size) AS size, sum(bsize) AS bsize,
             coalesce(sum(size) FILTER (WHERE reference IS NULL), 0) AS repo_size,
             coalesce(sum(bsize) FILTER (WHERE reference IS NULL), 0) AS repo_bsize
      FROM e GROUP BY ALL)
SELECT cluster, snapshot, db, "table", 'table' AS level, size::BIGINT AS size, bsize::BIGINT AS bsize,
       repo_size::BIGINT AS repo_size, repo_bsize::BIGINT AS repo_bsize FROM t
UNION ALL
SELECT cluster, snapshot, db, NULL, 'database', sum(size)::BIGINT, sum(bsize)::BIGINT,
       sum(repo_size)::BIGINT, sum(repo_bsize)::BIGINT FROM t GROUP BY cluster, snapshot, db
UNION ALL
SELECT cluster, snapshot, NULL, NULL, 'snapshot', sum(size)::BIGINT, sum(bsize)::BIGINT,
       sum(repo_size)::BIGINT, sum(repo_bsize)::BIGINT FROM t GROUP BY cluster, snapshot
"""


def snapshot_lineage(snapshot_entries: DataFrame) -> DataFrame:
    """Sorted distinct valid references per table, database and snapshot."""
    refs = F.when(is_valid_name("reference"), F.col("reference"))
    per_table = snapshot_entries.groupBy("cluster", "snapshot", "db", "table").agg(
        F.array_sort(F.collect_set(refs)).alias("references")
    )
    per_db = per_table.groupBy("cluster", "snapshot", "db").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("references")))).alias("references")
    )
    per_snapshot = per_db.groupBy("cluster", "snapshot").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("references")))).alias("references")
    )
    return (
        per_table.select("cluster", "snapshot", "db", "table", F.lit("table").alias("level"), "references")
        .unionByName(per_db.select(
            "cluster", "snapshot", "db", F.lit(None).cast("string").alias("table"),
            F.lit("database").alias("level"), "references"))
        .unionByName(per_snapshot.select(
            "cluster", "snapshot", F.lit(None).cast("string").alias("db"),
            F.lit(None).cast("string").alias("table"), F.lit("snapshot").alias("level"), "references"))
    )


SNAPSHOT_LINEAGE_SQL = """
WITH r AS (
  SELECT cluster, snapshot, db, "table",
         CASE WHEN regexp_full_match(reference, '[0-9]{8}_[0-9]{6}[FDIP]') THEN reference END AS ref
  FROM snapshot_entries)
SELECT cluster, snapshot, db, "table", 'table' AS level,
       coalesce(list_sort(list_distinct(list(ref) FILTER (WHERE ref IS NOT NULL))), []) AS "references"
FROM r GROUP BY cluster, snapshot, db, "table"
UNION ALL
SELECT cluster, snapshot, db, NULL, 'database',
       coalesce(list_sort(list_distinct(list(ref) FILTER (WHERE ref IS NOT NULL))), []) FROM r GROUP BY cluster, snapshot, db
UNION ALL
SELECT cluster, snapshot, NULL, NULL, 'snapshot',
       coalesce(list_sort(list_distinct(list(ref) FILTER (WHERE ref IS NOT NULL))), []) FROM r GROUP BY cluster, snapshot
"""


def repository_info(states: DataFrame, all_entries: DataFrame, snapshot_tables: DataFrame,
                    legacy_tables: DataFrame) -> DataFrame:
    """One row per readable snapshot: type, times, four counters, references, partitions, size text.

    ``legacy_tables`` carries (cluster, snapshot, partitions) of decoded legacy manifests.
    """
    ok = states.where(F.col("state") == "ok").select("cluster", "snapshot", "type", "started_at", "stopped_at")
    valid_ref = F.when(is_valid_name("reference"), F.col("reference"))
    sums = all_entries.groupBy("cluster", "snapshot").agg(
        *counter_sums(), F.array_sort(F.collect_set(valid_ref)).alias("refs")
    )
    patterns = (
        snapshot_tables.dropDuplicates(["cluster", "snapshot", "db", "table"])
        .select("cluster", "snapshot", "partitions")
        .unionByName(legacy_tables.select("cluster", "snapshot", "partitions"))
        .select("cluster", "snapshot", F.explode("partitions").alias("pattern"))
        .groupBy("cluster", "snapshot")
        .agg(F.array_sort(F.collect_set("pattern")).alias("patterns"))
    )
    empty = F.array().cast("array<string>")
    out = ok.join(sums, ["cluster", "snapshot"], "left").join(patterns, ["cluster", "snapshot"], "left")
    return out.select(
        "cluster", "snapshot", "type", "started_at", "stopped_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.when(F.col("type").isin("diff", "incr"), F.coalesce("refs", empty)).otherwise(empty).alias("references"),
        F.when(F.col("type") == "part", F.coalesce("patterns", empty)).otherwise(empty).alias("partitions"),
        bytes_text(F.coalesce(F.col("size"), F.lit(0)).cast("long")).alias("size_text"),
    )


def repository_growth_daily(ok_entries: DataFrame) -> DataFrame:
    """Per cluster and day: snapshots counted, bytes newly stored and the running total."""
    daily = ok_entries.withColumn("day", name_day("snapshot")).groupBy("cluster", "day").agg(
        F.countDistinct("snapshot").alias("snapshots"),
        F.coalesce(F.sum(F.when(F.col("reference").isNull(), F.col("bsize"))), F.lit(0)).cast("long").alias("stored_bytes"),
    )
    running = Window.partitionBy("cluster").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "cluster", "day", F.col("snapshots").cast("long").alias("snapshots"), "stored_bytes",
        F.sum("stored_bytes").over(running).cast("long").alias("cumulative_bytes"),
    )


REPOSITORY_GROWTH_DAILY_SQL = "WITH " + ENTRY_ROWS_SQL + """,
d AS (SELECT cluster, strptime(left(snapshot, 15), '%Y%m%d_%H%M%S')::DATE AS day,
             count(DISTINCT snapshot) AS snapshots,
             coalesce(sum(bsize) FILTER (WHERE reference IS NULL), 0) AS stored_bytes
      FROM oe GROUP BY ALL)
SELECT cluster, day, snapshots::BIGINT AS snapshots, stored_bytes::BIGINT AS stored_bytes,
       (sum(stored_bytes) OVER (PARTITION BY cluster ORDER BY day))::BIGINT AS cumulative_bytes
FROM d
"""


def volume_usage(ok_entries: DataFrame, storage_volumes: DataFrame) -> DataFrame:
    """Stored files and bytes per source volume, flagging volumes the configuration lacks."""
    known = bounded_broadcast(storage_volumes.select("storage").distinct().withColumn("known", F.lit(True)))
    usage = ok_entries.where(F.col("reference").isNull()).groupBy("cluster", "storage").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum("bsize").cast("long").alias("stored_bytes"),
    )
    return usage.join(known, "storage", "left").select(
        "cluster", "storage", "files", "bytes", "stored_bytes",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


VOLUME_USAGE_SQL = "WITH " + ENTRY_ROWS_SQL + """
SELECT cluster, storage, count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes,
       sum(bsize)::BIGINT AS stored_bytes,
       storage IN (SELECT storage FROM storage_volumes) AS known
FROM oe WHERE reference IS NULL GROUP BY cluster, storage
"""


def top_tables_by_stored_bytes(ok_entries: DataFrame, k: int = 5) -> DataFrame:
    """The K tables per cluster whose stored archives take the most bytes."""
    per_table = ok_entries.groupBy("cluster", "db", "table").agg(
        F.coalesce(F.sum(F.when(F.col("reference").isNull(), F.col("bsize"))), F.lit(0)).cast("long").alias("stored_bytes")
    )
    order = Window.partitionBy("cluster").orderBy(F.desc("stored_bytes"), "db", "table")
    ranked = per_table.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("cluster", "rank", "db", "table", "stored_bytes")


TOP_TABLES_BY_STORED_BYTES_SQL = "WITH " + ENTRY_ROWS_SQL + """,
t AS (SELECT cluster, db, "table",
             coalesce(sum(bsize) FILTER (WHERE reference IS NULL), 0)::BIGINT AS stored_bytes
      FROM oe GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY stored_bytes DESC, db, "table")::INT AS rank FROM t)
SELECT cluster, rank, db, "table", stored_bytes FROM r WHERE rank <= 5
"""


def content_dedup_savings(ok_entries: DataFrame) -> DataFrame:
    """Bytes a content-addressed store would need against the name-based reuse applied."""
    by_content = ok_entries.where(F.col("sha1").isNotNull()).groupBy("cluster", "sha1").agg(
        F.max("size").alias("largest")
    ).groupBy("cluster").agg(
        F.sum("largest").cast("long").alias("content_bytes"),
        F.count(F.lit(1)).cast("long").alias("distinct_contents"),
    )
    by_name = ok_entries.groupBy("cluster").agg(
        F.coalesce(F.sum(F.when(F.col("reference").isNull(), F.col("size"))), F.lit(0)).cast("long").alias("name_based_bytes"),
        F.coalesce(
            F.sum(F.when(F.col("reference").isNull() & F.col("sha1").isNull(), F.col("size"))), F.lit(0)
        ).cast("long").alias("unhashed_bytes"),
    )
    out = by_name.join(by_content, "cluster", "left")
    content = (F.coalesce("content_bytes", F.lit(0)) + F.col("unhashed_bytes")).cast("long")
    return out.select(
        "cluster", "name_based_bytes", content.alias("content_based_bytes"),
        (F.col("name_based_bytes") - content).cast("long").alias("saved_bytes"),
        F.coalesce("distinct_contents", F.lit(0)).cast("long").alias("distinct_contents"),
    )


CONTENT_DEDUP_SAVINGS_SQL = "WITH " + ENTRY_ROWS_SQL + """,
c AS (SELECT cluster, sum(largest) AS content_bytes, count(*) AS distinct_contents
      FROM (SELECT cluster, sha1, max(size) AS largest FROM oe WHERE sha1 IS NOT NULL GROUP BY ALL) GROUP BY cluster),
n AS (SELECT cluster, coalesce(sum(size) FILTER (WHERE reference IS NULL), 0) AS name_based_bytes,
             coalesce(sum(size) FILTER (WHERE reference IS NULL AND sha1 IS NULL), 0) AS unhashed
      FROM oe GROUP BY cluster)
SELECT n.cluster, name_based_bytes::BIGINT AS name_based_bytes,
       (coalesce(content_bytes, 0) + unhashed)::BIGINT AS content_based_bytes,
       (name_based_bytes - coalesce(content_bytes, 0) - unhashed)::BIGINT AS saved_bytes,
       coalesce(distinct_contents, 0)::BIGINT AS distinct_contents
FROM n LEFT JOIN c USING (cluster)
"""


def duplicate_content_groups(entries: DataFrame, ok_snapshots: DataFrame) -> DataFrame:
    """Identical contents under several names in each cluster's newest readable full."""
    newest_full = ok_snapshots.where(F.col("type") == "full").groupBy("cluster").agg(
        F.max("snapshot").alias("snapshot")
    )
    rows = entries.join(newest_full, ["cluster", "snapshot"], "left_semi").where(F.col("sha1").isNotNull())
    path = F.concat_ws("/", "db", "table", "name")
    groups = rows.groupBy("cluster", "sha1").agg(
        F.countDistinct("db", "table", "name").alias("copies"),
        F.max("size").alias("size"),
        F.array_sort(F.collect_set(path)).alias("names"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "cluster", "sha1", F.col("copies").cast("long").alias("copies"), F.col("size").cast("long").alias("size"), "names"
    )


DUPLICATE_CONTENT_GROUPS_SQL = "WITH " + ENTRY_ROWS_SQL + """,
f AS (SELECT cluster, max(snapshot) AS snapshot FROM okp WHERE right(snapshot, 1) = 'F' GROUP BY cluster),
fe AS (SELECT * FROM e WHERE (cluster, snapshot) IN (SELECT cluster, snapshot FROM f) AND sha1 IS NOT NULL)
SELECT cluster, sha1, count(DISTINCT (db, "table", name))::BIGINT AS copies, max(size)::BIGINT AS size,
       list_sort(list_distinct(list(db || '/' || "table" || '/' || name))) AS names
FROM fe GROUP BY cluster, sha1 HAVING count(DISTINCT (db, "table", name)) >= 2
"""


def distinct_contents_approx(snapshot_entries: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct contents per cluster, mergeable across partitions."""
    return snapshot_entries.groupBy("cluster").agg(
        F.approx_count_distinct(F.lower("sha1"), rsd=relative_error).cast("long").alias("approx_distinct"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )


def snapshot_size_anomalies(ok_entries: DataFrame, ok_snapshots: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Incremental snapshots whose stored bytes are far from the cluster median (robust z-score)."""
    incr = ok_snapshots.where(F.col("type") == "incr").select("cluster", "snapshot")
    x = ok_entries.join(incr, ["cluster", "snapshot"], "left_semi").groupBy("cluster", "snapshot").agg(
        F.coalesce(F.sum(F.when(F.col("reference").isNull(), F.col("bsize"))), F.lit(0)).cast("long").alias("stored")
    )
    med = x.groupBy("cluster").agg(F.median("stored").cast("double").alias("median"))
    dev = x.join(med, "cluster").withColumn("absdev", F.abs(F.col("stored") - F.col("median")))
    mad = dev.groupBy("cluster").agg(F.median("absdev").cast("double").alias("mad"))
    scored = dev.join(mad, "cluster").withColumn(
        "z", F.when(F.col("mad") != 0, (F.col("stored") - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    )
    flagged = (F.abs("z") > threshold) | ((F.col("mad") == 0) & (F.col("stored") != F.col("median")))
    return scored.where(flagged).select("cluster", "snapshot", "stored", "median", "mad", "z")


SNAPSHOT_SIZE_ANOMALIES_SQL = "WITH " + ENTRY_ROWS_SQL + """,
x AS (SELECT cluster, snapshot, coalesce(sum(bsize) FILTER (WHERE reference IS NULL), 0)::BIGINT AS stored
      FROM oe WHERE right(snapshot, 1) = 'I' GROUP BY ALL),
m AS (SELECT cluster, median(stored)::DOUBLE AS median FROM x GROUP BY cluster),
d AS (SELECT x.*, m.median, abs(stored - median) AS absdev FROM x JOIN m USING (cluster)),
a AS (SELECT cluster, median(absdev)::DOUBLE AS mad FROM d GROUP BY cluster),
z AS (SELECT d.cluster, snapshot, stored, median, mad,
             CASE WHEN mad <> 0 THEN (stored - median) / (1.4826 * mad) END AS z FROM d JOIN a USING (cluster))
SELECT * FROM z WHERE abs(z) > 3.5 OR (mad = 0 AND stored <> median)
"""


def repo_growth_forecast(daily: DataFrame, target: dt.date = dt.date(2026, 9, 30),
                         origin: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Least-squares line through each cluster's cumulative bytes, evaluated at ``target``."""
    pts = daily.select(
        "cluster", F.datediff(F.col("day"), F.lit(origin)).cast("double").alias("x"),
        F.col("cumulative_bytes").cast("double").alias("y"),
    )
    fit = pts.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    horizon = float((target - origin).days)
    enough = F.col("points") >= 2
    return fit.select(
        "cluster", "points",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("intercept") + F.col("slope") * F.lit(horizon)).alias("forecast"),
    )


REPO_GROWTH_FORECAST_SQL = "WITH " + ENTRY_ROWS_SQL + """,
d AS (SELECT cluster, strptime(left(snapshot, 15), '%Y%m%d_%H%M%S')::DATE AS day,
             coalesce(sum(bsize) FILTER (WHERE reference IS NULL), 0) AS stored_bytes
      FROM oe GROUP BY ALL),
c AS (SELECT cluster, (day - DATE '2026-01-01')::DOUBLE AS x,
             (sum(stored_bytes) OVER (PARTITION BY cluster ORDER BY day))::DOUBLE AS y FROM d),
f AS (SELECT cluster, count(*)::BIGINT AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
      FROM c GROUP BY cluster)
SELECT cluster, points, CASE WHEN points >= 2 THEN slope END AS slope,
       CASE WHEN points >= 2 THEN intercept END AS intercept,
       CASE WHEN points >= 2 THEN intercept + slope * (DATE '2026-09-30' - DATE '2026-01-01') END AS forecast
FROM f
"""
