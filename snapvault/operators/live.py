"""Live-side operators: what exists on the clusters now, and how it compares with backups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapvault.functions.names import name_time
from snapvault.operators.files import SCANNED_FILES_SQL
from snapvault.operators.sizes import ENTRY_ROWS_SQL

SYSTEM_DB = "system"


def live_tables(parts_catalog: DataFrame, include_system: bool = False) -> DataFrame:
    active = parts_catalog.where(F.col("active"))
    if not include_system:
        active = active.where(F.col("db") != SYSTEM_DB)
    return active.select("cluster", "db", "table").distinct()


def filter_condition(object_filter: dict, empty_list_means_all: bool) -> Column:
    """Column predicate on (db, table) for an object filter {db: [tables] or None}."""
    cond = F.lit(False)
    for db, tables in object_filter.items():
        if tables is None or (empty_list_means_all and len(tables) == 0):
            cond = cond | (F.col("db") == db)
        elif tables:
            cond = cond | ((F.col("db") == db) & F.col("table").isin(list(tables)))
    return cond


def select_for_backup(parts_catalog: DataFrame, object_filter: dict | None = None) -> DataFrame:
    """Live tables a backup includes under ``object_filter``, plus 'unknown' rows for filter
    names that match nothing in a cluster."""
    live = live_tables(parts_catalog)
    if object_filter is None:
        return live.withColumn("status", F.lit("selected"))
    selected = live.where(filter_condition(object_filter, empty_list_means_all=False)).withColumn(
        "status", F.lit("selected")
    )
    clusters = parts_catalog.select("cluster").distinct()
    named_dbs = F.array(*[F.lit(db) for db in object_filter]) if object_filter else F.array().cast("array<string>")
    dbs = clusters.select("cluster", F.explode(named_dbs).alias("db"))
    unknown_dbs = dbs.join(live.select("cluster", "db").distinct(), ["cluster", "db"], "left_anti").select(
        "cluster", "db", F.lit(None).cast("string").alias("table"), F.lit("unknown").alias("status")
    )
    pairs = [F.struct(F.lit(db).alias("db"), F.lit(t).alias("table"))
             for db, tables in object_filter.items() for t in (tables or [])]
    named_tables = F.array(*pairs) if pairs else F.array().cast("array<struct<db:string,table:string>>")
    tables = clusters.select("cluster", F.explode(named_tables).alias("p")).select("cluster", "p.db", "p.table")
    unknown_tables = tables.join(live, ["cluster", "db", "table"], "left_anti").withColumn(
        "status", F.lit("unknown")
    )
    return selected.unionByName(unknown_dbs).unionByName(unknown_tables)


SELECT_FOR_BACKUP_ALL_SQL = """
SELECT DISTINCT cluster, db, "table", 'selected' AS status FROM parts_catalog WHERE active AND db <> 'system'
"""


def list_partitions(parts_catalog: DataFrame) -> DataFrame:
    """Distinct active partitions per cluster with part counts, rows and bytes."""
    parts = parts_catalog.dropDuplicates(["cluster", "db", "table", "part_name"]).where(F.col("active"))
    return parts.groupBy("cluster", "db", "table", "partition").agg(
        F.count(F.lit(1)).cast("long").alias("parts"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("bytes_on_disk").cast("long").alias("bytes"),
    )


LIST_PARTITIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (cluster, db, "table", part_name) * FROM parts_catalog)
SELECT cluster, db, "table", "partition", count(*)::BIGINT AS parts, sum(rows)::BIGINT AS rows,
       sum(bytes_on_disk)::BIGINT AS bytes
FROM p WHERE active GROUP BY ALL
"""


def backup_freshness(parts_catalog: DataFrame, ok_entries: DataFrame, now) -> DataFrame:
    """When each live table was last captured by a readable snapshot, and how long ago."""
    live = live_tables(parts_catalog)
    last = ok_entries.groupBy("cluster", "db", "table").agg(F.max("snapshot").alias("last_snapshot"))
    out = live.join(last, ["cluster", "db", "table"], "left")
    last_at = name_time("last_snapshot")
    age = F.floor((F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(last_at)) / 1_000_000)
    return out.select(
        "cluster", "db", "table", "last_snapshot", last_at.alias("last_at"), age.cast("long").alias("age_seconds")
    )


def backup_freshness_sql(now_sql: str) -> str:
    return "WITH " + ENTRY_ROWS_SQL + f""",
live AS (SELECT DISTINCT cluster, db, "table" FROM parts_catalog WHERE active AND db <> 'system'),
last AS (SELECT cluster, db, "table", max(snapshot) AS last_snapshot FROM oe GROUP BY ALL),
j AS (SELECT live.*, last_snapshot, strptime(left(last_snapshot, 15), '%Y%m%d_%H%M%S') AS last_at
      FROM live LEFT JOIN last USING (cluster, db, "table"))
SELECT *, floor((epoch_us(({now_sql})) - epoch_us(last_at)) / 1e6)::BIGINT AS age_seconds FROM j
"""


def newest_non_part(ok_snapshots: DataFrame) -> DataFrame:
    """Per cluster, the greatest-named readable full, diff or incremental snapshot."""
    return ok_snapshots.where(F.col("type").isin("full", "diff", "incr")).groupBy("cluster").agg(
        F.max("snapshot").alias("snapshot")
    )


def unbacked_tables(parts_catalog: DataFrame, entries: DataFrame, ok_snapshots: DataFrame) -> DataFrame:
    """Live tables with partitions the newest readable non-part snapshot lacks."""
    live = parts_catalog.where(F.col("active") & (F.col("db") != SYSTEM_DB)).select(
        "cluster", "db", "table", "partition"
    ).distinct()
    latest = newest_non_part(ok_snapshots)
    held = entries.join(latest, ["cluster", "snapshot"], "left_semi")
    held_parts = held.select("cluster", "db", "table", "partition").distinct().withColumn("held", F.lit(True))
    held_tables = held.select("cluster", "db", "table").distinct().withColumn("has_table", F.lit(True))
    joined = live.join(held_parts, ["cluster", "db", "table", "partition"], "left").join(
        held_tables, ["cluster", "db", "table"], "left"
    )
    per_table = joined.groupBy("cluster", "db", "table").agg(
        F.count(F.lit(1)).cast("long").alias("live_partitions"),
        F.count(F.when(F.col("held").isNull(), True)).cast("long").alias("missing"),
        F.array_sort(F.collect_list(F.when(F.col("held").isNull(), F.col("partition")))).alias("missing_list"),
        F.max(F.coalesce("has_table", F.lit(False))).alias("has_table"),
    )
    return per_table.where(F.col("missing") > 0).select(
        "cluster", "db", "table", "live_partitions", "missing", "missing_list",
        F.when(F.col("has_table"), "partitions_missing").otherwise("absent").alias("status"),
    )


UNBACKED_TABLES_SQL = "WITH " + ENTRY_ROWS_SQL + """,
live AS (SELECT DISTINCT cluster, db, "table", "partition" FROM parts_catalog WHERE active AND db <> 'system'),
l AS (SELECT cluster, max(snapshot) AS snapshot FROM okp WHERE right(snapshot, 1) IN ('F', 'D', 'I') GROUP BY cluster),
h AS (SELECT DISTINCT cluster, db, "table", "partition" FROM e WHERE (cluster, snapshot) IN (SELECT * FROM l)),
ht AS (SELECT DISTINCT cluster, db, "table" FROM h),
j AS (SELECT live.*, h.cluster IS NOT NULL AS held, ht.cluster IS NOT NULL AS has_table
      FROM live LEFT JOIN h USING (cluster, db, "table", "partition") LEFT JOIN ht USING (cluster, db, "table")),
t AS (SELECT cluster, db, "table", count(*)::BIGINT AS live_partitions, count(*) FILTER (WHERE NOT held)::BIGINT AS missing,
             coalesce(list_sort(list("partition") FILTER (WHERE NOT held)), []) AS missing_list, bool_or(has_table) AS has_table
      FROM j GROUP BY ALL)
SELECT cluster, db, "table", live_partitions, missing, missing_list,
       CASE WHEN has_table THEN 'partitions_missing' ELSE 'absent' END AS status FROM t WHERE missing > 0
"""


def part_inventory_reconcile(scanned: DataFrame, parts_catalog: DataFrame) -> DataFrame:
    """Catalog parts against the part folders found in the latest freeze."""
    disk = scanned.withColumn("part", F.substring_index("name", "/", 1)).groupBy("cluster", "db", "table", "part").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.sum("size").cast("long").alias("bytes_scanned")
    )
    catalog = parts_catalog.dropDuplicates(["cluster", "db", "table", "part_name"]).where(F.col("active")).groupBy(
        "cluster", "db", "table", F.col("part_name").alias("part")
    ).agg(F.sum("bytes_on_disk").cast("long").alias("bytes_on_disk"))
    both = disk.join(catalog, ["cluster", "db", "table", "part"], "full_outer")
    status = (
        F.when(F.col("files").isNull(), "not_frozen")
        .when(F.col("bytes_on_disk").isNull(), "orphan")
        .when(F.col("bytes_scanned") == F.col("bytes_on_disk"), "ok")
        .otherwise("size_mismatch")
    )
    return both.select(
        "cluster", "db", "table", "part",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes_scanned", F.lit(0)).cast("long").alias("bytes_scanned"),
        "bytes_on_disk", status.alias("status"),
    )


def verify_live_against_snapshot(live_files: DataFrame, entries: DataFrame, ok_snapshots: DataFrame) -> DataFrame:
    """Current files against the newest readable non-part snapshot: same, changed, new or gone.

    ``live_files`` carries (cluster, db, table, name, sha1).
    """
    key = ["cluster", "db", "table", "name"]
    latest = newest_non_part(ok_snapshots)
    snap = entries.join(latest, ["cluster", "snapshot"], "left_semi").select(*key, F.col("sha1").alias("snap_sha1"))
    live = live_files.select(*key, F.col("sha1").alias("live_sha1"))
    snap_keys = snap.groupBy(*key).agg(F.lit(True).alias("in_snap"))
    matches = live.join(snap, key).where(F.col("live_sha1") == F.col("snap_sha1")).select(*key).distinct().withColumn(
        "same", F.lit(True)
    )
    live_keys = live.select(*key).distinct().withColumn("in_live", F.lit(True))
    both = live_keys.join(snap_keys, key, "full_outer").join(matches, key, "left")
    status = (
        F.when(F.col("same"), "same")
        .when(F.col("in_live") & F.col("in_snap"), "changed")
        .when(F.col("in_live"), "new")
        .otherwise("gone")
    )
    return both.select(*key, status.alias("status"))


def snapshot_diff(ok_entries: DataFrame, ok_snapshots: DataFrame) -> DataFrame:
    """Files that differ between each cluster's newest readable full and newest readable snapshot."""
    with_rows = ok_entries.select("cluster", "snapshot").distinct().join(
        ok_snapshots.select("cluster", "snapshot", "type"), ["cluster", "snapshot"]
    )
    ends = with_rows.groupBy("cluster").agg(
        F.max(F.when(F.col("type") == "full", F.col("snapshot"))).alias("a"),
        F.max("snapshot").alias("b"),
    ).where(F.col("a").isNotNull() & (F.col("a") != F.col("b")))
    # Two rows per cluster, keyed by snapshot, so entries meet them on (cluster, snapshot).
    pick = ends.select("cluster", F.explode(F.array(
        F.struct(F.col("a").alias("snapshot"), F.lit(True).alias("is_a"), F.lit(False).alias("is_b")),
        F.struct(F.col("b").alias("snapshot"), F.lit(False).alias("is_a"), F.lit(True).alias("is_b")),
    )).alias("s")).select("cluster", "s.snapshot", "s.is_a", "s.is_b")
    sides = ok_entries.join(pick, ["cluster", "snapshot"]).select("cluster", "db", "table", "name", "sha1", "is_a", "is_b")
    per_key = sides.groupBy("cluster", "db", "table", "name").agg(
        F.max("is_a").alias("in_a"), F.max("is_b").alias("in_b"),
        F.array_sort(F.collect_set(F.when(F.col("is_a"), F.col("sha1")))).alias("set_a"),
        F.array_sort(F.collect_set(F.when(F.col("is_b"), F.col("sha1")))).alias("set_b"),
    )
    changed = ~F.col("in_a") | ~F.col("in_b") | (F.col("set_a") != F.col("set_b"))
    status = F.when(~F.col("in_a"), "added").when(~F.col("in_b"), "removed").otherwise("changed")
    return per_key.where(changed).select(
        "cluster", "db", "table", "name", status.alias("status"),
        F.array_min("set_a").alias("a_sha1"), F.array_min("set_b").alias("b_sha1"),
    )


SNAPSHOT_DIFF_SQL = "WITH " + ENTRY_ROWS_SQL + """,
w AS (SELECT DISTINCT cluster, snapshot FROM oe),
ends AS (SELECT cluster, max(snapshot) FILTER (WHERE right(snapshot, 1) = 'F') AS a, max(snapshot) AS b
         FROM w GROUP BY cluster),
s AS (SELECT oe.cluster, db, "table", name, sha1, snapshot = a AS is_a, snapshot = b AS is_b
      FROM oe JOIN ends USING (cluster) WHERE a IS NOT NULL AND a <> b AND (snapshot = a OR snapshot = b)),
k AS (SELECT cluster, db, "table", name, bool_or(is_a) AS in_a, bool_or(is_b) AS in_b,
             coalesce(list_sort(list_distinct(list(sha1) FILTER (WHERE is_a AND sha1 IS NOT NULL))), []) AS set_a,
             coalesce(list_sort(list_distinct(list(sha1) FILTER (WHERE is_b AND sha1 IS NOT NULL))), []) AS set_b
      FROM s GROUP BY ALL)
SELECT cluster, db, "table", name,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS status,
       list_min(set_a) AS a_sha1, list_min(set_b) AS b_sha1
FROM k WHERE NOT in_a OR NOT in_b OR set_a <> set_b
"""


PART_INVENTORY_RECONCILE_SQL = "WITH " + SCANNED_FILES_SQL + """,
d AS (SELECT cluster, db, "table", split_part(name, '/', 1) AS part, count(*) AS files, sum(size) AS bytes_scanned
      FROM scanned GROUP BY ALL),
c AS (SELECT cluster, db, "table", part_name AS part, sum(bytes_on_disk) AS bytes_on_disk
      FROM (SELECT DISTINCT ON (cluster, db, "table", part_name) * FROM parts_catalog) WHERE active GROUP BY ALL)
SELECT cluster, db, "table", part, coalesce(files, 0)::BIGINT AS files, coalesce(bytes_scanned, 0)::BIGINT AS bytes_scanned,
       bytes_on_disk::BIGINT AS bytes_on_disk,
       CASE WHEN files IS NULL THEN 'not_frozen' WHEN bytes_on_disk IS NULL THEN 'orphan'
            WHEN bytes_scanned = bytes_on_disk THEN 'ok' ELSE 'size_mismatch' END AS status
FROM d FULL OUTER JOIN c USING (cluster, db, "table", part)
"""

VERIFY_LIVE_AGAINST_SNAPSHOT_SQL = "WITH " + SCANNED_FILES_SQL + "," + ENTRY_ROWS_SQL + """,
lv AS (SELECT cluster, db, "table", name, sha1(content) AS live_sha1 FROM scanned WHERE db <> 'system'),
l AS (SELECT cluster, max(snapshot) AS snapshot FROM okp WHERE right(snapshot, 1) IN ('F', 'D', 'I') GROUP BY cluster),
sn AS (SELECT cluster, db, "table", name, sha1 AS snap_sha1 FROM e WHERE (cluster, snapshot) IN (SELECT * FROM l)),
k AS (SELECT cluster, db, "table", name FROM lv UNION SELECT cluster, db, "table", name FROM sn),
same AS (SELECT DISTINCT lv.cluster, lv.db, lv."table", lv.name FROM lv JOIN sn
         ON lv.cluster = sn.cluster AND lv.db = sn.db AND lv."table" = sn."table" AND lv.name = sn.name AND lv.live_sha1 = sn.snap_sha1)
SELECT k.cluster, k.db, k."table", k.name,
       CASE WHEN (k.cluster, k.db, k."table", k.name) IN (SELECT * FROM same) THEN 'same'
            WHEN (k.cluster, k.db, k."table", k.name) IN (SELECT cluster, db, "table", name FROM lv)
             AND (k.cluster, k.db, k."table", k.name) IN (SELECT cluster, db, "table", name FROM sn) THEN 'changed'
            WHEN (k.cluster, k.db, k."table", k.name) IN (SELECT cluster, db, "table", name FROM lv) THEN 'new'
            ELSE 'gone' END AS status
FROM k
"""
