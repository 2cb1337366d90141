"""Backup chains: which earlier entries a new differential or incremental snapshot may reuse.

The chain of a new snapshot NAME is, per cluster, the newest readable full named
before NAME (an as-of lookup on the sorted names) and, for an incremental, the
readable diff and incremental snapshots between that full and NAME (a range
condition on names).  Both are a grouped max and a join on the small snapshot
listing; entries are then restricted to the chain with a semi join, so the large
entry table is scanned once and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapvault.functions.names import letter
from snapvault.operators.files import SCANNED_FILES_SQL

HOLDER_COLUMNS = ["cluster", "snapshot", "db", "table", "name", "storage", "size", "bsize", "sha1"]


def chain_snapshots(readable: DataFrame, name: str) -> DataFrame:
    """(cluster, snapshot) of every chain member of a new snapshot ``name`` (type from its letter)."""
    kind = name[-1]
    if kind not in ("D", "I"):
        raise ValueError(f"a chain exists only for diff or incremental names, not {name!r}")
    below = readable.where(F.col("snapshot") < name)
    fulls = below.where(letter("snapshot") == "F").groupBy("cluster").agg(F.max("snapshot").alias("full"))
    if kind == "D":
        return fulls.select("cluster", F.col("full").alias("snapshot"))
    later = below.where(letter("snapshot").isin("D", "I")).join(fulls, "cluster").where(
        F.col("snapshot") > F.col("full")
    ).select("cluster", "snapshot")
    return fulls.select("cluster", F.col("full").alias("snapshot")).unionByName(later)


def clusters_with_full(readable: DataFrame, name: str) -> DataFrame:
    """Clusters that have a readable full for a diff or incremental ``name`` to build on."""
    return readable.where((F.col("snapshot") < name) & (letter("snapshot") == "F")).select("cluster").distinct()


def chain_errors(readable: DataFrame, clusters: DataFrame, name: str) -> DataFrame:
    """(cluster, error) of the clusters that have none."""
    return clusters.select("cluster").distinct().join(clusters_with_full(readable, name), "cluster", "left_anti").select(
        "cluster", F.lit(f"no readable full snapshot before {name}").alias("error"))


def baseline_entries(entries: DataFrame, readable: DataFrame, name: str) -> DataFrame:
    """Holder entries (null reference) of the chain of ``name``."""
    chain = chain_snapshots(readable, name)
    return entries.join(chain, ["cluster", "snapshot"], "left_semi").where(F.col("reference").isNull()).select(
        *HOLDER_COLUMNS
    )


def dedup_against_chain(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Match current files with chain holders on (db, table, name, sha1); the oldest holder wins.

    ``current`` has cluster, db, table, name, sha1 (lower-case hex, null when unreadable) and
    ``content_size``.  Holders are first reduced to one row per key, so the join is one-to-one.
    """
    key = ["cluster", "db", "table", "name", "sha1"]
    oldest = baseline.where(F.col("sha1").isNotNull()).groupBy(*key).agg(
        F.min(F.struct("snapshot", "size", "bsize")).alias("h")
    )
    joined = current.join(oldest, key, "left")
    return joined.select(
        "cluster", "db", "table", "name", "sha1",
        F.col("h.snapshot").alias("reference"),
        F.when(F.col("h").isNotNull(), F.col("h.size")).otherwise(F.col("content_size")).cast("long").alias("size"),
        F.col("h.bsize").cast("long").alias("bsize"),
    )


def incremental_preview(dedup: DataFrame) -> DataFrame:
    """Per table: files, stored and reused counts and bytes of the next incremental snapshot."""
    stored = F.col("reference").isNull()
    return dedup.where(F.col("sha1").isNotNull()).groupBy("cluster", "db", "table").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.count(F.when(stored, True)).cast("long").alias("stored_files"),
        F.count(F.when(~stored, True)).cast("long").alias("reused_files"),
        F.coalesce(F.sum(F.when(stored, F.col("size"))), F.lit(0)).cast("long").alias("stored_bytes"),
        F.coalesce(F.sum(F.when(~stored, F.col("size"))), F.lit(0)).cast("long").alias("reused_bytes"),
    )


def baseline_entries_sql(name: str) -> str:
    """Reference query for :func:`baseline_entries`."""
    kind = name[-1]
    later = "" if kind == "D" else f"""
  UNION ALL
  SELECT r.cluster, r.snapshot FROM r JOIN f USING (cluster)
  WHERE right(r.snapshot, 1) IN ('D', 'I') AND r.snapshot > f.fs AND r.snapshot < '{name}'"""
    return f"""
WITH e AS (
  SELECT DISTINCT cluster, snapshot, db, "table", name, "partition",
         coalesce(storage, 'default') AS storage, size, bsize, lower(sha1) AS sha1, reference
  FROM snapshot_entries),
r AS (SELECT DISTINCT cluster, snapshot FROM repo_snapshots
      WHERE regexp_full_match(snapshot, '[0-9]{{8}}_[0-9]{{6}}[FDIP]') AND committed AND manifest = 'parquet'),
f AS (SELECT cluster, max(snapshot) AS fs FROM r WHERE right(snapshot, 1) = 'F' AND snapshot < '{name}' GROUP BY cluster),
c AS (SELECT cluster, fs AS snapshot FROM f{later})
SELECT cluster, snapshot, db, "table", name, storage, size, bsize, sha1
FROM e WHERE reference IS NULL AND (cluster, snapshot) IN (SELECT cluster, snapshot FROM c)
"""


def chain_for_runs(readable: DataFrame, runs: DataFrame) -> DataFrame:
    """Chain members of each cluster's new run; ``runs`` has (cluster, run, kind) with kind D or I.

    The same rules as :func:`chain_snapshots`, but every cluster may have its own run name,
    and the run's own folder never counts.
    """
    r = runs.where(F.col("kind").isin("D", "I")).select("cluster", "run", "kind")
    below = readable.select("cluster", "snapshot").join(r, "cluster").where(F.col("snapshot") < F.col("run"))
    fulls = below.where(letter("snapshot") == "F").groupBy("cluster", "run", "kind").agg(
        F.max("snapshot").alias("full")
    )
    later = below.where(letter("snapshot").isin("D", "I") & (F.col("kind") == "I")).join(
        fulls.select("cluster", "full"), "cluster"
    ).where(F.col("snapshot") > F.col("full")).select("cluster", "snapshot")
    return fulls.select("cluster", F.col("full").alias("snapshot")).unionByName(later)


def runs_without_full(readable: DataFrame, runs: DataFrame) -> DataFrame:
    """Diff or incremental runs whose cluster has no readable full named before the run."""
    r = runs.where(F.col("kind").isin("D", "I")).select("cluster", "run")
    fulls = readable.select("cluster", "snapshot").where(letter("snapshot") == "F").join(r, "cluster").where(
        F.col("snapshot") < F.col("run")
    ).select("cluster").distinct()
    return r.join(fulls, "cluster", "left_anti")


def dedup_against_chain_sql(name: str, only_chained: bool = False) -> str:
    """Reference query for dedup_against_chain over the scanned files (DuckDB dialect).

    ``only_chained`` leaves out clusters without a readable full.
    """
    base = baseline_entries_sql(name).strip()
    assert base.startswith("WITH ")
    holders_cte = base[len("WITH "):].rsplit("SELECT cluster, snapshot, db", 1)[0].rstrip().rstrip(",")
    chained = " AND cluster IN (SELECT cluster FROM f)" if only_chained else ""
    return "WITH " + SCANNED_FILES_SQL + "," + holders_cte + f""",
b AS (SELECT cluster, snapshot, db, "table", name, size, bsize, sha1 FROM e
      WHERE reference IS NULL AND sha1 IS NOT NULL AND (cluster, snapshot) IN (SELECT cluster, snapshot FROM c)),
o AS (SELECT cluster, db, "table", name, sha1, min(snapshot) AS reference,
             arg_min(size, snapshot) AS hsize, arg_min(bsize, snapshot) AS hbsize FROM b GROUP BY ALL),
cur AS (SELECT cluster, db, "table", name, sha1(content) AS sha1, octet_length(content) AS content_size FROM scanned
        WHERE db <> 'system'{chained})
SELECT cur.cluster, cur.db, cur."table", cur.name, cur.sha1, o.reference,
       CASE WHEN o.reference IS NOT NULL THEN o.hsize ELSE cur.content_size END::BIGINT AS size, o.hbsize::BIGINT AS bsize
FROM cur LEFT JOIN o USING (cluster, db, "table", name, sha1)
"""


def incremental_preview_sql(name: str) -> str:
    return "WITH d AS (" + dedup_against_chain_sql(name, only_chained=True) + """)
SELECT cluster, db, "table", count(*)::BIGINT AS files,
       count(*) FILTER (WHERE reference IS NULL)::BIGINT AS stored_files,
       count(*) FILTER (WHERE reference IS NOT NULL)::BIGINT AS reused_files,
       coalesce(sum(size) FILTER (WHERE reference IS NULL), 0)::BIGINT AS stored_bytes,
       coalesce(sum(size) FILTER (WHERE reference IS NOT NULL), 0)::BIGINT AS reused_bytes
FROM d WHERE sha1 IS NOT NULL GROUP BY ALL
"""
