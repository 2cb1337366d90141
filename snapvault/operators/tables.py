"""Table-mode operators: partition fingerprints, whole-table digests, row diffs and selection.

These work on any DataFrame.  Fingerprints are partial/final aggregates of
per-row hashes (see :mod:`snapvault.functions.digest`), so a hot partition is
combined map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapvault.functions.digest import digest_aggregates, digest_of, field_text, with_row_hash
from snapvault.functions.text import like


# Buckets that two versions of a table are compared by, before their rows are.
DIFF_BUCKETS = 1 << 16


def partition_text(df: DataFrame, column: str) -> Column:
    """The text of a partition value as written in manifests (dates as yyyy-MM-dd)."""
    return field_text(F.col(column), df.schema[column].dataType)


def partition_aggregates(df: DataFrame, partition_by: str, columns: list[str] | None = None) -> DataFrame:
    """Per partition: rows, size and the two lane sums (the mergeable form of a digest)."""
    hashed = with_row_hash(df, columns).withColumn("partition", partition_text(df, partition_by))
    return hashed.groupBy("partition").agg(*digest_aggregates())


def finish_digest(aggregates: DataFrame) -> DataFrame:
    return aggregates.withColumn("sha1", digest_of(F.col("rows"), F.col("lane1"), F.col("lane2")))


def fingerprint_partitions(df: DataFrame, partition_by: str = "date", columns: list[str] | None = None) -> DataFrame:
    """Row count, logical size and order-independent digest of every partition."""
    return finish_digest(partition_aggregates(df, partition_by, columns)).select(
        "partition", F.col("rows").cast("long").alias("rows"), "size", "sha1"
    )


def table_digest(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One order-independent digest, row count and size for the whole table."""
    agg = with_row_hash(df, columns).agg(*digest_aggregates())
    return finish_digest(agg).select(F.col("rows").cast("long").alias("rows"), "size", "sha1")


def table_row_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two versions, with side and copies.

    Rows are dealt to buckets by their hash, and a bucket with the same digest in both versions
    holds no difference.  Only the rows of other buckets are shuffled, to one grouped aggregate:
    equal rows (nulls equal) fall in one group, so repeated rows are counted exactly.
    """
    cols = after.columns
    both = after.select(*cols, F.lit(1).alias("_copies")).unionByName(before.select(*cols, F.lit(-1).alias("_copies")))
    hashed = with_row_hash(both, cols).withColumn("_bucket", F.col("_lane1").cast("long") % DIFF_BUCKETS)
    balance = [F.sum(F.when(F.col("_copies") > 0, F.col(lane)).otherwise(-F.col(lane))).alias(lane) for lane in ("_lane1", "_lane2")]
    changed = hashed.groupBy("_bucket").agg(F.sum("_copies").alias("_copies"), *balance).where(
        "_copies <> 0 OR _lane1 <> 0 OR _lane2 <> 0").select("_bucket")
    counts = hashed.join(F.broadcast(changed), "_bucket", "left_semi").groupBy(*cols).agg(F.sum("_copies").alias("_copies"))
    return counts.where("_copies <> 0").select(
        *cols,
        F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("side"),
        F.abs("_copies").cast("long").alias("copies"),
    )


def select_partitions(df: DataFrame, pattern: str, partition_by: str = "date") -> DataFrame:
    """Rows whose partition value, written as text, matches a LIKE pattern."""
    return df.where(like(partition_text(df, partition_by), pattern))


def _field_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'N' ELSE strlen({expr}) || ':' || {expr} END"


# Text of each visits column for hashing, in schema order (DuckDB dialect).
_VISITS_FIELDS_SQL = [
    "request_id", "strftime(date, '%Y-%m-%d')", "epoch_us(datetime)::VARCHAR", "target", "ga_id", "ip",
    "referrer", "type", "campaign_id::VARCHAR", "partner_id::VARCHAR", "manager_id::VARCHAR",
]

VISITS_ROW_HASHES_SQL = f"""
h AS (SELECT strftime(date, '%Y-%m-%d') AS "partition", {' || '.join(_field_sql(e) for e in _VISITS_FIELDS_SQL)} AS t
      FROM visits),
r AS (SELECT "partition", strlen(t) AS size, sha1(t) AS h FROM h),
l AS (SELECT "partition", size, ('0x' || substr(h, 1, 15))::HUGEINT AS lane1, ('0x' || substr(h, 16, 15))::HUGEINT AS lane2 FROM r)
"""

FINGERPRINT_PARTITIONS_SQL = "WITH " + VISITS_ROW_HASHES_SQL + """
SELECT "partition", count(*)::BIGINT AS rows, sum(size)::BIGINT AS size,
       sha1(count(*)::VARCHAR || ':' || sum(lane1)::VARCHAR || ':' || sum(lane2)::VARCHAR) AS sha1
FROM l GROUP BY "partition"
"""

TABLE_DIGEST_SQL = "WITH " + VISITS_ROW_HASHES_SQL + """
SELECT count(*)::BIGINT AS rows, sum(size)::BIGINT AS size,
       sha1(count(*)::VARCHAR || ':' || sum(lane1)::VARCHAR || ':' || sum(lane2)::VARCHAR) AS sha1
FROM l
"""

SELECT_PARTITIONS_SQL = "SELECT * FROM visits WHERE strftime(date, '%Y-%m-%d') LIKE '2026-03-%' ESCAPE ''"
