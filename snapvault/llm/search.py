"""Exact nearest neighbours by inner product, without an index.

Scores are accumulated term at a time: each dimension of a block of queries is
scattered, weighted, over that dimension's postings in a block of candidates, into a
dense array of scores.  The best of each block are selected and merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.session import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
SCORED_AT_ONCE = 1024


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of each component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms"),
    )


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def _best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest allowed scores; ``ids`` ascend, so ties go to the left."""
    low = np.iinfo(np.int64).min
    score = np.where(allowed, score, low)
    least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(score), low)
    row, col = np.nonzero((score >= least[:, None]) & allowed)
    order = np.lexsort((ids[col], -score[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def _score_block(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            width = max(int(pc.max(pc.list_value_length(t["terms"])).as_py()) for t in (queries, candidates))
            asked, weights = np.asarray(queries["vec_id"]), _matrix(queries["terms"], width)
            candidates = candidates.sort_by("vec_id")
            known, postings = np.asarray(candidates["vec_id"]), _matrix(candidates["terms"], width)
            for at in range(0, len(known), SCORED_AT_ONCE):
                ids, block = known[at : at + SCORED_AT_ONCE], postings[at : at + SCORED_AT_ONCE]
                score = np.zeros((len(asked), len(ids)), np.int64)
                for term in range(width):
                    rows, hits = np.flatnonzero(weights[:, term]), np.flatnonzero(block[:, term])
                    if len(rows) == len(asked) and len(hits) == len(ids):
                        score += weights[:, term, None] * block[:, term]
                    elif len(rows) and len(hits):
                        score[np.ix_(rows, hits)] += weights[rows, term, None] * block[hits, term]
                row, col = _best(score, asked[:, None] != ids, ids, k)
                for name, values in zip(out, (asked[row], ids[col], score[row, col]), strict=True):
                    out[name].append(values)
        return pa.table({n: np.concatenate(v) if v else np.zeros(0, np.int64) for n, v in out.items()})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs hold ``vec_id`` and integer ``terms``; a vector is never its own result, and
    missing trailing terms count as 0.  Ties go to the smaller ``vec_id``.  Queries and
    candidates meet in blocks of bounded size, so memory does not grow with either, and
    every pair is scored.  Empty inputs give no rows.
    """
    asked, known = queries.count(), candidates.count()
    rows, columns = -(-asked // QUERY_BLOCK) or 1, -(-known // CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # By content, so that a task that runs again deals its rows alike.
        spot = F.pmod(F.xxhash64("vec_id", "terms"), F.lit(parts)).cast("int")
        return df.withColumn(own, spot).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(queries.dropDuplicates(["vec_id", "terms"]), "query_block", rows, "block", columns)
    right = dealt(candidates, "block", columns, "query_block", rows)
    found = (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInArrow(_score_block(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector, over the whole ``embeddings`` table."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
