"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Each positive of an anchor opens a window of scores below its own.  The upper limits of an
anchor's windows cut the scores into slots that do not overlap.  The best negatives of every slot
answer all windows: those of a window are the first from its own slot downwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.llm.storage import stored
from snapvault.session import read_table

ANCHOR_BLOCK = 1024
CANDIDATE_BLOCK = 16384
SCORED_AT_ONCE = 2048
LOWEST = np.iinfo(np.int64).min


def labelled_vectors(vectors: DataFrame, label: Column | None = None, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``terms``, the components as ``floor(scale * x)``.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("label") if label is None else label).cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms"))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, with zeros behind shorter ones."""
    lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two integer matrices; in floating point where that is exact too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def highest(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores, ties by the smaller id."""
    if score.shape[1] > k:
        ranked = np.where(allowed, score, LOWEST)
        allowed = allowed & (ranked >= np.partition(ranked, -k, axis=1)[:, -k, None])
    row, col = np.nonzero(allowed)
    order = np.lexsort((ids[col], -score[row, col], row))
    row, col = row[order], col[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], col[kept]


Found = dict[str, list[np.ndarray]]


def _positives(k: int) -> Callable:
    """The ``k`` best candidates of each anchor's own label."""
    def find(anchors: pa.Table, at: np.ndarray, a: np.ndarray, ids: np.ndarray, labels: np.ndarray, b: np.ndarray, out: Found) -> None:
        own = np.asarray(anchors["label"])
        for label in np.intersect1d(own, labels):
            rows, cols = np.flatnonzero(own == label), np.flatnonzero(labels == label)
            score = inner_products(a[rows], b[cols])
            row, col = highest(score, at[rows, None] != ids[cols], ids[cols], k)
            for name, values in zip(out, (at[rows][row], np.zeros(len(row), np.int64), ids[cols][col], score[row, col]), strict=True):
                out[name].append(values)
    return find


def _negatives(k: int) -> Callable:
    """The ``k`` best candidates of other labels in each slot below an anchor's ``limits``, which descend."""
    def find(anchors: pa.Table, at: np.ndarray, a: np.ndarray, ids: np.ndarray, labels: np.ndarray, b: np.ndarray, out: Found) -> None:
        own, score = np.asarray(anchors["label"]), inner_products(a, b)
        sizes = np.asarray(anchors["limits"].combine_chunks().value_lengths())
        limits = _matrix(anchors["limits"], int(sizes.max()) + 1)
        limits[np.arange(limits.shape[1]) >= sizes[:, None]] = LOWEST
        other = own[:, None] != labels
        for slot in range(limits.shape[1] - 1):
            inside = other & (score <= limits[:, slot, None]) & (score > limits[:, slot + 1, None])
            row, col = highest(score, inside, ids, k)
            for name, values in zip(out, (at[row], np.full(len(row), slot), ids[col], score[row, col]), strict=True):
                out[name].append(values)
    return find


def _scored(find: Callable) -> Callable:
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out: Found = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        if anchors.num_rows and candidates.num_rows:
            lists = anchors["terms"], candidates["terms"]
            width = max(int(np.asarray(x.combine_chunks().value_lengths()).max()) for x in lists)
            at, a = np.asarray(anchors["vec_id"]), _matrix(lists[0], width)
            ids, labels, b = np.asarray(candidates["vec_id"]), np.asarray(candidates["label"]), _matrix(lists[1], width)
            for i in range(0, len(ids), SCORED_AT_ONCE):
                part = slice(i, i + SCORED_AT_ONCE)
                find(anchors, at, a, ids[part], labels[part], b[part], out)
        return pa.table({name: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for name, v in out.items()})
    return run


def _best(anchors: DataFrame, candidates: DataFrame, find: Callable, k: int) -> DataFrame:
    """Meet anchors and candidates in blocks of bounded size, and merge what ``find`` keeps of each pair of blocks.

    Rows are dealt by their content, so a task that runs again deals them alike.
    """
    rows, columns = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (candidates, CANDIDATE_BLOCK)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        spot = F.pmod(F.xxhash64("vec_id", "terms"), F.lit(parts)).cast("int")
        return df.withColumn(own, spot).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("row", "column")

    found = dealt(anchors, "row", rows, "column", columns).cogroup(dealt(candidates, "column", columns, "row", rows)).applyInArrow(
        _scored(find), "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                   at_least: int = 50, at_most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a window.

    Both inputs hold ``vec_id``, ``label`` and integer ``terms``.  A row's score is its inner product
    with the anchor, missing trailing terms counting as 0; ties go to the smaller ``vec_id``.
    Positives are the best other rows of the anchor's label.  A negative scores ``at_least`` to
    ``at_most`` percent of its positive.  Of several rows with an anchor's id the first by label and
    terms asks; candidates that repeat count each time.  Empty inputs give no rows.
    """
    asked = stored(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "terms")).alias("a")).select("vec_id", "a.*"), "anchors")
    close = _best(asked, vectors, _positives(positives), positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Below 0 the upper end of a window is under its lower end.
    known = stored(close.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_set(F.expr(f"positive_score * {at_most} div 100")), asc=False).alias("limits"),
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    below = _best(asked.join(known.select(F.col("anchor_id").alias("vec_id"), "limits"), "vec_id"), vectors, _negatives(negatives), negatives)
    slots = below.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("found"))
    pairs = known.join(slots, "anchor_id").select("anchor_id", F.explode("positives").alias("p"), "found").select("anchor_id", "p.*", "found")
    score = F.col("positive_score")
    window = F.slice(F.filter("found", lambda n: (100 * n["negative_score"] <= at_most * score) & (100 * n["negative_score"] >= at_least * score)), 1, negatives)
    return pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "n")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "positive_score", "n.negative_score")


def vector_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th row of ``embeddings``, where each 7th row's label is moved on by one to disturb it."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(read_table(spark, folder, "embeddings"), moved)
    return hard_negatives(vectors.where("vec_id % 50 = 0"), vectors)
