"""Rank all documents for each item of a query set by the words they share.

A document's length enters its score only through a small whole number, its normaliser.  The
index of a block of documents is therefore divided into strata of equal normaliser, where a
word's impact depends on its count alone and is computed once per count.  The highest count of
every word bounds what a stratum can score; strata are visited from the highest bound down, and
items whose best documents are beyond it leave them out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.llm.text import slices, words
from snapvault.session import read_table

ITEMS_AT_ONCE = 50_000  # items sent to the tasks for one pass over the documents
ITEM_GROUP = 256  # items that are scored together
BLOCK_BYTES = 8_000_000  # text of a block of documents
STRATA_AT_ONCE = 64
# Terms consist of ASCII letters and digits and of all other characters beyond ASCII.
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Items:
    """``ids``; the hashes of all their ``terms``, ascending; and each item's terms with repeats: item, term and count."""

    ids: np.ndarray
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each term of the items."""

    documents: int
    length: int
    weights: np.ndarray


def read_items(rows: pa.Table) -> Items:
    found = words(pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string()), lower=True, space=_GAP)
    terms, term = np.unique(found.hashes(), return_inverse=True)
    pairs, count = np.unique(found.row * max(len(terms), 1) + term, return_counts=True)
    return Items(np.asarray(rows["item_id"]), terms, pairs // max(len(terms), 1), pairs % max(len(terms), 1), count)


@dataclass
class Postings:
    """Terms in each document, and the items' terms that documents hold: document, term and count, in that order."""

    length: np.ndarray
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray


def read_postings(text: pa.Array, terms: np.ndarray) -> Postings:
    found = words(text, lower=True, space=_GAP)
    length, hashes = np.diff(found.first), found.hashes()
    if not len(terms):
        none = np.zeros(0, np.int64)
        return Postings(length, none, none, none)
    term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[term] == hashes
    pairs, count = np.unique(found.row[known] * len(terms) + term[known], return_counts=True)
    return Postings(length, pairs // len(terms), pairs % len(terms), count)


def _count(items) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = items.value.terms
        holding = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = read_postings(part.column("text"), terms)
                holding[:-2] += np.bincount(found.term, minlength=len(terms))
                holding[-2:] += np.count_nonzero(found.length), found.length.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], ["term", "n"])
    return run


def count_terms(documents: DataFrame, items: Items, shared) -> Statistics:
    """Count over all documents; a row for each term of the items reaches the driver."""
    rows = documents.select("text").mapInArrow(_count(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(items.terms) + 2, np.int64)
    n[np.asarray(rows["term"])] = np.asarray(rows["n"])
    total = int(n[-2])
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in n[:-2].tolist()]
    return Statistics(total, int(n[-1]), np.array(weights, np.int64))


def normaliser(length: np.ndarray, statistics: Statistics) -> np.ndarray:
    return 100 - 25 + 25 * length * statistics.documents // max(statistics.length, 1)


def impact(count: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class Best:
    """The ``k`` best documents of every item so far; a missing one has score 0."""

    def __init__(self, items: int, k: int):
        self.score = np.zeros((items, k), np.int64)
        self.document = np.zeros((items, k), np.int64)

    def add(self, item: np.ndarray, document: np.ndarray, score: np.ndarray) -> None:
        k = self.score.shape[1]
        touched, row = np.unique(item, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(touched)), k), row])
        score = np.concatenate([self.score[touched].ravel(), score])
        document = np.concatenate([self.document[touched].ravel(), document])
        order = np.lexsort((document, -score, row))
        row, place = row[order], np.arange(len(order)) - np.searchsorted(row[order], row[order])
        kept = place < k
        at, order = (touched[row[kept]], place[kept]), order[kept]
        self.score[at], self.document[at] = score[order], document[order]


def rank_block(ids: np.ndarray, found: Postings, items: Items, statistics: Statistics, best: Best) -> None:
    """Add a block of documents to ``best``."""
    norm = normaliser(found.length, statistics)
    norms, stratum = np.unique(norm, return_inverse=True)
    order = np.lexsort((found.document, stratum[found.document]))
    document, term, count = found.document[order], found.term[order], found.count[order]
    first = np.searchsorted(stratum[document], np.arange(len(norms) + 1))
    for start in range(0, len(items.ids), ITEM_GROUP):
        own = slice(*np.searchsorted(items.item, [start, start + ITEM_GROUP]))
        size = min(ITEM_GROUP, len(items.ids) - start)
        used, column = np.unique(items.term[own], return_inverse=True)
        if not len(used):
            continue
        weights = np.zeros((size, len(used)), np.int64)
        weights[items.item[own] - start, column] = items.count[own] * statistics.weights[items.term[own]]
        if weights.sum(axis=1).max() < 2**53 / 1e6:  # then floating point is exact, and faster
            weights = weights.astype(np.float64)
        local = np.full(len(items.terms), -1)
        local[used] = np.arange(len(used))
        spot = local[term]
        limit = np.zeros((size, len(norms)), weights.dtype)
        for s in range(0, len(norms), STRATA_AT_ONCE):
            span = slice(first[s], first[min(s + STRATA_AT_ONCE, len(norms))])
            inside = np.flatnonzero(spot[span] >= 0) + span.start
            highest = np.zeros((len(used), min(STRATA_AT_ONCE, len(norms) - s)), np.int64)
            at = stratum[document[inside]]
            np.maximum.at(highest, (spot[inside], at - s), impact(count[inside], norms[at]))
            limit[:, s : s + STRATA_AT_ONCE] = weights @ highest.astype(weights.dtype)
        for s in np.argsort(-limit.max(axis=0), kind="stable"):
            least = np.maximum(best.score[start : start + size, -1], 1)
            open_items = np.flatnonzero(limit[:, s] >= least)
            if not len(open_items):
                continue
            span = np.flatnonzero(spot[first[s] : first[s + 1]] >= 0) + first[s]
            documents, place = np.unique(document[span], return_inverse=True)
            present, row = np.unique(spot[span], return_inverse=True)
            impacts = np.zeros((len(present), len(documents)), weights.dtype)
            impacts[row, place] = impact(np.arange(count[span].max() + 1), norms[s])[count[span]]
            score = (weights[np.ix_(open_items, present)] @ impacts).astype(np.int64)
            item, hit = np.nonzero(score >= least[open_items, None])
            if len(item):
                best.add(start + open_items[item], ids[documents[hit]], score[item, hit])


def _rank(items, statistics, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Items = items.value
        best = Best(len(asked.ids), k)
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                rank_block(np.asarray(part.column("doc_id")), read_postings(part.column("text"), asked.terms), asked, statistics.value, best)
        item, place = np.nonzero(best.score)
        yield pa.RecordBatch.from_arrays([pa.array(asked.ids[item]), pa.array(best.document[item, place]), pa.array(best.score[item, place])],
                                         ["item_id", "doc_id", "score"])
    return run


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest score for every item (``item_id``, ``text``).

    Scores are whole numbers above 0; ties go to the smaller ``doc_id``.  Null texts have no terms.
    Rows without an id take no part; of several rows with an item's id the first text by code point
    asks, and documents that repeat count each time.  Empty inputs give no rows.  Items go to the
    tasks in groups of about :data:`ITEMS_AT_ONCE`, each with its own pass over the documents.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for i in range(passes):
        asked = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow())
        shared = spark.sparkContext.broadcast(asked)
        statistics = spark.sparkContext.broadcast(count_terms(documents, asked, shared))
        found.append(documents.mapInArrow(_rank(shared, statistics, k), "item_id long, doc_id long, score long"))
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every row of ``benchmark``, out of all ``documents``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
