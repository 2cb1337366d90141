"""Pack documents of different lengths into batches with little padding.

Documents longer than a sequence are cut into pieces.  The lengths of all pieces form one
histogram, and dynamic programming over it finds the bucket limits for which padding every
piece to its bucket's limit wastes the fewest words.  Within a bucket, batches hold as many
pieces as fit a budget of words, padding included.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapvault.llm.quality import let
from snapvault.session import read_table

SEQUENCE_WORDS = 2048
BATCH_WORDS = 32768
BUCKETS = 12
GROUP_PIECES = 20_000
# A word with the white space around it, so that the pieces of a text join up to the text.
UNIT = r"(?:^[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def best_limits(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper limits for sorted ``lengths`` such that padding to them is least."""
    lengths, counts = np.asarray(lengths, np.float64), np.asarray(counts, np.float64)
    n = len(lengths)
    if not n:
        return []
    pieces, filled = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * lengths))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    origins = []
    for _ in range(min(buckets, n)):
        after, origin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        after[0] = 0
        for end in range(1, n + 1):
            padding = cost[:end] + lengths[end - 1] * (pieces[end] - pieces[:end]) - (filled[end] - filled[:end])
            origin[end] = np.argmin(padding)
            after[end] = padding[origin[end]]
        cost = after
        origins.append(origin)
    limits, end = [], n
    for origin in reversed(origins):
        if end:
            limits.append(int(lengths[end - 1]))
            end = origin[end]
    return limits[::-1]


def cut_documents(documents: DataFrame, sequence_words: int = SEQUENCE_WORDS) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``n_words`` and ``text`` of every piece.

    The pieces of a document join up to its text, character by character.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.col("size")
    units = lambda t: F.regexp_extract_all(t, F.lit(UNIT), 0)
    pieces = let(units(text), lambda u: F.transform(
        F.sequence(F.lit(0), F.ceil(size / sequence_words).cast("int") - 1),
        lambda i: F.struct(F.least(F.lit(sequence_words), size - i * sequence_words).alias("n_words"),
                           F.array_join(F.slice(u, i * sequence_words + 1, sequence_words), "").alias("text"))))
    whole = F.array(F.struct(size.alias("n_words"), text.alias("text")))
    counted = documents.select("doc_id", "text", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).alias("size"))
    return counted.select("doc_id", F.posexplode(F.when(size <= sequence_words, whole).otherwise(pieces)).alias("piece", "x")).select(
        "doc_id", "piece", F.col("x.n_words").alias("n_words"), F.col("x.text").alias("text"))


def pack_documents(documents: DataFrame, sequence_words: int = SEQUENCE_WORDS, batch_words: int = BATCH_WORDS,
                   buckets: int = BUCKETS) -> DataFrame:
    """Every piece of every document with its ``bucket`` (words it is padded to) and ``batch``.

    A batch holds pieces of one bucket, at most ``batch_words`` words with the padding.  Pieces
    are gathered in groups of bounded size, so only the last batch of a group can be smaller
    than its bucket allows.  Null and empty texts are one piece without words; they and repeated
    rows are packed like all others.  The histogram has one row per length up to
    ``sequence_words``, however many documents there are.
    """
    if batch_words < sequence_words:
        raise ValueError("a batch must have room for a whole sequence")
    pieces = cut_documents(documents, sequence_words)
    lengths = documents.select(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).alias("size"))
    full, rest = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / sequence_words), F.col("size")
    histogram = lengths.groupBy("size").agg(F.count("*").alias("n")).select(
        F.explode(F.array(F.struct(F.lit(sequence_words).cast("long").alias("length"), (full * F.col("n")).alias("n")),
                          F.struct((rest - full * sequence_words).cast("long").alias("length"), F.col("n")))).alias("x")
    ).groupBy("x.length").agg(F.sum("x.n").alias("n")).where("n > 0").orderBy("length").collect()
    limits = best_limits([r.length for r in histogram], [r.n for r in histogram], buckets)
    count = {limit: sum(r.n for r in histogram if low < r.length <= limit)
             for low, limit in zip([-1, *limits], limits, strict=False)}
    limit = F.get(F.filter(F.array(*map(F.lit, limits or [0])), lambda x: x >= F.col("n_words")), F.lit(0))
    groups = F.lit(1)
    for bucket, n in count.items():
        groups = F.when(F.col("bucket") == bucket, -(-n // GROUP_PIECES)).otherwise(groups)
    placed = pieces.withColumn("bucket", limit).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "text"), groups).cast("int"))
    order = Window.partitionBy("bucket", "group").orderBy(F.xxhash64("doc_id", "piece"))
    fit = F.floor(F.lit(batch_words) / F.greatest(F.col("bucket"), F.lit(1)))
    number = F.floor((F.row_number().over(order) - 1) / fit)
    return placed.withColumn("batch", F.concat_ws("-", "bucket", "group", number)).select(
        "doc_id", "piece", "n_words", "bucket", "batch", "text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every row of ``documents`` into batches for training."""
    return pack_documents(read_table(spark, folder, "documents"))
