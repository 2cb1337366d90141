"""Documents whose sets of word n-grams overlap by a Jaccard similarity of at least 75 %.

Equal sets are one class from the start.  Classes meet in tiles: those of similar size
that have one of their keys in common, which are their smallest n-gram hashes.  In a tile,
bitmap signatures bound the overlap from above, and the few pairs that pass are compared
exactly on sorted arrays.

A tile may hold a large part of the corpus, so its pairs are not listed.  First every class
is compared with the tile's smallest id only; then classes outside the tile's main component
are compared with those of other components.  Links within a component need no comparison,
so the components are those of all links.

N-grams of passages that many documents share would fill tiles with documents that have
nothing else in common.  They are no keys of documents where they are few; documents with
more of them take a longer row of keys, the frequent ones last, such that two similar sets
must share one.  Otherwise two sets with a similarity of 0.75 share none of their keys with
a probability below 0.3 ** 20, about 4e-11.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.components import connected_components
from snapvault.llm.storage import stored
from snapvault.llm.text import mix, slices, words
from snapvault.session import bounded_broadcast, read_table

NGRAM = 5
SKETCH = 24
BITS = 1024
PERCENT = 75
# An n-gram is frequent if so many classes hold it, and such a share of all classes, which
# leaves at most the mean size of a set over FREQUENT_SHARE of them.
FREQUENT = 50
FREQUENT_SHARE = 1e-4
MAX_FREQUENT = 4
_WEIGHTS = mix(np.arange(1, NGRAM + 2, dtype=np.uint64)) | np.uint64(1)


BITMAP = [f"bits_{i}" for i in range(BITS // 64)]


def ngram_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the n-grams of every text, in order, and where each text's begin.

    A text with fewer words than an n-gram has its whole sequence as its only element.
    """
    found = words(column, lower=True)
    hashes, first = found.hashes(), found.first
    whole = np.flatnonzero(found.row[NGRAM - 1 :] == found.row[: len(found.row) - NGRAM + 1]) if len(hashes) >= NGRAM else np.zeros(0, int)
    values = [sum((hashes[whole + k] * _WEIGHTS[k] for k in range(NGRAM)), np.zeros(len(whole), np.uint64))]
    rows = [found.row[whole]]
    counts = np.diff(first)
    for n in range(1, NGRAM):
        short = np.flatnonzero(counts == n)
        values.append(sum((hashes[first[short] + k] * _WEIGHTS[k] for k in range(n)), np.full(len(short), n, np.uint64) * _WEIGHTS[NGRAM]))
        rows.append(short)
    value, row = mix(np.concatenate(values)), np.concatenate(rows)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(len(counts) + 1))


def _set_keys(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit keys of each set, from sums over its elements; 0 for an empty set."""
    keys = []
    for salt in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
        keys.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return keys


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, first = ngram_sets(part.column("text"))
            sizes, n = np.diff(first), part.num_rows
            row = np.repeat(np.arange(n), sizes)
            low = np.arange(len(values)) - first[row] < SKETCH
            odd = np.bincount(row * BITS + (values % np.uint64(BITS)).astype(np.int64), minlength=n * BITS) & 1
            bits = np.packbits(odd.astype(bool).reshape(n, BITS), axis=1).view(np.int64).ravel()
            key_1, key_2 = _set_keys(values, first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("number"), part.column("text_key"), pa.array(sizes), pa.array(key_1), pa.array(key_2),
                 _lists(values[low], np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH))])),
                 _lists(bits, np.arange(n + 1) * (BITS // 64))],
                ["doc_id", "number", "text_key", "size", "key_1", "key_2", "sketch", "bits"],
            )


def _numbered(documents: DataFrame, *more: Column) -> DataFrame:
    """Texts with their ``number``: the id, or for documents without one a large number made from the text."""
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), own).alias("number"),
                            F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"), *more)


def _similar_size(a: Column, b: Column) -> Column:
    return (100 * a >= PERCENT * b) & (100 * b >= PERCENT * a)


def _may_overlap(a: str, b: str) -> Column:
    """Whether bitmaps and sizes allow enough overlap: each bit that differs is an n-gram that only one set has."""
    differ = sum((F.bit_count(F.col(f"{a}bits_{i}").bitwiseXOR(F.col(f"{b}bits_{i}"))) for i in range(BITS // 64)), F.lit(0))
    both = F.col(f"{a}size") + F.col(f"{b}size")
    # With d different n-grams the similarity is (both - d) / (both + d).
    return _similar_size(F.col(f"{a}size"), F.col(f"{b}size")) & (100 * (both - differ) >= PERCENT * (both + differ))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, first = ngram_sets(part.column("text"))
            same = pa.array(_set_keys(values, first)[0] == np.asarray(part.column("key_1")))
            yield pa.RecordBatch.from_arrays([part.column("number"), _lists(values, first)], ["id", "ngrams"]).filter(same)


def _long_keys(frequent) -> Callable:
    """Keys of documents with many frequent n-grams: a quarter of all and one more, the frequent ones last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = ngram_sets(part.column("text"))
                same = pa.array(_set_keys(values, first)[0] == np.asarray(part.column("key_1")))
                row, sizes = np.repeat(np.arange(part.num_rows), np.diff(first)), np.diff(first)
                often = np.isin(values, common)
                values = values[np.lexsort((values, often, row))]
                count = np.minimum(np.maximum(SKETCH, sizes * (100 - PERCENT) // 100 + 1), sizes)
                used = np.arange(len(values)) - first[row] < count[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column("number"), part.column("size"), _lists(values[used], np.concatenate([[0], np.cumsum(count)]))],
                    ["id", "size", "keys"]).filter(same)
    return run


def _tiles(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """``id``, ``size``, ``band`` and ``hash`` of each class and each of its keys."""
    spark = documents.sparkSession
    smallest = classes.select("id", "size", "key_1", F.explode("sketch").alias("hash"))
    least = max(FREQUENT, FREQUENT_SHARE * classes.count())

    def heavy(often: DataFrame) -> DataFrame:
        """Classes with many frequent n-grams among their smallest, or with one if they are small."""
        return stored(smallest.join(often, "hash").groupBy("id", "size", "key_1").agg(F.count("*").alias("n")).where(
            (F.col("n") > MAX_FREQUENT) | (F.col("size") < SKETCH)).select(F.col("id").alias("number"), "size", "key_1"), "frequent-ngrams")

    def count(hashes: DataFrame) -> DataFrame:
        return hashes.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("hash")

    seen = stored(count(smallest), "frequent-smallest")
    whole = _numbered(documents).join(bounded_broadcast(heavy(seen)), "number").select("number", "key_1", "text").mapInArrow(_sets, "id long, ngrams array<long>")
    often = stored(count(whole.select(F.explode("ngrams").alias("hash"))).unionAll(seen).distinct(), "frequent-hashes")
    rare_first = spark.sparkContext.broadcast(np.sort(np.asarray(often.toArrow()["hash"]).view(np.uint64)))
    crowded = heavy(often)
    longer = _numbered(documents).join(bounded_broadcast(crowded), "number").select("number", "size", "key_1", "text").mapInArrow(
        _long_keys(rare_first), "id long, size long, keys array<long>").select("id", "size", F.explode("keys").alias("hash")).distinct()
    keys = smallest.select("id", "size", "hash").join(often, "hash", "left_anti").join(
        crowded.select(F.col("number").alias("id")), "id", "left_anti").select("id", "size", "hash").unionAll(longer)
    # Sizes of linked sets lie in the same band or in neighbouring ones.
    band = F.floor(F.log(F.col("size").cast("double")) / -float(np.log(PERCENT / 100))).cast("int")
    return stored(keys.withColumn("band", band), "ngram-tiles")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar enough, by intersecting their sorted arrays."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        sides = []
        for name in ("a_ngrams", "b_ngrams"):
            lists = batch.column(name)
            sides.append((np.asarray(lists.values).view(np.uint64), np.asarray(lists.offsets)))
        (x, at_x), (y, at_y) = sides
        for i in range(batch.num_rows):
            a, b = x[at_x[i] : at_x[i + 1]], y[at_y[i] : at_y[i + 1]]
            if len(a) > len(b):
                a, b = b, a
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            keep[i] = 100 * both >= PERCENT * (len(a) + len(b) - both)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _links(documents: DataFrame, classes: DataFrame, pairs: DataFrame, purpose: str) -> DataFrame:
    """The pairs of classes (``a``, ``b``) that are linked."""
    side = lambda p: classes.select(*[F.col(c).alias(p + c) for c in ("id", "size", "sketch", *BITMAP)])
    # Similar sets share most of their smallest hashes: fewer than 3 of 24 with a probability of 2e-11.
    shared = F.size(F.array_intersect("a_sketch", "b_sketch")) >= F.when(F.least("a_size", "b_size") < SKETCH, 1).otherwise(3)
    near = stored(pairs.join(side("a_"), F.col("a") == F.col("a_id")).join(side("b_"), F.col("b") == F.col("b_id")).where(
        _may_overlap("a_", "b_") & shared).select("a", "b"), purpose + "-candidates")
    wanted = stored(near.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(classes, "id").select(
        F.col("id").alias("number"), "key_1"), purpose + "-wanted")
    sets = _numbered(documents).join(bounded_broadcast(wanted), "number").select("number", "key_1", "text").mapInArrow(
        _sets, "id long, ngrams array<long>").groupBy("id").agg(F.first("ngrams").alias("ngrams"))
    both = near.join(sets.select(F.col("id").alias("a"), F.col("ngrams").alias("a_ngrams")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("ngrams").alias("b_ngrams")), "b")
    return stored(both.select("a", "b", "a_ngrams", "b_ngrams").mapInArrow(_compared, "a long, b long"), purpose + "-links")


def _with_heads(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs of a class and the head of its tile, in its own band of sizes and those beside it."""
    near = heads.select("hash", "b", F.explode(F.array(*[F.col("band") + k for k in (-1, 0, 1)])).alias("band"))
    return rows.join(near, ["hash", "band"]).where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def _open_tiles(tiles: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of tiles with several components: the classes outside the largest one, and those inside."""
    placed = tiles.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = placed.groupBy("hash", "component").agg(F.count("*").alias("n")).groupBy("hash").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    found = stored(placed.join(main.select("hash", "main"), "hash"), "open-tiles")
    return found.where("component <> main"), found.where("component = main")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, and keys of its row and text.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at least 75 %
    similarity, the document's own included.  Null texts and texts without words have an
    empty set and no links.  Documents without an id take part; a group that has no id at all
    gets a number above 2 ** 62.  Repeated rows stay repeated.
    """
    signed = stored(_numbered(documents).mapInArrow(
        _sign, "doc_id long, number long, text_key long, size long, key_1 long, key_2 long, sketch array<long>, bits array<long>"), "ngram-signatures")
    classes = stored(signed.where("size > 0").groupBy("key_1", "key_2", "size").agg(
        F.min("number").alias("id"), F.first("sketch").alias("sketch"), F.first("bits").alias("bits")
    ).select("*", *[F.get("bits", F.lit(i)).alias(c) for i, c in enumerate(BITMAP)]).drop("bits"), "ngram-classes")
    tiles = _tiles(documents, classes)
    first = tiles.groupBy("hash", "band").agg(F.min("id").alias("b"))
    links = _links(documents, classes, _with_heads(tiles, first), "first")
    others, main = _open_tiles(tiles, links)
    bits = classes.select("id", *BITMAP)
    left = others.join(bits, "id").select("hash", *[F.col(c).alias("a_" + c) for c in ("id", "size", "component", *BITMAP)])
    right = others.unionByName(main).join(bits, "id").withColumn("is_main", F.col("component") == F.col("main"))
    rest = left.join(right, "hash").where(
        (F.col("a_component") != F.col("component")) & (F.col("is_main") | (F.col("a_id") < F.col("id"))) & _may_overlap("a_", "")
    ).select(F.col("a_id").alias("a"), F.col("id").alias("b")).distinct()
    links = links.unionAll(_links(documents, classes, rest, "last"))

    components = connected_components(links)
    of_class = classes.join(components, "id", "left").select("key_1", "key_2", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "number", "text_key", F.col("size").alias("n_shingles"), "key_1", "key_2").join(
        of_class, ["key_1", "key_2"], "left").select("doc_id", "n_shingles", F.coalesce("component", "number").alias("component_id"), "number", "text_key")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, with all its columns.

    Documents without words are groups of their own; of repeated rows one stays.
    """
    groups = stored(near_duplicates(documents), "document-groups")
    further = stored(groups.where("number <> component_id").select("number", "text_key").distinct(), "near-copies")
    repeated = stored(groups.where("number = component_id").groupBy("number").agg(F.count("*").alias("rows")).where("rows > 1")
                      .select("number"), "repeated-rows")
    first = _numbered(documents, F.struct("*").alias("document")).join(further, ["number", "text_key"], "left_anti").select("number", "document")
    once = first.join(repeated, "number", "left_anti").unionAll(first.join(repeated, "number", "left_semi").dropDuplicates(["number"]))
    return once.select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every row of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
