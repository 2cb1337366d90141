"""Targets against a plain water-filling, and what the mix takes."""

import random

from pyspark.sql import functions as F

from snapvault.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, sizes, seed=0):
    """``sizes`` maps a source to the number of words of each of its documents."""
    rows = [(s, n) for s, ns in sizes.items() for n in ns]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame([(i, "w " * n, "en", s, 2 * n) for i, (s, n) in enumerate(rows)], SCHEMA)


def water_filled(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * unit > repeats * sizes[s]}
        if not over:
            return target | {s: weight[s] * unit for s in free}
        for s in over:
            target[s] = float(repeats * sizes[s])
            left -= target[s]
        free -= over
    return target


def test_targets_and_words_taken(spark):
    draw = random.Random(5)
    sizes = {s: [draw.randint(0, 60) for _ in range(n)] for s, n in
             {"a": 700, "b": 40, "B": 9, "é": 300, None: 80, "": 60, "tiny": 1, "void": 0}.items() if n}
    sizes["nothing"] = [0, 0]
    docs = corpus(spark, sizes)
    rows = mixing.draw_mix(docs).collect()
    want = water_filled({s: sum(ns) for s, ns in sizes.items()})
    assert len(rows) == sum(map(len, sizes.values()))
    for s, target in want.items():
        own = [r for r in rows if r.source == s]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sum(sizes[s]) for r in own)
        taken = sum(r.size * len(r.shards) for r in own)
        assert abs(taken - target) <= (1 if len(own) > 50 else max(sizes[s]))
        assert all(len(r.shards) <= 2 for r in own)
    assert sorted(r.shards for r in mixing.draw_mix(docs.repartition(7)).collect()) == sorted(r.shards for r in rows)


def test_shards_hold_the_sources_in_proportion(spark):
    docs = corpus(spark, {"a": [5] * 12_000, "b": [5] * 12_000})
    shards = mixing.draw_mix(docs, weights=(2, 1), share=1.0).select("source", F.explode("shards").alias("shard"))
    counts = shards.groupBy("shard").pivot("source").count().collect()
    assert len(counts) == 4
    assert all(1.0 < r.a / r.b < 4.0 for r in counts)


def test_halves_follow_the_hypergeometric_distribution(spark):
    draws = spark.range(4000).select(
        mixing._hypergeometric(F.lit(20), F.lit(8), F.lit(10), (F.col("id") + 0.5) / 4000).alias("x")).groupBy("x").count().collect()
    from math import comb
    got = {r.x: r["count"] / 4000 for r in draws}
    for x in range(9):
        assert abs(got.get(x, 0) - comb(8, x) * comb(12, 10 - x) / comb(20, 10)) < 0.001


def test_mixed_documents_keep_their_columns(spark):
    docs = corpus(spark, {"a": [3] * 50, None: [4] * 20}).withColumn("size", F.lit("x")).withColumn("shard", F.lit(1))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(mixed.count() * 3.3 - 1.5 * (150 + 80)) < 40
    assert mixed.exceptAll(docs.unionAll(docs)).count() == 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0
