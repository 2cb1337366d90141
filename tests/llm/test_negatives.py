"""Hard negatives against all scores."""

import random

import numpy as np
from pyspark.sql import functions as F

from snapvault.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, anchors, positives=5, count=3):
    out = []
    for i, label, terms in anchors:
        scores = sorted((-sum(a * b for a, b in zip(terms, t, strict=False)), j, other == label) for j, other, t in rows if j != i)
        for negative, j, _ in [s for s in scores if s[2]][:positives]:
            p = -negative
            fits = [(k, -n) for n, k, same in scores if not same and 50 * p <= -100 * n <= 95 * p][:count]
            out += [(i, j, rank, k, p, n) for rank, (k, n) in enumerate(fits, 1)]
    return sorted(out)


def test_against_all_scores(spark, monkeypatch):
    for name, size in (("ANCHOR_BLOCK", 3), ("CANDIDATE_BLOCK", 40), ("SCORED_AT_ONCE", 7)):
        monkeypatch.setattr(negatives, name, size)
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        centre = draw.choice(centres)
        rows.append((i, [round(x + draw.gauss(0, 0.5), 1) for x in centre][: draw.choice([6, 6, 6, 4])], draw.randrange(4)))
    rows += [(i, rows[0][1], i % 2) for i in range(300, 360)]
    rows += [(400, None, 0), (450, [1.0, None], 0), (500, [float("nan")], 0), (550, [1.0], None), (None, [1.0], 1), (600, [], 1), (650, [1.0] * 6, 9)]
    vectors = negatives.labelled_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("terms", F.lit("own")).withColumn("score", F.lit(1)))
    known = [tuple(r) for r in vectors.collect()]
    assert {r[0] for r in known} == {*range(360), 600, 650}
    found = negatives.hard_negatives(vectors.where("vec_id % 25 = 0"), vectors)
    want = expected(known, [r for r in known if r[0] % 25 == 0])
    assert len(want) > 50 and sorted(map(tuple, found.collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.6, 0.0], 1), (2, [0.6, 0.0], 1)]
    vectors = negatives.labelled_vectors(spark.createDataFrame(rows, SCHEMA))
    found = [tuple(r) for r in negatives.hard_negatives(vectors.where("vec_id = 0"), vectors).collect()]
    assert sorted(found) == [(0, 1, 1, 2, 65536, 256 * 153), (0, 1, 2, 2, 65536, 256 * 153)]
    assert negatives.hard_negatives(vectors.limit(0), vectors).count() == negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0


def test_large_products_stay_exact():
    a, b = np.array([[2**40 + 1, 3]]), np.array([[2**20 + 1, 5]])
    assert negatives.inner_products(a, b).tolist() == [[(2**40 + 1) * (2**20 + 1) + 15]]


def test_whole_table(spark, sf01):
    rows = [tuple(r) for r in negatives.labelled_vectors(spark.read.parquet(f"{sf01}/embeddings.parquet")).collect()]
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, terms) for i, label, terms in rows]
    want = expected(rows, [r for r in rows if r[0] % 50 == 0])
    assert sorted(map(tuple, negatives.vector_negatives(spark, sf01).collect())) == want
