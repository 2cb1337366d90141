"""Ranked search against the score of every document, computed in plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapvault.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(documents, items, k=20):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, length, df = len(counts), sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        asked, scores = Counter(terms(text)), []
        weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in asked}
        for i, c, n in counts:
            m = 75 + 25 * n * total // length
            scores.append((-sum(q * weights[t] * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t, q in asked.items() if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("size", [1_000, 100_000_000])
def test_every_document_is_ranked(spark, monkeypatch, size):
    for name, value in (("BLOCK_BYTES", size), ("ITEM_GROUP", 3), ("ITEMS_AT_ONCE", 6), ("STRATA_AT_ONCE", 2)):
        monkeypatch.setattr(lexical, name, value)
    draw = random.Random(2)
    vocabulary = ["the", "The", "Écho", "écho", "x1", "naïve", "日本", "a_b", "it's", "\x7f", "--"] + [f"w{i}" for i in range(60)]
    text = lambda n: draw.choice([" ", ", "]).join(draw.choices(vocabulary, weights=[9] * 11 + [1] * 60, k=n))
    documents = [(i, text(draw.choice([1, 5, 5, 30, 200]))) for i in range(400)] + [(500, None), (501, ""), (502, "?! --"), (503, "w1 " * 50_000)]
    documents += [(i, documents[3][1]) for i in range(600, 640)]
    items = [(i, text(draw.choice([1, 4, 12]))) for i in range(15)] + [(90, None), (91, ""), (92, "unseen"), (93, "w1 w1 w2 " * 500)]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("item_id", F.lit(1)).withColumn("score", F.lit("own"))
    found = lexical.rank_documents(docs.repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(documents, items)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fish"), (1, "red fish"), (None, "red"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "red"), (None, "blue")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical.rank_documents(docs, items).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 1)]
    assert lexical.rank_documents(docs.limit(0), items).count() == lexical.rank_documents(docs, items.limit(0)).count() == 0


def test_whole_table(spark, sf01):
    documents, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, lexical.item_documents(spark, sf01).collect())) == want
