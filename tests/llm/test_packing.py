"""Bucket limits against all choices, and an exact round trip of the pieces."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snapvault.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def padding(lengths, counts, limits):
    return sum(n * (min(x for x in limits if x >= length) - length) for length, n in zip(lengths, counts, strict=True))


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_limits_waste_least(buckets):
    draw = random.Random(buckets)
    lengths = sorted(draw.sample(range(100), 9))
    counts = [draw.randint(1, 50) for _ in lengths]
    limits = packing.best_limits(lengths, counts, buckets)
    least = min(padding(lengths, counts, [*c, lengths[-1]]) for k in range(min(buckets, 9)) for c in combinations(lengths[:-1], k))
    assert len(limits) <= buckets and padding(lengths, counts, limits) == least


def test_pieces_join_up_and_batches_fit(spark):
    draw = random.Random(1)
    space = [" ", "\n", "\t ", "  \r\n", "\x0b"]
    texts = [None, "", "   ", "one", " lead and trail \n"]
    texts += ["".join(draw.choice(["é", "word", "x,y"]) + draw.choice(space) for _ in range(n)) for n in range(0, 150, 3)]
    texts += ["\n " + "a b " * 75, "repeat me " * 5, "repeat me " * 5]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA).withColumn("bucket", F.lit("x"))
    rows = packing.pack_documents(docs, sequence_words=20, batch_words=64, buckets=3).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert "".join(r.text for r in own) == (text or "")
    assert all(r.n_words == len(r.text.split()) <= r.bucket <= 20 for r in rows)
    batches = {}
    for r in rows:
        batches.setdefault((r.batch, r.bucket), []).append(r)
    assert len({b for b, _ in batches}) == len(batches) and len({r.bucket for r in rows}) <= 3
    assert all(len(b) * size <= 64 for (_, size), b in batches.items())
    small = [len(b) for (_, size), b in batches.items() if len(b) < 64 // max(size, 1)]
    assert len(small) <= 3


def test_empty_table_and_impossible_budget(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs).count() == 0
    with pytest.raises(ValueError, match="room"):
        packing.pack_documents(docs, sequence_words=10, batch_words=9)
