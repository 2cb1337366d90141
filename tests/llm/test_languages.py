"""Languages: held-out accuracy, mixed texts, and the search for the best sequence against all sequences."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from snapvault.llm import languages


def test_held_out_accuracy(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    out = languages.document_languages(spark, sf01).join(known, "doc_id").where("held_out").collect()
    assert len(out) > 200 and np.mean([r.lang == r.lang_pred for r in out]) > 0.97


def test_mixed_and_odd_texts(spark, sf01):
    model = languages.learn_languages(spark.read.parquet(f"{sf01}/documents.parquet"))
    german, english = "der die und nicht eine mit ist von sich auch für den", "the and that was with you this from have for are not"
    texts = [f"{german}\n{english} 12 é", None, "", "12 34 !?", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("fr"))
    out = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    spans = [(s.lang, texts[0][s.start : s.end]) for s in out[0].spans]
    assert spans[0] == ("de", german) and spans[1][0] == "en" and spans[1][1].startswith(english[:40])
    assert [(out[i].lang_pred, out[i].score) for i in (1, 2, 3)] == [("und", 0.0)] * 3 and out[4].lang_pred == "en"
    nothing = languages.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.label_languages(docs, nothing).collect()} == {"und"}
    assert languages.label_languages(docs.limit(0), model).count() == 0


def test_best_sequence_is_the_best_of_all():
    draw = np.random.default_rng(1)
    first = np.array([0, 6, 6, 7, 12])
    scores = draw.normal(0, 3, (12, 3)).astype(np.float32)
    got = languages.best_sequences(scores, first, penalty=2.0)
    for a, b in zip(first, first[1:], strict=False):
        value = lambda s: sum(scores[a + i, x] for i, x in enumerate(s)) - 2 * sum(x != y for x, y in zip(s, s[1:], strict=False))
        assert b == a or abs(value(got[a:b]) - max(map(value, product(range(3), repeat=b - a)))) < 1e-4
