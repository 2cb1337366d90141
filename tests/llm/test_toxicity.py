"""Toxicity: held-out quality, and disguised words. Disguised insults are made up for the tests."""

from itertools import product

import numpy as np
import pytest

from snapvault.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def model(tables):
    return toxicity.learn_toxicity(*tables)


@pytest.mark.parametrize(("text", "restored"), [
    ("You 1d10t, go", "you idiot, go"), ("an i d i o t !", "an idiot !"), ("s.t.u.p.i.d", "stupid"), ("stuuupid", "stupid"),
    ("m0r0n", "moron"), ("tr@sh.", "trash."), ("plain text stays, 12 345", "plain text stays, 12 345"), ("", ""), ("é1é", "é1é"),
    ("you idiot,m0ron", "you idiot,moron"), ("idiot!you are", "idiot!you are"), ("idio7", "idiot"), ("iidiot", "idiot"), ("\u201c1diot\u201d", "\u201cidiot\u201d"),
])
def test_disguised_words_are_restored(model, text, restored):
    assert toxicity.restore(text, toxicity.decoder(model.letters)) == restored


@pytest.mark.parametrize("token", ["1d10t", "aa1b", "x!!y", "iidiot", "*a*", "b00k", "7he", "a1b2"])
def test_decoding_finds_the_best_of_all_readings(model, token):
    def value(path):
        codes = [0, 0, *[max(ord(c) - 96, 0) for said, _, _ in path for c in said], 0]
        return sum(model.letters[x] for x in zip(codes, codes[1:], codes[2:], strict=False)) - sum(cost for *_, cost in path)

    paths = {"".join(text for _, text, _ in path): value(path) for path in product(*toxicity.readings(token))}
    assert np.isclose(paths[toxicity.decode(token, model.letters.tolist())], max(paths.values()))


def test_plain_and_disguised_neighbours_count(spark, model):
    texts = ["you idiot,m0ron", "idiot!you are", "idiot/2 of them", "(idiot)", "moron1"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, "word " * 200_000])], "doc_id long, text string, score int")
    out = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.unionAll(docs), model).collect()}
    assert [out[i] for i in range(6)] == [1] * 5 + [0]


def test_scores(spark, tables, model):
    texts = [None, "", "What an 1d10t", "what an i-d-i-o-t", "this was with you and that", "idiot"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [out[i].predicted for i in range(6)] == [0, 0, 1, 1, 0, 1] and out[0].score == out[1].score == 0
    nothing = toxicity.learn_toxicity(docs.limit(0), tables[1].limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_held_out_quality(spark, data_root, tables):
    rows = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").join(tables[1], "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.9 and hits / sum(r.predicted for r in rows) > 0.85
