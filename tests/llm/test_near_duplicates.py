"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from snapvault.llm import components, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    return sorted(tuple(r)[:3] for r in near_duplicates.near_duplicates(docs).collect())


def test_groups_of_edited_copies(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A B C", "a b", "a b c d e", "É é", "é é"]
    shared = " ".join(draw.choices(vocabulary, k=60))
    for _ in range(60):
        base = draw.choices(vocabulary, k=draw.choice([8, 30, 120, 400, 2500]))
        if draw.random() < 0.5:
            base += shared.split()
        for _ in range(draw.choice([1, 1, 2, 6, 15])):
            copy = base[:]
            for _ in range(draw.randint(0, max(1, len(base) // 30))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.3 else base
    draw.shuffle(texts)
    rows = [(7 * i + 3, t) for i, t in enumerate(texts)]
    assert found(spark, rows) == brute_force(rows)


def test_all_of_a_small_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in near_duplicates.document_groups(spark, sf001).collect()) == brute_force(rows)


def test_missing_ids_repeats_and_empty_tables(spark):
    text = " ".join(f"x{i}" for i in range(40))
    rows = [(None, text), (5, text), (5, text), (None, "alone here"), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMA).withColumn("size", F.lit("x"))
    out = [tuple(r)[:3] for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(out, key=str)[:3] == [(5, 36, 5), (5, 36, 5), (9, 0, 9)]
    assert (None, 36, 5) in out and [r for r in out if r[1] == 1][0][2] > 2**62
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, k) for k in range(900, 990)] + [(2000, 2000), (1500, 1400), (1400, 1500)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 900 for i in [1000, *range(900, 990)]} | {1500: 1400, 1400: 1400}


def test_groups_where_many_documents_share_a_passage(spark, sf01, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT", 4)
    monkeypatch.setattr(near_duplicates, "FREQUENT_SHARE", 0)
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(50)]
    rows = []
    for i in range(150):
        own = [f"o{draw.randrange(10**6)}" for _ in range(draw.choice([0, 5, 8, 12, 40, 200]))]
        text = own[: len(own) // 2] + passage[draw.randint(0, 3) :] + own[len(own) // 2 :]
        rows += [(3 * i, " ".join(text)), (3 * i + 1, " ".join(text[: -draw.randint(1, 12)]))]
    assert found(spark, rows) == brute_force(rows)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    assert found(spark, docs) == brute_force(docs)
