"""Quality statistics against a plain computation, and lines shared across documents."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapvault.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def statistics(spark, texts):
    rows = quality.text_statistics(documents(spark, texts)).collect()
    return [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \t\n\x0b\f\r", "a b c", "a b c a b c", "a a a a a", "x\nx\n\n x\nx", "é#ü | <z> $", "a b c d " * 40, "w\r\nw\r\nv"]
    assert statistics(spark, texts) == [expected(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é\t", max_size=60), min_size=20, max_size=20))
def test_statistics_of_random_texts(spark, texts):
    assert statistics(spark, texts) == [expected(t) for t in texts]


def sentence(i, n=12):
    return " ".join(f"w{(i * 7919 + k * 31) % 100003}" for k in range(n))


@pytest.fixture(scope="module")
def site(spark):
    """Documents with a shared footer; one that is little more than the footer; many copies of one text."""
    footer = "All rights reserved by the owners of this site and " + sentence(1, 45)
    good = ["\n".join([sentence(10 * i + k) for k in range(6)] + [footer]) for i in range(40)]
    copies = ["\n".join(sentence(90_000 + k) for k in range(6))] * 300
    return documents(spark, [*good, footer + "\nshort tail here", *copies, None])


def test_shared_lines_go_and_copies_stay(spark, site):
    judged = {r.doc_id: r for r in quality.judge_quality(site).collect()}
    assert all(judged[i].kept and judged[i].removed_lines for i in range(40))
    assert not judged[40].kept and not judged[40].base_failed
    assert all(judged[i].kept and not judged[i].removed_lines for i in range(41, 341))
    assert judged[341].base_failed and not judged[341].kept


def test_kept_documents_lose_only_the_shared_lines(site):
    out = {r.doc_id: r for r in quality.keep_good_documents(site).collect()}
    assert set(out) == {*range(40), *range(41, 341)}
    assert quality.keep_good_documents(site).columns == site.columns
    assert out[3].text == "\n".join(sentence(30 + k) for k in range(6)) and out[3].n_chars == len(out[3].text)


@pytest.mark.parametrize("own", [1, 2, 3])
def test_headers_of_many_lines_go(spark, own):
    header = [sentence(50_000 + k) for k in range(10)]
    pages = ["\n".join([*header, *[sentence(10 * i + k) for k in range(own)]]) for i in range(60)]
    judged = quality.judge_quality(documents(spark, pages)).collect()
    assert all(len(r.removed_lines or []) == 10 and not r.kept for r in judged)


def test_long_lines_go_from_large_sources_too(spark):
    licence = sentence(60_000, 55)
    texts = ["\n".join([*[sentence(10 * i + k) for k in range(8)], *[licence, "Read more"] * (i < 12)]) for i in range(1500)]
    removed = [len(r.removed_lines or []) for r in quality.judge_quality(documents(spark, texts)).collect()]
    assert sum(removed) == 12 and max(removed) == 1


def test_repeated_lines_count_each_time(spark):
    menu = sentence(80_000, 20)
    pages = ["\n".join([menu, sentence(10 * i, 20), *[menu] * 3, sentence(10 * i + 1, 10)][: 6 if i < 40 else 2]) for i in range(60)]
    judged = {r.doc_id: r for r in quality.judge_quality(documents(spark, pages)).collect()}
    assert all(judged[i].removed_lines for i in judged) and not any(judged[i].kept for i in range(40))


def test_edited_copies_keep_their_lines(spark):
    words = [sentence(70_000 + k, 20).split() for k in range(12)]
    copies = []
    for i in range(60):
        lines = [list(line) for line in words]
        lines[i % 12][i * 7 % 20] = f"edit{i}"
        copies.append("\n".join(map(" ".join, lines)))
    assert all(r.kept and not r.removed_lines for r in quality.judge_quality(documents(spark, copies)).collect())


def test_empty_table_and_clashing_columns(spark, site):
    from pyspark.sql import functions as F
    assert quality.judge_quality(site.limit(0)).count() == 0
    more = site.withColumn("kept", F.lit("x")).withColumn("text_key", F.lit(1)).withColumn("lines", F.lit(2))
    assert quality.keep_good_documents(more).columns == more.columns
    assert quality.keep_good_documents(more).count() == 340
