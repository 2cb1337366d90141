"""Base entities against the plain patterns, and identifiers found by their context.

All addresses and numbers are made up for these tests.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapvault.llm import personal_data as pii

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m.group())]


def test_entities_of_odd_texts():
    for text in ["", "a@b.c@d.e", "x @b.c@d.ee", "a@b@c.d", "@a.b", "1.2.3.4.5.6.7.8", "256.1.1.1 0.00.010.255", "9" * 4000 + ".1.1.1",
                 "4111 1111-1111 1111", "4111111111111111 4111111111111112", "+1 (555) 010-0199.", "++12345678", "é a.b+c@x-y.example.com,"]:
        assert pii.base_entities(text) == plain(text), text


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1.@+- (é4\n", max_size=40))
def test_entities_of_random_texts(text):
    assert pii.base_entities(text) == plain(text)


def test_digits_in_groups_are_one_candidate():
    found = lambda text: [text[a:b] for a, b in pii.other_identifiers(text, pii.base_entities(text))]
    assert found("call 030 12 34 56 now") == ["030 12 34 56"]
    assert found("call (017) 555-7713, or 555-0142-77.") == ["(017) 555-7713", "555-0142-77"]
    assert found("id AB-12345 5551234 10.0.0.1 in 2020. 45 left") == ["AB-12345 5551234"]
    assert found("1234567 " * 9) == ["1234567"] * 9
    assert found("ask 030 12 34 56 040 98 76 54 089 11 22 33 now") == ["030 12 34 56", "040 98 76 54", "089 11 22 33"]
    assert found("ask 030 12 34 56 0171 5550142 089 1234567 now") == ["030 12 34 56", "0171 5550142", "089 1234567"]
    assert found("write jane (at) mail (dot) com, look at (this)") == ["jane (at) mail (dot) com"]


def test_long_neighbours_stay_whole():
    assert pii.contexts("x" * 200 + " 12345 " + "y" * 200, 201, 206) == ["x" * 200 + " _", "_ " + "y" * 200]


def test_context_finds_identifiers_in_other_formats(spark):
    draw = random.Random(2)
    words = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    talk = lambda: " ".join(draw.choices(words, k=6))
    rows = [f"{talk()} please call +1 555 0{draw.randint(100000, 999999)} {talk()}" for _ in range(60)]
    rows += [f"{talk()} part {draw.randint(10**6, 10**7)} {talk()}" for _ in range(60)]
    rows += ["now please call 555-0142-77 today", "see part 55501427", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(rows)], SCHEMA)
    out = {r.doc_id: r for r in pii.report_personal_data(docs).collect()}
    assert out[120].n_phone == 0 and out[120].spans == "phone:16:27"
    assert out[121].spans == out[122].spans == out[123].spans == ""
    assert all(out[i].n_phone == 1 and out[i].spans.startswith("phone:") for i in range(60))
    assert all(out[i].spans == "" for i in range(60, 120))

    more = docs.withColumn("kind", F.lit(1))
    masked = {r.doc_id: r for r in pii.mask_personal_data(more).collect()}
    assert masked[120].text == "now please call <PHONE> today" and masked[120].n_chars == 29
    assert masked[122].text is None and masked[121].text == rows[121]
    assert pii.mask_personal_data(more).columns == more.columns
    assert pii.report_personal_data(docs.limit(0)).count() == 0


def test_context_finds_spelled_out_addresses(spark):
    draw = random.Random(3)
    rows = [f"Write an email to {draw.choice(names)}{i}@example.com soon" for names in [["ann", "bob"]] for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate([*rows, "an email to jane (at) mail (dot) com"])], SCHEMA)
    assert {r.doc_id: r.spans for r in pii.report_personal_data(docs).collect()}[30] == "email:12:36"


def test_masks_cover_overlapping_spans():
    assert pii.masked("ab 12 cd", [(0, 3, 5), (3, 4, 7)]) == "ab <EMAIL>d"
