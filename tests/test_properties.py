"""Property checks: LIKE matching against a plain matcher, digest invariance, uncommitted snapshots."""

from __future__ import annotations

import re
import shutil

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapvault.functions.text import like
from snapvault.operators import tables

ALPHABET = st.sampled_from(list("ab_%\\.\n é"))


def plain_like(value: str, pattern: str) -> bool:
    parts = []
    for ch in pattern:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.fullmatch("".join(parts), value, flags=re.S) is not None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=8), st.text(ALPHABET, max_size=5))
def test_like_matches_a_plain_matcher(spark, values, pattern):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = sorted(r.v for r in df.where(like(F.col("v"), pattern)).collect())
    assert got == sorted(v for v in values if plain_like(v, pattern))


ROW = st.tuples(st.sampled_from(["a", "b", "", "ü"]), st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5)))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=12), st.randoms())
def test_digest_ignores_order_and_partitioning(spark, rows, rnd):
    schema = "k string, p int, n int"
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = tables.fingerprint_partitions(spark.createDataFrame(rows, schema), "p").collect()
    b = tables.fingerprint_partitions(spark.createDataFrame(shuffled, schema).repartition(3), "p").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    doubled = tables.table_digest(spark.createDataFrame(rows + rows[:1], schema)).first().sha1
    assert doubled != tables.table_digest(spark.createDataFrame(rows, schema)).first().sha1


EDGES = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), max_size=14)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=8), min_size=1, max_size=6))
def test_percent_escape_round_trips(spark, names):
    from snapvault.functions.text import percent_decode, percent_escape

    escaped = [percent_escape(n) for n in names]
    assert all(re.fullmatch(r"[A-Za-z0-9_%]*", e) for e in escaped)
    df = spark.createDataFrame([(e,) for e in escaped], "e string")
    assert [r.d for r in df.select(percent_decode(F.col("e")).alias("d")).collect()] == names


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, max_size=10), st.lists(ROW, max_size=10))
def test_row_diff_rebuilds_the_new_version(spark, before, after):
    from collections import Counter

    schema = "k string, p int, n int"
    diff = tables.table_row_diff(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    rebuilt = Counter(before)
    for r in diff:
        key = (r.k, r.p, r.n)
        rebuilt[key] += r.copies if r.side == "added" else -r.copies
    assert +rebuilt == Counter(after)
