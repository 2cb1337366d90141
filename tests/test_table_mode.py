"""Table-mode digests, snapshots, restores, row diffs and attach modes on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from snapvault.operators import tables

SCHEMA = "id string, date date, n int, note string"


def rows():
    d = dt.date
    return [
        ("a", d(2026, 1, 1), 1, ""), ("a", d(2026, 1, 1), 1, ""), ("b", d(2026, 1, 2), None, "x y"),
        ("c", d(1970, 1, 1), 3, "ünï"), ("d", d(2026, 1, 2), 4, None), ("e", d(2026, 1, 3), 5, "view "),
    ]


def brute_digest(values):
    """The digest written out longhand for a list of tuples (id, date, n, note)."""
    def field(v):
        if v is None:
            return "N"
        t = v.isoformat() if isinstance(v, dt.date) else str(v)
        return f"{len(t.encode())}:{t}"
    lane1 = lane2 = size = 0
    for r in values:
        text = "".join(field(v) for v in r)
        h = hashlib.sha1(text.encode()).hexdigest()
        lane1 += int(h[:15], 16)
        lane2 += int(h[15:30], 16)
        size += len(text.encode())
    return len(values), size, hashlib.sha1(f"{len(values)}:{lane1}:{lane2}".encode()).hexdigest()


def test_digest_matches_longhand_and_ignores_order(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = tables.table_digest(df).first()
    assert (got.rows, got.size, got.sha1) == brute_digest(rows())
    shuffled = spark.createDataFrame(list(reversed(rows())), SCHEMA).repartition(3)
    assert tables.table_digest(shuffled).first().sha1 == got.sha1
    parts = {r.partition: r.sha1 for r in tables.fingerprint_partitions(df, "date").collect()}
    assert parts["2026-01-02"] == brute_digest([r for r in rows() if r[1] == dt.date(2026, 1, 2)])[2]
    once = spark.createDataFrame(rows()[1:], SCHEMA)
    assert tables.table_digest(once).first().sha1 != got.sha1


def test_row_diff_counts_copies(spark):
    before = spark.createDataFrame(rows(), SCHEMA)
    after_rows = rows()[1:] + [("e", dt.date(2026, 1, 3), 5, "view")] * 2
    after = spark.createDataFrame(after_rows, SCHEMA)
    got = {(r.id, r.note, r.side, r.copies) for r in tables.table_row_diff(before, after).collect()}
    assert got == {("a", "", "removed", 1), ("e", "view", "added", 2)}


def test_digests_see_all_of_nested_values(spark):
    from snapvault.operators.tables import table_digest

    def digest(sql):
        return table_digest(spark.sql(sql)).first().sha1

    at = "SELECT array(timestamp'2026-01-01 00:00:00.00000{}') AS t"
    assert digest(at.format(1)) != digest(at.format(2))
    assert digest("SELECT map('a', 1, 'b', 2) AS m") == digest("SELECT map('b', 2, 'a', 1) AS m")
    assert digest("SELECT array('a', 'b') AS m") != digest("SELECT array('ab') AS m")
    assert digest("SELECT array(cast(null AS string)) AS m") != digest("SELECT array('') AS m")
    assert digest("SELECT named_struct('x', interval 1 day) AS i") != digest("SELECT named_struct('x', interval 2 day) AS i")


def test_sizes_are_rounded_once(spark):
    from snapvault.functions.text import bytes_text

    sizes = {1_342_177_281: "1.3 GiB", 1_342_177_280: "1.2 GiB", 1023: "1023 B", 1024: "1.0 KiB", 1_048_575: "1024.0 KiB", 2**63 - 1: "8388608.0 TiB"}
    rows = spark.createDataFrame([(s,) for s in sizes], "s long").select("s", bytes_text(F.col("s")).alias("t")).collect()
    assert {r.s: r.t for r in rows} == sizes


def test_row_diff_shuffles_only_rows_of_buckets_that_differ(spark, capsys):
    before = spark.createDataFrame([(i, float(i)) for i in range(500)] + [(7, 7.0), (-1, 0.0), (None, None)], "id int, x double")
    after = spark.createDataFrame([(i, float(i)) for i in range(1, 500)] + [(7, 7.0), (7, 7.0), (-1, -0.0), (None, None)], "id int, x double")
    diff = tables.table_row_diff(before, after)
    assert {tuple(r) for r in diff.collect()} == {(0, 0.0, "removed", 1), (7, 7.0, "added", 1)}
    capsys.readouterr()
    diff.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
