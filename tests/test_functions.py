"""Column helpers: snapshot names, LIKE patterns, path escapes and byte sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapvault.functions.names import is_valid_name, name_time, type_of_name
from snapvault.functions.text import bytes_text, like, like_regex, percent_decode, percent_escape


def test_names(spark):
    rows = [("20240101_000000F",), ("20240101_000000X",), ("latest",), ("20260626_0012I",),
            ("20241301_000000I",), ("20240101_000000P\n",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    out = df.select("n", is_valid_name("n").alias("ok"), type_of_name("n").alias("t"), name_time("n").alias("at")).collect()
    got = {r.n: (r.ok, r.t, r.at is not None) for r in out}
    assert got["20240101_000000F"] == (True, "full", True)
    assert got["20240101_000000X"][0] is False
    assert got["latest"][0] is False
    assert got["20260626_0012I"][0] is False
    assert got["20241301_000000I"] == (True, "incr", False)
    assert got["20240101_000000P\n"][0] is False
    assert got[None][0] is False


def test_like_without_escape(spark):
    values = ["202603", "2026_3", "a\\b", "x", "", "ab%c", "line\nbreak"]
    df = spark.createDataFrame([(v,) for v in values], "v string")

    def matches(pattern):
        return {r.v for r in df.where(like(F.col("v"), pattern)).collect()}

    assert matches("2026%") == {"202603", "2026_3"}
    assert matches("2026\\_3") == set()
    assert matches("a\\b") == {"a\\b"}
    assert matches("_") == {"x"}
    assert matches("%") == set(values)
    assert matches("ab\\%c") == set()
    assert matches("line%") == {"line\nbreak"}
    assert like_regex("a.b") == "(?s)^a\\x{2e}b\\z"
    assert matches("line") == set()


def test_percent_escape_round_trip(spark):
    names = ["raw import", ".inner.sessions_rollup_mv", "таблица", "a+b", "under_score", "100%"]
    escaped = [percent_escape(n) for n in names]
    assert escaped[0] == "raw%20import"
    assert escaped[1] == "%2Einner%2Esessions_rollup_mv"
    assert escaped[4] == "under_score"
    df = spark.createDataFrame([(e,) for e in escaped], "e string")
    assert [r.d for r in df.select(percent_decode(F.col("e")).alias("d")).collect()] == names


def test_bytes_text(spark):
    cases = {1023: "1023 B", 1024: "1.0 KiB", 1280: "1.2 KiB", 1048575: "1024.0 KiB", 1048576: "1.0 MiB",
             0: "0 B", 1536: "1.5 KiB", 1024 ** 4 * 3: "3.0 TiB"}
    df = spark.createDataFrame([(k,) for k in cases], "s long")
    got = {r.s: r.t for r in df.select("s", bytes_text(F.col("s")).alias("t")).collect()}
    assert got == cases
