"""Snapshots of several tables at once: odd partition values, failures before the commit, refusals and damage."""

from __future__ import annotations

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from snapvault.plans import database_snapshots as ds

FULL, NEXT = "20260101_000000F", "20260102_000000I"
VALUES = [None, "", "007", "7", "a/b", "tuple()"]


@pytest.fixture
def tables(spark):
    rows = [(i, v, [1.5, None]) for i, v in enumerate(VALUES * 2)]
    parts = spark.createDataFrame(rows, "id int, p string, x array<double>").select("p", "id", "x")
    return {"parts": ds.Table(parts, "p", {"location": "/elsewhere"}), "odd_name": ds.Table(spark.range(5)), "empty": ds.Table(spark.range(0))}


def test_round_trip_and_reuse(spark, tmp_path, tables):
    repo = str(tmp_path / "repo")
    ds.snapshot_database(spark, tables, repo, FULL)
    more = spark.createDataFrame([("7", 99, None)], tables["parts"].rows.schema)
    changed = {**tables, "parts": ds.Table(more.unionAll(tables["parts"].rows.orderBy(F.desc("id"))), "p")}
    entries = {(r.table, r.partition): (r.rows, r.reference) for r in ds.snapshot_database(spark, changed, repo, NEXT).collect()}
    assert entries == {("odd_name", "tuple()"): (5, FULL), **{("parts", v): (2, FULL) for v in VALUES}, ("parts", "7"): (3, None)}
    outcomes = ds.restore_database(spark, repo, NEXT, "restored_one", location=str(tmp_path / "db"))
    assert set(outcomes.values()) == {"restored"}
    assert spark.table("restored_one.parts").schema.simpleString() == tables["parts"].rows.schema.simpleString()
    compared = {(r.table, r.partition): (r.rows, r.holder, r.differing) for r in ds.compare_database(spark, changed, repo, NEXT, "restored_one").collect()}
    assert compared == {k: (n, reference or NEXT, 0) for k, (n, reference) in entries.items()}
    # Tables with rows are refused and stay as they are; a table emptied since is restored again.
    spark.sql("TRUNCATE TABLE restored_one.odd_name")
    assert ds.restore_database(spark, repo, FULL, "restored_one") == {"parts": "refused", "odd_name": "restored", "empty": "restored"}
    assert spark.table("restored_one.parts").count() == 13


def test_damage_spares_other_tables(spark, tmp_path, tables):
    repo = str(tmp_path / "repo")
    ds.snapshot_database(spark, tables, repo, FULL)
    spark.range(3).write.mode("overwrite").parquet(glob.glob(f"{repo}/data/odd_name/*/*")[0])
    assert ds.restore_database(spark, repo, FULL, "restored_two", location=str(tmp_path / "db")) == {
        "parts": "restored", "odd_name": "damaged", "empty": "restored"}
    assert spark.table("restored_two.odd_name").count() == 0


def test_a_failing_table_commits_nothing(spark, tmp_path, tables):
    repo = str(tmp_path / "repo")
    unstable = spark.range(5).select(F.udf(lambda: uuid.uuid4().hex)().alias("x"))
    with pytest.raises(ds.SnapshotError, match="unstable"):
        ds.snapshot_database(spark, {**tables, "unstable": ds.Table(unstable)}, repo, FULL)
    assert ds.read_manifest(spark, repo, "commits").count() == 0
    with pytest.raises(ds.SnapshotError):
        ds.restore_database(spark, repo, FULL, "restored_three")
    with pytest.raises(ds.SnapshotError, match="no committed full"):
        ds.snapshot_database(spark, tables, repo, NEXT)


def test_large_partitions_are_stored_by_the_tasks_that_read_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ds, "FILE_BYTES", 0)
    rows = spark.range(0, 90, numPartitions=3).selectExpr("id", "CAST(id % 2 AS string) AS p")
    repo = str(tmp_path / "repo")
    ds.snapshot_database(spark, {"t": ds.Table(rows, "p")}, repo, FULL)
    assert [len(glob.glob(f"{repo}/data/t/*/_part=*{v}/*.parquet")) for v in "01"] == [3, 3]
    assert ds.restore_database(spark, repo, FULL, "restored_four", location=str(tmp_path / "db")) == {"t": "restored"}
    assert sorted(spark.table("restored_four.t").collect()) == sorted(rows.collect())
