"""Legacy JSON manifests (decode, flatten, export round trip) and object filters."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter

from pyspark.sql import functions as F

from builders import write_tables
from snapvault import jobs
from snapvault.operators.manifests import Repository
from snapvault.session import checkpoint_root
from snapvault.sources import legacy
from snapvault.sources.tables import Inputs

C = "c1"


def doc(name, files):
    return json.dumps({"name": name, "type": "full", "version": 1, "dbs": {"дб": {"tables": {
        "t 1": {"files": files}, "bad": {"files": None}}}}})


def test_legacy_decoding_prefers_gzip_then_copy_then_plain(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    good = {"a/b.bin": {"size": 3, "bsize": 2, "sha1": "AB", "reference": "", "storage": ""},
            "a/c.bin": {"size": 4, "bsize": 3, "sha1": "cd", "reference": "20251231_000000F", "storage": "ssd"}}
    # Manifests below are made up for the test: truncated, malformed and valid variants.
    rows = [
        (C, "20260101_000000F", "20260101_000000F/backup.json.gz", gzip.compress(doc("x", good).encode())[:20], t),
        (C, "20260101_000000F", "20260101_000000F/backup.json.copy.gz", gzip.compress(doc("x", good).encode()), t),
        (C, "20260102_000000I", "20260102_000000I/backup.json", b'{"name": "y", "dbs": {', t),
        (C, "20260103_000000I", "20260103_000000I/backup.json", doc("z", {"q.bin": {"size": 1, "bsize": 1, "sha1": "ee"}}).encode(), t),
        (C, "20260103_000000I", "20260103_000000I/backup.json.gz", gzip.compress(doc("z", good).encode()), t),
    ]
    folder = write_tables(spark, str(tmp_path / "t"), v1_manifests=rows)
    out = jobs.import_v1_manifests(spark, folder, repo=str(tmp_path / "repo")).collect()
    by_snapshot = {}
    for r in out:
        by_snapshot.setdefault(r.snapshot, []).append(r)
    assert [r.state for r in by_snapshot["20260102_000000I"]] == ["unreadable"]
    first = {r.name: r for r in by_snapshot["20260101_000000F"]}
    assert set(first) == {"a/b.bin", "a/c.bin"}
    assert first["a/b.bin"].reference is None and first["a/b.bin"].storage == "default"
    assert first["a/c.bin"].storage == "ssd" and first["a/c.bin"].db == "дб" and first["a/c.bin"].table == "t 1"
    assert {r.name for r in by_snapshot["20260103_000000I"]} == {"a/b.bin", "a/c.bin"}


def test_export_then_import_round_trip(spark, sf01):
    repo = Repository(Inputs(spark, sf01))
    snaps = repo.inputs.repo_snapshots.dropDuplicates(["cluster", "snapshot"]).where(
        F.col("committed") & (F.col("manifest") == "parquet")
    ).select("cluster", "snapshot", F.lit("full").alias("type"), "started_at", "stopped_at", "filter")
    checkpoint_root(spark)
    documents = legacy.export_documents(snaps, repo.inputs.snapshot_tables, repo.entries).checkpoint(eager=True)
    usable = documents.where(F.col("document").isNotNull())
    as_files = usable.select(
        "cluster", "snapshot", F.concat("snapshot", F.lit("/backup.json")).alias("path"),
        F.encode("document", "UTF-8").alias("content"), F.current_timestamp().alias("modified_at"),
    )
    imported = legacy.document_entries(legacy.decoded_documents(as_files))
    cols = ["cluster", "snapshot", "db", "table", "name", "size", "bsize", "sha1", "reference", "storage"]
    expected = repo.entries.join(usable.select("cluster", "snapshot"), ["cluster", "snapshot"], "left_semi").select(*cols)
    got = imported.select(*cols)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    parsed = json.loads(usable.first().document)
    assert parsed["version"] == 1 and set(parsed) >= {"name", "type", "dbs", "size", "repo_bsize"}


def test_audits_write_quarantine_tables(spark, odd, tmp_path):
    folders = str(tmp_path / "folders")
    checked = jobs.validate_snapshot_listing(spark, odd, quarantine_path=folders)
    bad = {(r.cluster, r.snapshot) for r in checked.where("NOT ok").collect()}
    assert bad and {(r.cluster, r.snapshot) for r in spark.read.parquet(folders).collect()} == bad
    keys = str(tmp_path / "keys")
    found = jobs.duplicate_entry_keys(spark, odd, quarantine_path=keys)
    conflicts = found.where("kind = 'conflict'").count()
    assert spark.read.parquet(keys).count() == conflicts
    assert {r.kind for r in spark.read.parquet(keys).collect()} <= {"conflict"}


def test_documents_are_built_with_one_exchange_of_the_entries(spark, capsys):
    snapshots = spark.createDataFrame([("c", "a", "full", None, None, None), ("c", "b", "full", None, None, None)],
                                      "cluster string, snapshot string, type string, started_at timestamp, stopped_at timestamp, filter map<string,array<string>>")
    tables = spark.createDataFrame([("c", "a", "d", "empty", "d", "empty", "ok", ["p"])],
                                   "cluster string, snapshot string, db string, table string, db_dir string, table_dir string, status string, partitions array<string>")
    entries = spark.createDataFrame([("c", "a", "d", "t", "x/1", 2, 1, "aa", None, "default"), ("c", "a", "d", "t", "x/2", 3, 1, "bb", "z", "disk"),
                                     ("c", "b", "d", "t", "x/1", 2, 1, "aa", None, "default"), ("c", "b", "d", "t", "x/1", 9, 1, "cc", None, "default")],
                                    "cluster string, snapshot string, db string, table string, name string, size long, bsize long, sha1 string, reference string, storage string")
    documents = legacy.export_documents(snapshots, tables, entries)
    found = {r.snapshot: r.document for r in documents.collect()}
    assert found["b"] is None  # one name with two values
    database = json.loads(found["a"])["dbs"]["d"]
    assert (database["size"], database["repo_size"]) == (5, 2)
    assert {t: (sorted(x["files"]), x["dirs"], x["partitions"]) for t, x in database["tables"].items()} == {
        "t": (["x/1", "x/2"], ["x"], []), "empty": ([], [], ["p"])}
    capsys.readouterr()
    documents.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("Exchange hashpartitioning") <= 3  # and those of the snapshots and the tables
