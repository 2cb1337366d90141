"""File-mode backup and restore on a small tree with awkward names and contents."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os


from builders import write_tables
from snapvault.operators import files
from snapvault.operators.manifests import Repository
from snapvault.plans import backup
from snapvault.sources import repository as repo_io
from snapvault.sources.tables import Inputs

C = "c1"
T0 = dt.datetime(2026, 1, 1)
ROOT = "/var/lib/chsrv"
COLD = "/mnt/cold/"
UUID = "abc12345-0000-0000-0000-000000000001"

# Contents are made up for the test; one is already gzip data, one is empty, one unreadable.
FILES = {
    f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/data.bin": b"first file",
    f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/_date.bin": b"",
    f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/name with space.txt": b"spaces",
    f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/packed.gz": gzip.compress(b"already packed", mtime=0),
    f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/.hidden/inner.bin": b"dot folder",
    f"{ROOT}/shadow/6/data/db1/raw%20import/all_1_1_0/data.bin": b"older freeze, a leftover",
    f"{COLD}shadow/8/store/abc/{UUID}/202601_1_2_1/col.bin": b"store layout",
    f"{COLD}shadow/8/store/abc/{UUID}/202601_1_2_1/broken.bin": None,
    f"{ROOT}/shadow/increment.txt": b"9",
}


def tables_for(files):
    volume_files = []
    for path, content in files.items():
        storage = "cold" if path.startswith(COLD) else "default"
        volume_files.append((C, storage, path, len(content or b""), T0, content))
    return dict(
        storage_volumes=[("default", ROOT, "local"), ("cold", COLD, "local")],
        volume_files=volume_files,
        parts_catalog=[
            (C, "db1", "raw import", "tuple()", "all_1_1_0", True, "default", 1, 10, T0, f"{ROOT}/data/db1/raw%20import/all_1_1_0/"),
            (C, "db2", "events", "202601", "202601_1_2_1", True, "cold", 1, 10, T0, f"{COLD}store/abc/{UUID}/202601_1_2_1/"),
        ],
        snapshot_tables=[
            (C, "20251231_000000F", "db1", "raw import", "OK", "MergeTree", None, "db1", "raw%20import", ["tuple()"], None,
             "CREATE TABLE db1.`raw import` (x Int32)", hashlib.sha1(b"CREATE TABLE db1.`raw import` (x Int32)").hexdigest()),
            (C, "20251231_000000F", "db2", "events", "OK", "MergeTree", UUID, "db2", "events", ["toYYYYMM(d)"], None,
             "CREATE TABLE db2.events (d Date)", hashlib.sha1(b"CREATE TABLE db2.events (d Date)").hexdigest()),
        ],
    )


def run(spark, folder, repo, name):
    inputs = Inputs(spark, folder)
    entries, readable = repo_io.chain_frames(spark, repo)
    runs = backup.same_name_runs(inputs.volume_files, name)
    return backup.run_backup(spark, repo, runs, inputs.volume_files, inputs.storage_volumes, inputs.parts_catalog,
                             inputs.snapshot_tables, entries, readable)


def test_scan_takes_newest_freeze_and_decodes_dirs(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), **tables_for(FILES))
    repo = Repository(Inputs(spark, folder))
    from snapvault import jobs
    rows = jobs.scan_files(spark, folder).collect()
    assert {r.increment for r in rows if r.db == "db1"} == {7}
    assert {r.table for r in rows} == {"raw import", "events"}
    assert not any("increment.txt" in r.path for r in rows)
    del repo


def test_rerun_keeps_matching_archives(spark, tmp_path):
    import glob

    good = {p: c for p, c in FILES.items() if c is not None}
    folder = write_tables(spark, str(tmp_path / "tables"), **tables_for(good))
    repo = str(tmp_path / "repo")
    inputs = Inputs(spark, folder)
    entries, readable = repo_io.chain_frames(spark, repo)
    runs = backup.same_name_runs(inputs.volume_files, "20260101_000000F")

    def once():
        return backup.run_backup(spark, repo, runs, inputs.volume_files, inputs.storage_volumes,
                                 inputs.parts_catalog, inputs.snapshot_tables, entries, readable, keep_matching=True)

    first = sorted(map(tuple, once().entries.collect()))
    archives = sorted(glob.glob(f"{repo}/{C}/**/*.gz", recursive=True))
    stamps = {a: os.stat(a).st_mtime_ns for a in archives}
    second = sorted(map(tuple, once().entries.collect()))
    assert first == second
    assert sorted(glob.glob(f"{repo}/{C}/**/*.gz", recursive=True)) == archives
    assert {a: os.stat(a).st_mtime_ns for a in archives} == stamps
    assert not glob.glob(f"{repo}/{C}/**/.*.tmp", recursive=True)


def restorable(spark, tmp_path):
    """A repository with one full snapshot of readable files, and the volumes."""
    folder = write_tables(spark, str(tmp_path / "tables"), **tables_for({p: c for p, c in FILES.items() if c is not None}))
    repo = str(tmp_path / "repo")
    run(spark, folder, repo, "20260101_000000F")
    return repo, Inputs(spark, folder).storage_volumes


def contents(root):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(root) for f in names}
