"""Standalone fulls, mirrors, single-table and legacy restores: whole results, damage and repetition."""

from __future__ import annotations

import glob
import gzip
import hashlib
import json
import os
import shutil

import pytest
from builders import write_tables
from test_file_round_trip import FILES, ROOT, run, tables_for
from snapvault.sources import legacy
from snapvault.sources.tables import Inputs

FULL, NEXT, NEW = "20260101_000000F", "20260102_000000I", "20260103_000000F"
DATA = f"{ROOT}/shadow/7/data/db1/raw%20import/all_1_1_0/data.bin"


@pytest.fixture
def chain(spark, tmp_path):
    """A full snapshot and an incremental one with a changed file; the repository and the volumes."""
    repo = str(tmp_path / "repo")
    good = {p: c for p, c in FILES.items() if c is not None}
    for name, files in ((FULL, good), (NEXT, {**good, DATA: b"second version"})):
        folder = write_tables(spark, str(tmp_path / name), **tables_for(files))
        run(spark, folder, repo, name)
    return repo, Inputs(spark, folder).storage_volumes


def damage(path):
    with open(path, "r+b") as fh:
        fh.truncate(os.path.getsize(path) // 2)


def test_legacy_manifests_are_found_without_listing_archives(spark, tmp_path):
    # Spark's file sources list more than 32 folders in a job that sends every file's name to the driver.
    repo, clusters = tmp_path / "repo", [f"c{n}" for n in range(40)]
    for cluster in clusters:
        (repo / cluster / FULL / "d" / "t").mkdir(parents=True)
        (repo / cluster / FULL / "backup.json").write_bytes(b"{}")
        (repo / cluster / FULL / "d" / "t" / "backup.json.gz").write_bytes(gzip.compress(b"a file of the table"))
    spark.sparkContext.setJobGroup("find manifests", "")
    try:
        found = legacy.manifest_files(spark, str(repo))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("find manifests")
    assert sorted((r.cluster, r.snapshot, r.path, bytes(r.content)) for r in found.collect()) == sorted(
        (cluster, FULL, f"{FULL}/backup.json", b"{}") for cluster in clusters)
    with pytest.raises(FileNotFoundError):
        legacy.manifest_files(spark, str(tmp_path / "absent"))
