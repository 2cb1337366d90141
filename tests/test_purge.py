"""Purging a repository file by file, and leaving those alone that another run made."""

from __future__ import annotations

import datetime as dt
import os

from snapvault import api
from snapvault.sources import repository

OLD, NEW = "20260101_000000F", "20260102_000000F"


def files_below(folder):
    return {os.path.join(where, name) for where, _, names in os.walk(folder) for name in names}


def make_repository(spark, repo, clusters):
    names = [(c, s) for c in clusters for s in (OLD, NEW)]
    repository.write_manifest_part(spark.createDataFrame(
        [("db", "t", f"all_1_1_0/{i}.bin", "all", "default", 1, 1, "aa", None, c, s) for c, s in names for i in range(3)], repository.ENTRY_SCHEMA), repo, "entries")
    repository.write_manifest_part(spark.createDataFrame(
        [(None, "ok", 3, 0, 0, None, None, c, s) for c, s in names], repository.COMMIT_SCHEMA), repo, "commits")
    for c, s in names:
        folder = os.path.join(repo, c, s, "data", "db", "t", "all_1_1_0")
        os.makedirs(folder)
        for name in ("0.bin.gz", "1.bin.gz", "2.bin.gz", "left by a stopped upload.tmp"):
            with open(os.path.join(folder, name), "w") as out:
                out.write("x")


def plan(spark, clusters):
    return spark.createDataFrame([(c, s, "delete" if s == OLD else "keep") for c in clusters for s in (OLD, NEW)],
                                 "cluster string, snapshot string, action string")


def test_broken_and_unfinished_snapshots_are_planned_too(spark, tmp_path):
    repo = str(tmp_path / "repo")
    full, broken, stopped, running = "20260103_000000F", "20260104_000000I", "20260105_000000I", "20260301_110000I"
    rows = [("db", "t", "a", "all", "default", 1, 5, "aa", None, "c", full), ("db", "t", "a", "all", "default", 1, 5, "aa", OLD, "c", broken),
            ("db", "t", "b", "all", "default", 1, 7, "bb", None, "c", broken)]
    repository.write_manifest_part(spark.createDataFrame(rows, repository.ENTRY_SCHEMA), repo, "entries")
    repository.write_manifest_part(spark.createDataFrame(
        [(None, "ok", 1, 0, 0, None, None, "c", s) for s in (full, broken)], repository.COMMIT_SCHEMA), repo, "commits")
    for name in (stopped, running, "notes"):
        os.makedirs(os.path.join(repo, "c", name, "data"))
    planned = api.plan_repository_retention(spark, repo, 1, now=dt.datetime(2026, 3, 1, 12)).collect()
    assert {r.snapshot: (r.action, r.reason, r.freed) for r in planned} == {
        full: ("keep", "kept", 0), broken: ("delete", "broken", 7), stopped: ("delete", "incomplete", 0), running: ("keep", "kept", 0)}
