"""Reference graph and retention on small hand-made repositories."""

from __future__ import annotations

import gzip

from builders import entry, listed, write_tables
from snapvault import jobs

C = "c1"


def plan(spark, folder, keep):
    rows = jobs.plan_retention(spark, folder, keep=keep).collect()
    return {r.snapshot: (r.action, r.reason) for r in rows}


def deleted(spark, folder, keep):
    return {s for s, (a, _) in plan(spark, folder, keep).items() if a == "delete"}


def test_retention_keeps_newest_fulls_and_dependents(spark, tmp_path):
    f1, i1, i2, f2, f3 = "20200107_000001F", "20200107_000001I", "20200107_000002I", "20200108_000001F", "20200109_000001F"
    folder = write_tables(
        spark, str(tmp_path / "t"),
        repo_snapshots=[listed(C, n) for n in (f1, i1, i2, f2, f3)],
        snapshot_entries=[entry(C, f1, "a", "aa"), entry(C, i1, "a", "aa", f1), entry(C, i2, "a", "aa", f1),
                          entry(C, i2, "b", "bb", i1), entry(C, i1, "b", "bb"), entry(C, f2, "a", "aa"),
                          entry(C, f3, "a", "aa")],
    )
    assert deleted(spark, folder, 2) == {f1, i1, i2}
    p = plan(spark, folder, 2)
    assert p[f1] == ("delete", "expired_full") and p[i1] == ("delete", "dependent")
    assert p[f2] == ("keep", "kept")
    assert deleted(spark, folder, 0) == set()
    assert deleted(spark, folder, 3) == set()


def test_second_hop_dependents_expire_with_their_full(spark, tmp_path):
    f1, i1, i2, p1, f2 = "20200101_000000F", "20200102_000000I", "20200103_000000I", "20200104_000000P", "20200105_000000F"
    folder = write_tables(
        spark, str(tmp_path / "t"),
        repo_snapshots=[listed(C, n) for n in (f1, i1, i2, p1, f2)],
        snapshot_entries=[entry(C, f1, "a", "aa"), entry(C, i1, "a", "aa", f1), entry(C, i1, "b", "bb"),
                          entry(C, i2, "b", "bb", i1), entry(C, p1, "x", "xx"), entry(C, f2, "a", "aa")],
    )
    assert deleted(spark, folder, 1) == {f1, i1, i2}
    deps = {(r.snapshot, r.dependent): r.hops for r in jobs.snapshot_dependents(spark, folder).collect()}
    assert deps == {(f1, i1): 1, (f1, i2): 2, (i1, i2): 1}
    leaves = {r.snapshot for r in jobs.leaf_snapshots(spark, folder).collect()}
    assert leaves == {i2, p1, f2}


def test_broken_chain_is_deleted_and_reported(spark, tmp_path):
    f1, i1, i2, f2 = "20200101_000000F", "20200102_000000I", "20200103_000000I", "20200105_000000F"
    folder = write_tables(
        spark, str(tmp_path / "t"),
        repo_snapshots=[listed(C, n) for n in (i1, i2, f2)],
        snapshot_entries=[entry(C, i1, "a", "aa", f1), entry(C, i1, "b", "bb"), entry(C, i2, "b", "bb", i1),
                          entry(C, f2, "a", "aa"), entry(C, i2, "c", "cc", "latest")],
    )
    p = plan(spark, folder, 1)
    assert {s for s, (a, _) in p.items() if a == "delete"} == {i1, i2}
    assert p[i1] == ("delete", "broken")
    broken = {r.snapshot: (r.hops, list(r.absent)) for r in jobs.find_broken_snapshots(spark, folder).collect()}
    assert broken == {i1: (1, [f1]), i2: (2, [f1])}
    states = {r.snapshot: r.state for r in jobs.read_manifests(spark, folder).collect()}
    assert states[f1] == "missing" and "latest" not in states
    problems = {(r.snapshot, r.name): r.problem for r in jobs.dangling_references(spark, folder).collect()}
    assert problems[(i1, "a")] == "absent" and problems[(i2, "c")] == "malformed"
    assert (i2, "b") not in problems


def test_unreadable_full_holds_its_chain(spark, tmp_path):
    f1, i1, i2, f2 = "20200101_000000F", "20200102_000000I", "20200103_000000I", "20200105_000000F"
    # A legacy manifest cut short in the middle of its gzip stream (made up for the test).
    truncated = gzip.compress(b'{"name": "x", "dbs": {}}')[:12]
    folder = write_tables(
        spark, str(tmp_path / "t"),
        repo_snapshots=[listed(C, f1, manifest="json.gz", committed=False)] + [listed(C, n) for n in (i1, i2, f2)],
        v1_manifests=[(C, f1, f"{f1}/backup.json.gz", truncated, None)],
        snapshot_entries=[entry(C, i1, "a", "aa", f1), entry(C, i2, "a", "aa", f1), entry(C, f2, "a", "aa")],
    )
    assert deleted(spark, folder, 1) == set()
    p = plan(spark, folder, 1)
    assert p[f1] == ("keep", "held") and p[i2] == ("keep", "held")
    assert jobs.find_broken_snapshots(spark, folder).count() == 0
    what_if = {r.keep: r.deleted for r in jobs.retention_what_if(spark, folder).collect()}
    assert set(what_if) == set(range(1, 11)) and all(v == 0 for v in what_if.values())


def test_stale_partial_runs_expire_after_grace(spark, tmp_path):
    f1, i1, f2 = "20200101_000000F", "20200102_000000I", "20200110_000000F"
    folder = write_tables(
        spark, str(tmp_path / "t"),
        repo_snapshots=[listed(C, f1), listed(C, i1, committed=False, stopped=False), listed(C, f2)],
        snapshot_entries=[entry(C, f1, "a", "aa"), entry(C, i1, "a", "aa", f1), entry(C, f2, "a", "aa")],
    )
    p = plan(spark, folder, 2)
    assert p[i1] == ("delete", "incomplete")
    stale = jobs.stale_uncommitted_snapshots(spark, folder).collect()
    assert [r.snapshot for r in stale] == [i1]
