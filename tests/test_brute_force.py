"""Queries without a SQL statement, checked against plain-Python computations over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import brute
from snapvault import jobs


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_read_manifests(spark, folder):
    got = {(r.cluster, r.snapshot): (r.state, r.type) for r in jobs.read_manifests(spark, folder).collect()}
    expected = brute.states(folder)
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(t == brute.WORDS[s[-1]] for (_, s), (_, t) in got.items())


def test_snapshot_dependents(spark, folder):
    got = {(r.cluster, r.snapshot, r.dependent): r.hops for r in jobs.snapshot_dependents(spark, folder).collect()}
    expected = {}
    for (cluster, src), dist in brute.shortest_paths(folder).items():
        for dst, hops in dist.items():
            if dst != src:
                expected[(cluster, dst, src)] = hops
    assert got == expected


def test_find_broken_snapshots(spark, folder):
    states = brute.states(folder)
    absent = {k for k, v in states.items() if v in ("missing", "partial")}
    listed = set(brute.listing(folder))
    expected = {}
    for (cluster, src), dist in brute.shortest_paths(folder).items():
        hits = {d: h for d, h in dist.items() if (cluster, d) in absent}
        if hits and (cluster, src) in listed:
            expected[(cluster, src)] = (min(hits.values()), sorted(hits))
    got = {(r.cluster, r.snapshot): (r.hops, list(r.absent)) for r in jobs.find_broken_snapshots(spark, folder).collect()}
    assert got == expected


def test_leaf_snapshots_and_holder_fanin(spark, folder):
    states = brute.states(folder)
    referenced = {(c, r) for c, s, r in brute.edges(folder) if s != r}
    all_entries = brute.entries(folder) + brute.legacy_entries(folder)
    stored = defaultdict(int)
    seen = set()
    for e in all_entries:
        key = tuple(sorted(e.items()))
        if key in seen:
            continue
        seen.add(key)
        if e["reference"] is None and e["bsize"] is not None:
            stored[(e["cluster"], e["snapshot"])] += e["bsize"]
    expected = {k: stored[k] for k, v in states.items() if v == "ok" and k not in referenced}
    got = {(r.cluster, r.snapshot): r.stored for r in jobs.leaf_snapshots(spark, folder).collect()}
    assert got == expected

    fan = defaultdict(lambda: [set(), 0, 0])
    for e in brute.entries(folder):
        if brute.valid(e["reference"]):
            f = fan[(e["cluster"], e["reference"])]
            f[0].add(e["snapshot"])
            f[1] += 1
            f[2] += e["size"]
    expected = {k: (len(v[0]), v[1], v[2], states.get(k, "missing")) for k, v in fan.items()}
    got = {(r.cluster, r.holder): (r.dependents, r.entries, r.bytes, r.holder_state)
           for r in jobs.holder_fanin(spark, folder).collect()}
    assert got == expected


def test_dangling_references(spark, folder):
    states = brute.states(folder)
    listed = set(brute.listing(folder))
    holders = {(e["cluster"], e["snapshot"], e["db"], e["table"], e["name"], e["sha1"])
               for e in brute.entries(folder) + brute.legacy_entries(folder)
               if e["reference"] is None and e["sha1"] is not None}
    expected = {}
    for e in brute.entries(folder):
        ref = e["reference"]
        if ref is None:
            continue
        state = states.get((e["cluster"], ref)) if (e["cluster"], ref) in listed else None
        if not brute.valid(ref):
            problem = "malformed"
        elif state is None or state in ("missing", "partial"):
            problem = "absent"
        elif state == "unreadable":
            problem = "unreadable"
        elif (e["cluster"], ref, e["db"], e["table"], e["name"], e["sha1"]) not in holders:
            problem = "not_held"
        else:
            continue
        key = (e["cluster"], e["snapshot"], e["db"], e["table"], e["name"], e["storage"], ref, problem)
        expected[key] = expected.get(key, 0) + 1
    got = {}
    for r in jobs.dangling_references(spark, folder).collect():
        key = (r.cluster, r.snapshot, r.db, r.table, r.name, r.storage, r.reference, r.problem)
        got[key] = got.get(key, 0) + 1
    assert got == expected


def test_restore_read_plan(spark, folder):
    states = brute.states(folder)
    readable = {k for k, r in brute.listing(folder).items() if r["committed"] and r["manifest"] == "parquet"}
    groups = defaultdict(lambda: [0, 0, 0])
    for e in brute.entries(folder):
        k = (e["cluster"], e["snapshot"])
        if k in readable:
            g = groups[(e["cluster"], e["snapshot"], e["reference"] or e["snapshot"])]
            g[0] += 1
            g[1] += e["size"]
            g[2] += e["bsize"]
    ok_holder = {k: (k[2] == k[1] or states.get((k[0], k[2])) == "ok") for k in groups}
    restorable = defaultdict(lambda: True)
    for k, v in ok_holder.items():
        restorable[(k[0], k[1])] &= v
    expected = {k: (*v, ok_holder[k], restorable[(k[0], k[1])]) for k, v in groups.items()}
    got = {(r.cluster, r.snapshot, r.holder): (r.files, r.bytes, r.stored_bytes, r.holder_readable, r.restorable)
           for r in jobs.restore_read_plan(spark, folder).collect()}
    assert got == expected


def test_repository_info_counters(spark, folder):
    states = brute.states(folder)
    sums = defaultdict(lambda: [0, 0, 0, 0])
    seen = set()
    for e in brute.entries(folder) + brute.legacy_entries(folder):
        key = tuple(sorted(e.items()))
        if key in seen:
            continue
        seen.add(key)
        s = sums[(e["cluster"], e["snapshot"])]
        s[0] += e["size"] or 0
        s[1] += e["bsize"] or 0
        if e["reference"] is None:
            s[2] += e["size"] or 0
            s[3] += e["bsize"] or 0
    expected = {k: tuple(sums[k]) for k, v in states.items() if v == "ok"}
    got = {(r.cluster, r.snapshot): (r.size, r.bsize, r.repo_size, r.repo_bsize)
           for r in jobs.repository_info(spark, folder).collect()}
    assert got == expected


def test_approximate_aggregates_stay_within_their_bounds(spark, folder):
    exact = defaultdict(set)
    for r in brute.rows(folder, "snapshot_entries"):
        if r["sha1"] is not None:
            exact[r["cluster"]].add(r["sha1"].lower())
    for r in jobs.distinct_contents_approx(spark, folder).collect():
        assert abs(r.approx_distinct - len(exact[r.cluster])) <= 0.02 * len(exact[r.cluster])
    runs = defaultdict(list)
    for (cluster, name), r in brute.listing(folder).items():
        if r["started_at"] is not None and r["stopped_at"] is not None:
            runs[brute.WORDS[name[-1]]].append(math.floor((r["stopped_at"] - r["started_at"]).total_seconds()))
    for r in jobs.duration_quantiles_approx(spark, folder).collect():
        values = sorted(runs[r.type])
        n = len(values)
        assert r.runs == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= slack for rank in ranks), (r.type, q, got)


def brute_retention(folder, keep, now, grace_seconds=86400):
    import datetime as dt

    states = brute.states(folder)
    listed = brute.listing(folder)
    paths = brute.shortest_paths(folder)
    reach = {k: set(v) for k, v in paths.items()}
    by_cluster = defaultdict(list)
    for (cluster, name) in listed:
        by_cluster[cluster].append(name)
    stored = defaultdict(int)
    seen = set()
    for e in brute.entries(folder) + brute.legacy_entries(folder):
        key = tuple(sorted(e.items()))
        if key in seen:
            continue
        seen.add(key)
        if e["reference"] is None and e["bsize"] is not None:
            stored[(e["cluster"], e["snapshot"])] += e["bsize"]
    cutoff = now - dt.timedelta(seconds=grace_seconds)
    out = {}
    for cluster, names in by_cluster.items():
        unreadable = [n for n in names if states[(cluster, n)] == "unreadable"]
        fulls = sorted((n for n in names if n.endswith("F") and states[(cluster, n)] == "ok"), reverse=True)
        expired = set(fulls[keep:]) if keep >= 1 else set()
        for n in names:
            r = reach.get((cluster, n), set())
            held = (states[(cluster, n)] == "unreadable" or any(u in r for u in unreadable)
                    or any(n < u for u in unreadable))
            absent = any(states.get((cluster, x)) in ("missing", "partial") or (cluster, x) not in states for x in r)
            start = listed[(cluster, n)]["started_at"]
            if start is not None and start.tzinfo is not None:
                start = start.astimezone(dt.timezone.utc).replace(tzinfo=None)
            incomplete = states[(cluster, n)] in ("missing", "partial") and start is not None and start < cutoff
            reason = None
            if keep >= 1 and not held:
                if n in expired:
                    reason = "expired_full"
                elif any(x in expired for x in r):
                    reason = "dependent"
                elif absent:
                    reason = "broken"
                elif incomplete:
                    reason = "incomplete"
            if reason:
                out[(cluster, n)] = ("delete", reason, stored[(cluster, n)])
            else:
                out[(cluster, n)] = ("keep", "held" if held else "kept", 0)
    return out


@pytest.mark.parametrize("keep", [1, 3, 10])
def test_plan_retention(spark, folder, keep):
    now = jobs.default_now(jobs.Inputs(spark, folder))
    expected = brute_retention(folder, keep, now)
    got = {(r.cluster, r.snapshot): (r.action, r.reason, r.freed)
           for r in jobs.plan_retention(spark, folder, keep=keep, now=now).collect()}
    assert got == expected


def test_retention_what_if(spark, folder):
    now = jobs.default_now(jobs.Inputs(spark, folder))
    got = {(r.cluster, r.keep): (r.deleted, r.freed, r.kept_fulls) for r in jobs.retention_what_if(spark, folder, now=now).collect()}
    for keep in range(1, 11):
        plan = brute_retention(folder, keep, now)
        clusters = {c for c, _ in plan}
        for c in clusters:
            rows = [(k, v) for k, v in plan.items() if k[0] == c]
            deleted = sum(1 for _, v in rows if v[0] == "delete")
            freed = sum(v[2] for _, v in rows if v[0] == "delete")
            kept_fulls = sum(1 for k, v in rows if v[0] == "keep" and k[1].endswith("F"))
            assert got[(c, keep)] == (deleted, freed, kept_fulls)


def test_import_v1_manifests(spark, folder, tmp_path):
    docs = brute.legacy_documents(folder)
    expected = {}
    for e in brute.legacy_entries(folder):
        key = (e["cluster"], e["snapshot"], e["db"], e["table"], e["name"])
        expected[key] = (e["size"], e["bsize"], e["reference"], e["storage"], "ok")
    for (cluster, snapshot), doc in docs.items():
        if doc is None:
            expected[(cluster, snapshot, None, None, None)] = (None, None, None, None, "unreadable")
    got = {}
    for r in jobs.import_v1_manifests(spark, folder, repo=str(tmp_path / "repo")).collect():
        got[(r.cluster, r.snapshot, r.db, r.table, r.name)] = (r.size, r.bsize, r.reference, r.storage, r.state)
    assert got == expected
