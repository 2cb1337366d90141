"""Longest chains of references against a plain search, and compacted entries with odd keys."""

from __future__ import annotations

import os
import random

from builders import entry, listed, write_tables
from pyspark.sql import functions as F

from oracle import assert_same
from snapvault import jobs
from snapvault.sources import compacted


def test_longest_chains(spark, tmp_path):
    draw = random.Random(6)
    names = [f"202601{d:02d}_000000{draw.choice('FDI')}" for d in range(1, 13)]
    rows, refs = [], {}
    for cluster in ("c1", "c2"):
        for i, name in enumerate(names):
            for older in draw.sample(names[:i], min(i, draw.choice([0, 1, 2]))):
                refs.setdefault((cluster, name), []).append(older)
                rows += [entry(cluster, name, f"f{older}", "aa", older)] * 2
            rows.append(entry(cluster, name, "own", "ab"))
    rows += [entry("c1", names[-1], "bad", "ac", "latest"), entry("c3", names[0], "own", "ad"), entry("c3", names[0], "gone", "ad", "20250101_000000F")]
    listing = [listed(c, n, committed=n != names[3]) for c in ("c1", "c2") for n in names] + [listed("c3", names[0]), listed("c4", names[0]), listed("c4", names[1])]
    folder = write_tables(spark, str(tmp_path / "t"), repo_snapshots=listing, snapshot_entries=rows)

    def best(cluster, name):
        if name == names[3] and cluster != "c4":
            return [name]
        return max(([name, *best(cluster, r)] for r in refs.get((cluster, name), [])), key=lambda c: (len(c), c), default=[name])

    out = {r.cluster: r for r in jobs.chain_depth_report(spark, folder).collect()}
    assert set(out) == {"c1", "c2", "c3", "c4"}
    for cluster in ("c1", "c2"):
        chain = max((best(cluster, n) for n in names if n != names[3]), key=lambda c: (len(c), c))
        holders = {n: len(set(refs.get((cluster, n), []))) + 1 for n in names if n != names[3]}
        most = max(holders.values())
        assert (out[cluster].steps, out[cluster].chain) == (len(chain) - 1, chain)
        assert (out[cluster].max_holders, out[cluster].widest) == (most, sorted(n for n, h in holders.items() if h == most))
    assert out["c3"].chain == [names[0], "20250101_000000F"] and out["c3"].max_holders == 2
    assert out["c4"].chain == [names[1]] and (out["c4"].steps, out["c4"].max_holders, out["c4"].widest) == (0, 0, names[:2])


def test_compacted_entries(spark, tmp_path, odd):
    path = str(tmp_path / "compacted")
    assert_same(jobs.compact_manifests(spark, odd, path), compacted.COMPACT_MANIFESTS_SQL, odd)
    keys = ["007", "7", "", "a/b", "é ="]
    rows = [entry(c, s, "f", "AB", None, storage=v) for c in keys for s in keys for v in (None, "default")]
    folder = write_tables(spark, str(tmp_path / "t"), snapshot_entries=rows)
    for _ in range(2):
        out = jobs.compact_manifests(spark, folder, path)
        assert sorted((r.cluster, r.snapshot, r.storage, r.sha1) for r in out.collect()) == sorted((c, s, "default", "ab") for c in keys for s in keys)
    one = compacted.read_entries(spark, path, cluster="a/b", snapshot="")
    assert [(r.cluster, r.snapshot) for r in one.collect()] == [("a/b", "")]
    read = {os.path.dirname(f.file) for f in one.select(F.input_file_name().alias("file")).distinct().collect()}
    assert len(read) == 1 and "PartitionFilters: [isnotnull(_cluster" in one._jdf.queryExecution().toString()
    compacted.write_entries(out, str(tmp_path / "again"))
    assert compacted.read_entries(spark, str(tmp_path / "again")).exceptAll(out).count() == 0


def test_repeats_are_removed_after_rows_are_dealt_out(spark, capsys):
    from snapvault.operators.manifests import without_repeats

    row = ("c", "s", "d", "t", "n", 1)
    rows = without_repeats(spark.createDataFrame([row, row, (*row[:5], None)], "cluster string, snapshot string, db string, table string, name string, size long"))
    capsys.readouterr()
    rows.explain()
    above, below = capsys.readouterr().out.split("Exchange")
    assert "HashAggregate" in above and "HashAggregate" not in below
    assert sorted(r.size or 0 for r in rows.select("size").collect()) == [0, 1]
