"""Plain-Python reference computations over the tables, for queries without a SQL statement."""

from __future__ import annotations

import gzip
import json
import re
from collections import defaultdict, deque

import pyarrow.parquet as pq

VALID = re.compile(r"[0-9]{8}_[0-9]{6}[FDIP]")
WORDS = {"F": "full", "D": "diff", "I": "incr", "P": "part"}
ORDER = ["backup.json.gz", "backup.json.copy.gz", "backup.json"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def valid(name) -> bool:
    return isinstance(name, str) and VALID.fullmatch(name) is not None


def decode(content: bytes, gz: bool):
    try:
        data = gzip.decompress(content) if gz else content
        doc = json.loads(data.decode("utf-8"))
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def legacy_documents(folder: str) -> dict:
    """(cluster, snapshot) -> decoded document or None."""
    files = {}
    for r in rows(folder, "v1_manifests"):
        files[(r["cluster"], r["path"])] = r
    by_snapshot = defaultdict(dict)
    for (cluster, path), r in files.items():
        by_snapshot[(cluster, r["snapshot"])][path.rsplit("/", 1)[-1]] = r["content"]
    out = {}
    for key, named in by_snapshot.items():
        doc = None
        for fname in ORDER:
            if fname in named:
                doc = decode(named[fname], fname.endswith(".gz"))
                if doc is not None:
                    break
        known = any(f in named for f in ORDER)
        if known:
            out[key] = doc
    return out


def legacy_entries(folder: str) -> list[dict]:
    out = []
    for (cluster, snapshot), doc in legacy_documents(folder).items():
        if doc is None:
            continue
        for db, d in (doc.get("dbs") or {}).items():
            for table, t in ((d or {}).get("tables") or {}).items():
                for name, f in ((t or {}).get("files") or {}).items():
                    f = f or {}
                    out.append(dict(cluster=cluster, snapshot=snapshot, db=db, table=table, name=name,
                                    partition=None, storage=f.get("storage") or "default", size=f.get("size"),
                                    bsize=f.get("bsize"), sha1=(f.get("sha1") or None) and f.get("sha1").lower(),
                                    reference=f.get("reference") or None))
    return out


def entries(folder: str) -> list[dict]:
    seen = set()
    out = []
    for r in rows(folder, "snapshot_entries"):
        r = dict(r)
        r["storage"] = r["storage"] if r["storage"] is not None else "default"
        r["sha1"] = r["sha1"].lower() if r["sha1"] is not None else None
        key = tuple(sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def listing(folder: str) -> dict:
    out = {}
    for r in rows(folder, "repo_snapshots"):
        if valid(r["snapshot"]):
            out.setdefault((r["cluster"], r["snapshot"]), r)
    return out


def states(folder: str) -> dict:
    docs = legacy_documents(folder)
    out = {}
    for key, r in listing(folder).items():
        m = r["manifest"]
        if m == "parquet":
            out[key] = "ok" if r["committed"] else "partial"
        elif m in ("json.gz", "json"):
            out[key] = "ok" if docs.get(key) is not None else "unreadable"
        elif m is None:
            out[key] = "missing"
        else:
            out[key] = "unreadable"
    for cluster, _, ref in edges(folder):
        if (cluster, ref) not in out:
            out[(cluster, ref)] = "missing"
    return out


def edges(folder: str) -> set:
    out = set()
    for r in rows(folder, "snapshot_entries") + legacy_entries(folder):
        if valid(r["reference"]):
            out.add((r["cluster"], r["snapshot"], r["reference"]))
    return out


def shortest_paths(folder: str) -> dict:
    """(cluster, src) -> {dst: hops} by breadth-first search over references."""
    adj = defaultdict(set)
    for cluster, s, r in edges(folder):
        adj[(cluster, s)].add(r)
    out = {}
    for (cluster, src) in list(adj):
        dist = {}
        queue = deque([(n, 1) for n in adj[(cluster, src)]])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            for nxt in adj.get((cluster, node), ()):
                if nxt not in dist:
                    queue.append((nxt, d + 1))
        out[(cluster, src)] = dist
    return out
