"""File-mode operators: find frozen table files, checksum them, archive and extract them.

Paths are split with regular expressions in the JVM; SHA-1 and byte lengths of
contents held in a table use Spark's built-in ``sha1`` and ``octet_length``.  Files on
disk, and all archives, are read and written piece by piece inside ``mapInArrow`` tasks.
"""

from __future__ import annotations

import gzip

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapvault.functions.text import percent_decode
from snapvault.session import bounded_broadcast
from snapvault.sources import storage

# <n>/store/<3 chars>/<uuid>/<rest> or <n>/data/<db_dir>/<table_dir>/<rest>, rest having two or more segments.
SHADOW_PATTERN = r"^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$"


def volume_roots(storage_volumes: DataFrame) -> DataFrame:
    """Volume name to its root folder without a trailing '/'."""
    return storage_volumes.select(
        "storage", F.regexp_replace("root", "/+$", "").alias("root")
    )


def uuid_tables(parts_catalog: DataFrame) -> DataFrame:
    """(cluster, uuid segment) to (db, table) from catalog part paths, one row per path segment."""
    segs = parts_catalog.where(F.col("path").isNotNull()).select(
        "cluster", "db", "table", F.explode(F.split("path", "/")).alias("segment")
    )
    return segs.where(F.col("segment") != "").distinct()


def _resolve(files: DataFrame, roots: DataFrame, tables: DataFrame, cols: list[str]) -> DataFrame:
    """Locate files under their volume's shadow folder and name their database and table."""
    located = files.join(roots, "storage").where(
        F.col("path").startswith(F.concat(F.col("root"), F.lit("/shadow/")))
    ).select(*cols, F.expr("substring(path, length(root) + 9)").alias("rest")).where(F.col("rest").rlike(SHADOW_PATTERN))
    parts = F.split("rest", "/", 5)
    parsed = located.select(
        *cols,
        F.get(parts, 0).try_cast("long").alias("increment"), F.get(parts, 1).alias("layout"),
        F.get(parts, 2).alias("first"), F.get(parts, 3).alias("second"), F.get(parts, 4).alias("name"),
    # Files in the other layout have no uuid; a key of their own keeps them from meeting in one task.
    ).withColumn("uuid", F.when(F.col("layout") == "store", F.col("second")).otherwise(F.col("path")))
    return parsed.join(tables, ["cluster", "uuid"], "left").select(
        *cols, "name", "increment",
        F.when(F.col("layout") == "data", percent_decode(F.col("first"))).otherwise(F.col("uuid_db")).alias("db"),
        F.when(F.col("layout") == "data", percent_decode(F.col("second"))).otherwise(F.col("uuid_table")).alias("table"),
    ).where(F.col("db").isNotNull())


def scan_files(volume_files: DataFrame, storage_volumes: DataFrame, parts_catalog: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Every frozen table file on a known volume, from the newest freeze of each table.

    Returns cluster, path, storage, db, table, name, increment, size and the columns in ``keep``.
    Paths are checked with one regular expression and cut with one ``split``: both layouts
    have four segments (number, store or data, two folder names) before the file's name.
    Store-layout files find their table through a left join on the folder's UUID, so all
    files flow through one branch.  File contents take no part in any of this.
    """
    roots = bounded_broadcast(volume_roots(storage_volumes))
    tables = uuid_tables(parts_catalog).select(
        "cluster", F.col("segment").alias("uuid"), F.col("db").alias("uuid_db"), F.col("table").alias("uuid_table")
    )
    meta = ["cluster", "path", "storage", "size"]
    cols = [*meta, *keep]
    resolved = _resolve(volume_files.select(*cols).distinct(), roots, tables, cols)
    newest = _resolve(volume_files.select(*meta).distinct(), roots, tables, meta).groupBy("cluster", "db", "table").agg(
        F.max("increment").alias("increment")
    )
    return resolved.join(newest, ["cluster", "db", "table", "increment"], "left_semi").select(
        "cluster", "path", "storage", "db", "table", "name", "increment", F.col("size").cast("long").alias("size"), *keep
    )


def _digest_batches(batches):
    for batch in batches:
        seen = []
        for location in batch.column("location").to_pylist():
            try:
                seen.append(storage.digest(storage.chunks(location)))
            except OSError:
                seen.append((None, None))
        sizes, digests = zip(*seen, strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                         [*batch.schema.names, "content_size", "content_sha1"])


def with_digests(files: DataFrame) -> DataFrame:
    """Replace ``content`` by its length and SHA-1, or add those of the file at ``location``; null if unreadable."""
    if "content" in files.columns:
        return files.select(*[c for c in files.columns if c != "content"], F.octet_length("content").cast("long").alias("content_size"),
                            F.sha1("content").alias("content_sha1"))
    return files.mapInArrow(_digest_batches, f"{_ddl(files)}, `content_size` bigint, `content_sha1` string")


def _ddl(df: DataFrame, *without: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in without)


def checksum_files(volume_files: DataFrame) -> DataFrame:
    """Byte length and SHA-1 of every file's content; unreadable files have nulls.

    Contents are hashed where they are read; only their digests are compared to drop repeated rows.
    """
    return with_digests(volume_files.select("cluster", "path", "content")).distinct().select(
        "cluster", "path", F.col("content_size").alias("size"), F.col("content_sha1").alias("sha1"),
        F.col("content_sha1").isNotNull().alias("readable"))


CHECKSUM_FILES_SQL = """
SELECT DISTINCT ON (cluster, path) cluster, path, octet_length(content)::BIGINT AS size,
       sha1(content) AS sha1, content IS NOT NULL AS readable
FROM volume_files
"""


def archived_digest(archive: str) -> tuple[str, int | None, str | None]:
    """The state of an archive ('read', 'damaged' or 'missing'), and length and SHA-1 of the bytes inside a readable one."""
    try:
        return "read", *storage.digest(storage.unpacked(archive))
    except FileNotFoundError:
        return "missing", None, None
    except storage.DamagedArchive:
        return "damaged", None, None


def _archive_one(data, target: str, kept_sha1: str | None) -> tuple[int | None, str | None, int | None, str]:
    if kept_sha1 is not None:
        state, size, sha1 = archived_digest(target)
        if sha1 == kept_sha1:
            fs, path = storage.filesystem(target)
            return size, sha1, fs.get_file_info(path).size, "ok"
    try:
        return *storage.write(target, data, pack=True), "ok"
    except FileNotFoundError:
        return None, None, None, "failed"


def _archive_batches(batches, keep_matching: bool):
    for batch in batches:
        held = "content" in batch.schema.names
        sources = batch.column("content" if held else "location")
        digests = batch.column("content_sha1").to_pylist() if keep_matching else [None] * batch.num_rows
        done = []
        for source, target, sha1 in zip(sources, batch.column("target").to_pylist(), digests, strict=True):
            source = source.as_py()
            if source is None:
                done.append((None, None, None, "failed"))
            else:
                done.append(_archive_one([source] if held else readable_chunks(source), target, sha1))
        columns = list(zip(*done, strict=True)) if done else [()] * 4
        types = (pa.int64(), pa.string(), pa.int64(), pa.string())
        rest = [n for n in batch.schema.names if n != "content"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in rest], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            [*rest, "stored_size", "stored_sha1", "bsize", "outcome"])


def readable_chunks(location: str):
    """The bytes of a source file; a file that cannot be read counts as absent."""
    try:
        yield from storage.chunks(location)
    except OSError as error:
        raise FileNotFoundError(location) from error


def write_archives(files: DataFrame, keep_matching: bool = False) -> DataFrame:
    """Gzip ``content``, or the file at ``location``, to ``target``; other columns pass through.

    Adds length and SHA-1 of what was archived (``stored_size``, ``stored_sha1``), ``bsize`` (the
    archive's length once complete) and ``outcome``: 'ok', or 'failed' when the file cannot be
    read.  One pass hashes and compresses a file.  A rerun or a retried task replaces an archive
    whole and never exposes a part of it.  With ``keep_matching`` an archive already present that
    holds bytes with the SHA-1 ``content_sha1`` is kept as it is.
    """
    schema = f"{_ddl(files, 'content')}, `stored_size` bigint, `stored_sha1` string, `bsize` bigint, `outcome` string"
    return files.mapInArrow(lambda it: _archive_batches(it, keep_matching), schema)


def extract_one(archive: str, target: str, expected_sha1: str | None) -> tuple[str, int | None, str | None]:
    """Gunzip ``archive`` to ``target``; return the archive's state and the extracted size and SHA-1.

    A target already holding bytes with the expected SHA-1 is kept as it is, so a resumed
    extraction redoes only files that are absent or were left partial.
    """
    if expected_sha1 is not None:
        try:
            size, sha1 = storage.digest(storage.chunks(target))
            if sha1 == expected_sha1:
                return "read", size, sha1
        except OSError:
            pass
    try:
        written = storage.write(target, storage.unpacked(archive))
        return "read", written.size, written.sha1
    except FileNotFoundError:
        return "missing", None, None
    except storage.DamagedArchive:
        return "damaged", None, None


def attach_file(source: str, target: str, sha1: str) -> bool:
    """Put the bytes of ``source`` at ``target`` if they have the digest; true if the target then has them."""
    try:
        if storage.digest(storage.chunks(target))[1] == sha1:
            return True
    except OSError:
        pass
    try:
        return storage.write(target, readable_chunks(source), expected=sha1).sha1 == sha1
    except FileNotFoundError:
        return False


def write_if_absent(target: str, text: str) -> None:
    """Write ``text`` to ``target`` unless a file is there."""
    if not storage.exists(target):
        storage.write(target, [text.encode()])


def _document_batches(batches, repo: str, names: list[str]):
    for batch in batches:
        clusters = batch.column("cluster").to_pylist()
        snapshots = batch.column("snapshot").to_pylist()
        documents = batch.column("document").to_pylist()
        written = []
        for cluster, snapshot, document in zip(clusters, snapshots, documents):
            if document is None:
                written.append(0)
                continue
            packed = gzip.compress(document.encode("utf-8"), mtime=0)
            for name in names:
                storage.write(f"{repo.rstrip('/')}/{cluster}/{snapshot}/{name}", [packed])
            written.append(len(names))
        yield pa.RecordBatch.from_pydict(
            {"cluster": clusters, "snapshot": snapshots, "files": written},
            schema=pa.schema([("cluster", pa.string()), ("snapshot", pa.string()), ("files", pa.int64())]),
        )


def write_documents(documents: DataFrame, repo: str, names: list[str]) -> DataFrame:
    """Gzip each (cluster, snapshot, document) into repo/cluster/snapshot/<name> for every name."""
    return documents.select("cluster", "snapshot", "document").mapInArrow(
        lambda it: _document_batches(it, repo, names), "cluster string, snapshot string, files bigint"
    )


# Reference query: frozen table files of the newest freeze (DuckDB dialect).
SCANNED_FILES_SQL = r"""
v AS (SELECT storage, regexp_replace(root, '/+$', '') AS root FROM storage_volumes),
vf AS (SELECT DISTINCT ON (cluster, path) * FROM volume_files),
lf AS (SELECT vf.cluster, vf.path, vf.storage, vf.size, vf.content, substr(vf.path, length(v.root) + 9) AS rest
       FROM vf JOIN v USING (storage) WHERE starts_with(vf.path, v.root || '/shadow/')),
pf AS (SELECT *,
         regexp_extract(rest, '^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$', 1) AS n,
         regexp_extract(rest, '^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$', 3) AS uuid,
         regexp_extract(rest, '^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$', 4) AS db_dir,
         regexp_extract(rest, '^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$', 5) AS table_dir,
         regexp_extract(rest, '^([0-9]+)/(?:store/([^/]{3})/([^/]+)|data/([^/]+)/([^/]+))/([^/]+(?:/[^/]+)+)$', 6) AS name
       FROM lf),
seg AS (SELECT DISTINCT cluster, db, "table", s AS seg
        FROM (SELECT cluster, db, "table", unnest(string_split(path, '/')) AS s FROM parts_catalog WHERE path IS NOT NULL)
        WHERE s <> ''),
found AS (
  SELECT pf.cluster, pf.path, pf.storage, seg.db, seg."table", pf.name, pf.n::BIGINT AS increment, pf.size, pf.content
  FROM pf JOIN seg ON pf.cluster = seg.cluster AND pf.uuid = seg.seg WHERE pf.n <> '' AND pf.uuid <> ''
  UNION ALL
  SELECT cluster, path, storage, coalesce(url_decode(db_dir), db_dir), coalesce(url_decode(table_dir), table_dir),
         name, n::BIGINT, size, content FROM pf WHERE n <> '' AND uuid = ''),
scanned AS (SELECT * FROM found WHERE (cluster, db, "table", increment) IN
            (SELECT cluster, db, "table", max(increment) FROM found GROUP BY ALL))
"""

SCAN_FILES_SQL = "WITH " + SCANNED_FILES_SQL + """
SELECT cluster, path, storage, db, "table", name, increment, size FROM scanned
"""

