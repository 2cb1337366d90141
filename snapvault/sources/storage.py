"""Files on any filesystem that pyarrow can open, read and written piece by piece.

Nothing here holds a whole file, so a file can be larger than a task's memory.  A file is written
under a temporary name next to its target and moved into place when it is complete: readers and
repeated tasks never see a part of it.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow import fs as pafs

CHUNK = 4 << 20


class DamagedArchive(Exception):
    """An archive that exists but cannot be decompressed to its end."""


class Content(NamedTuple):
    """Length and SHA-1 of a file's bytes, and the length it takes where it was written."""

    size: int
    sha1: str
    stored: int


def filesystem(uri: str):
    """The filesystem and path of a URI (local paths, ``file:``, HDFS or object stores)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def chunks(uri: str) -> Iterator[bytes]:
    """The bytes of a file."""
    fs, path = filesystem(uri)
    with fs.open_input_stream(path, compression=None) as source:
        while data := source.read(CHUNK):
            yield data


def unpacked(archive: str) -> Iterator[bytes]:
    """The bytes inside a gzip archive; raises FileNotFoundError or :class:`DamagedArchive`."""
    try:
        fs, path = filesystem(archive)
        with fs.open_input_stream(path, compression=None) as source, gzip.GzipFile(fileobj=source) as inside:
            while data := inside.read(CHUNK):
                yield data
    except FileNotFoundError:
        raise
    except (OSError, EOFError, zlib.error) as error:
        raise DamagedArchive(archive) from error


def digest(data: Iterable[bytes]) -> tuple[int, str]:
    """Length and SHA-1 of bytes that arrive in pieces."""
    size, sha1 = 0, hashlib.sha1()
    for piece in data:
        size += len(piece)
        sha1.update(piece)
    return size, sha1.hexdigest()


def write(uri: str, data: Iterable[bytes], pack: bool = False, expected: str | None = None) -> Content:
    """Write ``data`` to ``uri``, gzipped if ``pack``, in one pass that also takes its digest.

    With ``expected`` the file appears only if its SHA-1 is that one.
    """
    fs, path = filesystem(uri)
    folder, base = path.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    # Short enough for any filesystem, whatever the length of the file's own name.
    part = f"{folder}/.{uuid.uuid4().hex}.tmp"
    size, sha1 = 0, hashlib.sha1()
    try:
        with fs.open_output_stream(part, compression=None) as out:
            target = gzip.GzipFile(filename="", fileobj=out, mode="wb", mtime=0) if pack else out
            for piece in data:
                size += len(piece)
                sha1.update(piece)
                target.write(piece)
            if pack:
                target.close()
        stored = fs.get_file_info(part).size
        if expected is None or sha1.hexdigest() == expected:
            fs.move(part, path)
        else:
            fs.delete_file(part)
    except BaseException:
        if fs.get_file_info(part).type == pafs.FileType.File:
            fs.delete_file(part)
        raise
    return Content(size, sha1.hexdigest(), stored)


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def listed(uri: str) -> list[pafs.FileInfo]:
    """Files and folders directly in a folder; none where there is no such folder."""
    fs, path = filesystem(uri)
    return fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
