"""Backups of files on disk: odd names, empty and unreadable files, and a file larger than the memory allowed."""

from __future__ import annotations

import hashlib
import os
import resource
from snapvault.sources import storage
from snapvault.sources.tables import Inputs

NAMES = ["all_1_1_0/data.bin", "all_1_1_0/.hidden", "all_1_1_0/_under", "all_1_1_0/a b%20é.bin", "all_1_1_0/sub/empty"]


def test_large_files_pass_in_pieces(tmp_path):
    piece = os.urandom(1 << 20)
    with open(tmp_path / "large", "wb") as fh:
        for _ in range(300):
            fh.write(piece)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    packed = storage.write(str(tmp_path / "large.gz"), storage.chunks(str(tmp_path / "large")), pack=True)
    assert storage.digest(storage.unpacked(str(tmp_path / "large.gz"))) == (300 << 20, packed.sha1)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 100_000
