"""Streams process arriving files exactly once and survive a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_same
from snapvault.operators import files, transfers
from snapvault.streaming import transfer_status, volume_checksums


def split(spark, source, folder, name, pieces, key):
    """Write ``source`` as ``pieces`` Parquet files named <name>-<i>.parquet, split on a hash of ``key``."""
    df = spark.read.parquet(source)
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces):
        part = df.where(F.abs(F.hash(*key)) % pieces == i)
        tmp = os.path.join(folder, f".{name}-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        data = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, data), os.path.join(folder, f"{name}-{i}.parquet"))


def arrive(src_folder, dst_folder, names):
    os.makedirs(dst_folder, exist_ok=True)
    for n in names:
        with open(os.path.join(src_folder, n), "rb") as a, open(os.path.join(dst_folder, n), "wb") as b:
            b.write(a.read())


def test_volume_checksums_restart(spark, sf01, tmp_path):
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    split(spark, f"{sf01}/volume_files.parquet", staged, "volume_files", 3, ["cluster", "path"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrive(staged, landing, ["volume_files-0.parquet"])
    volume_checksums.run_to_end(spark, landing, out, ckpt, files_per_batch=1)
    arrive(staged, landing, ["volume_files-1.parquet", "volume_files-2.parquet"])
    # The first piece arrives a second time under another name.
    with open(os.path.join(staged, "volume_files-0.parquet"), "rb") as a, open(os.path.join(landing, "volume_files-9.parquet"), "wb") as b:
        b.write(a.read())
    result = volume_checksums.run_to_end(spark, landing, out, ckpt, files_per_batch=1)
    assert_same(result, files.CHECKSUM_FILES_SQL, sf01)


def test_transfer_status_restart(spark, sf01, tmp_path):
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    split(spark, f"{sf01}/transfer_log.parquet", staged, "transfer_log", 3, ["logged_at", "name"])
    store, status, ckpt = str(tmp_path / "store"), str(tmp_path / "status"), str(tmp_path / "ckpt")
    arrive(staged, landing, ["transfer_log-2.parquet"])
    transfer_status.run_to_end(spark, landing, store, status, ckpt, files_per_batch=1)
    arrive(staged, landing, ["transfer_log-0.parquet", "transfer_log-1.parquet"])
    with open(os.path.join(staged, "transfer_log-1.parquet"), "rb") as a, open(os.path.join(landing, "transfer_log-7.parquet"), "wb") as b:
        b.write(a.read())
    result = transfer_status.run_to_end(spark, landing, store, status, ckpt, files_per_batch=1)
    assert_same(result, transfers.RUN_STATUS_MASK_SQL, sf01)
