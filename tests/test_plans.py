"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from snapvault import jobs
from snapvault.operators import tables
from snapvault.operators.manifests import Repository
from snapvault.plans import backup
from snapvault.sources.tables import Inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [m.group(1) for m in re.finditer(r"FileScan parquet \[([^\]]*)\][^\n]*/" + table + r"\.parquet", plan)]


def test_filters_reach_the_entry_scan(spark, sf01):
    plan = physical(jobs.point_in_time_restore(spark, sf01))
    lines = [line for line in plan.split("\n") if "snapshot_entries.parquet" in line]
    assert lines and all("EqualTo(db,analytics)" in line for line in lines)


def test_backup_reads_file_contents_once(spark, sf01):
    repo = Repository(Inputs(spark, sf01))
    runs = backup.same_name_runs(repo.inputs.volume_files, "20260701_000000I")
    candidates = backup.files_to_back_up(repo.inputs.volume_files, repo.inputs.storage_volumes,
                                         repo.inputs.parts_catalog, runs)
    plan = physical(backup.plan_backup(candidates, repo.entries, repo.readable, runs))
    with_content = [s for s in scans(plan, "volume_files") if "content" in s]
    assert len(with_content) == 1


def shuffled_with_content(df) -> int:
    """How many shuffles of a plan carry a column named content."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(r"\) Exchange[^\n]*\nInput [^\n]*\bcontent#", text))


def test_file_contents_cross_one_shuffle_at_most(spark, sf01):
    repo = Repository(Inputs(spark, sf01))
    runs = backup.same_name_runs(repo.inputs.volume_files, "20260701_000000I")
    files = repo.inputs.volume_files
    candidates = backup.files_to_back_up(files, repo.inputs.storage_volumes, repo.inputs.parts_catalog, runs)
    spreading = shuffled_with_content(files)
    assert shuffled_with_content(candidates) <= spreading
    for job in (jobs.checksum_files, jobs.dedup_against_chain):
        assert shuffled_with_content(job(spark, sf01)) <= spreading


def test_digests_aggregate_partially_in_the_jvm(spark, sf01):
    visits = Inputs(spark, sf01).visits
    for df in (tables.fingerprint_partitions(visits), tables.table_digest(visits)):
        plan = physical(df)
        assert "partial_sum" in plan and "partial_count" in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_checksums_stay_in_the_jvm(spark, sf01):
    plan = physical(jobs.checksum_files(spark, sf01))
    assert "sha1" in plan and "EvalPython" not in plan
    assert all("content" in s for s in scans(plan, "volume_files"))
    assert not any("modified_at" in s for s in scans(plan, "volume_files"))
