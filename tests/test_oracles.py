"""Every query with a reference SQL statement returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from snapvault import jobs
from snapvault.operators import chain, files, tables
from snapvault.plans import backup

NOW = "(" + jobs.DEFAULT_NOW_SQL + ")"


def test_diff_baseline_matches_duckdb(spark, sf01):
    assert_same(jobs.baseline_entries(spark, sf01, jobs.NEXT_DIFF), chain.baseline_entries_sql(jobs.NEXT_DIFF), sf01)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_backups_match_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.backup_full_files(spark, folder), backup.full_backup_sql(), folder)
    assert_same(jobs.backup_incremental_files(spark, folder), backup.chained_backup_sql(jobs.NEXT_INCR), folder)
    assert_same(jobs.backup_differential_files(spark, folder), backup.chained_backup_sql(jobs.NEXT_DIFF), folder)
    assert_same(jobs.backup_partition_files(spark, folder),
                backup.partition_backup_sql(jobs.PART_DB, jobs.PART_TABLE, jobs.PART_PATTERN), folder)
