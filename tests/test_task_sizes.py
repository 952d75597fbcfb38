"""Tests that layer builds read the upstream layer in small input partitions without requiring session tuning."""

import pytest

from caselake import Lake, runtime
from caselake.plans.gold import build_gold
from caselake.plans.silver import build_silver
from caselake.sources import table
from tests.support import CODEBOOK, record, records

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def by_state(spark, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path), silver_layout=["statefip"])
    lake.bronze().overwrite(
        records(spark, [record(n, statefip=n % 2) for n in range(100)])
    )
    return lake


@pytest.fixture
def scans(monkeypatch) -> list[tuple[int, int]]:
    """Set maxPartitionBytes below one file's size and record (task count, file count) for each scan feeding a write."""
    scan_stats = []
    original_writer = table._gathering_writer

    def spy_writer(df, *args):
        scan_stats.append((df.rdd.getNumPartitions(), len(df.inputFiles())))
        return original_writer(df, *args)

    monkeypatch.setitem(runtime.RECORD_JOB_SETTINGS, MAX_PARTITION_BYTES_KEY, "4k")
    monkeypatch.setattr(table, "_gathering_writer", spy_writer)
    return scan_stats


def test_silver_build_limits_input_partition_size_unless_session_overrides(
    spark, by_state, scans
):
    build_silver(by_state, CODEBOOK)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    with runtime.session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        build_silver(by_state, CODEBOOK)
    assert [num_tasks > num_files for num_tasks, num_files in scans] == [True, False]


def test_gold_build_limits_input_partition_size(by_state, scans):
    build_silver(by_state, CODEBOOK)
    scans.clear()
    build_gold(by_state)
    assert [num_tasks > num_files for num_tasks, num_files in scans] == [True] * 12
