"""Tests for the shared checkpoint directory and the physical plan properties that affect scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from caselake import extracts, runtime
from caselake.catalog import discover_queries
from caselake.plans.silver import transform_to_silver
from tests.support import CODEBOOK, get_executed_plan, record, records


def test_materialize_uses_shared_dir_and_temporary_tables_are_deleted(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert str(shared_dir) in runtime.materialize(spark.range(3)).inputFiles()[0]
    paths_before = set(shared_dir.iterdir())
    with runtime.temporary_table(spark.range(3)) as df:
        assert df.count() == 3
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_sets_default_checkpoint_dir_once():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert [
        runtime.get_shared_dir(session),
        runtime.get_shared_dir(session),
    ] == checkpoint_dirs * 2


def test_query_leaves_session_config_unchanged(spark, odd_data):
    session = spark.newSession()
    conf_before = session.conf.getAll
    discover_queries()["service_mix"](session, odd_data)
    assert (
        session.conf.getAll == conf_before
        and runtime.CODEGEN_FIELDS_SETTING not in conf_before
    )


def test_collect_config_rows_rejects_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="codebook"):
        runtime.collect_config_rows(spark.range(4), "codebook", limit=3)


def test_decoding_splitting_and_sampling_do_not_shuffle(spark, odd_data):
    assert "Exchange" not in get_executed_plan(
        transform_to_silver(extracts.case_records(spark, odd_data), CODEBOOK)
    )
    assert "Exchange" not in get_executed_plan(
        discover_queries()["stratified_sample"](spark, odd_data)
    )


def test_csv_lines_are_parsed_once_without_shuffle(spark, odd_data):
    plan = get_executed_plan(
        discover_queries()["csv_scan_by_header"](spark, odd_data).dropna(how="all")
    )
    assert plan.count("from_csv") == 1
    assert "hashpartitioning" not in plan


def test_partition_filter_is_pushed_down_to_scan(spark, lake):
    lake.bronze().overwrite(records(spark, [record(1), record(2, statefip=2)]))
    assert re.search(
        r"PartitionFilters: \[[^\]]*statefip",
        get_executed_plan(lake.load("bronze").filter("statefip = 2")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "except_rows",
        "demographic_cube",
        "service_use_rollup",
        "comorbidity_rules",
        "outcome_score_evaluation",
    ],
)
def test_report_uses_single_scan_without_joins(spark, odd_data, name):
    plan = get_executed_plan(discover_queries()[name](spark, odd_data))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "SinglePartition" not in plan
