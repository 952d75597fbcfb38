"""Tests for upserts, resubmissions and compaction of a persisted bronze table."""

from datetime import timedelta
from math import ceil

import pytest
from pyspark.sql import functions as F

from caselake.operators.validation import SchemaMismatchError
from caselake.plans.maintenance import (
    apply_revisions,
    compact,
    get_file_statistics,
    replace_deliveries,
)
from caselake.sources.table import Table
from tests.odd_rows import DST_GAP_TIMESTAMP, NULL_RECORD, make_revision
from tests.support import (
    assert_same_rows,
    get_parquet_file_mtimes,
    record,
    records,
    revisions,
)


@pytest.fixture
def bronze(spark, lake):
    table = lake.bronze()
    second_state_rows = [record(2, statefip=2), record(None, year=2019, statefip=2)]
    table.overwrite(
        records(
            spark,
            [record(1), record(1, age=2), *second_state_rows, record(3, statefip=3)],
        )
    )
    return table


def test_upsert_moves_case_between_partitions_without_rewriting_others(spark, bronze):
    changes = [
        make_revision(1, DST_GAP_TIMESTAMP, record(1, statefip=None)),
        make_revision(2, None, record(1, statefip=9)),
        make_revision(
            3, DST_GAP_TIMESTAMP, {**NULL_RECORD, "caseid": 2}, withdrawn=True
        ),
        make_revision(4, DST_GAP_TIMESTAMP, record(None, statefip=3)),
    ]
    unaffected_files = get_parquet_file_mtimes(f"{bronze.path}/statefip=3")
    for _ in range(2):
        apply_revisions(bronze, revisions(spark, changes))
        expected = [
            record(1, statefip=None),
            record(3, statefip=3),
            record(None, year=2019, statefip=2),
        ]
        assert_same_rows(
            spark.read.parquet(bronze.path).select(*bronze.schema.names), expected
        )
    assert get_parquet_file_mtimes(f"{bronze.path}/statefip=3") == unaffected_files


def test_upsert_rewrites_only_the_file_containing_the_case(spark, bronze):
    bronze.append(records(spark, [record(20), record(21)]))
    unaffected_files = get_parquet_file_mtimes(bronze.path)
    bronze.append(records(spark, [record(10), record(11)]))
    files_before = get_parquet_file_mtimes(bronze.path)
    revisions_df = revisions(
        spark, [make_revision(1, DST_GAP_TIMESTAMP, record(10, age=9))]
    )
    apply_revisions(bronze, revisions_df)
    files_after = get_parquet_file_mtimes(bronze.path)
    assert files_before.items() & files_after.items() == unaffected_files.items()
    assert_same_rows(
        bronze.read().filter("caseid >= 10"),
        [record(10, age=9), record(11), record(20), record(21)],
    )
    apply_revisions(bronze, revisions_df)
    assert get_parquet_file_mtimes(bronze.path) == files_after


@pytest.mark.parametrize("order", [1, -1], ids=["oldest first", "newest first"])
def test_upsert_result_is_independent_of_batch_order(spark, bronze, order):
    later_timestamp = DST_GAP_TIMESTAMP + timedelta(days=60)
    older_batch = [
        make_revision(7, DST_GAP_TIMESTAMP, record(1, age=5)),
        make_revision(8, None, record(2)),
        make_revision(1, None, record(3, age=4)),
    ]
    newer_batch = [
        make_revision(2, later_timestamp, record(1, age=6)),
        make_revision(3, later_timestamp, {**NULL_RECORD, "caseid": 2}, withdrawn=True),
        make_revision(4, None, record(3, age=7)),
    ]
    for batch in [older_batch, newer_batch][::order]:
        apply_revisions(bronze, revisions(spark, batch))
    assert_same_rows(
        bronze.read().dropna(subset="caseid"), [record(1, age=6), record(3, age=7)]
    )


def test_revisions_can_be_reapplied_after_overwrite(spark, bronze):
    revisions_df = revisions(
        spark, [make_revision(1, DST_GAP_TIMESTAMP, record(1, age=9))]
    )
    apply_revisions(bronze, revisions_df)
    bronze.overwrite(records(spark, [record(1)]))
    apply_revisions(bronze, revisions_df)
    assert_same_rows(bronze.read(), [record(1, age=9)])


def test_delivery_replaces_only_matching_state_years(spark, bronze):
    delivery_df = records(
        spark,
        [record(7, statefip=2)] * 2 + [record(8, year=None), record(9, statefip=4)],
    )
    unaffected_files = get_parquet_file_mtimes(f"{bronze.path}/statefip=1")
    for _ in range(2):
        assert_same_rows(
            replace_deliveries(bronze, delivery_df), [(2020, 2), (2020, 4)]
        )
        assert_same_rows(
            bronze.read().select("caseid"), [(1,), (1,), (3,), (7,), (9,), (None,)]
        )
    assert get_parquet_file_mtimes(f"{bronze.path}/statefip=1") == unaffected_files
    with pytest.raises(SchemaMismatchError, match="remark is extra"):
        replace_deliveries(bronze, delivery_df.withColumn("remark", F.lit("")))


def test_new_year_is_appended_without_rewriting_state_partition(spark, bronze):
    files_before = get_parquet_file_mtimes(bronze.path)
    replace_deliveries(bronze, records(spark, [record(7, year=2021)]))
    assert files_before.items() < get_parquet_file_mtimes(bronze.path).items()


def test_interrupted_upsert_loses_no_data_and_can_be_retried(
    spark, bronze, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    revisions_df = revisions(
        spark, [make_revision(1, DST_GAP_TIMESTAMP, record(2, statefip=3))]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite_files", raise_interrupted)
        apply_revisions(bronze, revisions_df)
    assert bronze.read().filter("caseid = 2 AND statefip = 2").count() == 1
    apply_revisions(bronze, revisions_df)
    assert_same_rows(
        bronze.read().filter("caseid IN (2, 3)"),
        [record(2, statefip=3), record(3, statefip=3)],
    )


def test_compaction_limits_file_size_and_count_and_preserves_rows(spark, lake):
    table = lake.bronze()
    large_partition_rows = [record(n) for n in range(330)] + [record(0)] * 120
    small_file_rows = [record(n, statefip=None) for n in range(3)]
    table.overwrite(records(spark, [*large_partition_rows, record(1, statefip=2)]))
    for row in small_file_rows:
        table.append(records(spark, [row]))

    assert compact(table, max_rows_per_file=100) == 2
    assert_same_rows(
        table.read(), [*large_partition_rows, *small_file_rows, record(1, statefip=2)]
    )
    for partition in get_file_statistics(table).collect():
        assert partition.largest_file <= 100
        assert partition.file_count <= ceil(partition.row_count / 50)
    assert compact(table, max_rows_per_file=100) == 0
