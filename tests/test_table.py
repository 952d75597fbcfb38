"""Tests for Table: read/write round trips and recovery from failed or interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caselake import files
from caselake.operators.validation import SchemaMismatchError
from caselake.runtime import literal_table
from caselake.sources.table import FILE, IncompleteTableError, Table, store
from tests.support import assert_same_rows, get_parquet_file_mtimes

ROWS = [
    ("a/b, c ", 1),
    ("007", 2),
    (None, 3),
    ("x=y%", 4),
    ("x=y%", 5),
    ("007", 6),
    ("007", 7),
    (None, 8),
]


@pytest.fixture
def rows(spark):
    return literal_table(spark, ROWS, "label string, id int")


@pytest.fixture
def table(rows, tmp_path) -> Table:
    return store(rows, str(tmp_path / "table"), "label")


@pytest.mark.parametrize(
    ("partition_by", "layout"),
    [("id", ("id",)), (["label"], ("label",)), ([], ()), (None, ("label",))],
)
def test_round_trip_preserves_values_types_and_column_order(
    rows, tmp_path, partition_by, layout
):
    table = store(rows, str(tmp_path), partition_by)
    assert table.stored_layout() == layout
    assert table.read().dtypes == rows.dtypes
    assert_same_rows(table.read(), ROWS)
    assert (
        pq.read_metadata(max(get_parquet_file_mtimes(tmp_path)))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, rows
):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.overwrite(rows.limit(0))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert table.read().count() == 0


def test_schema_mismatch_leaves_table_unchanged(table, rows):
    mtimes_before = get_parquet_file_mtimes(table.path)
    for write in (table.overwrite, table.append):
        with pytest.raises(SchemaMismatchError, match="id is long"):
            write(rows.withColumn("id", F.col("id").cast("long")))
    assert get_parquet_file_mtimes(table.path) == mtimes_before


def test_failed_overwrite_is_detected_as_incomplete(table, rows):
    table.overwrite(rows, stamp="first")
    assert table.is_built_from("first") and not table.is_built_from("second")
    failing_df = table.spark.range(3).selectExpr(
        "string(raise_error('disk full')) AS label", "1 AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        Table(table.spark, table.path, table.schema).overwrite(
            failing_df, stamp="first"
        )
    assert not table.is_built_from("first")
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError):
        table.append(rows)


def test_append_uses_existing_partitioning_and_invalidates_build_stamp(table, rows):
    table.overwrite(rows, stamp="first")
    mtimes_before = get_parquet_file_mtimes(table.path)
    Table(table.spark, table.path, table.schema, ("id",)).append(rows)
    assert_same_rows(table.read(), ROWS * 2)
    assert mtimes_before.items() <= get_parquet_file_mtimes(table.path).items()
    assert not table.is_built_from("first")


def test_append_does_not_commit_orphaned_files_from_killed_write(table, rows):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202201010000_0001_m_000000"
    rows.select("id").write.parquet(f"{orphaned_task_dir}/label=007")
    table.append(rows.limit(0))
    assert_same_rows(table.read(), ROWS)


def _files(table: Table, condition: str):
    return table.read_with_files().filter(condition).select(FILE)


def test_rewrite_can_empty_partitions_and_leaves_others_unchanged(spark, table):
    untouched_mtimes = get_parquet_file_mtimes(f"{table.path}/label=007")
    table.rewrite_files(
        _files(table, "NOT label <=> '007'"), lambda df: df.filter("id = 5")
    )
    assert_same_rows(
        spark.read.parquet(table.path).select("id"), [(2,), (5,), (6,), (7,)]
    )
    assert get_parquet_file_mtimes(f"{table.path}/label=007") == untouched_mtimes
    assert not list(Path(table.path).glob("_staged*"))


def test_rewrite_rejects_rows_that_would_overwrite_another_partition(table):
    with pytest.raises(ValueError, match="007"):
        table.rewrite_files(
            _files(table, "label IS NULL"),
            lambda df: df.withColumn("label", F.lit("007")),
        )
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize(
    "moves_before_the_stop",
    [1, 5],
    ids=["while setting files aside", "while moving them back"],
)
def test_interrupted_rewrite_preserves_other_files_in_partition(
    spark, table, rows, monkeypatch, moves_before_the_stop
):
    initial_mtimes = get_parquet_file_mtimes(table.path)
    original_move = files.move
    allowed_moves = iter(range(moves_before_the_stop))
    table.append(rows.withColumn("id", F.col("id") + 10))
    appended_files = (
        get_parquet_file_mtimes(table.path).items() - initial_mtimes.items()
    )

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        table.rewrite_files(_files(table, "id < 10"), lambda df: df.filter("id > 4"))
    expected = [*ROWS[4:], *((label, row_id + 10) for label, row_id in ROWS)]
    assert_same_rows(table.read(), expected)

    table.finish_pending()
    assert_same_rows(
        spark.read.schema(table.schema).parquet(table.path).select("label", "id"),
        expected,
    )
    assert (
        len(appended_files) == 4
        and appended_files <= get_parquet_file_mtimes(table.path).items()
    )


def test_rows_are_sorted_within_partitions(spark, table, rows):
    Table(spark, table.path, table.schema, ("label",), ("id",)).overwrite(
        rows.withColumn("id", -F.col("id"))
    )
    (file_path,) = get_parquet_file_mtimes(f"{table.path}/label=007")
    assert pq.ParquetFile(file_path).read()["id"].to_pylist() == [-7, -6, -2]


def test_rewrite_interrupted_after_partition_is_cleared_loses_no_data(
    spark, table, rows, monkeypatch
):
    def clear_partition_and_fail(*_):
        rows.select("id").limit(0).write.mode("overwrite").parquet(
            f"{table.path}/label=007"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", clear_partition_and_fail)
        table.rewrite_files(_files(table, "id = 6"), lambda df: df.filter("id <> 6"))
    expected = [row for row in ROWS if row[1] != 6]
    assert_same_rows(table.read(), expected)

    table.append(rows.filter("id = 1"))
    assert_same_rows(
        spark.read.schema(table.schema).parquet(table.path).select("label", "id"),
        expected + ROWS[:1],
    )
