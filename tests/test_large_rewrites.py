"""Tests that large partitions are rewritten in a single write and that an interrupted rewrite loses no data."""

import pytest
from pyspark.sql import functions as F

from caselake import files
from caselake.sources.table import FILE, Table, store
from tests.support import get_parquet_file_mtimes

LARGE_PARTITION_LABEL = "a/b, é=% "


def _compute_checksum(df) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash("label", "id", "noise"))).first())


def _delete_even_ids(table: Table) -> None:
    table.rewrite_files(
        table.read_with_files().filter("id >= 0").select(FILE),
        lambda df: df.filter("id % 2 = 1"),
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table with one small and two large partitions. The row with a negative id is in a separate file."""
    label = F.when(F.col("id").between(0, 9), "small").when(
        F.col("id") < 40_000, LARGE_PARTITION_LABEL
    )
    df = spark.range(-2, 80_000).select(
        label.alias("label"), "id", F.xxhash64("id").alias("noise")
    )
    table = store(df.filter("id >= 0"), str(tmp_path / "table"), "label")
    table.append(df.filter("id = -2"))
    return table


def test_only_small_partitions_are_written_twice(spark, table, monkeypatch):
    expected = _compute_checksum(table.read().filter("id % 2 = 1 OR id < 0"))
    files_before = get_parquet_file_mtimes(table.path)
    staged_row_counts = []
    original_publish = Table._publish

    def publish_spy(self, pending, *args):
        staged_row_counts.append(
            spark.read.parquet(f"{self.path}/{pending['staged']}/rows").count()
        )
        original_publish(self, pending, *args)

    monkeypatch.setattr(Table, "_publish", publish_spy)
    _delete_even_ids(table)
    assert staged_row_counts == [5]
    assert _compute_checksum(spark.read.parquet(table.path)) == expected
    assert len(files_before.items() & get_parquet_file_mtimes(table.path).items()) == 1


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 3])
def test_interruption_while_moving_staged_files_loses_no_data(
    spark, table, monkeypatch, moves_before_the_stop
):
    expected = _compute_checksum(table.read().filter("id % 2 = 1 OR id < 0"))
    original_move = files.move
    remaining_moves = iter(range(moves_before_the_stop))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        _delete_even_ids(table)
    assert _compute_checksum(table.read()) == expected
    table.finish_pending()
    assert _compute_checksum(spark.read.parquet(table.path)) == expected
