"""Tests that gold is built from a silver table with many small files without caching the entire table."""

from caselake import Lake
from caselake.plans import gold
from caselake.plans.datasets import GOLD_DATASETS
from caselake.runtime import cached
from caselake.sources import table
from tests.support import (
    assert_same_rows,
    get_parquet_file_mtimes,
    silver_record,
    make_silver_df,
)


def test_caches_only_rows_from_small_files(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path), silver_layout=["statefip"])
    cases = [
        *map(silver_record, range(10_000)),
        *(silver_record(-n, statefip=n) for n in (2, 3, 4)),
    ]
    silver = lake.silver("training")
    cached_row_counts = []
    silver.overwrite(make_silver_df(spark, cases).drop("split"))
    monkeypatch.setattr(
        table, "MANY_FILES", len(get_parquet_file_mtimes(silver.path)) - 1
    )
    monkeypatch.setattr(
        gold, "cached", lambda df: cached_row_counts.append(df.count()) or cached(df)
    )

    gold.build_gold(lake, splits=["training"])
    assert cached_row_counts == [3]
    for name, dataset in GOLD_DATASETS.items():
        assert_same_rows(
            lake.load("gold", "training", name), dataset.build(silver.read())
        )
