"""Test that the permutation is a bijection and that shards are balanced, contiguous and independent of partitioning."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caselake.llm.numbering import permute
from caselake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_native_plan,
    to_multiset,
    documents,
    make_edge_case_documents,
)

ROWS = [
    *((n, f"text {n}") for n in range(300)),
    *[(7, "same")] * 150,
    *make_edge_case_documents(random.Random(0)),
]


def test_permutation_is_a_bijection_at_every_size(spark):
    sizes_df = spark.range(1, 200).union(spark.range(1023, 1027)).toDF("size")
    numbers_df = sizes_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    permuted_df = numbers_df.select(
        "size", permute(F.col("number"), F.col("size"), F.lit(3))
    )
    assert to_multiset(permuted_df) == to_multiset(numbers_df)


def test_shards_are_balanced_and_contiguous_and_preserve_all_rows(spark):
    docs = documents(spark, ROWS)
    sharded_df = assign_shards(docs.withColumn("slot", F.lit("stale")), 7)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_native_plan(sharded_df)
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(ROWS)
    assert to_multiset(sharded_df.select("slot", "shard")) == to_multiset(
        divmod(position, 7) for position in range(len(ROWS))
    )


def test_assignments_depend_only_on_rows_and_seed(spark):
    def get_assignments(docs, seed):
        return to_multiset(
            assign_shards(docs, seed=seed).select("doc_id", "text", "shard", "slot")
        )

    baseline = get_assignments(documents(spark, ROWS), 0)
    assert baseline == get_assignments(documents(spark, ROWS[::-1]).repartition(3), 0)
    assert len(baseline & get_assignments(documents(spark, ROWS), 1)) < len(ROWS) / 5


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS), 2), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(ROWS) // 2))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).collect() == []
