"""Test the salted join against an unsalted join."""

import pytest
from pyspark.sql import functions as F

from caselake.llm import salting
from tests.llm.support import assert_native_plan, to_multiset


def _rows(spark, n_rows: int):
    """Build a skewed DataFrame where a third of the rows are identical and another third have a null join key."""
    group = F.col("id") % 3
    key = F.when(group == 0, 0).when(group == 1, F.col("id"))
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), (group * F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("count", [0, 12_000])
def test_salted_join_matches_unsalted_join(spark, how, count):
    skewed_df = _rows(spark, count)
    lookup_df = spark.range(0, 500, 2).select(F.col("id").alias("key"), "id")
    joined_df = salting.join_salted(
        skewed_df, lookup_df, "key", skewed_df.groupBy("key").count(), how
    )
    assert_native_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_hot_key_count_is_bounded_when_many_keys_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(salting, "MOST_HOT_KEYS", 30)
    key_counts_df = spark.range(1001).withColumn(
        "count", F.when(F.col("id") == 0, 500_000_000).otherwise(1_000_000)
    )
    assert to_multiset(salting._find_hot_keys(key_counts_df, "id")) == to_multiset(
        [(0, 10)]
    )
