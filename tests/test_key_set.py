"""Tests that key sets too large to broadcast return the same rows as a plain join while shuffling few of them."""

import pytest
from pyspark.sql import functions as F

from caselake.operators import key_set
from caselake.operators.key_set import KeySet
from caselake.plans.maintenance import apply_revisions
from caselake.runtime import literal_table, session_settings
from tests.odd_rows import DST_GAP_TIMESTAMP, make_revision
from tests.support import assert_same_rows, record, records, revisions


@pytest.fixture(autouse=True)
def many_keys(monkeypatch):
    monkeypatch.setattr(key_set, "MAX_BROADCAST_KEYS", 1)


@pytest.mark.parametrize("words", [1, 100], ids=["a full filter", "a roomy filter"])
def test_matches_join_semantics_for_nulls_duplicates_and_mixed_integer_types(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_set, "MAX_FILTER_WORDS", words)
    df = literal_table(
        spark,
        [(n, 1) for n in [*range(-100, 100), 2, 3, None, None]],
        "id long, value int",
    )
    keys_df = literal_table(
        spark, [(n,) for n in [*range(-30, 300, 3), 3, None]], "id int"
    )
    keys = KeySet(keys_df)
    assert_same_rows(keys.matching(df), df.join(keys_df, "id", "semi"))
    assert_same_rows(keys.others(df), df.join(keys_df, "id", "anti"))


def test_unmatched_rows_bypass_shuffle(spark):
    df = spark.range(20_000, numPartitions=1).select(
        F.when(F.col("id") < 10_000, F.col("id")).alias("id")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        unmatched_df = KeySet(spark.range(500)).others(df)
        partition_sizes = [
            row["count"]
            for row in unmatched_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 19_500 and max(partition_sizes) > 18_500


def test_upserts_revisions_above_broadcast_threshold(spark, lake):
    bronze = lake.bronze()
    bronze.overwrite(
        records(spark, [*map(record, range(30)), record(25, age=2), record(None)])
    )
    revised_rows = [record(n, statefip=1 + n % 2, age=9) for n in range(20, 40)]
    apply_revisions(
        bronze,
        revisions(
            spark,
            [
                make_revision(n, DST_GAP_TIMESTAMP, row)
                for n, row in enumerate(revised_rows)
            ],
        ),
    )
    assert_same_rows(
        bronze.read(), [*map(record, range(20)), record(None), *revised_rows]
    )
