"""Test that a skewed duplicate group or source is spread across tasks, even with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.jaccard_join import similarity_classes
from caselake.llm.mixing import assign_cyclic_weights, plan_mix
from caselake.llm.substring_dedup import remove_repeated_passages
from caselake.runtime import session_settings

ROWS = 60_000
FORCE_SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _mix_documents(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, assign_cyclic_weights(docs, [1])).documents


@pytest.mark.parametrize(
    "operator", [_mix_documents, similarity_classes, remove_repeated_passages]
)
def test_hot_key_is_spread_across_partitions(spark, operator):
    skewed_key = F.md5(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    )
    docs = spark.range(ROWS).select(
        F.col("id").alias("doc_id"),
        skewed_key.alias("text"),
        skewed_key.alias("source"),
    )
    result_df = operator(docs)
    with session_settings(spark, FORCE_SHUFFLE_JOIN_SETTINGS):
        partition_counts = (
            result_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    partition_sizes = partition_counts.field("counts").to_pylist()
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 5
