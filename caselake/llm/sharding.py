"""Deterministic shuffling into shards balanced by row count, using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.corpus import content_hash
from caselake.llm.numbering import number_rows, permute


def assign_shards(df: DataFrame, num_shards: int = 16, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered in content hash order. A Feistel permutation maps each row number to a position, whose
    remainder and quotient by ``num_shards`` give the shard and the slot, so no per-shard sort or count is needed.
    The result depends on the data and the seed, not on partitioning. Any schema is supported: nulls are treated as
    values, duplicate rows each get a slot, empty input gives empty output, and existing ``shard`` or ``slot``
    columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    numbered, row_count = number_rows(df, [content_hash(df, 0), content_hash(df, 1)])
    permuted = numbered.withColumn(
        "position", permute(F.col("number"), F.lit(max(row_count, 1)), F.lit(seed))
    )
    return permuted.select(
        "record.*",
        (F.col("position") % num_shards).cast("int").alias("shard"),
        F.call_function("div", F.col("position"), F.lit(num_shards)).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Multiple tasks can write one shard; its files are in slot order by name."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
