"""High-cardinality aggregation over whole records, where there are nearly as many groups as rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import column, row_hash

# Each task keeps its groups in a hash table, where a record takes about 40 times its Parquet size.
ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 1_000_000
# Above this many partitions, shuffle writers sort rows in memory instead of streaming them to disk.
STREAMED_SHUFFLE_TASKS = 200

# A record with enough duplicates to fill a task is a hot key. The sample is sized to contain this many of its rows.
SAMPLED_COPIES = 50
MAX_FREQUENT_RECORDS = 10_000


def _task_count(row_count: int) -> int:
    return max(
        min(ceil(row_count / ROWS_PER_TASK), STREAMED_SHUFFLE_TASKS),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_df = df.sample(min(1.0, SAMPLED_COPIES / ROWS_PER_TASK), seed=0)
    hot_keys_df = (
        sample_df.groupBy(row_hash(keys).alias("hash"))
        .count()
        .filter(F.col("count") >= SAMPLED_COPIES)
    )
    return [
        group["hash"]
        for group in hot_keys_df.orderBy(F.desc("count")).head(MAX_FREQUENT_RECORDS)
    ]


def aggregate_records(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` over the other columns, with bounded memory per task.

    By default, map-side partial aggregation builds a hash table of everything a task scans while combining few
    rows. A large table is therefore first repartitioned by ``keys``, with the partition count based on its row
    count. Only hot keys, which would skew a partition, are aggregated map-side. They are detected by sampling,
    which affects the execution path of a record but never the result.

    ``df`` is counted eagerly and may be scanned several times, so it should be cheap to read.
    """
    # Packed into a struct, a record is copied and compared as one block instead of column by column.
    key_struct = F.struct(*map(column, keys)).alias("_record")
    value_columns = [column(name) for name in df.columns if name not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    def aggregate_subset(
        subset_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        packed_df = subset_df.select(key_struct, *value_columns)
        if num_partitions:
            packed_df = packed_df.repartition(num_partitions, "_record")
        grouped_df = (
            packed_df.groupBy("_record").agg(*agg_exprs)
            if agg_exprs
            else packed_df.select("_record").distinct()
        )
        return grouped_df.select("_record.*", *aggregates)

    if (row_count := df.count()) <= MAX_ROWS_PER_TASK:
        return aggregate_subset(df)
    num_partitions = max(
        _task_count(row_count), df.sparkSession.sparkContext.defaultParallelism
    )
    if not (hot_key_hashes := _find_hot_key_hashes(df, keys)):
        return aggregate_subset(df, num_partitions)
    is_hot = row_hash(keys).isin(hot_key_hashes)
    return aggregate_subset(df.filter(~is_hot), num_partitions).union(
        aggregate_subset(df.filter(is_hot))
    )
