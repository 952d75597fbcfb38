"""Exact multi-level distinct counts and exact medians that never shuffle a whole group to a single task."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.statistics import sum_over_group
from caselake.operators.combining import join_null_safe

Levels = Mapping[str, Sequence[str]]


def cube_levels(columns: Sequence[str]) -> Levels:
    """Return every grouping set of ``columns``, named like 'age,race', with 'all' for the empty set."""
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    return {",".join(subset) or "all": subset for subset in subsets}


def level_columns(levels: Levels) -> list[str]:
    return list(dict.fromkeys(name for columns in levels.values() for name in columns))


def expand_grouping_levels(
    df: DataFrame, levels: Levels, level_column: str
) -> DataFrame:
    """Replicate each row once per grouping level, with null in the dimensions that the level does not group by."""

    def null_unless_grouped(name: str) -> Column:
        grouping_levels = [
            level for level, columns in levels.items() if name in columns
        ]
        return F.when(F.col(level_column).isin(grouping_levels), F.col(name))

    exploded_df = df.withColumn(level_column, F.explode(F.lit(list(levels))))
    return exploded_df.withColumns(
        {name: null_unless_grouped(name) for name in level_columns(levels)}
    )


def count_distinct_by_level(
    df: DataFrame,
    id_column: str,
    levels: Levels,
    level_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return ``row_count`` and the number of distinct IDs matching each condition, per level and group.

    A cube with ``count_distinct`` shuffles every ID once per level and condition. Counts are additive for IDs
    that fall in a single finest-grain cell, so those are pre-aggregated, and only the few IDs that span several
    cells are deduplicated at each level.
    """
    dimensions = level_columns(levels)
    key = F.col(id_column)
    sums = [F.sum(name).alias(name) for name in ("row_count", *conditions)]

    per_cell_df = df.groupBy(id_column, *dimensions).agg(
        F.count("*").alias("row_count"),
        *(
            F.max(F.when(key.isNotNull() & condition, 1).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    # Each window partition has one row per cell, regardless of how many input rows the ID has.
    spans_cells = F.count("*").over(Window.partitionBy(id_column)) > 1
    preaggregated_df = (
        per_cell_df.withColumn(id_column, F.when(spans_cells, key))
        .groupBy(id_column, *dimensions)
        .agg(*sums)
    )
    per_group_df = (
        expand_grouping_levels(preaggregated_df, levels, level_column)
        .groupBy(level_column, id_column, *dimensions)
        .agg(
            sums[0],
            *(
                F.when(key.isNull(), F.sum(name)).otherwise(F.max(name)).alias(name)
                for name in conditions
            ),
        )
    )
    return per_group_df.groupBy(level_column, *dimensions).agg(*sums)


def summarize_histogram(
    histogram_df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    count_column: str,
    bucket_width: float,
) -> DataFrame:
    """Compute ``count``, ``mean`` and the exact ``median`` per group from a histogram of non-null values.

    Cumulative bucket counts locate the one or two buckets that contain the median, so only those are sorted.
    """
    bucketed_df = histogram_df.withColumn(
        "_bucket", F.floor(F.col(value_column) / bucket_width)
    )
    buckets_df = bucketed_df.groupBy(*group_columns, "_bucket").agg(
        F.sum(count_column).alias("_size"),
        F.sum(F.col(value_column) * F.col(count_column)).alias("_sum"),
    )
    buckets_df = buckets_df.withColumns(
        {
            "_before": F.sum("_size").over(
                Window.partitionBy(*group_columns).orderBy("_bucket")
            )
            - F.col("_size"),
            "_total": sum_over_group("_size", *group_columns),
            "_sum": sum_over_group("_sum", *group_columns),
        }
    )

    def contains_median(preceding_count: Column, size_column: str) -> Column:
        return F.col("_total").between(
            2 * preceding_count, 2 * (preceding_count + F.col(size_column))
        )

    candidates_df = join_null_safe(
        bucketed_df,
        buckets_df.filter(contains_median(F.col("_before"), "_size")),
        [*group_columns, "_bucket"],
    )
    offset_in_bucket = F.sum(count_column).over(
        Window.partitionBy(*group_columns, "_bucket").orderBy(value_column)
    ) - F.col(count_column)
    candidates_df = candidates_df.withColumn(
        "_before", F.col("_before") + offset_in_bucket
    )
    return (
        candidates_df.filter(contains_median(F.col("_before"), count_column))
        .groupBy(*group_columns)
        .agg(
            F.max("_total").alias("count"),
            (F.max("_sum") / F.max("_total")).alias("mean"),
            F.avg(value_column).alias("median"),
        )
    )
