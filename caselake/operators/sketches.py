"""Aggregations based on bounded-size sketches, for when exact computation is too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import row_hash
from caselake.operators.combining import global_aggregates
from caselake.operators.counting import Levels, level_columns, expand_grouping_levels

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_distinct_sketches(
    df: DataFrame, id_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute the ``row_count`` and a mergeable HyperLogLog ``sketch`` per group, excluding rows with a null ID."""
    return (
        df.filter(F.col(id_column).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(id_column, SKETCH_PRECISION).alias("sketch"),
        )
    )


def roll_up_sketches(
    sketches_df: DataFrame, levels: Levels, estimate_column: str
) -> DataFrame:
    """Roll up the output of :func:`build_distinct_sketches` to coarser grouping levels, named in ``grouped_by``."""
    return (
        expand_grouping_levels(sketches_df, levels, "grouped_by")
        .groupBy("grouped_by", *level_columns(levels))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(estimate_column),
        )
    )


def find_frequent_combinations(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return combinations of ``columns`` found in at least ``min_support`` of the rows, with their ``row_count``.

    The first pass finds candidates using ``2 / min_support`` counters per task and has no false negatives. The
    second counts only those candidates, so neither memory nor shuffle size grows with the number of combinations.
    """
    keyed_df = df.select(*columns, row_hash(columns).alias("_key"))
    freq_items_df = keyed_df.stat.freqItems(["_key"], min_support / 2)
    candidates_df = freq_items_df.select(
        F.explode(freq_items_df.columns[0]).alias("_key")
    )
    counts_df = (
        keyed_df.join(F.broadcast(candidates_df), "_key", "semi")
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(
        F.try_divide("row_count", global_aggregates(df, total=F.count("*")).total)
        >= min_support
    )


def approximate_quantiles(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute a column's named approximate quantiles and its exact ``count`` and ``max`` per group.

    Each quantile is an actual value from the group, whose rank is within ``rank_error * count`` of the exact rank.
    """
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), round(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        F.count(value_column).alias("count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(value_column).alias("max"),
    )
