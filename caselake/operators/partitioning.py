"""Recommend partition columns for a table.

A layout scores ``0.5 * partitions + 0.5 / (1 + cv)``, where cv is the coefficient of variation of its partition
sizes. More partitions score higher, and ties go to the less skewed layout. A threshold on the ratio of
partitions to rows excludes ID-like columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.statistics import coefficient_of_variation
from caselake.operators.combining import union_all
from caselake.operators.profiling import (
    aggregate_columns,
    compute_skew_from_counts,
    value_counts,
)
from caselake.operators.sketches import SKETCH_PRECISION
from caselake.runtime import literal_table

DEFAULT_THRESHOLD = 0.5


def _is_best_candidate(score_column: str) -> Column:
    """Flag the highest-scoring eligible candidate. The global window holds only one row per table column."""
    window = Window.orderBy(F.desc("eligible"), F.desc(score_column), "ordinal")
    return F.col("eligible") & (F.row_number().over(window) == 1)


def score_partition_columns(
    counts_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_folders: int | None = None,
) -> DataFrame:
    """Score the columns of a ``value_counts`` table. Ties go to the earlier column."""
    is_eligible = F.col("cardinality_ratio") <= threshold
    if max_folders is not None:
        is_eligible &= F.col("cardinality") <= max_folders
    score = 0.5 * F.col("cardinality") + 0.5 / (1 + F.col("cv"))
    scored_df = compute_skew_from_counts(counts_df).select(
        "ordinal",
        "column_name",
        "cardinality",
        is_eligible.alias("eligible"),
        "cv",
        F.when(is_eligible, score).alias("score"),
    )
    return scored_df.withColumn("chosen", _is_best_candidate("score"))


def advise(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    max_folders: int | None = None,
) -> DataFrame:
    """Return the cardinality, skew and score of each candidate column; ``chosen`` marks the best."""
    return score_partition_columns(value_counts(df, columns), threshold, max_folders)


def choose_partition_column(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD, max_folders: int | None = None
) -> str | None:
    """Return the best partition column, or None if no column is eligible or the table is empty."""
    best = advise(df, None, threshold, max_folders).filter("chosen").first()
    return best.column_name if best else None


def recommend_partition_column_approx(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recommend a column from estimated cardinalities. Only one small HyperLogLog sketch per column is shuffled."""

    def estimate_cardinality(values: Column) -> Column:
        # Hash first to support every data type and count null as a distinct value.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(values), SKETCH_PRECISION)
        )

    estimates_df = aggregate_columns(
        df,
        df.columns,
        row_count=lambda _: F.count("*"),
        cardinality=estimate_cardinality,
    )
    candidates_df = estimates_df.filter(F.col("row_count") > 0).select(
        F.array_position(F.lit(df.columns), F.col("column_name"))
        .cast("int")
        .alias("ordinal"),
        "*",
        (F.col("cardinality") <= threshold * F.col("row_count")).alias("eligible"),
    )
    return candidates_df.withColumn("chosen", _is_best_candidate("cardinality"))


def compare_layouts(
    df: DataFrame, layouts: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return the partition count and size statistics that each named layout would produce per ``by`` group."""
    partition_sizes_df = union_all(
        df.groupBy(*by, *columns)
        .agg(F.count("*").alias("_rows"))
        .select(F.lit(name).alias("layout"), *by, "_rows")
        for name, columns in layouts.items()
    )
    # The exact median keeps one counter per distinct size, and n rows yield at most sqrt(2n) distinct sizes.
    return partition_sizes_df.groupBy("layout", *by).agg(
        F.count("*").alias("folder_count"),
        F.min("_rows").alias("min_rows"),
        F.median("_rows").alias("median_rows"),
        F.max("_rows").alias("max_rows"),
        coefficient_of_variation("_rows").alias("cv"),
    )


def search_partition_layout(
    df: DataFrame,
    columns: Sequence[str],
    max_folders: int,
    max_depth: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build a partition layout greedily, with one column and one scan per step, and return the steps taken.

    A column that exceeds the partition limits, or adds no partitions, would do so in every later step too. It is
    pruned immediately, so later scans read fewer columns and never shuffle an ID column.
    """
    layout: list[str] = []
    steps, candidates, partition_count = [], list(columns), 1
    while candidates and len(layout) < max_depth:
        scores_df = score_partition_columns(
            value_counts(df, candidates, by=layout), threshold, max_folders
        )
        scored_rows = sorted(
            scores_df.drop("chosen").collect(), key=lambda row: row.ordinal
        )
        eligible_rows = [
            row
            for row in scored_rows
            if row.eligible and row.cardinality > partition_count
        ]
        if not eligible_rows:
            break
        best = max(eligible_rows, key=lambda row: row.score)
        layout.append(best.column_name)
        partition_count = best.cardinality
        steps.append(
            (len(layout), best.column_name, partition_count, best.cv, best.score)
        )
        candidates = [row.column_name for row in eligible_rows if row is not best]
    schema = (
        "step_no int, column_name string, folder_count bigint, cv double, score double"
    )
    return literal_table(df.sparkSession, steps, schema)
