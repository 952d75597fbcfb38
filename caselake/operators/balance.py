"""Balance and overlap checks for dataset splits, identified by the ``split`` column."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.statistics import percent_text, sum_where
from caselake.operators.combining import global_aggregates, filter_keys_having
from caselake.operators.grouping import aggregate_records
from caselake.operators.profiling import value_counts
from caselake.records import SPLITS, TESTING, TRAINING, VALIDATION
from caselake.runtime import literal_table, materialize

SUBSET_SPLITS = {"train": TRAINING, "test": TESTING, "validation": VALIDATION}


class SplitComparison(NamedTuple):
    """Per-stratum results and a single-row ``totals``. Both use the same counts, so the input is scanned once."""

    strata: DataFrame
    totals: DataFrame


def _in_split(split: str) -> Column:
    return F.col("split") == split


def _split_subsets() -> dict[str, Column]:
    return {subset: _in_split(split) for subset, split in SUBSET_SPLITS.items()}


def _count_subsets(
    df: DataFrame, strata: Sequence[str], subsets: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*strata).agg(
        *(F.count_if(condition).alias(name) for name, condition in subsets.items())
    )


def _with_proportions(
    counts_df: DataFrame,
    strata: Sequence[str],
    subsets: Collection[str],
    proportion_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return ``<subset>_count`` and ``<subset>_proportion`` per stratum, null where the subset has no rows in it."""
    totals = global_aggregates(counts_df, **{name: F.sum(name) for name in subsets})
    metrics = []
    for name in subsets:
        count = F.nullif(F.col(name), F.lit(0))
        metrics += [
            count.alias(f"{name}_count"),
            proportion_fn(count, totals[name]).alias(f"{name}_proportion"),
        ]
    return counts_df.select(*strata, *metrics)


def _split_totals(
    counts_df: DataFrame, total_column: str, total_prefix: str
) -> DataFrame:
    """Return a single row with the overall row count, as ``<total_prefix>_rows``, and the row count of each split."""
    count_columns = {total_prefix: total_column} | {
        split: subset for subset, split in SUBSET_SPLITS.items()
    }
    return counts_df.agg(
        *(
            F.zeroifnull(F.sum(subset)).alias(f"{prefix}_rows")
            for prefix, subset in count_columns.items()
        )
    )


def stratum_shares(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return each stratum's ``row_count`` and ``row_proportion`` of the table. No ``split`` column is required."""
    return _with_proportions(
        _count_subsets(df, strata, {"row": F.lit(True)}), strata, ["row"], F.try_divide
    )


def balance_between_splits(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return each stratum's count and formatted percentage in the training, testing and validation splits."""
    return _with_proportions(
        _count_subsets(df, strata, _split_subsets()),
        strata,
        SUBSET_SPLITS,
        percent_text,
    )


def balance_against_source(df: DataFrame, strata: Sequence[str]) -> SplitComparison:
    """Return each stratum's count and proportion (0 to 1) in the full table and the training and testing splits."""
    counts_df = materialize(
        _count_subsets(df, strata, {"original": F.lit(True), **_split_subsets()})
    )
    proportions_df = _with_proportions(
        counts_df, strata, ["original", "train", "test"], F.try_divide
    )
    return SplitComparison(
        proportions_df, _split_totals(counts_df, "original", "source")
    )


def reconcile_splits(
    bronze_df: DataFrame, silver_df: DataFrame, strata: Sequence[str]
) -> SplitComparison:
    """Reconcile the split silver table with its bronze source, which has the same columns except ``split``.

    Besides counts and proportions, each stratum gets ``missing_rows`` (only in bronze) and ``surplus_rows`` (only
    in silver). Duplicates are counted. A single aggregation over the union of both tables avoids a join.
    """
    subsets = {
        "bronze": F.isnull("split"),
        "silver": F.isnotnull("split"),
        **_split_subsets(),
    }
    union_df = bronze_df.unionByName(silver_df, allowMissingColumns=True)
    records_df = aggregate_records(
        union_df,
        bronze_df.columns,
        **{name: F.count_if(condition) for name, condition in subsets.items()},
    )
    count_diff = F.col("bronze") - F.col("silver")
    counts_df = materialize(
        records_df.groupBy(*strata).agg(
            *(F.nullif(F.sum(name), F.lit(0)).alias(name) for name in subsets),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
    )
    totals = global_aggregates(counts_df, **{name: F.sum(name) for name in subsets})
    report_df = counts_df.select(
        *strata,
        *(F.col(name).alias(f"{name}_count") for name in subsets),
        *(
            (F.col(name) / totals[name]).alias(f"{name}_proportion")
            for name in ("bronze", "train", "test")
        ),
        "missing_rows",
        "surplus_rows",
    )
    return SplitComparison(report_df, _split_totals(counts_df, "bronze", "bronze"))


def balance_of_largest_strata(
    df: DataFrame, strata: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`balance_between_splits` by training count, ranked in ``place``."""
    sort_order = [F.desc_nulls_last("train_count"), *strata]
    largest_df = balance_between_splits(df, strata).orderBy(*sort_order).limit(top_n)
    return largest_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def drift_from_training(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how far each column's distribution in each held-out split drifts from the training split.

    ``max_gap`` is the largest absolute difference in any value's proportion. ``distance`` is the total variation
    distance, which is half the sum of those differences.
    """
    held_out_splits = (TESTING, VALIDATION)
    counts_df = (
        value_counts(df, columns, by=["split"])
        .groupBy("column_name", "value")
        .agg(*(sum_where(_in_split(split)).alias(split) for split in SPLITS))
    )
    totals = global_aggregates(
        df, **{split: F.count_if(_in_split(split)) for split in SPLITS}
    )

    def compare_to_training(split: str) -> Column:
        gap = F.abs(
            F.try_divide(split, totals[split])
            - F.try_divide(TRAINING, totals[TRAINING])
        )
        is_present = F.col(split) + F.col(TRAINING) > 0
        return F.struct(
            F.lit(split).alias("split"), is_present.alias("occurs"), gap.alias("gap")
        )

    gaps_df = counts_df.select(
        "column_name", F.inline(F.array(*map(compare_to_training, held_out_splits)))
    )
    placeholder_rows = [
        (name, split, False, None) for split in held_out_splits for name in columns
    ]
    return (
        gaps_df.union(
            literal_table(
                df.sparkSession, placeholder_rows, gaps_df.schema.toNullable()
            )
        )
        .groupBy("split", "column_name")
        .agg(
            F.count_if("occurs").alias("value_count"),
            F.max("gap").alias("max_gap"),
            (F.sum("gap") / 2).alias("distance"),
        )
    )


def overlap_between_splits(df: DataFrame, id_column: str) -> DataFrame:
    """Return the IDs found in multiple splits, their row count per split, and whether an identical record overlaps.

    Finding them needs only the ID and ``split`` columns, so only their rows are compared on all columns.
    """
    split_index = F.array_position(F.lit(list(SPLITS)), F.col("split"))
    in_multiple_splits = F.min(split_index) < F.max(split_index)
    records_df = (
        filter_keys_having(df, id_column, having=in_multiple_splits)
        .groupBy(*(name for name in df.columns if name != "split"))
        .agg(
            *(F.count_if(_in_split(split)).alias(f"{split}_rows") for split in SPLITS),
            in_multiple_splits.alias("_in_several"),
        )
    )
    return records_df.groupBy(id_column).agg(
        *(F.sum(f"{split}_rows").alias(f"{split}_rows") for split in SPLITS),
        F.bool_or("_in_several").alias("same_record"),
    )
