"""Change log operators: latest change per key, SCD Type 2 version history and conflict detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.rows import column, concat_matching_names
from caselake.operators.combining import HOT_KEY_ROWS, filter_keys_having
from caselake.runtime import materialize


def get_latest_changes(
    changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change for each non-null key. Nulls sort first in ``order_by``. Supports streaming.

    Partial aggregation limits the shuffle to one row per key and task, regardless of how often a key changes.
    """
    latest = F.max_by(F.struct(*changes_df.columns), F.struct(*order_by))
    return (
        changes_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest.alias("_last"))
        .select("_last.*")
    )


def find_conflicting_records(df: DataFrame, key: str) -> DataFrame:
    """Return non-null keys with multiple distinct rows, with their ``version_count`` and ``differing_columns``.

    Duplicate keys are identified from the key column alone, so only their rows are compared in full.
    """
    version_count = F.count("*")

    def has_conflict(col: Column) -> Column:
        return (F.min(col) < F.max(col)) | F.count(col).between(1, version_count - 1)

    diff_cols = concat_matching_names(
        {name: has_conflict(column(name)) for name in df.columns if name != key}, ","
    )
    return (
        filter_keys_having(df, key, having=F.count("*") > 1)
        .distinct()
        .groupBy(key)
        .agg(version_count.alias("version_count"), diff_cols.alias("differing_columns"))
        .filter(F.col("version_count") > 1)
    )


def build_version_history(
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    max_changes_per_task: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history from the changes whose ``tracked_cols`` differ from the key's previous change.

    ``order_by`` lists the change timestamp, then any tiebreakers. Changes with a null key or timestamp are dropped.
    Adds ``version_no`` (1-based per key), ``valid_from`` and ``valid_to`` (null for the current version).
    Hot keys with more than ``max_changes_per_task`` changes are distributed across multiple tasks.
    """
    columns = list(dict.fromkeys([key, *order_by, *tracked_cols]))
    valid_df = changes_df.select(*columns).dropna(subset=[key, order_by[0]])
    counts_df = valid_df.groupBy(key).agg(F.count("*").alias("_changes"))
    hot_keys_df = materialize(
        counts_df.filter(F.col("_changes") > max_changes_per_task).select(key)
    )

    if hot_keys_df.isEmpty():
        versions_df = _build_versions(valid_df, key, order_by, tracked_cols)
    else:
        non_skewed_df = _build_versions(
            valid_df.join(hot_keys_df, key, "anti"), key, order_by, tracked_cols
        )
        versions_df = non_skewed_df.unionByName(
            _build_versions_sliced(
                valid_df.join(hot_keys_df, key, "semi"), key, order_by, tracked_cols
            )
        )
    return versions_df.select(
        key,
        "version_no",
        F.col(order_by[0]).alias("valid_from"),
        "valid_to",
        *columns[2:],
    )


def _build_versions(
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order_by)
    state = F.struct(*tracked_cols)
    versions_df = changes_df.withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(window))
    ).filter(~F.col("_same"))
    return versions_df.select(
        *changes_df.columns,
        F.row_number().over(window).alias("version_no"),
        F.lead(order_by[0]).over(window).alias("valid_to"),
    )


def _build_versions_sliced(
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Compute the same result as :func:`_build_versions`, range-partitioning each key into similarly sized slices.

    Each slice depends on the others only for its initial state, the number of preceding versions and the
    start time of the next version. These are computed from one summary row per key and slice.
    """
    # Range boundaries are sampled, so materialize the slice IDs to keep them stable for downstream steps.
    partitioned_df = changes_df.distinct().repartitionByRange(key, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_key = [key, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy("_slice")
    state = F.struct(*tracked_cols)

    end_states_df = sliced_df.groupBy(*slice_key).agg(
        F.max_by(state, F.struct(*order_by)).alias("_last")
    )
    start_states_df = materialize(
        end_states_df.select(
            *slice_key, F.lag("_last").over(key_window).alias("_start")
        )
    )
    previous_state = F.coalesce(F.lag(state).over(slice_window), "_start")
    flagged_df = sliced_df.join(start_states_df, slice_key).withColumn(
        "_same", state.eqNullSafe(previous_state)
    )
    versions_df = materialize(
        flagged_df.filter(~F.col("_same")).select(*sliced_df.columns)
    )

    slice_stats_df = versions_df.groupBy(*slice_key).agg(
        F.count("*").alias("_size"), F.min(order_by[0]).alias("_first")
    )
    boundaries_df = slice_stats_df.select(
        *slice_key,
        (F.sum("_size").over(key_window) - F.col("_size")).alias("_before"),
        F.lead("_first").over(key_window).alias("_next"),
    )
    return versions_df.join(materialize(boundaries_df), slice_key).select(
        *changes_df.columns,
        (F.col("_before") + F.row_number().over(slice_window))
        .cast("int")
        .alias("version_no"),
        F.coalesce(F.lead(order_by[0]).over(slice_window), "_next").alias("valid_to"),
    )
