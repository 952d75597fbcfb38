"""Null-safe joins and set operations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import column, isin_null_safe, row_hash
from caselake.operators.grouping import aggregate_records
from caselake.runtime import collect_if_small, materialize

# A key with more rows than this is a hot key and would overload a single task.
HOT_KEY_ROWS = 100_000

# Collect and broadcast limits. Above them, operators fall back to a slower plan with the same result.
MAX_HOT_KEYS = 10_000
MAX_PRUNING_GROUPS = 10_000
MAX_BROADCAST_HASHES = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return aggregates over all of ``df`` as a struct column that can be used in any DataFrame.

    This is a scalar subquery: it runs once, stays lazy, and needs neither a join nor a global window.
    """
    return df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()


def filter_keys_having(df: DataFrame, key: str, having: Column) -> DataFrame:
    """Return the rows of each non-null key whose group satisfies ``having``, an aggregate over a few columns.

    The hottest keys bypass the join, because Spark would not split skewed partitions when the result is grouped
    by the key.
    """
    non_null_df = df.filter(F.isnotnull(key))
    groups_df = non_null_df.groupBy(key).agg(
        F.count("*").alias("_rows"), having.alias("_wanted")
    )
    matching_keys_df = materialize(groups_df.filter("_wanted").drop("_wanted"))
    hot_groups = (
        matching_keys_df.filter(F.col("_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"))
        .head(MAX_HOT_KEYS)
    )
    is_hot = F.col(key).isin([group[key] for group in hot_groups])
    return non_null_df.filter(is_hot).unionByName(
        non_null_df.filter(~is_hot).join(matching_keys_df, key, "semi")
    )


def except_where(
    df: DataFrame, is_excluded: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``columns`` that never appear in a row where ``is_excluded`` is true.

    A single aggregation replaces the anti join and second shuffle of ``subtract``. ``df`` is scanned several times,
    so it should be cheap to read.
    """
    flagged_df = df.select(*map(column, columns), is_excluded.alias("_excluded"))
    counts_df = aggregate_records(
        flagged_df, columns, _excluded=F.count_if("_excluded")
    )
    return counts_df.filter(F.col("_excluded") == 0).drop("_excluded")


def _tagged_union(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return df.withColumn("_other", F.lit(False)).unionByName(
        other_df.withColumn("_other", F.lit(True))
    )


def except_distinct(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other_df``."""
    return except_where(_tagged_union(df, other_df), F.col("_other"), df.columns)


def except_keeping_duplicates(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match no row in ``other_df``, preserving duplicates."""
    union_df = _tagged_union(df, other_df)
    counts_df = aggregate_records(
        union_df, df.columns, _copies=F.count("*"), _other=F.bool_or("_other")
    )
    exploded_df = counts_df.filter(~F.col("_other")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return exploded_df.drop("_copies", "_other", "_copy")


def prune_to_candidate_matches(
    stored_df: DataFrame, batch_df: DataFrame, clustered_by: Sequence[str]
) -> DataFrame:
    """Prune ``stored_df`` to a superset of the rows that are also in ``batch_df``, so the rest is not shuffled.

    The batch's ``clustered_by`` values prune partitions and row groups, unless there are too many to collect. The
    remaining rows are filtered by row hash. A small batch broadcasts its hashes. For a larger one, only hashes are
    shuffled to find those on both sides. ``batch_df`` is scanned several times, so it should be cheap to read.
    """
    groups = collect_if_small(
        batch_df.groupBy(*clustered_by).agg(F.count("*").alias("_rows")),
        MAX_PRUNING_GROUPS,
    )
    if groups is not None:
        stored_df = stored_df.filter(
            reduce(
                and_,
                (
                    isin_null_safe(name, {group[name] for group in groups})
                    for name in clustered_by
                ),
            )
        )
    hash_expr = row_hash(batch_df.columns)
    hashes_df = batch_df.select(hash_expr.alias("_hash"))
    if (
        groups is not None
        and sum(group["_rows"] for group in groups) <= MAX_BROADCAST_HASHES
    ):
        hashes_df = F.broadcast(hashes_df)
    else:
        # Avoid a join: Spark would estimate the stored hashes at a fraction of their file size and broadcast them all.
        union_df = _tagged_union(hashes_df, stored_df.select(hash_expr.alias("_hash")))
        flagged_df = aggregate_records(
            union_df, ["_hash"], _shared=F.bool_or("_other") & ~F.bool_and("_other")
        )
        hashes_df = materialize(flagged_df.filter("_shared").select("_hash"))
    return stored_df.join(hashes_df, hash_expr == F.col("_hash"), "semi")
