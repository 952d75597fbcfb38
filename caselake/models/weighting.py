"""Raking (iterative proportional fitting): weight respondents to match the marginal totals of all rows."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.combining import join_null_safe
from caselake.runtime import cached, collect_config_rows, literal_table, materialize


def _index_margins(
    cells_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Add an index column per margin. Return the cells with respondents and the target totals by index column."""
    indexed_df, target_totals = cells_df, {}
    for name in columns:
        totals_df = cells_df.groupBy(name).agg(F.sum("size").alias(f"_{name}"))
        margin_rows = collect_config_rows(totals_df, f"list of values of {name}")
        index_df = literal_table(
            cells_df.sparkSession,
            [(row[0], i) for i, row in enumerate(margin_rows)],
            totals_df.schema,
        )
        indexed_df = join_null_safe(indexed_df, F.broadcast(index_df), [name])
        target_totals[f"_{name}"] = [row_count for _, row_count in margin_rows]
    return materialize(indexed_df.filter(F.col("respondents") > 0)), target_totals


def _lookup_factor(factors: Sequence[float], margin: str) -> Column:
    return F.from_json(F.lit(json.dumps(factors)), "array<double>")[
        F.col(margin).cast("int")
    ]


def rake(
    cases_df: DataFrame,
    is_respondent: Column,
    columns: Sequence[str],
    iterations: int = 20,
) -> DataFrame:
    """Return the ``respondents`` count and per-respondent ``weight`` for each combination of ``columns``.

    Each iteration rescales the weights one column at a time so that every value's weighted total equals its row
    count. A weight is the product of one factor per column and value, so the cells stay cached on the executors
    however many there are. Each step aggregates them once, and only the factors go through the driver.
    """
    cells_df = cases_df.groupBy(*columns).agg(
        F.count("*").alias("size"), F.count_if(is_respondent).alias("respondents")
    )
    cells_df, target_totals = _index_margins(materialize(cells_df), columns)
    factors = {margin: [1.0] * len(totals) for margin, totals in target_totals.items()}
    factor_exprs = {margin: F.lit(1.0) for margin in target_totals}
    with cached(cells_df):
        for margin in [] if cells_df.isEmpty() else list(target_totals) * iterations:
            weight_sum = F.sum(reduce(mul, factor_exprs.values(), F.col("respondents")))
            for index, weighted_total in (
                cells_df.groupBy(margin).agg(weight_sum).collect()
            ):
                factors[margin][index] *= target_totals[margin][index] / weighted_total
            factor_exprs[margin] = _lookup_factor(factors[margin], margin)
    return cells_df.select(
        *columns, "respondents", reduce(mul, factor_exprs.values()).alias("weight")
    )
