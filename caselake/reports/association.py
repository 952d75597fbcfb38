"""Strength of association between patient attributes and outcomes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.statistics import to_exact_decimal, sum_over_group
from caselake.operators.profiling import value_counts
from caselake.runtime import literal_table

OUTCOME_COLUMNS = ("employ", "livarag", "smised")
FACTOR_COLUMNS = (
    "age",
    "educ",
    "gender",
    "race",
    "ethnic",
    "marstat",
    "mh1",
    "sap",
    "veteran",
    "statefip",
)

_PAIR_KEYS = ["outcome", "factor"]


def compute_chi_square_tests(
    cases: DataFrame,
    outcomes: Sequence[str] = OUTCOME_COLUMNS,
    factors: Sequence[str] = FACTOR_COLUMNS,
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per outcome and factor, over rows where both are non-null."""
    counts = value_counts(cases, factors, by=outcomes)
    factor_counts = counts.withColumnsRenamed(
        {"column_name": "factor", "value": "level"}
    )
    cells = (
        value_counts(
            factor_counts, outcomes, by=["factor", "level"], weight="row_count"
        )
        .withColumnsRenamed({"column_name": "outcome", "row_count": "observed"})
        .dropna(subset=["level", "value"])
    )
    cells = cells.withColumn(
        "total", sum_over_group("observed", *_PAIR_KEYS)
    ).withColumn(
        "margins",
        to_exact_decimal(sum_over_group("observed", *_PAIR_KEYS, "level"))
        * to_exact_decimal(sum_over_group("observed", *_PAIR_KEYS, "value")),
    )

    total = F.max("total")
    expected = F.col("margins").cast("double") / F.col("total")
    # Each empty cell contributes its expected count. These sum to the total minus the non-empty cells' expected counts.
    empty_cell_term = (
        to_exact_decimal(total) * to_exact_decimal(total) - F.sum("margins")
    ).cast("double") / total
    chi_square = F.sum((F.col("observed") - expected) ** 2 / expected) + empty_cell_term
    row_dof = F.count_distinct("value") - 1
    column_dof = F.count_distinct("level") - 1
    min_dof = F.least(row_dof, column_dof)
    results = cells.groupBy(*_PAIR_KEYS).agg(
        total.alias("row_count"),
        F.when(min_dof > 0, chi_square).alias("chi_square"),
        F.when(min_dof > 0, row_dof * column_dof).alias("degrees_of_freedom"),
        F.sqrt(F.try_divide(chi_square / total, min_dof)).alias("cramers_v"),
    )
    pairs = literal_table(
        cases.sparkSession, product(outcomes, factors), "outcome string, factor string"
    )
    return pairs.join(results, _PAIR_KEYS, "left").fillna(0, ["row_count"])
