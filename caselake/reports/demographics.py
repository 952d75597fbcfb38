"""Patient demographics and year-over-year trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.statistics import sum_over_group
from caselake.operators.counting import count_distinct_by_level, cube_levels
from caselake.operators.profiling import value_counts
from caselake.operators.sketches import roll_up_sketches, build_distinct_sketches
from caselake.records import DELIVERY_COLUMNS

CUBE_COLUMNS = ("age", "gender", "race", "ethnic")
DEMOGRAPHIC_ATTRIBUTES = (
    "age",
    "educ",
    "gender",
    "race",
    "ethnic",
    "marstat",
    "veteran",
)


def build_patient_cube(
    cases: DataFrame, columns: Sequence[str] = CUBE_COLUMNS
) -> DataFrame:
    """Count records and exact distinct patients for each grouping set of ``columns``, identified by ``grouped_by``."""
    return count_distinct_by_level(
        cases, "caseid", cube_levels(columns), "grouped_by", {"case_count": F.lit(True)}
    )


def compute_yearly_shares(
    cases: DataFrame, attributes: Sequence[str] = DEMOGRAPHIC_ATTRIBUTES
) -> DataFrame:
    """Compute each category's share of rows per year, and its prior-year share (null if that year has no rows)."""
    cases_with_year = cases.filter(F.col("year").isNotNull())
    shares = value_counts(cases_with_year, attributes, by=["year"]).select(
        F.col("column_name").alias("attribute"),
        F.col("value").alias("category"),
        "year",
        "row_count",
        (F.col("row_count") / sum_over_group("row_count", "column_name", "year")).alias(
            "share"
        ),
    )
    year = F.col("year").cast("long")
    prior_year_window = (
        Window.partitionBy("attribute", "category").orderBy(year).rangeBetween(-1, -1)
    )
    with_prior_share = shares.withColumn(
        "previous_share", F.coalesce(F.max("share").over(prior_year_window), F.lit(0.0))
    )
    years_with_prior_data = cases_with_year.select(
        (year + 1).alias("follower")
    ).distinct()
    return (
        with_prior_share.join(years_with_prior_data, year == F.col("follower"), "left")
        .withColumn(
            "previous_share", F.when(F.isnotnull("follower"), F.col("previous_share"))
        )
        .drop("follower")
    )


def build_patient_sketches(records: DataFrame) -> DataFrame:
    """Build a compact, mergeable distinct-count sketch of patients per year and state."""
    return build_distinct_sketches(records, "caseid", DELIVERY_COLUMNS)


def estimate_unique_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per year and state, per year, per state and overall, using only the sketches."""
    return roll_up_sketches(sketches, cube_levels(DELIVERY_COLUMNS), "unique_patients")
