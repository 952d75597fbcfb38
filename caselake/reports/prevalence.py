"""Disorder prevalence and statistics by primary diagnosis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.outcomes import parse_reported_days
from caselake.functions.statistics import sum_over_group
from caselake.operators.counting import summarize_histogram
from caselake.operators.decoding import Codebook
from caselake.operators.profiling import aggregate_columns
from caselake.records import DELIVERY_COLUMNS, FLAG_COLUMNS, HEALTH_DAY_COLUMNS
from caselake.runtime import materialize

FIRST_AGE_BAND, LAST_AGE_BAND = 1, 14


def compute_state_prevalence(cases: DataFrame) -> DataFrame:
    """Compute prevalence, national prevalence and state rank per year, state and flag, ignoring unknown values."""
    counts = aggregate_columns(
        cases.dropna(subset=DELIVERY_COLUMNS),
        FLAG_COLUMNS,
        by=DELIVERY_COLUMNS,
        name="flag",
        known_rows=lambda flag: F.count_if(flag.isin(0, 1)),
        flagged_rows=lambda flag: F.count_if(flag == 1),
    )
    prevalence = F.try_divide("flagged_rows", "known_rows")
    national_rate = F.try_divide(
        sum_over_group("flagged_rows", "year", "flag"),
        sum_over_group("known_rows", "year", "flag"),
    )
    rank = F.rank().over(
        Window.partitionBy("year", "flag").orderBy(prevalence.desc_nulls_last())
    )
    return counts.withColumns(
        {
            "prevalence": prevalence,
            "national_prevalence": national_rate,
            "state_rank": F.when(prevalence.isNotNull(), rank),
        }
    )


def compute_age_adjusted_rates(cases: DataFrame) -> DataFrame:
    """Compute the crude rate and the rate standardized to the national age distribution, per state and flag."""
    valid_cases = cases.filter(
        F.isnotnull("statefip") & F.col("age").between(FIRST_AGE_BAND, LAST_AGE_BAND)
    )
    age_band_counts = aggregate_columns(
        valid_cases,
        FLAG_COLUMNS,
        by=["statefip", "age"],
        name="flag",
        size=lambda _: F.count("*"),
        flagged=lambda flag: F.count_if(flag == 1),
    )
    weighted = age_band_counts.withColumn(
        "weight", sum_over_group("size", "age", "flag")
    )
    return weighted.groupBy("statefip", "flag").agg(
        F.sum("size").alias("row_count"),
        (F.sum("flagged") / F.sum("size")).alias("crude_rate"),
        (
            F.sum(F.col("flagged") / F.col("size") * F.col("weight")) / F.sum("weight")
        ).alias("adjusted_rate"),
    )


def rank_top_diagnoses(
    cases: DataFrame, codebook: Codebook, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most common primary diagnoses per state and age band, breaking ties by lowest code."""
    group_cols = ["statefip", "age"]
    counts = (
        cases.filter(F.col("mh1") > 0)
        .groupBy(*group_cols, "mh1")
        .agg(F.count("*").alias("row_count"))
    )
    ranked = counts.select(
        *group_cols,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(F.desc("row_count"), "mh1"))
        .alias("place"),
        "mh1",
        codebook.label("mh1").alias("label"),
        "row_count",
        (F.col("row_count") / sum_over_group("row_count", *group_cols)).alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def summarize_poor_health_days(cases: DataFrame, health_days: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of valid answers per primary diagnosis and question.

    Survey responses are deduplicated, then counted once for each distinct primary diagnosis of their case.
    """
    responses = health_days.filter(F.isnotnull("caseid")).distinct()
    answer_counts = (
        responses.select(
            "caseid",
            *(parse_reported_days(name).alias(name) for name in HEALTH_DAY_COLUMNS),
        )
        .unpivot("caseid", list(HEALTH_DAY_COLUMNS), "measure", "days")
        .filter(F.isnotnull("days"))
        .groupBy("caseid", "measure", "days")
        .agg(F.count("*").alias("answers"))
    )
    with_diagnosis = answer_counts.join(
        cases.select("caseid", "mh1").distinct(), "caseid"
    )
    histogram = with_diagnosis.groupBy("mh1", "measure", "days").agg(
        F.sum("answers").alias("answers")
    )
    summary = summarize_histogram(
        materialize(histogram),
        ["mh1", "measure"],
        "days",
        "answers",
        bucket_width=2**-10,
    )
    return summary.withColumnsRenamed(
        {"count": "answer_count", "mean": "mean_days", "median": "median_days"}
    )
