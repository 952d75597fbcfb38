"""Data quality reports: completeness, consistency and re-identification risk."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.statistics import sum_where, sum_over_group
from caselake.operators.decoding import Codebook
from caselake.operators.profiling import aggregate_columns, value_counts
from caselake.operators.sketches import approximate_quantiles
from caselake.records import (
    DELIVERY_COLUMNS,
    DIAGNOSIS_COLUMNS,
    FLAG_COLUMNS,
    UNKNOWN_CODE,
)
from caselake.runtime import literal_table, materialize

# Fields that every state is expected to report for every patient.
REPORTED_FIELDS = tuple(
    "age educ ethnic race gender mh1 marstat smised sap employ veteran livarag".split()
)

# Attributes a third party could use, together with year and state, to re-identify a patient.
QUASI_IDENTIFIERS = ("age", "gender", "race", "ethnic", "marstat")


def compute_code_frequencies(bronze: DataFrame, codebook: Codebook) -> DataFrame:
    """Compute the count and share of every observed or listed code for each column in the codebook."""
    columns = [name for name in bronze.columns if name in codebook.labels]
    entries = [
        (name, code, label, 0)
        for name in columns
        for code, label in codebook.labels[name].items()
    ]
    codes = literal_table(
        bronze.sparkSession,
        entries,
        "column_name string, code int, label string, row_count bigint",
    )
    if columns:
        counts = value_counts(bronze, columns)
        observed_codes = counts.select(
            "column_name", F.col("value").try_cast("int").alias("code"), "row_count"
        )
        codes = codes.unionByName(observed_codes, allowMissingColumns=True)
    frequencies = codes.groupBy("column_name", "code").agg(
        F.coalesce(F.max("label"), F.col("code").cast("string")).alias("label"),
        F.max("label").isNotNull().alias("listed"),
        F.sum("row_count").alias("row_count"),
    )
    return frequencies.withColumn(
        "share", F.try_divide("row_count", sum_over_group("row_count", "column_name"))
    )


def compute_missing_rates(
    bronze: DataFrame, columns: Sequence[str] = REPORTED_FIELDS
) -> DataFrame:
    """Count ``UNKNOWN_CODE`` and null values, and compute their combined share, per year, state and column."""
    total = F.count("*")
    counts = aggregate_columns(
        bronze,
        columns,
        by=DELIVERY_COLUMNS,
        row_count=lambda _: total,
        unknown_rows=lambda col: F.count_if(col == UNKNOWN_CODE),
        null_rows=lambda col: total - F.count(col),
    )
    return counts.withColumn(
        "missing_share",
        (F.col("unknown_rows") + F.col("null_rows")) / F.col("row_count"),
    )


def find_inconsistent_records(bronze: DataFrame) -> DataFrame:
    """Return records whose diagnosis count or flags do not match their diagnoses, or whose division and region
    differ from their state's most common pair. A null count, flag, division or region is not a violation.
    """
    diagnoses = [F.col(name) for name in DIAGNOSIS_COLUMNS]
    diagnosis_count = sum(
        F.when(code.between(1, len(FLAG_COLUMNS)), 1).otherwise(0) for code in diagnoses
    )
    flag_mismatches = [
        F.col(flag)
        != reduce(or_, (diagnosis.eqNullSafe(code) for diagnosis in diagnoses)).cast(
            "int"
        )
        for code, flag in enumerate(FLAG_COLUMNS, start=1)
    ]

    area = F.struct("division", "region")
    area_counts = (
        bronze.dropna(subset=["statefip", "division", "region"])
        .groupBy("statefip", "division", "region")
        .count()
    )
    modal_areas = area_counts.groupBy("statefip").agg(
        F.min_by(area, F.struct(-F.col("count"), area)).alias("usual_area")
    )
    area_mismatch = (
        F.isnotnull("division") & F.isnotnull("region") & (area != F.col("usual_area"))
    )

    violations = {
        "count_fault": F.col("nummhs") != diagnosis_count,
        "flag_fault": F.greatest(*flag_mismatches),
        "geography_fault": area_mismatch,
    }
    check_results = bronze.join(materialize(modal_areas), "statefip", "left").select(
        "caseid",
        *DELIVERY_COLUMNS,
        *(
            condition.eqNullSafe(True).alias(name)
            for name, condition in violations.items()
        )
    )
    return check_results.filter(F.greatest(*violations))


def compute_reidentification_risk(
    cases: DataFrame, quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS
) -> DataFrame:
    """Compute k-anonymity metrics per year and state, including unique records and those in groups under five."""
    group_sizes = cases.groupBy(*DELIVERY_COLUMNS, *quasi_identifiers).agg(
        F.count("*").alias("size")
    )
    return group_sizes.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum("size").alias("row_count"),
        F.count("*").alias("group_count"),
        F.count_if(F.col("size") == 1).alias("lone_rows"),
        sum_where(F.col("size") < 5, "size").alias("rows_below_five"),
        F.min("size").alias("smallest_group"),
    )


def estimate_revision_delays(revisions: DataFrame) -> DataFrame:
    """Estimate per-state quantiles of the seconds from ``changed_at`` to ``received_at``. Duplicates count once."""
    delay_seconds = (
        (F.col("received_at") - F.col("changed_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    delays = revisions.filter(F.isnotnull("changed_at")).select(
        "revision_id", "statefip", delay_seconds.alias("delay")
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    summary = approximate_quantiles(delays.distinct(), "delay", ["statefip"], quantiles)
    return summary.withColumnsRenamed({"count": "revision_count", "max": "max_seconds"})
