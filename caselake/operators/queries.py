"""Named queries that each apply one operator to the extracts in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caselake import extracts
from caselake.operators import balance, partitioning, profiling
from caselake.operators.cleaning import cast_to_double, clean, summarize_cleaning
from caselake.operators.combining import except_where
from caselake.operators.decoding import decode
from caselake.operators.revisions import find_conflicting_records
from caselake.operators.sampling import (
    DEFAULT_SPLIT,
    SplitRule,
    assign_splits,
    list_strata,
    sample_by_stratum,
)
from caselake.operators.scaling import normalize, standardize
from caselake.operators.sketches import find_frequent_combinations
from caselake.operators.validation import compare_schemas, find_nullability_violations
from caselake.records import (
    DELIVERY_COLUMNS,
    HEALTH_DAY_COLUMNS,
    RECORD_COLUMNS,
    STRATUM_COLUMNS,
    TRAINING,
)
from caselake.runtime import new_scratch_path
from caselake.sources.table import store

SILVER_LAYOUTS = {
    "state": ("statefip",),
    "strata": STRATUM_COLUMNS,
    "yearly": ("year", "gender", "race", "age", "statefip"),
}

# Maximum number of partition directories in the default silver layout, assuming only listed codes occur.
FOLDER_BUDGET = 3_150


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty and duplicate rows from the typed records without writing the result."""
    return clean(extracts.case_records(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace codes with labels in every column of the typed records that the codebook covers."""
    records_df = extracts.case_records(spark, data_dir)
    codebook = extracts.codebook(spark, data_dir)
    return decode(
        records_df,
        codebook,
        [name for name in records_df.columns if name in codebook.labels],
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bronze records by patient to prevent leakage between training and testing."""
    return assign_splits(
        extracts.load_bronze_cases(spark, data_dir), SplitRule(keep_together="caseid")
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows removed by bronze cleaning, per year and state."""
    return summarize_cleaning(extracts.case_records(spark, data_dir), DELIVERY_COLUMNS)


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three manually entered health-day columns to double, with null for invalid values."""
    return cast_to_double(
        extracts.load(spark, data_dir, "health_days"), HEALTH_DAY_COLUMNS
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the health-day columns to the range 0 to 1."""
    return normalize(cast_float(spark, data_dir), HEALTH_DAY_COLUMNS)


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the health-day columns to mean 0 and standard deviation 1."""
    return standardize(cast_float(spark, data_dir), HEALTH_DAY_COLUMNS)


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of every integer column in each silver split."""
    return profiling.compute_integer_bounds(
        extracts.silver_cases(spark, data_dir), by=["split"]
    )


def column_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exact cardinality and the skew of every silver column."""
    return profiling.profile_skew(extracts.silver_cases(spark, data_dir)).drop(
        "ordinal"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every bronze column."""
    return profiling.count_nulls(extracts.load_bronze_cases(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas of the typed and decoded records against each declared schema contract."""
    schemas = {
        name: df.schema
        for name, df in extracts.load_record_tables(spark, data_dir).items()
    }
    return compare_schemas(spark, schemas, extracts.schema_contracts(spark, data_dir))


def nullability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze columns that contain nulls although a schema contract declares them non-nullable."""
    bronze_df = extracts.load_materialized_bronze_cases(spark, data_dir)
    return find_nullability_violations(
        bronze_df, extracts.schema_contracts(spark, data_dir)
    )


def caseid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case IDs that still have multiple distinct records after cleaning, and the columns that differ."""
    return find_conflicting_records(extracts.case_records(spark, data_dir), "caseid")


def strata_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strata with their display keys, row counts and sampling fractions."""
    return list_strata(extracts.silver_cases(spark, data_dir), STRATUM_COLUMNS)


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[tuple, float] | None = None,
    seed: int = DEFAULT_SPLIT.seed,
) -> DataFrame:
    """Draw a seeded stratified sample of the silver records. Strata not in ``fractions`` default to 80%."""
    records_df = extracts.silver_cases(spark, data_dir).select(*RECORD_COLUMNS)
    return sample_by_stratum(
        records_df, STRATUM_COLUMNS, fractions, DEFAULT_SPLIT.train_fraction, seed
    )


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinct silver records that do not appear in the training split."""
    cases_df = extracts.silver_cases(spark, data_dir)
    return except_where(cases_df, cases_df["split"] == TRAINING, RECORD_COLUMNS)


def group_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and proportion of every stratum in the bronze records, before splitting."""
    decoded_df = decode(
        extracts.load_bronze_cases(spark, data_dir),
        extracts.codebook(spark, data_dir),
        STRATUM_COLUMNS,
    )
    return balance.stratum_shares(decoded_df, STRATUM_COLUMNS)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stratum's count and percentage across the three splits."""
    return balance.balance_between_splits(
        extracts.silver_cases(spark, data_dir), STRATUM_COLUMNS
    )


def largest_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the split balance of the top 20 strata by training row count."""
    return balance.balance_of_largest_strata(
        extracts.silver_cases(spark, data_dir), STRATUM_COLUMNS
    )


def source_vs_split_balance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare stratum proportions in training and testing against the source, and write the row totals."""
    comparison = balance.balance_against_source(
        extracts.silver_cases(spark, data_dir), STRATUM_COLUMNS
    )
    store(
        comparison.totals, target or new_scratch_path(spark, "totals"), partition_by=()
    )
    return comparison.strata


def split_balance_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of testing and validation from training for every coded column."""
    coded_columns = [name for name in RECORD_COLUMNS if name != "caseid"]
    return balance.drift_from_training(
        extracts.silver_cases(spark, data_dir), coded_columns
    )


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients who appear in more than one split."""
    return balance.overlap_between_splits(
        extracts.silver_cases(spark, data_dir), "caseid"
    )


def partition_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every column of the typed records as a candidate partition column, and flag the best."""
    return partitioning.advise(extracts.case_records(spark, data_dir))


def partition_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partitions that three layouts would produce for the silver tables, without writing data."""
    return partitioning.compare_layouts(
        extracts.silver_cases(spark, data_dir), SILVER_LAYOUTS, by=["split"]
    )


def partition_layout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for a silver partition layout by adding one column at a time, within a partition count limit."""
    return partitioning.search_partition_layout(
        extracts.silver_cases(spark, data_dir), RECORD_COLUMNS, FOLDER_BUDGET
    )


def approx_partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a partition column for the revisions from estimated cardinalities."""
    advice_df = partitioning.recommend_partition_column_approx(
        extracts.load(spark, data_dir, "case_revisions")
    )
    return advice_df.select(
        "column_name", "ordinal", "row_count", "cardinality", "eligible", "chosen"
    )


def approx_frequent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient profiles that account for at least 0.1% of all rows, using bounded memory."""
    profiles_df = find_frequent_combinations(
        extracts.silver_cases(spark, data_dir), [*STRATUM_COLUMNS, "age", "mh1"], 0.001
    )
    return profiles_df.withColumnRenamed("row_count", "estimated_rows")
