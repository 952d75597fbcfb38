"""Named queries that each run one report on the extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from caselake import extracts
from caselake.reports import (
    association,
    comorbidity,
    demographics,
    effectiveness,
    prevalence,
    quality,
    services,
)
from caselake.runtime import new_scratch_path
from caselake.sources.table import store


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labeled frequencies for every coded bronze column, exposing codes missing from the codebook."""
    return quality.compute_code_frequencies(
        extracts.load_bronze_cases(spark, data_dir), extracts.codebook(spark, data_dir)
    )


def missing_rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate of each field by state and year."""
    return quality.compute_missing_rates(extracts.load_bronze_cases(spark, data_dir))


def record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze records whose diagnosis count, flags or geography contradict their other columns."""
    return quality.find_inconsistent_records(
        extracts.load_materialized_bronze_cases(spark, data_dir)
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many records are at risk of re-identification from demographics alone."""
    return quality.compute_reidentification_risk(extracts.silver_cases(spark, data_dir))


def approx_revision_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's revision delay, to decide when a release can be finalized."""
    return quality.estimate_revision_delays(
        extracts.load(spark, data_dir, "case_revisions")
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and patients for every breakdown by age, gender, race and ethnicity."""
    return demographics.build_patient_cube(extracts.silver_cases(spark, data_dir))


def demographic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each demographic group by year."""
    return demographics.compute_yearly_shares(extracts.silver_cases(spark, data_dir))


def approx_unique_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one sketch per year and state, then use the sketches to estimate distinct patients for every rollup."""
    sketches = demographics.build_patient_sketches(
        extracts.case_records(spark, data_dir)
    )
    sketch_table = store(
        sketches, target or new_scratch_path(spark, "sketches"), partition_by=()
    )
    return demographics.estimate_unique_patients(sketch_table.read())


def diagnosis_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each disorder's prevalence per state and year, with the national rate and the state's rank."""
    return prevalence.compute_state_prevalence(extracts.silver_cases(spark, data_dir))


def age_adjusted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-adjusted disorder prevalence for comparison across states."""
    return prevalence.compute_age_adjusted_rates(extracts.silver_cases(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common primary diagnoses for each state and age band."""
    return prevalence.rank_top_diagnoses(
        extracts.silver_cases(spark, data_dir), extracts.codebook(spark, data_dir)
    )


def health_days_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize self-reported days of poor health by primary diagnosis."""
    responses = extracts.load(spark, data_dir, "health_days")
    return prevalence.summarize_poor_health_days(
        extracts.silver_cases(spark, data_dir), responses
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-occurrence frequency and strength of association for each pair of disorders."""
    return comorbidity.compute_pair_associations(extracts.silver_cases(spark, data_dir))


def comorbidity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serious illness, hospital use and homelessness for every combination of disorders."""
    return comorbidity.compute_comorbidity_outcomes(
        extracts.silver_cases(spark, data_dir)
    )


def comorbidity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent sets of disorders to another disorder or service."""
    return comorbidity.mine_association_rules(extracts.silver_cases(spark, data_dir))


def service_use_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's users per year at the state, division, region and national levels."""
    return services.count_service_users_by_area(extracts.silver_cases(spark, data_dir))


def service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of services that patients use in each state."""
    return services.count_service_combinations(extracts.silver_cases(spark, data_dir))


def expected_hospital_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's observed use of state hospitals with the use expected for its case mix."""
    return services.compute_observed_vs_expected_use(
        extracts.silver_cases(spark, data_dir)
    )


def service_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted odds ratios of employment and housing for each service's users vs. non-users."""
    return effectiveness.compute_adjusted_odds_ratios(
        extracts.silver_cases(spark, data_dir)
    )


def service_matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's effect on employment and housing by matching its users with similar non-users."""
    return effectiveness.estimate_matched_effects(
        extracts.silver_cases(spark, data_dir)
    )


def outcome_factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of each patient attribute with employment, housing and serious illness."""
    return association.compute_chi_square_tests(extracts.silver_cases(spark, data_dir))
