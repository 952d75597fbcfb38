"""Named queries that each fit one model on the silver extract in a data directory.

``target`` is the model's output path. It defaults to a new directory under the shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake import extracts
from caselake.functions import outcomes
from caselake.models import predictors
from caselake.models.evaluation import evaluate_baseline
from caselake.models.importance import factor_importance
from caselake.models.odds import odds_ratios
from caselake.models.segments import segment_profiles
from caselake.models.structure import latent_classes, principal_components
from caselake.models.weighting import rake
from caselake.records import FLAG_COLUMNS, SERVICE_COLUMNS, TESTING, TRAINING
from caselake.runtime import new_scratch_path
from caselake.sources.table import store


def _load_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.silver_cases(spark, data_dir).filter(F.col("split") == TRAINING)


def _train_and_test(
    predictor: predictors.Predictor, cases: DataFrame, target: str | None
) -> DataFrame:
    labelled = cases.filter(predictor.label().isNotNull())
    if labelled.filter(F.col("split").isin(TRAINING, TESTING)).isEmpty():
        return predictor.no_scores(cases)
    model = predictor.train(
        cases, target or new_scratch_path(cases.sparkSession, "model")
    )
    return predictor.score(model, labelled.filter(F.col("split") == TESTING))


def serious_illness_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Model the probability of serious illness from diagnoses and services, and score the test split."""
    return _train_and_test(
        predictors.SERIOUS_ILLNESS, extracts.silver_cases(spark, data_dir), target
    )


def employment_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Learn whether a patient is working, jobless or outside the workforce, and score the testing split."""
    return _train_and_test(
        predictors.EMPLOYMENT, extracts.silver_cases(spark, data_dir), target
    )


def homelessness_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train three homelessness models, select the best on the validation split, and score the test split."""
    return _train_and_test(
        predictors.HOMELESSNESS, extracts.silver_cases(spark, data_dir), target
    )


def mental_health_days_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a regression model for a patient's days of poor mental health, and score the test split."""
    health_days = extracts.load(spark, data_dir, "health_days")
    cases = predictors.with_mental_health_days(
        extracts.silver_cases(spark, data_dir), health_days
    )
    return _train_and_test(predictors.MENTAL_HEALTH_DAYS, cases, target)


def outcome_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline score for serious illness on the test split, overall and by gender and race."""
    cases = extracts.silver_cases(spark, data_dir)
    return evaluate_baseline(
        cases,
        outcomes.seriously_ill(),
        inputs=["mh1", "age"],
        attributes=["gender", "race"],
    )


def outcome_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted odds ratio of being employed for each disorder and service."""
    return odds_ratios(
        _load_training_split(spark, data_dir),
        outcomes.working(),
        [*FLAG_COLUMNS, *SERVICE_COLUMNS, "sap"],
    )


def outcome_factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors behind positive employment and housing outcomes by random forest feature importance."""
    return factor_importance(extracts.silver_cases(spark, data_dir))


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the records with a known housing outcome to match the overall age, gender, race and region marginals."""
    cases = extracts.silver_cases(spark, data_dir)
    return rake(
        cases, outcomes.housed().isNotNull(), ["age", "gender", "race", "region"]
    )


def patient_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster patients into eight demographic segments, and save each segment's prototype and size."""
    segmentation = segment_profiles(extracts.silver_cases(spark, data_dir))
    store(
        segmentation.prototypes,
        target or new_scratch_path(spark, "segments"),
        partition_by=(),
    )
    return segmentation.profiles


def diagnosis_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize comorbidity as the top three principal components of the disorder flags in the training split."""
    return principal_components(_load_training_split(spark, data_dir))


def latent_comorbidity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four latent classes of patients, each with its own pattern of disorders."""
    return latent_classes(extracts.silver_cases(spark, data_dir))
