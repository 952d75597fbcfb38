"""Tests for models using held-out metrics, row-level reference implementations, and synthetic data with known effects."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from caselake import extracts
from caselake.functions import outcomes
from caselake.models import predictors, queries
from caselake.models.importance import factor_importance
from caselake.models.segments import PROFILE_COLUMNS, segment_profiles
from caselake.records import FLAG_COLUMNS, SERVICE_COLUMNS
from caselake.reports.effectiveness import estimate_matched_effects
from caselake.reports.queries import service_matched_comparison
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    silver_record,
    make_silver_df,
)


def _load_silver_cases(data_dir: str, condition: str = "true") -> pd.DataFrame:
    return connect_duckdb(data_dir).execute(f"FROM silver_cases WHERE {condition}").df()


def _build_indicator_matrix(cases: pd.DataFrame, columns) -> np.ndarray:
    return (cases[list(columns)] == 1).fillna(False).to_numpy(float)


def _compute_auc(scored: pd.DataFrame) -> float:
    positive_scores, negative_scores = (
        scored.probability[scored.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def _compute_log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()


def test_serious_illness_model_beats_base_rate_baseline(spark, sample_data):
    scored = queries.serious_illness_model(spark, sample_data).toPandas()
    assert len(scored) == len(
        _load_silver_cases(sample_data, "split = 'testing' AND smised IN (1, 2, 3)")
    )
    assert _compute_auc(scored) >= 0.65
    assert _compute_log_loss(scored.label, scored.probability) < _compute_log_loss(
        scored.label, scored.label.mean()
    )


def test_employment_model_beats_majority_class_baseline(spark, sample_data):
    scored = queries.employment_model(spark, sample_data).toPandas()
    assert (scored.label == scored.prediction).mean() >= scored.label.value_counts(
        normalize=True
    ).max() + 0.07


def test_mental_health_days_model_beats_mean_baseline(spark, sample_data):
    scored = queries.mental_health_days_model(spark, sample_data).toPandas()
    assert scored.prediction.between(0, 30).all()
    assert np.sqrt(
        ((scored.label - scored.prediction) ** 2).mean()
    ) <= 0.9 * scored.label.std(ddof=0)


def test_homelessness_model_is_selected_by_validation_loss_and_reproduces_scores_after_reload(
    spark, sample_data, tmp_path
):
    result_df = queries.homelessness_model(spark, sample_data, str(tmp_path))
    scored = result_df.toPandas()
    candidates = pd.read_parquet(tmp_path / "candidates")
    assert _compute_auc(scored) >= 0.72
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.02)
    assert list(candidates.sort_values("validation_loss").chosen) == [
        True,
        False,
        False,
    ]

    testing_df = extracts.silver_cases(spark, sample_data).where(
        "split = 'testing' AND livarag IN (1, 2, 3)"
    )
    predictor = predictors.HOMELESSNESS
    assert_same_rows(
        predictor.score(predictor.load(str(tmp_path)), testing_df), result_df
    )


def test_unseen_feature_values_are_scored_and_testing_labels_do_not_leak(
    spark, tmp_path
):
    def train_and_score(testing_label: int):
        testing_rows = [
            silver_record(n, "testing", smised=testing_label, age=age)
            for n, age in enumerate([1, 77, None])
        ]
        cases_df = make_silver_df(
            spark, [silver_record(n) for n in range(20)] + testing_rows
        )
        model = predictors.SERIOUS_ILLNESS.train(cases_df, str(tmp_path))
        return (
            predictors.SERIOUS_ILLNESS.score(model, make_silver_df(spark, testing_rows))
            .drop("label")
            .collect()
        )

    scored_rows = train_and_score(testing_label=1)
    assert len(scored_rows) == 3 and all(
        0.5 < row.probability <= 1 for row in scored_rows
    )
    assert_same_rows(scored_rows, train_and_score(testing_label=3))


def test_learns_signal_in_rarest_category_of_high_cardinality_feature(spark, tmp_path):
    negatives_df = spark.range(10_000).selectExpr(
        "id AS caseid", "id % 5000 AS age", "3 AS smised"
    )
    cases_df = negatives_df.union(spark.sql("SELECT -1, 9999, 1")).selectExpr(
        "*", "'training' AS split"
    )
    for predictor_cls in (
        predictors.ProbabilityPredictor,
        predictors.RegressionPredictor,
    ):
        predictor = predictor_cls(outcomes.seriously_ill, ("age",), (0.001,))
        scored_rows = predictor.score(
            predictor.train(cases_df, str(tmp_path)), cases_df
        ).collect()
        assert [
            caseid for caseid, _, prediction in scored_rows if prediction > 0.5
        ] == [-1]


@pytest.mark.parametrize(
    ("labels", "answers"),
    [
        (["Working"], ["working"]),
        (["Outside the workforce"], ["outside"]),
        (["Jobless", "Outside the workforce"], ["jobless", "outside"]),
    ],
)
def test_only_classes_seen_in_training_are_predicted(spark, tmp_path, labels, answers):
    cases_df = make_silver_df(
        spark,
        [silver_record(n, employ=label, age=n) for n, label in enumerate(labels)] * 5,
    )
    scored_df = predictors.EMPLOYMENT.score(
        predictors.EMPLOYMENT.train(cases_df, str(tmp_path)), cases_df
    )
    assert_same_rows(
        scored_df.select("caseid", "prediction").distinct(), enumerate(answers)
    )


def test_outcome_absent_from_training_gets_zero_probability(spark, tmp_path):
    cases_df = make_silver_df(
        spark, [silver_record(1, livarag=2), silver_record(2, "validation", livarag=1)]
    )
    scored_df = predictors.HOMELESSNESS.score(
        predictors.HOMELESSNESS.train(cases_df, str(tmp_path)), cases_df
    )
    assert [row.probability for row in scored_df.collect()] == [0, 0]


def test_training_without_labels_raises_and_saves_no_model(spark, tmp_path):
    cases_df = make_silver_df(
        spark,
        [
            silver_record(1, employ="Full-time"),
            silver_record(2, "testing", employ="Jobless"),
        ],
    )
    cases_df.write.parquet(str(tmp_path / "silver_cases.parquet"))
    with pytest.raises(predictors.NoTrainingLabelsError):
        queries.employment_model(spark, str(tmp_path), str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize(
    "query",
    [
        queries.employment_model,
        queries.homelessness_model,
        queries.mental_health_days_model,
        queries.outcome_odds_ratios,
        queries.outcome_factor_importance,
        queries.nonresponse_weights,
        queries.patient_segments,
        queries.diagnosis_components,
        queries.latent_comorbidity_classes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_odds_ratios_have_zero_gradient_on_row_level_data(spark, odd_data):
    labeled_filter = "split = 'training' AND (employ LIKE 'Working%' OR employ IN ('Jobless', 'Outside the workforce'))"
    cases = _load_silver_cases(odd_data, labeled_filter)
    terms = [*FLAG_COLUMNS, *SERVICE_COLUMNS, "sap"]
    fitted = (
        queries.outcome_odds_ratios(spark, odd_data)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *terms]]
    )
    design_matrix = np.column_stack(
        [np.ones(len(cases)), _build_indicator_matrix(cases, terms)]
    )
    coefficients = np.log(fitted.odds_ratio.to_numpy())
    residuals = 1 / (
        1 + np.exp(-design_matrix @ coefficients)
    ) - cases.employ.str.startswith("Working").to_numpy(float)
    assert design_matrix.T @ residuals + np.r_[0, coefficients[1:]] == pytest.approx(
        0, abs=1e-8
    )
    assert list(fitted.exposed_rows) == list(design_matrix.sum(axis=0))


def test_principal_components_match_row_level_svd(spark, odd_data):
    indicators = _build_indicator_matrix(
        _load_silver_cases(odd_data, "split = 'training'"), FLAG_COLUMNS
    )
    _, singular_values, axes = np.linalg.svd(
        indicators - indicators.mean(axis=0), full_matrices=False
    )
    expected = [
        (
            component_no,
            flag,
            float(loading * np.sign(max(axis, key=abs))),
            float(value**2 / (singular_values**2).sum()),
        )
        for component_no, axis, value in zip(
            (1, 2, 3), axes, singular_values, strict=False
        )
        for flag, loading in zip(FLAG_COLUMNS, axis, strict=True)
    ]
    assert_same_rows(queries.diagnosis_components(spark, odd_data), expected)


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_latent_class_model_beats_single_class_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = queries.latent_comorbidity_classes(spark, data_dir).toPandas()
    shares = result.groupby("class_no").class_share.first().to_numpy()
    flag_probs = result.pivot(index="class_no", columns="flag", values="probability")[
        list(FLAG_COLUMNS)
    ].to_numpy()
    indicators = _build_indicator_matrix(_load_silver_cases(data_dir), FLAG_COLUMNS)

    def compute_likelihood(probs: np.ndarray) -> np.ndarray:
        return np.where(indicators == 1, probs, 1 - probs).prod(axis=1)

    mixture_likelihood = sum(
        share * compute_likelihood(probs)
        for share, probs in zip(shares, flag_probs, strict=True)
    )
    assert (
        np.log(mixture_likelihood / compute_likelihood(indicators.mean(axis=0))).mean()
        >= 0.15
    )
    assert list(shares) == sorted(
        shares, reverse=True
    ) and shares.sum() == pytest.approx(1)
    assert shares @ flag_probs == pytest.approx(indicators.mean(axis=0), abs=1e-9)
    assert result.equals(queries.latent_comorbidity_classes(spark, data_dir).toPandas())


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_segments_reduce_clustering_cost_and_match_saved_prototypes(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    profiles = queries.patient_segments(spark, data_dir, str(tmp_path)).collect()
    prototypes = {
        row.segment: row for row in spark.read.parquet(str(tmp_path)).collect()
    }

    def compute_min_cost(rows) -> int:
        value_counts = defaultdict(Counter)
        for row in rows:
            for name in PROFILE_COLUMNS:
                value_counts[name][row[name]] += row.row_count
        return sum(
            counts.total() - max(counts.values()) for counts in value_counts.values()
        )

    members = {
        segment: [row for row in profiles if row.segment == segment]
        for segment in range(1, 9)
    }
    cost = sum(
        row.row_count
        for row in profiles
        for name in PROFILE_COLUMNS
        if row[name] != prototypes[row.segment][name]
    )
    assert (
        cost
        == sum(map(compute_min_cost, members.values()))
        <= 0.8 * compute_min_cost(profiles)
    )
    assert all(
        prototypes[segment].row_count == sum(row.row_count for row in rows) > 0
        for segment, rows in members.items()
    )
    assert_same_rows(
        segment_profiles(
            extracts.silver_cases(spark, data_dir).repartition(5)
        ).profiles,
        profiles,
    )


def _rake_reference(rows: list[tuple], iterations: int) -> list[tuple]:
    respondents = [row[:-1] for row in rows if row[-1]]
    weights = [1.0] * len(respondents)
    for dim in list(range(len(rows[0]) - 1)) * iterations:
        target_totals, weighted_totals = Counter(row[dim] for row in rows), Counter()
        for row, weight in zip(respondents, weights, strict=True):
            weighted_totals[row[dim]] += weight
        weights = [
            w * target_totals[row[dim]] / weighted_totals[row[dim]]
            for row, w in zip(respondents, weights, strict=True)
        ]
    weight_by_cell = dict(zip(respondents, weights, strict=True))
    return [
        (*cell, count, weight_by_cell[cell])
        for cell, count in Counter(respondents).items()
    ]


def test_nonresponse_weights_match_row_level_raking(spark, odd_data):
    rows = (
        connect_duckdb(odd_data)
        .execute(
            "SELECT age, gender, race, region, livarag IN (1, 2, 3) FROM silver_cases"
        )
        .fetchall()
    )
    assert_same_rows(
        queries.nonresponse_weights(spark, odd_data), _rake_reference(rows, 20)
    )


def test_feature_importance_detects_signal_in_rare_and_null_categories(spark):
    housed = [
        silver_record(0, mh1=code, livarag=2)
        for code in [*range(70)] * 5 + [*range(70, 80)] * 2
    ]
    homeless = [silver_record(0, mh1=code, livarag=1) for code in (99, None)]
    patients = [
        {**row, "split": split}
        for row in housed + homeless
        for split in ("training", "validation")
    ]
    top_factor = factor_importance(
        make_silver_df(spark, patients), {"housed": outcomes.housed}, ["mh1"], trees=2
    ).first()
    assert (top_factor.importance, top_factor.validation_auc) == (1, 1)


def test_feature_importance_detects_synthetic_interaction(spark):
    rng, patients = random.Random(4), []
    for n in range(4000):
        age, sap, educ, veteran = (rng.randrange(1, 4) for _ in range(4))
        livarag = 1 if rng.random() < (0.8 if age == 1 and sap == 1 else 0.05) else 2
        split = "validation" if n % 5 == 0 else "training"
        patients.append(
            silver_record(
                n, split, age=age, sap=sap, educ=educ, veteran=veteran, livarag=livarag
            )
        )
    factors = ["educ", "age", "veteran", "sap"]
    ranking = factor_importance(
        make_silver_df(spark, patients), {"housed": outcomes.housed}, factors
    ).toPandas()
    assert set(ranking.factor[ranking.place <= 2]) == {"age", "sap"}
    assert ranking.importance[ranking.place <= 2].sum() > 0.9
    assert ranking.validation_auc.min() > 0.75


def test_feature_importance_on_silver_sums_to_one_and_meets_auc_threshold(
    spark, sample_data
):
    ranking = queries.outcome_factor_importance(spark, sample_data).toPandas()
    assert ranking.groupby("outcome").importance.sum().to_dict() == pytest.approx(
        {"working": 1, "housed": 1}
    )
    assert ranking.validation_auc.min() > 0.62


def test_matching_recovers_effect_under_simpsons_paradox(spark):
    # Most service users are in the age band with a low housing rate, but within each band their rate is
    # 10 percentage points higher than that of non-users.
    groups = [(1, 1, 80, 24), (1, 2, 20, 4), (2, 1, 20, 18), (2, 2, 80, 64)]
    patients = [
        silver_record(
            n, age=age, sphservice=service, livarag=2 if n < housed_count else 1
        )
        for age, service, size, housed_count in groups
        for n in range(size)
    ]
    effects_df = estimate_matched_effects(make_silver_df(spark, patients))
    result = effects_df.where("service = 'sphservice' AND outcome = 'housed'").first()
    assert (result.effect, result.crude_difference) == pytest.approx((0.10, -0.26))


def test_matched_effect_equals_row_level_reference(spark, odd_data):
    cursor = connect_duckdb(odd_data).execute(
        """SELECT (age, mh1, gender, smised, sap, statefip), opiservice = 1, livarag > 1 FROM silver_cases
        WHERE opiservice IN (1, 2) AND livarag IN (1, 2, 3)"""
    )
    users, controls = [], defaultdict(list)
    for profile, is_user, housed in cursor.fetchall():
        if is_user:
            users.append((profile, housed))
        else:
            for key_length in (6, 5, 2):
                controls[profile[:key_length]].append(housed)
    matches = [
        (housed, controls[profile] or controls[profile[:5]] or controls[profile[:2]])
        for profile, housed in users
    ]
    differences = [
        housed - np.mean(control_outcomes)
        for housed, control_outcomes in matches
        if control_outcomes
    ]
    result = (
        service_matched_comparison(spark, odd_data)
        .where("service = 'opiservice' AND outcome = 'housed'")
        .first()
    )
    assert (result.user_rows, result.matched_rows) == (len(users), len(differences))
    assert result.effect == pytest.approx(np.mean(differences))
