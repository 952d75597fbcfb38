"""Tests that check named queries against hand-computed results on small synthetic datasets."""

from math import sqrt

import pytest

from caselake.catalog import discover_queries
from tests.support import assert_same_rows, silver_record, make_silver_df

OTHER_STRATUM_COLUMNS = ("race", "ethnic", "marstat", "employ")
SPLIT_PATIENT_RECORDS = [
    *(silver_record(1, gender=gender) for gender in ("Female", "Female", "Male")),
    *(
        silver_record(2, "testing", gender=gender)
        for gender in ("Male", None, None, None)
    ),
    silver_record(3, "validation", gender="Female"),
]
# State 1 has one young and three older patients, state 2 the reverse.
STATE_PATIENT_RECORDS = [
    silver_record(
        n,
        statefip=state,
        age=age,
        anxietyflg=anxiety,
        adhdflg=adhd,
        sphservice=hospital,
        livarag=housing,
    )
    for n, (state, age, anxiety, adhd, hospital, housing) in enumerate(
        [
            (1, 1, 1, 1, 1, 2),
            (1, 2, 1, 1, 1, 2),
            (1, 2, 0, 0, 2, 1),
            (1, 2, 0, 0, 2, 2),
            (2, 1, 1, 0, 1, 1),
            (2, 1, 1, 0, 2, 2),
            (2, 1, -9, 1, 2, 2),
            (2, 2, 0, 0, 2, 1),
        ]
    )
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(patients: list[dict], query_name: str, **kwargs):
        make_silver_df(spark, patients).coalesce(1).write.parquet(
            str(tmp_path / "silver_cases.parquet")
        )
        return discover_queries()[query_name](spark, str(tmp_path), **kwargs)

    return run_query


def test_service_counts_count_non_null_codes_and_distinct_patients(run):
    patients = [
        silver_record(1, sphservice=2),
        silver_record(1, sphservice=None),
        silver_record(None, sphservice=-9),
        silver_record(2, year=None, cmpservice=None),
        silver_record(3, "testing"),
    ]
    expected = [
        (2020, 1, "SPHSERVICE", 2, "CMPSERVICE", 3, 1),
        (None, 1, "SPHSERVICE", 1, "CMPSERVICE", 0, 1),
    ]
    assert_same_rows(run(patients, "sql_service_counts"), expected)


def test_largest_strata(run):
    assert_same_rows(
        run(SPLIT_PATIENT_RECORDS, "largest_strata").drop(*OTHER_STRATUM_COLUMNS),
        [
            (1, "Female", 2, "66.67", None, None, 1, "100.00"),
            (2, "Male", 1, "33.33", 1, "25.00", None, None),
            (3, None, None, None, 3, "75.00", None, None),
        ],
    )


def test_source_vs_split_balance_and_totals(run, spark, tmp_path):
    assert_same_rows(
        run(
            SPLIT_PATIENT_RECORDS,
            "source_vs_split_balance",
            target=str(tmp_path / "totals"),
        ).drop(*OTHER_STRATUM_COLUMNS),
        [
            ("Female", 3, 3 / 8, 2, 2 / 3, None, None),
            ("Male", 2, 2 / 8, 1, 1 / 3, 1, 1 / 4),
            (None, 3, 3 / 8, None, None, 3, 3 / 4),
        ],
    )
    totals = spark.read.parquet(str(tmp_path / "totals")).first().asDict()
    assert totals == {
        "source_rows": 8,
        "training_rows": 3,
        "testing_rows": 4,
        "validation_rows": 1,
    }


def test_layout_search_prefers_more_partitions_then_lower_skew(run):
    # Partition sizes are 4, 4 and 4 rows by age; 6, 4 and 2 by education; and 4, 2, 2, 2 and 2 by both.
    educ_levels = [1] * 6 + [2] * 4 + [3] * 2
    patients = [
        silver_record(n, age=n // 4, educ=level) for n, level in enumerate(educ_levels)
    ]
    cv = sqrt(0.8) / 2.4
    expected = [(1, "age", 3, 0.0, 2.0), (2, "educ", 5, cv, 2.5 + 0.5 / (1 + cv))]
    assert_same_rows(run(patients, "partition_layout_search"), expected)


def test_score_evaluation(run):
    # Diagnosis 1 scores 3/4 and diagnosis 2 scores 1/3. Diagnosis 3 is unseen in training and scores 1/2.
    training = [silver_record(0, mh1=1, smised=1)] * 2 + [
        silver_record(0, mh1=2, smised=3)
    ]
    testing = [
        silver_record(0, "testing", mh1=mh1, smised=smised)
        for mh1, smised in [(1, 1), (1, 3), (2, 3), (3, 2)]
    ]
    brier_score = (1 / 16 + 9 / 16 + 1 / 9 + 1 / 4) / 4
    overall_df = run(training + testing, "outcome_score_evaluation").filter(
        "attribute = 'all'"
    )
    assert_same_rows(overall_df, [("all", None, 4, 2, 2.5 / 4, brier_score)])


def test_trends_distinguish_missing_group_from_missing_year(run):
    years_and_ages = [(2018, 1), (2019, 1), (2019, 2), (2019, 2), (2021, 2), (None, 2)]
    trends_df = run(
        [silver_record(0, year=year, age=age) for year, age in years_and_ages],
        "demographic_trends",
    )
    assert_same_rows(
        trends_df.filter("attribute = 'age'").drop("attribute"),
        [
            ("1", 2018, 1, 1.0, None),
            ("1", 2019, 1, 1 / 3, 1.0),
            ("2", 2019, 2, 2 / 3, 0.0),
            ("2", 2021, 1, 1.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("name", "rows", "expected"),
    [
        (
            "diagnosis_prevalence",
            "flag = 'anxietyflg'",
            [
                (2020, 1, "anxietyflg", 4, 2, 1 / 2, 4 / 7, 2),
                (2020, 2, "anxietyflg", 3, 2, 2 / 3, 4 / 7, 1),
            ],
        ),
        (
            "age_adjusted_prevalence",
            "flag = 'anxietyflg'",
            [
                (1, "anxietyflg", 4, 1 / 2, (1 + 1 / 3) / 2),
                (2, "anxietyflg", 4, 1 / 2, (2 / 3 + 0) / 2),
            ],
        ),
        (
            "comorbidity_pairs",
            "flag_a = 'anxietyflg' AND flag_b = 'adhdflg'",
            [
                (
                    "anxietyflg",
                    "adhdflg",
                    4,
                    3,
                    2,
                    8 * 2 / (4 * 3),
                    (8 * 2 - 4 * 3) / sqrt(4 * 4 * 3 * 5),
                )
            ],
        ),
        (
            "expected_hospital_use",
            "true",
            [
                (2020, 1, 4, 2, 1 / 2 + 3 / 4, 2 / 1.25),
                (2020, 2, 4, 1, 3 / 2 + 1 / 4, 1 / 1.75),
            ],
        ),
        (
            "service_outcome_odds",
            "service = 'sphservice' AND outcome = 'housed'",
            [("sphservice", "housed", 3, 5, 2 / 3, 3 / 5, (1 * 1 / 3) / (1 * 2 / 3))],
        ),
        (
            "outcome_factor_association",
            "outcome = 'livarag' AND factor = 'age'",
            [
                (
                    "livarag",
                    "age",
                    8,
                    8 * (1 * 2 - 2 * 3) ** 2 / (3 * 5 * 4 * 4),
                    1,
                    sqrt(1 / 15),
                )
            ],
        ),
    ],
)
def test_report_on_two_state_sample(run, name, rows, expected):
    assert_same_rows(run(STATE_PATIENT_RECORDS, name).filter(rows), expected)
