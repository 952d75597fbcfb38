"""Tests that compare approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from caselake.operators.queries import approx_frequent_profiles, approx_partition_advice
from caselake.reports.queries import approx_revision_delay, approx_unique_patients
from tests.support import connect_duckdb, to_sorted_tuples


@pytest.fixture(params=["odd_data", "empty_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_cardinalities_are_within_tolerance(spark, data):
    advice = sorted(
        approx_partition_advice(spark, data).collect(), key=lambda row: row.ordinal
    )
    row_count, *exact_cardinalities = (
        connect_duckdb(data)
        .execute("SELECT count(*), count(DISTINCT [COLUMNS(*)]) FROM case_revisions")
        .fetchall()[0]
    )
    assert len(advice) == (44 if row_count else 0)
    for column, cardinality in zip(advice, exact_cardinalities, strict=False):
        assert column.cardinality == pytest.approx(cardinality, rel=0.05, abs=1)
        assert (column.row_count, column.eligible) == (
            row_count,
            2 * column.cardinality <= row_count,
        )
    ranked_candidates = sorted(
        (column for column in advice if column.eligible),
        key=lambda column: -column.cardinality,
    )
    assert [column for column in advice if column.chosen] == ranked_candidates[:1]


def test_approx_unique_patients_is_within_tolerance(spark, data):
    exact = connect_duckdb(data).execute(
        """SELECT ['year,statefip', 'year', 'statefip', 'all'][1 + grouping(year, statefip)], year, statefip,
            count(*), count(DISTINCT caseid)
        FROM case_records WHERE caseid IS NOT NULL GROUP BY CUBE (year, statefip) HAVING count(*) > 0"""
    )
    pairs = zip(
        to_sorted_tuples(approx_unique_patients(spark, data)),
        to_sorted_tuples(exact.fetchall()),
        strict=True,
    )
    for (*group, estimate), (*expected_group, exact_count) in pairs:
        assert group == expected_group
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_frequent_profiles_matches_exact_result(spark, data):
    exact = connect_duckdb(data).execute(
        """SELECT gender, race, ethnic, marstat, employ, age, mh1, count(*) FROM silver_cases GROUP BY ALL
        HAVING 1000 * count(*) >= (SELECT count(*) FROM silver_cases)"""
    )
    assert to_sorted_tuples(approx_frequent_profiles(spark, data)) == to_sorted_tuples(
        exact.fetchall()
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    exact = connect_duckdb(data).execute(
        """SELECT statefip, list_sort(list(date_diff('microsecond', changed_at, received_at) / 1e6))
        FROM (SELECT DISTINCT * FROM case_revisions WHERE changed_at IS NOT NULL) GROUP BY statefip"""
    )
    delays_by_state = dict(exact.fetchall())
    for state, count, *quantiles, max_delay in approx_revision_delay(
        spark, data
    ).collect():
        delays = delays_by_state.pop(state)
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank_tolerance = 0.005 * count + 1
            assert delay in delays
            assert (
                bisect_left(delays, delay) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(delays, delay) + rank_tolerance
            )
    assert not delays_by_state
