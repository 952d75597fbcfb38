"""Tests for sampling and splitting: expected proportions and determinism across input layouts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselake import extracts
from caselake.operators import queries
from caselake.operators.sampling import SplitRule, assign_splits, sample_by_stratum
from caselake.runtime import literal_table
from tests.support import (
    SPLIT_SHARES,
    assert_same_rows,
    assert_proportion_close,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def visits(spark):
    """Return 30,000 rows in three strata, one of them null. A third of the rows belong to one patient."""
    row_id = F.col("id")
    patient = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, F.floor(row_id / 12) + 1)
    stratum = F.nullif(F.floor(row_id / 10_000), F.lit(2))
    return spark.range(30_000).select(
        "id", patient.alias("patient"), stratum.alias("stratum")
    )


def test_split_proportions_hold_in_every_stratum(visits):
    for _, split, count in (
        assign_splits(visits).groupBy("stratum", "split").count().collect()
    ):
        assert_proportion_close(count, 10_000, SPLIT_SHARES[split])


def test_split_depends_on_seed_but_not_partitioning_or_column_order(visits):
    baseline = to_sorted_tuples(assign_splits(visits).select("id", "split"))
    rearranged_df = visits.repartition(7).select(*reversed(visits.columns))
    assert baseline == to_sorted_tuples(
        assign_splits(rearranged_df).select("id", "split")
    )
    assert baseline != to_sorted_tuples(
        assign_splits(visits, SplitRule(seed=1)).select("id", "split")
    )


def test_group_split_keeps_patients_together_and_distributes_null_keys(visits):
    rows = to_sorted_tuples(
        assign_splits(visits, SplitRule(keep_together="patient")).select(
            "patient", "split"
        )
    )
    assert set(
        Counter(patient for patient, _ in set(rows) if patient is not None).values()
    ) == {1}
    assert_proportion_close(rows.count((None, "testing")), 10_000, 0.2)


@pytest.mark.parametrize("as_table", [False, True])
def test_each_stratum_is_sampled_with_its_own_fraction(spark, visits, as_table):
    fractions = {(0,): 0.1, (None,): 1.0}
    if as_table:
        fractions = literal_table(
            spark,
            [(0, 0.1), (None, 1.0), (None, 1.0)],
            "stratum bigint, fraction double",
        )
    sample_df = sample_by_stratum(visits, ["stratum"], fractions, default_fraction=0.5)
    counts = dict(sample_df.groupBy("stratum").count().collect())
    assert sample_df.columns == visits.columns
    assert counts[None] == 10_000
    assert_proportion_close(counts[0], 10_000, 0.1)
    assert_proportion_close(counts[1], 10_000, 0.5)


def test_sample_is_independent_of_split_with_same_seed(visits):
    testing_df = assign_splits(visits).filter("split = 'testing'").drop("split")
    assert_proportion_close(
        sample_by_stratum(testing_df, ["stratum"], default_fraction=0.8).count(),
        testing_df.count(),
        0.8,
    )


def test_rejects_out_of_range_fractions(visits):
    with pytest.raises(ValueError, match="80"):
        SplitRule(train_fraction=80)
    with pytest.raises(ValueError, match="-0.1"):
        sample_by_stratum(visits, ["stratum"], {(0,): -0.1})


def test_stratified_sample_is_subset_of_silver(spark, odd_data):
    source_counts = Counter(
        to_sorted_tuples(extracts.silver_cases(spark, odd_data).drop("split"))
    )
    sample_counts = Counter(
        to_sorted_tuples(queries.stratified_sample(spark, odd_data))
    )
    assert sample_counts <= source_counts
    assert_proportion_close(sample_counts.total(), source_counts.total(), 0.8)


def test_split_by_patient_covers_bronze_without_overlap(spark, odd_data):
    split_df = queries.three_way_split(spark, odd_data)
    assert_same_rows(
        split_df.drop("split"), extracts.load_bronze_cases(spark, odd_data)
    )
    patient_splits_df = (
        split_df.dropna(subset="caseid").select("caseid", "split").distinct()
    )
    assert (
        patient_splits_df.count()
        == patient_splits_df.select("caseid").distinct().count()
    )
