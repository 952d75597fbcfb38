"""Tests that tables too large to aggregate in one task are repartitioned into bounded tasks with the same results."""

import pytest
from pyspark.sql import functions as F

from caselake.catalog import discover_queries
from caselake.operators import grouping
from caselake.operators.cleaning import clean
from caselake.records import STRATUM_COLUMNS
from caselake.runtime import literal_table
from tests.odd_rows import DST_GAP_TIMESTAMP, NULL_RECORD, make_revision
from tests.support import (
    assert_same_rows,
    to_csv_text,
    get_executed_plan,
    record,
    records,
    revisions,
    silver_record,
    make_silver_df,
    to_sorted_tuples,
)

QUERIES = [
    "dedupe_rows",
    "layer_counts",
    "null_gate",
    "null_profile",
    "nullability_check",
    "record_consistency",
    "three_way_split",
    "code_frequencies",
    "group_proportions",
    "missing_rates_by_state",
    "bronze_silver_reconciliation",
    "cleaning_report",
    "except_rows",
    "bronze_upsert",
    "lake_build_configured",
    "silver_build",
    "bronze_replace_resubmitted",
]


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Provide a function that limits rows per task and returns a list tracking the sizes of tables repartitioned later."""

    def set_rows_per_task(rows_per_task: int) -> list[int]:
        table_sizes = []
        original_task_count = grouping._task_count
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
        monkeypatch.setattr(grouping, "MAX_ROWS_PER_TASK", rows_per_task)
        monkeypatch.setattr(
            grouping,
            "_task_count",
            lambda size: table_sizes.append(size) or original_task_count(size),
        )
        return table_sizes

    return set_rows_per_task


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write synthetic extracts with duplicates, nulls and all-null rows, and return their directory."""
    bronze_rows = [
        *(record(n % 20, nummhs=n % 2) for n in range(30)),
        *[record(None, age=None), NULL_RECORD] * 2,
    ]
    silver_rows = [
        *map(silver_record, range(10)),
        *(silver_record(n, "testing") for n in [*range(5, 20), None, None]),
    ]
    lines = [
        (1, *line) for line in enumerate(to_csv_text(bronze_rows[15:]).splitlines())
    ]
    labels = [(name, 1, "One") for name in (*STRATUM_COLUMNS, "educ", "veteran")]
    contract_schema = "contract_name string, ordinal int, column_name string, data_type string, is_nullable boolean"
    tables = {
        "case_records": records(spark, bronze_rows),
        "silver_cases": make_silver_df(spark, silver_rows),
        "case_revisions": revisions(
            spark,
            [
                make_revision(n, DST_GAP_TIMESTAMP, record(n, age=2))
                for n in range(10, 25)
            ],
        ),
        "csv_lines": literal_table(
            spark, lines, "file_id long, line_no long, line_text string"
        ),
        "codebook": literal_table(
            spark, labels, "column_name string, code int, label string"
        ),
        "schema_contracts": literal_table(
            spark, [("bronze", 1, "age", "integer", False)], contract_schema
        ),
    }
    extracts_dir = tmp_path_factory.mktemp("extracts")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{extracts_dir}/{name}.parquet")
    return str(extracts_dir)


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_clean_bounds_partition_size_regardless_of_table_size(
    spark, shrink_tasks, size
):
    shrink_tasks(200)
    cleaned_df = clean(spark.range(size, numPartitions=1))
    partition_sizes = [
        row["count"]
        for row in cleaned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 300
    assert "Aggregate" not in get_executed_plan(cleaned_df).partition("Exchange")[2]


def test_frequent_duplicates_are_partially_aggregated_before_shuffle(
    spark, shrink_tasks
):
    shrink_tasks(50)
    rows = [(None, 1)] * 500 + [(1, None)] * 2 + [(n, n) for n in range(100)]
    df = literal_table(spark, rows, "`a.b` int, c int")
    counts_df = grouping.aggregate_records(df, df.columns, copies=F.count("*"))
    assert counts_df.columns == ["a.b", "c", "copies"]
    assert "partial_count" in get_executed_plan(counts_df).rpartition("Exchange")[2]
    assert_same_rows(
        counts_df, [(None, 1, 500), (1, None, 2), *((n, n, 1) for n in range(100))]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_repartitions_large_table_without_changing_result(
    spark, data_dir, shrink_tasks, name
):
    query = discover_queries()[name]
    expected = to_sorted_tuples(query(spark, data_dir))
    repartitioned_table_sizes = shrink_tasks(10)
    assert_same_rows(query(spark, data_dir), expected)
    assert expected and repartitioned_table_sizes
