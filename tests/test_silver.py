"""Tests for the silver layer: custom configuration, schema validation and synchronization with bronze."""

import pytest
from pyspark.sql import functions as F

from caselake import Codebook, Lake, SplitRule, build_gold, build_silver, extracts
from caselake.operators.validation import SchemaMismatchError
from caselake.plans import inventory, queries
from caselake.plans.bronze import ingest_null_free_deliveries
from caselake.plans.datasets import DEMOGRAPHICS, GOLD_DATASETS
from caselake.plans.expected_sql import BRONZE_UPSERT
from caselake.plans.maintenance import apply_revisions_to_lake
from caselake.plans.silver import (
    SplitValidationError,
    publish_splits,
    reconcile_silver,
    transform_to_silver,
    write_silver,
)
from caselake.records import SPLITS, STRATUM_COLUMNS
from caselake.sources.expected_sql import BRONZE_SQL
from tests.odd_rows import DST_GAP_TIMESTAMP, NULL_RECORD, make_revision
from tests.support import (
    CODEBOOK,
    assert_same_rows,
    get_parquet_file_mtimes,
    connect_duckdb,
    get_executed_plan,
    record,
    records,
    revisions,
    silver_record,
    make_silver_df,
)


def _with_read_counter(df):
    """Return the instrumented DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_silver_build_and_null_check_each_read_input_once(spark, lake):
    df, counter = _with_read_counter(
        records(spark, [record(n, gender=1 + n % 2) for n in range(50)])
    )
    write_silver(lake, transform_to_silver(df, CODEBOOK))
    assert counter.value == lake.load_all_splits().count() == 50
    assert {lake.silver(split).stored_layout() for split in SPLITS} == {STRATUM_COLUMNS}
    ingest_null_free_deliveries(lake, df)
    assert counter.value == 100


def test_materialized_bronze_cases_do_not_repeat_deduplication(spark, odd_data):
    assert "Aggregate" not in get_executed_plan(
        extracts.load_materialized_bronze_cases(spark, odd_data)
    )


def test_configured_columns_are_decoded_and_config_is_persisted(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), decoded=["veteran"], strata=["region", "educ"])
    lake.bronze().overwrite(
        records(
            spark,
            [record(1, veteran=2), record(2, gender=2, veteran=None, region=None)],
        )
    )
    build_silver(
        lake,
        codebook := Codebook({"veteran": {1: "Yes", 2: "No"}}),
        rule := SplitRule(1.0, 0.0),
    )

    reopened_lake = Lake.open(spark, lake.root)
    build_gold(reopened_lake)
    assert (reopened_lake.stored_codebook(), reopened_lake.stored_rule()) == (
        codebook,
        rule,
    )
    assert reopened_lake.silver("training").stored_layout() == ("region", "educ")
    columns = ["caseid", "gender", "veteran"]
    assert_same_rows(
        reopened_lake.load("silver").select(columns), [(1, 1, "No"), (2, 2, None)]
    )
    assert_same_rows(
        reopened_lake.load("gold", dataset=DEMOGRAPHICS).select(columns),
        [(1, 1, 0), (2, 0, 1)],
    )


def test_regional_build_decodes_every_bronze_row(spark, any_data):
    result_df = queries.lake_build_configured(spark, any_data)
    expected = connect_duckdb(any_data).execute(
        f"""SELECT caseid, coalesce(label, educ::TEXT), (veteran IS DISTINCT FROM 2)::INT, region
        FROM {BRONZE_SQL} LEFT JOIN codebook ON column_name = 'educ' AND code = educ"""
    )
    assert_same_rows(
        result_df.select("caseid", "educ", "veteran", "region"), expected.fetchall()
    )


def test_mismatched_schema_file_fails_build_before_writing_silver(
    spark, lake, tmp_path, odd_data
):
    (tmp_path / "silver.json").write_text(lake.silver_schema.json())
    with pytest.raises(SchemaMismatchError, match="educ is string, not integer"):
        queries.lake_build_configured(
            spark, odd_data, lake.root, str(tmp_path / "silver.json")
        )
    assert [path.name for path in (tmp_path / "lake").iterdir()] == ["bronze"]


def test_publish_splits_writes_nothing_unless_all_splits_are_valid(spark, lake):
    old_df, new_df = (
        make_silver_df(spark, [silver_record(caseid)]).drop("split")
        for caseid in (1, 2)
    )
    publish_splits(lake, old_df, old_df, old_df)
    mtimes_before = get_parquet_file_mtimes(lake.root)
    with pytest.raises(
        SplitValidationError, match="testing.*note is extra.*validation.*age is missing"
    ) as exc_info:
        publish_splits(
            lake, new_df, new_df.withColumn("note", F.lit("")), new_df.drop("age")
        )
    assert [error.failure for error in exc_info.value.faults.values()] == [
        "extra",
        "missing",
    ]
    assert get_parquet_file_mtimes(lake.root) == mtimes_before
    publish_splits(lake, new_df, new_df.limit(0), new_df)
    assert_same_rows(
        lake.load_all_splits().select("caseid", "split"),
        [(2, "training"), (2, "validation")],
    )


def test_reconciliation_counts_missing_and_surplus_silver_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), strata=["race"])
    codebook = Codebook(dict.fromkeys(STRATUM_COLUMNS, {1: "One", 2: "", 3: "Three"}))
    lake.bronze().overwrite(
        records(spark, [record(1), record(2), record(3, race=2), record(4, race=3)])
    )
    silver_rows = [
        silver_record(1),
        silver_record(1, "testing"),
        silver_record(2, age=9),
        silver_record(3, race=None),
    ]
    write_silver(
        lake, make_silver_df(spark, [*silver_rows, silver_record(5, race="Five")])
    )
    mtimes_before = get_parquet_file_mtimes(lake.root)
    assert_same_rows(
        reconcile_silver(lake, codebook).strata,
        [
            ("One", 2, 3, 2, 1, None, 0.5, 0.5, 1.0, 1, 2),
            (None, 1, 1, 1, None, None, 0.25, 0.25, None, 0, 0),
            ("Three", 1, None, None, None, None, 0.25, None, None, 1, 0),
            ("Five", None, 1, 1, None, None, None, 0.25, None, 0, 1),
        ],
    )
    assert mtimes_before.items() < get_parquet_file_mtimes(lake.root).items()
    totals = spark.read.parquet(f"{lake.root}/reconciliation").first().asDict()
    assert totals == {
        "bronze_rows": 4,
        "training_rows": 4,
        "testing_rows": 1,
        "validation_rows": 0,
    }


def test_revisions_propagate_to_all_tables_and_preserve_split_assignments(spark, lake):
    lake.bronze().overwrite(
        records(spark, [record(n, age=2 + n % 5) for n in range(40)] + [record(None)])
    )
    build_silver(lake, CODEBOOK)
    build_gold(lake)
    split_by_caseid = dict(lake.load_all_splits().select("caseid", "split").collect())
    changes = [
        make_revision(n, DST_GAP_TIMESTAMP, record(n, age=14, gender=2, statefip=2))
        for n in [*range(1, 20), 99]
    ]
    changes = revisions(
        spark,
        [
            *changes,
            make_revision(
                100, DST_GAP_TIMESTAMP, {**NULL_RECORD, "caseid": 0}, withdrawn=True
            ),
        ],
    )

    apply_revisions_to_lake(lake, changes, CODEBOOK)
    del split_by_caseid[0]
    assert_same_rows(
        lake.load_all_splits().filter("NOT caseid <=> 99").select("caseid", "split"),
        split_by_caseid.items(),
    )
    assert_same_rows(
        lake.load_all_splits().drop("split"),
        transform_to_silver(lake.load("bronze"), CODEBOOK).drop("split"),
    )
    for _, split, dataset in inventory.GOLD_TABLES:
        assert_same_rows(
            lake.load("gold", split, dataset),
            GOLD_DATASETS[dataset].build(lake.load("silver", split)),
        )

    mtimes_after = get_parquet_file_mtimes(lake.root)
    apply_revisions_to_lake(lake, changes, CODEBOOK)
    assert get_parquet_file_mtimes(lake.root) == mtimes_after


def test_revised_lake_contains_upserted_records(spark, any_data):
    columns = "caseid, livarag, detnlf, smised, veteran, age"
    expected = (
        connect_duckdb(any_data)
        .execute(f"SELECT {columns} FROM ({BRONZE_UPSERT})")
        .fetchall()
    )
    assert_same_rows(
        queries.lake_apply_revisions(spark, any_data).select(columns.split(", ")),
        expected,
    )


def test_reconciliation_differences_match_unpropagated_revisions(spark, any_data):
    def count_except_all(left_sql: str, right_sql: str) -> int:
        return (
            connect_duckdb(any_data)
            .execute(
                f"SELECT count(*) FROM (FROM {left_sql} EXCEPT ALL FROM {right_sql})"
            )
            .fetchall()[0][0]
        )

    strata = queries.bronze_silver_reconciliation(spark, any_data).collect()
    revised_sql = f"({BRONZE_UPSERT})"
    assert sum(row.missing_rows for row in strata) == count_except_all(
        revised_sql, BRONZE_SQL
    )
    assert sum(row.surplus_rows for row in strata) == count_except_all(
        BRONZE_SQL, revised_sql
    )
