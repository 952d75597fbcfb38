"""Tests for lake builds, rebuilds, and incremental updates to the silver and gold layers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselake import (
    Codebook,
    Lake,
    SplitRule,
    build_gold,
    build_lake,
    extracts,
    run_sql,
)
from caselake.operators.queries import decode_labels
from caselake.operators.validation import SchemaMismatchError
from caselake.plans import inventory, queries
from caselake.plans.bronze import write_bronze
from caselake.plans.datasets import (
    DEMOGRAPHICS,
    DIAGNOSIS,
    GOLD_DATASETS,
    OUTCOMES,
    SERVICES,
)
from caselake.plans.gold import refresh_gold
from caselake.plans.lake import UnknownTableError, create_unpartitioned_lake
from caselake.plans.silver import append_release, filter_split, write_silver
from caselake.records import SPLITS, STRATUM_COLUMNS
from caselake.sources.expected_sql import BRONZE_SQL, DATA_LINES
from caselake.sources.table import IncompleteTableError, Table
from tests.support import (
    CODEBOOK,
    SPLIT_SHARES,
    assert_same_rows,
    assert_proportion_close,
    to_csv_text,
    get_parquet_file_mtimes,
    connect_duckdb,
    record,
    records,
    silver_record,
    make_silver_df,
    to_sorted_tuples,
)

RECORDS = [
    record(n, statefip=[1, 2, None][n % 3], gender=1 + n % 2, age=n % 14)
    for n in range(90)
]


@pytest.fixture
def raw(tmp_path) -> str:
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "first.csv").write_text(to_csv_text(RECORDS[:60]) + ",,,\n")
    (raw_dir / "second.csv").write_text(to_csv_text(RECORDS[50:]))
    return str(raw_dir)


def _decode_reference(df, codebook: Codebook, columns) -> list[dict]:
    def decode_value(name, code):
        return (
            code
            if name not in columns or code is None
            else codebook.labels[name].get(code, str(code))
        )

    return [
        {name: decode_value(name, code) for name, code in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    lake, raw, tmp_path, monkeypatch
):
    original_finish_overwrite = Table.finish_overwrite

    def fail_on_testing_split(table, stamp):
        if table.path.endswith("silver/testing"):
            raise InterruptedError
        original_finish_overwrite(table, stamp)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "finish_overwrite", fail_on_testing_split)
        build_lake(lake, raw, CODEBOOK)
    assert not get_parquet_file_mtimes(f"{lake.root}/gold")
    with pytest.raises(IncompleteTableError):
        lake.load("silver", "testing")

    completed_files = get_parquet_file_mtimes(
        f"{lake.root}/bronze"
    ) | get_parquet_file_mtimes(f"{lake.root}/silver/training")
    build_lake(lake, raw, CODEBOOK)
    all_files = get_parquet_file_mtimes(lake.root)
    assert completed_files.items() <= all_files.items()
    build_lake(lake, raw, CODEBOOK)
    assert get_parquet_file_mtimes(lake.root) == all_files

    reference_lake = Lake(lake.spark, str(tmp_path / "undisturbed"))
    build_lake(reference_lake, raw, CODEBOOK)
    for name in inventory.ALL_TABLES:
        assert_same_rows(lake.load(*name), reference_lake.load(*name))
    assert_same_rows(lake.load("bronze"), RECORDS)
    assert_same_rows(
        inventory.reconcile_layers(lake),
        [(state, 30, 30, 30, 30) for state in (1, 2, None)],
    )
    assert [row.dataset_rows for row in inventory.count_table_rows(lake).collect()] == [
        90
    ] * 16
    assert lake.silver("training").stored_layout() == STRATUM_COLUMNS
    assert [lake.gold(name, "training").stored_layout() for name in GOLD_DATASETS] == [
        ("statefip",),
        (),
        (),
        (),
    ]


def test_config_or_input_change_triggers_rebuild(lake, raw, tmp_path):
    build_lake(lake, raw, CODEBOOK)
    bronze_files = get_parquet_file_mtimes(f"{lake.root}/bronze")
    training_only_rule = SplitRule(1.0, 0.0)
    build_lake(lake, raw, CODEBOOK, training_only_rule)
    assert get_parquet_file_mtimes(f"{lake.root}/bronze") == bronze_files
    assert [lake.load("gold", split, DEMOGRAPHICS).count() for split in SPLITS] == [
        90,
        0,
        0,
    ]

    (tmp_path / "raw" / "third.csv").write_text(to_csv_text([record(1000)]))
    build_lake(lake, raw, CODEBOOK, training_only_rule)
    assert lake.load("gold", dataset=SERVICES).count() == 91


def test_missing_codebook_entry_fails_before_writing_silver_and_gold(lake, raw):
    with pytest.raises(KeyError, match="employ"):
        build_lake(
            lake, raw, Codebook({name: {1: "x"} for name in STRATUM_COLUMNS[:-1]})
        )
    assert get_parquet_file_mtimes(lake.root) == get_parquet_file_mtimes(
        f"{lake.root}/bronze"
    )


def test_bronze_rejects_schema_mismatch_before_writing(spark, lake):
    with pytest.raises(SchemaMismatchError, match="age is missing"):
        write_bronze(lake, records(spark, RECORDS).drop("age"))
    assert not get_parquet_file_mtimes(lake.root)


@pytest.mark.parametrize(
    "name", [("platinum",), ("silver", "holdout"), ("gold",), ("gold", None, "totals")]
)
def test_load_rejects_unknown_table_names(lake, name):
    with pytest.raises(UnknownTableError):
        lake.load(*name)


def test_run_sql_result_stays_bound_to_its_source_table(spark):
    lake = create_unpartitioned_lake(spark)
    write_silver(
        lake, make_silver_df(spark, [silver_record(1), silver_record(2, "testing")])
    )
    statement = "SELECT CASEID, 'a' AS TWICE, 'b' AS TWICE FROM table;\n"
    training_df, testing_df = (
        run_sql(lake, statement, "silver", split) for split in (None, "testing")
    )
    assert (training_df.collect(), testing_df.collect()) == (
        [(1, "a", "b")],
        [(2, "a", "b")],
    )


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        (("bronze", None, None), BRONZE_SQL),
        (("silver", "validation", None), "silver_cases WHERE split = 'validation'"),
        (("gold", "testing", SERVICES), "silver_cases WHERE split = 'testing'"),
    ],
    ids=["bronze", "silver", "gold"],
)
def test_sql_file_builds_and_queries_only_the_selected_table(
    spark, lake, tmp_path, odd_data, table, rows
):
    statement = "SELECT 'a' AS KIND, COUNT(SPHSERVICE) AS TOTAL, 'b' AS KIND, COUNT(CMPSERVICE) AS TOTAL FROM"
    (tmp_path / "report.sql").write_text(f"{statement} table;")
    result_df = queries.adhoc_layer_sql(
        spark, odd_data, lake.root, str(tmp_path / "report.sql"), *table
    )
    assert (
        result_df.collect()
        == connect_duckdb(odd_data).execute(f"{statement} {rows}").fetchall()
    )
    assert get_parquet_file_mtimes(lake.root) == get_parquet_file_mtimes(
        lake.table(*table).path
    )


def test_silver_contains_each_decoded_bronze_row_exactly_once(spark, any_data):
    silver_rows = to_sorted_tuples(queries.silver_build(spark, any_data))
    bronze_df = extracts.load_bronze_cases(spark, any_data)
    codebook = extracts.codebook(spark, any_data)
    assert_same_rows(
        [row[:-1] for row in silver_rows],
        _decode_reference(bronze_df, codebook, STRATUM_COLUMNS),
    )
    for split, count in Counter(row[-1] for row in silver_rows).items():
        assert_proportion_close(count, len(silver_rows), SPLIT_SHARES[split])


def test_decodes_all_codebook_columns(spark, odd_data):
    cases_df = extracts.case_records(spark, odd_data)
    codebook = extracts.codebook(spark, odd_data)
    assert_same_rows(
        decode_labels(spark, odd_data),
        _decode_reference(cases_df, codebook, codebook.labels),
    )


def test_append_release_adds_only_new_rows_and_is_idempotent(spark, lake):
    # Two codes share a label, so two distinct records are identical after decoding. An empty label is stored as null.
    codebook = Codebook(
        {name: {1: "One", 2: "Same", 3: "Same", 4: ""} for name in STRATUM_COLUMNS}
    )
    write_silver(lake, make_silver_df(spark, [silver_record(1, "validation")] * 2))
    existing_files = get_parquet_file_mtimes(lake.root)
    release_df = records(
        spark,
        [
            record(1),
            record(2),
            record(2),
            record(3, race=2),
            record(3, race=3),
            record(4, race=4),
        ],
    )
    for _ in range(2):
        append_release(lake, release_df, codebook)
        assert_same_rows(
            lake.load_all_splits().select("caseid"),
            [(1,), (1,), (2,), (3,), (3,), (4,)],
        )
    assert existing_files.items() <= get_parquet_file_mtimes(lake.root).items()


def test_silver_append_reports_row_counts_by_year_and_split(spark, any_data):
    conn = connect_duckdb(any_data)
    new_counts = dict(
        conn.execute(
            f"SELECT year, count(*) FROM {BRONZE_SQL} GROUP BY year"
        ).fetchall()
    )
    existing_counts = Counter(
        conn.execute("SELECT year, split FROM silver_cases").fetchall()
    )
    report_rows = queries.silver_append_release(spark, any_data).collect()
    assert len(report_rows) == 3 * len(
        {year for year, _ in existing_counts} | set(new_counts)
    )
    for year, split, count_before, added_to_split, added_to_year in report_rows:
        assert (count_before, added_to_year) == (
            existing_counts[year, split],
            new_counts.get(year, 0),
        )
        assert_proportion_close(added_to_split, added_to_year, SPLIT_SHARES[split])


def test_build_gold_rewrites_only_selected_tables(spark, lake):
    write_silver(
        lake,
        make_silver_df(
            spark, [silver_record(n, split) for n, split in enumerate(SPLITS)]
        ),
    )
    build_gold(lake)
    files_before = get_parquet_file_mtimes(lake.root)
    build_gold(lake, [SERVICES], ["validation"])
    changed_files = files_before.items() ^ get_parquet_file_mtimes(lake.root).items()
    assert {str(path.parent) for path, _ in changed_files} == {
        lake.gold(SERVICES, "validation").path
    }


def _append_to_silver(lake: Lake, rows: list[dict]) -> None:
    for split in {row["split"] for row in rows}:
        lake.silver(split).append(filter_split(make_silver_df(lake.spark, rows), split))


def test_refresh_appends_null_year_rows_on_each_run_and_detects_updated_rows(
    spark, lake
):
    rows = [silver_record(1, age=2), silver_record(2, age=6, year=None)]
    write_silver(lake, make_silver_df(spark, rows))
    build_gold(lake)
    for caseid in (3, 4):
        rows.append(silver_record(caseid, age=caseid, year=None))
        _append_to_silver(lake, rows[-1:])
        assert Counter(refresh_gold(lake).values()) == {"appended": 4, "current": 8}
    normalized_df = lake.load("gold", dataset=OUTCOMES).select(
        "caseid", "age_normalized"
    )
    assert_same_rows(normalized_df, [(1, 0.0), (2, 1.0), (3, 0.25), (4, 0.5)])

    write_silver(lake, make_silver_df(spark, [{**rows[0], "mh1": 9}, *rows[1:]]))
    refresh_gold(lake)
    assert lake.load("gold", dataset=DIAGNOSIS).filter("mh1 = 9").count() == 1


def test_refresh_rewrites_only_tables_with_changed_scaling_bounds_or_partial_writes(
    spark, lake
):
    existing_rows = [
        silver_record(age, split, year=2019, age=age)
        for split in SPLITS
        for age in (2, 6)
    ]
    new_rows = [
        silver_record(7, age=4),
        silver_record(8, year=None, age=None),
        silver_record(9, "testing", age=10),
    ]
    write_silver(lake, make_silver_df(spark, existing_rows))
    build_gold(lake)
    _append_to_silver(lake, new_rows)
    lake.gold(DIAGNOSIS, "training").append(
        GOLD_DATASETS[DIAGNOSIS].build(make_silver_df(spark, new_rows[:1]))
    )
    files_before = get_parquet_file_mtimes(f"{lake.root}/gold")

    actions = refresh_gold(lake)
    rewritten_tables = {
        name for name, action in actions.items() if action == "rewritten"
    }
    assert rewritten_tables == {(DIAGNOSIS, "training"), (OUTCOMES, "testing")}
    removed_files = files_before.items() - get_parquet_file_mtimes(lake.root).items()
    assert {str(path.parent) for path, _ in removed_files} == {
        lake.gold(*name).path for name in rewritten_tables
    }
    for dataset, split in actions:
        assert_same_rows(
            lake.gold(dataset, split).read(),
            GOLD_DATASETS[dataset].build(lake.silver(split).read()),
        )
    assert set(refresh_gold(lake).values()) == {"current"}


def test_only_deliveries_passing_null_checks_are_written_to_bronze(
    spark, lake, odd_data
):
    passed_df = (
        queries.null_gate(spark, odd_data, lake.root)
        .filter("passed")
        .select("year", "statefip", "row_count")
    )
    assert_same_rows(lake.load("bronze").groupBy("year", "statefip").count(), passed_df)


def test_every_data_line_is_either_accepted_or_quarantined_verbatim(
    spark, tmp_path, odd_data
):
    queries.csv_strict_quarantine(spark, odd_data, str(tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    source_lines = set(
        connect_duckdb(odd_data)
        .execute(f"SELECT file_id, line_no, line_text FROM {DATA_LINES}")
        .fetchall()
    )
    rejected_lines = to_sorted_tuples(
        quarantine_df.select("file_id", "line_no", "line_text")
    )
    assert set(rejected_lines) <= source_lines
    assert accepted_df.count() + len(rejected_lines) == len(source_lines)
    assert accepted_df.filter(F.col("caseid") == 2**63 - 1).count() == 1
