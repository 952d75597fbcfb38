"""End-to-end CLI tests, from raw files to reports, using synthetic records."""

import json

import pandas as pd
import pytest

from caselake.catalog import discover_queries
from caselake.cli import main
from caselake.records import RECORD_SCHEMA
from caselake.sources.table import IncompleteTableError
from tests.odd_rows import DST_GAP_TIMESTAMP, make_revision
from tests.support import (
    CODEBOOK,
    to_csv_text,
    record,
    revisions,
    silver_record,
    make_silver_df,
)


@pytest.fixture
def folder_with(tmp_path):
    def make_csv_dir(name: str, text: str) -> str:
        (tmp_path / name).mkdir()
        (tmp_path / name / "cases.csv").write_text(text)
        return str(tmp_path / name)

    return make_csv_dir


def test_pipeline_end_to_end(spark, lake, tmp_path, folder_with):
    (tmp_path / "codebook.json").write_text(CODEBOOK.to_json())
    fields = [
        {**field.jsonValue(), "name": field.name.upper(), "nullable": False}
        for field in RECORD_SCHEMA
    ]
    (tmp_path / "schema.json").write_text(json.dumps({"fields": fields}))
    (tmp_path / "count.sql").write_text(
        "SELECT COUNT(DISTINCT CASEID) AS patients FROM table"
    )
    revisions(spark, [make_revision(1, DST_GAP_TIMESTAMP, record(500))]).write.parquet(
        str(tmp_path / "revisions")
    )
    first_dir = folder_with(
        "first", to_csv_text(record(n, smised=1 + n % 3) for n in range(40))
    )
    second_dir = folder_with(
        "second", to_csv_text(record(n, year=2021) for n in range(40, 50))
    )
    lake_args = ["--lake", lake.root, "--schema", f"{tmp_path}/schema.json"]
    split_args = [
        "--codebook",
        f"{tmp_path}/codebook.json",
        "--train-fraction",
        "1",
        "--validation-fraction",
        "0",
    ]

    def run_command(*args: str) -> pd.DataFrame:
        main([*args, "--output", f"{tmp_path}/{args[0]}"])
        return pd.read_parquet(tmp_path / args[0])

    assert set(
        run_command("build", "--input", first_dir, *lake_args, *split_args).dataset_rows
    ) == {40}
    main(["resubmit", "--input", second_dir, *lake_args])
    main(["append", "--input", second_dir, "--lake", lake.root])
    assert set(run_command("refresh", *lake_args).action) == {"appended", "current"}
    assert set(run_command("inventory", *lake_args).dataset_rows) == {50}

    main(["upsert", "--input", f"{tmp_path}/revisions", *lake_args])
    main(["compact", *lake_args])
    assert run_command("reconcile", "--lake", lake.root).missing_rows.sum() == 1
    main(["revise", "--input", f"{tmp_path}/revisions", "--lake", lake.root])
    assert lake.load("gold", "training", "outcome_and_label").count() == 51
    main(["silver", *lake_args, *split_args])
    main(
        [
            "gold",
            *lake_args,
            "--datasets",
            "service_utilization",
            "--splits",
            "training",
        ]
    )
    gold_args = ["--layer", "gold", "--dataset", "service_utilization"]
    assert (
        run_command(
            "sql", *lake_args, *gold_args, "--file", f"{tmp_path}/count.sql"
        ).patients[0]
        == 51
    )
    assert (
        run_command("query", "code_frequencies", "--data", lake.root)
        .query("label == 'Male'")
        .row_count.sum()
        == 51
    )

    main(["train", "serious-illness", *lake_args, "--model", f"{tmp_path}/model"])
    assert (
        len(
            run_command(
                "score", "serious-illness", *lake_args, "--model", f"{tmp_path}/model"
            )
        )
        == 51
    )


@pytest.mark.parametrize(
    ("reader", "ages"),
    [("by-position", [1, 7]), ("by-header", [1, 5]), ("strict", [1])],
)
def test_bronze_readers(lake, tmp_path, folder_with, reader, ages):
    raw_dir = folder_with("raw", to_csv_text([record(1)]))
    (tmp_path / "raw" / "swapped.csv").write_text("AGE,YEAR\n5,7\n")
    main(["bronze", "--input", raw_dir, "--lake", lake.root, "--read", reader])
    assert sorted(row.age for row in lake.load("bronze").collect()) == ages


def test_null_value_rejects_state_year_or_entire_load(lake, folder_with):
    raw_dir = folder_with(
        "raw",
        to_csv_text(
            [record(1), record(2, statefip=2), record(3, statefip=2, educ=None)]
        ),
    )
    with pytest.raises(ValueError, match="educ"):
        main(["admit", "--input", raw_dir, "--lake", lake.root, "--all-or-nothing"])
    assert not lake.bronze().is_complete()
    main(["admit", "--input", raw_dir, "--lake", lake.root])
    assert lake.load("bronze").select("caseid").collect() == [(1,)]


def test_streams_process_available_data_and_terminate(
    spark, lake, tmp_path, folder_with
):
    raw_dir = folder_with("raw", to_csv_text([record(1, statefip=27)]))
    main(
        [
            "stream-bronze",
            "--input",
            raw_dir,
            "--lake",
            lake.root,
            "--checkpoint",
            f"{tmp_path}/progress",
        ]
    )
    (tmp_path / "codebook.json").write_text(CODEBOOK.to_json())
    source_args = [
        "--input",
        lake.bronze().path,
        "--codebook",
        f"{tmp_path}/codebook.json",
    ]
    main(
        [
            "stream-silver",
            *source_args,
            "--lake",
            lake.root,
            "--checkpoint",
            f"{tmp_path}/refined",
        ]
    )
    assert lake.load_all_splits().select("caseid", "statefip", "gender").collect() == [
        (1, 27, "Male")
    ]

    revisions(spark, [make_revision(1, DST_GAP_TIMESTAMP, record(1))]).write.parquet(
        f"{tmp_path}/revisions"
    )
    path_args = [
        "--input",
        f"{tmp_path}/revisions",
        "--target",
        f"{tmp_path}/daily",
        "--checkpoint",
        f"{tmp_path}/state",
    ]
    main(["track", "daily-revisions", *path_args])
    assert list(pd.read_parquet(tmp_path / "daily").revision_count) == [1]


def test_publishes_prebuilt_splits_and_runs_parameterized_query(spark, lake, tmp_path):
    make_silver_df(spark, [silver_record(1)]).drop("split").write.parquet(
        split_path := f"{tmp_path}/rows"
    )
    main(
        [
            "publish",
            "--training",
            split_path,
            "--testing",
            split_path,
            "--validation",
            split_path,
            "--lake",
            lake.root,
        ]
    )
    query_args = [
        "--set",
        "layer",
        "gold",
        "--set",
        "dataset",
        "patient_demographics",
        "--set",
        "split",
        "testing",
    ]
    main(
        [
            "query",
            "adhoc_layer_sql",
            "--data",
            lake.root,
            *query_args,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert list(pd.read_parquet(tmp_path / "result").row_count) == [1]
    with pytest.raises(SystemExit, match="no arguments"):
        main(["query", "service_mix", "--data", lake.root, *query_args])


def test_advise_prints_partition_recommendations(spark, folder_with, capsys):
    main(
        [
            "advise",
            "--input",
            folder_with("raw", "id,state\n1,5\n2,5\n"),
            "--threshold",
            "0.6",
        ]
    )
    assert "|state" in capsys.readouterr().out


def test_errors_propagate_to_caller(lake):
    with pytest.raises(IncompleteTableError):
        main(["gold", "--lake", lake.root])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and query.__doc__ in help_text
        for query in discover_queries().values()
    )
