"""Test data builders and assertion helpers."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from caselake import Codebook
from caselake.records import (
    FLAG_COLUMNS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    REVISION_SCHEMA,
    SILVER_CASE_SCHEMA,
    STRATUM_COLUMNS,
)
from caselake.runtime import literal_table

EXTRACTS = """
    case_records silver_cases csv_lines zip_archives case_revisions health_days codebook schema_contracts
""".split()

CODEBOOK = Codebook(
    dict.fromkeys(STRATUM_COLUMNS, {1: "One", 2: "Two/Half "})
    | {"gender": {1: "Male", 2: "Female"}}
)
CSV_HEADER = ",".join(RECORD_COLUMNS).upper()
SPLIT_SHARES = {"training": 0.72, "testing": 0.20, "validation": 0.08}


def record(caseid: int | None, **codes) -> dict:
    """Build a synthetic record with consistent defaults (mostly 1), overridden by ``codes``."""
    flags = {flag: int(index == 0) for index, flag in enumerate(FLAG_COLUMNS)}
    return {
        **dict.fromkeys(RECORD_COLUMNS, 1),
        **flags,
        "mh2": -9,
        "mh3": -9,
        "year": 2020,
        "caseid": caseid,
        **codes,
    }


def silver_record(caseid: int | None, split: str = "training", **values) -> dict:
    return {
        **record(caseid),
        **dict.fromkeys(STRATUM_COLUMNS, "One"),
        "split": split,
        **values,
    }


def records(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return literal_table(spark, [tuple(row.values()) for row in rows], RECORD_SCHEMA)


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return literal_table(
        spark, [tuple(row.values()) for row in rows], SILVER_CASE_SCHEMA
    )


def revisions(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return literal_table(spark, [tuple(row.values()) for row in rows], REVISION_SCHEMA)


def csv_line(row: Mapping) -> str:
    return ",".join("" if cell is None else str(cell) for cell in row.values())


def to_csv_text(rows: Iterable[Mapping]) -> str:
    return "\n".join([CSV_HEADER, *map(csv_line, rows)]) + "\n"


def parse_csv_line_reference(line: str) -> tuple:
    """Parse a CSV line into typed values, as a reference implementation of the permissive reader."""
    cells = next(csv.reader([line])) + [""] * len(RECORD_COLUMNS)
    limits = [1 << (63 if name == "caseid" else 31) for name in RECORD_COLUMNS]
    return tuple(
        (
            int(cell)
            if re.fullmatch("[+-]?[0-9]+", cell) and -limit <= int(cell) < limit
            else None
        )
        for cell, limit in zip(cells, limits, strict=False)
    )


def zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def get_parquet_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time, to detect which files a job wrote."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXTRACTS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so that rounding errors do not affect the order."""
    if isinstance(rows, DataFrame):
        rows = zip(
            *(values.to_pylist() for values in rows.toArrow().columns), strict=True
        )

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr(
            [0.0 if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(row.values() if isinstance(row, Mapping) else row) for row in rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [name for name, *_ in expected.description]
    assert_same_rows(actual, expected.fetchall())


def assert_proportion_close(count: int, total: int, proportion: float) -> None:
    """Assert that ``count`` is within six binomial standard deviations (plus 2) of ``total * proportion``."""
    assert (
        abs(count - total * proportion)
        <= 6 * math.sqrt(total * proportion * (1 - proportion)) + 2
    )
