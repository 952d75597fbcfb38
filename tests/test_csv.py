"""Tests for reading CSV files from disk. All contents, including the malformed lines, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.cells import is_blank, split_cells, unquote
from caselake.records import RECORD_SCHEMA
from caselake.runtime import literal_table, session_settings
from caselake.sources.csv_files import load_schema, read_csv, read_csv_stream
from caselake.sources.csv_lines import CsvLines, read_lines
from caselake.sources.inference import score_csv_partition_columns, read_csv_inferred
from caselake.streaming.runner import StreamSettings, start
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, parse_csv_line_reference

TWO_COLUMN_SCHEMA = "a int, b bigint"


def test_malformed_cells_become_null_without_dropping_rows(spark, tmp_path):
    lines = [
        "\ufeffB,A",
        "x,3",
        "4",
        "5,6,7",
        "",
        "  ",
        "99999999999,99999999999",
        ' 3,"+027"',
        '"1,5",9.0',
        ",",
    ]
    (tmp_path / "one.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert_same_rows(
        read_csv(spark, str(tmp_path), StructType.fromDDL(TWO_COLUMN_SCHEMA)),
        [
            (None, 3),
            (4, None),
            (5, 6),
            (None, 99999999999),
            (None, 27),
            (None, None),
            (None, None),
        ],
    )


def test_treats_only_first_line_as_header_and_reads_long_lines(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    schema = StructType.fromDDL(TWO_COLUMN_SCHEMA)
    raw_dir.mkdir()
    (raw_dir / "blank_header.csv").write_text("\n1,2\n\t\n\t3,4\n")
    extra_cells = ",x" * 260_000
    (raw_dir / "long.csv").write_text(
        f'a,b\n5,6{extra_cells}\n"7",8{extra_cells}\n9,0,"a,"x{extra_cells}"\n'
    )
    (raw_dir / "many.csv").write_text(
        "".join(f"{number},\n" for number in range(100, 9000))
    )
    expected = [
        (1, 2),
        (None, 4),
        (5, 6),
        (7, 8),
        (9, 0),
        *((number, None) for number in range(101, 9000)),
    ]
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_settings(spark, small_batch_conf):
        assert_same_rows(read_csv(spark, str(raw_dir), schema), expected)
    assert_same_rows(
        read_csv(spark, str(raw_dir), schema, is_blank), [*expected, (None, None)]
    )

    streamed_rows = []
    stream_df = read_csv_stream(spark, str(raw_dir), schema)
    start(
        stream_df,
        lambda df: streamed_rows.extend(df.collect()),
        StreamSettings(f"{tmp_path}/state"),
    ).awaitTermination()
    assert_same_rows(streamed_rows, expected)


def test_file_and_line_readers_match_reference_parser(spark, tmp_path):
    lines = [
        row["line_text"]
        for row in EDGE_CASE_ROWS["csv_lines"]
        if row["file_id"] == 901 and row["line_text"].strip()
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines), encoding="utf-8")
    expected = [parse_csv_line_reference(line) for line in lines[1:]]
    assert_same_rows(read_csv(spark, str(tmp_path), RECORD_SCHEMA), expected)
    assert_same_rows(
        CsvLines(read_lines(spark, str(tmp_path))).by_position(RECORD_SCHEMA), expected
    )


def test_split_cells_round_trips_csv_writer_output(spark):
    rng, buffer = random.Random(5), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a1 ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(2000)
    ]
    csv.writer(buffer).writerows(rows)
    lines_df = literal_table(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert_same_rows(
        lines_df.select(F.transform(split_cells(lines_df.line), unquote)),
        [(cells,) for cells in rows],
    )


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    for name, line_count in (("large.csv", 5000), ("small.csv", 3), ("tiny.csv", 1)):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, line_count + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines_df.count() == lines_df.filter("line_no = line_text").count() == 5004


def test_load_schema_parses_json_and_rejects_unsupported_types(spark, tmp_path):
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(
        '{"type": "struct", "fields": [{"name": "a", "type": "long", "nullable": false}]}'
    )
    assert load_schema(spark, str(schema_path)) == StructType.fromDDL(
        "a bigint not null"
    )
    schema_path.write_text(
        '{"fields": [{"name": "born", "type": "date", "nullable": true}]}'
    )
    with pytest.raises(ValueError, match="born"):
        load_schema(spark, str(schema_path))


def test_single_cell_in_any_file_widens_inferred_type(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        '\ufeffi,"l,1",d,s.t,i\n06,1,1,1,\n6,2,1.0,2,\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text(
        "other,header\n+6,2147483648,1e0, 3\n7,2,-0.5,2,,surplus\n"
    )
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [
        ("i", "int"),
        ("l,1", "bigint"),
        ("d", "double"),
        ("s.t", "string"),
        ("i", "string"),
    ]
    assert df.count() == 4
    assert_same_rows(
        score_csv_partition_columns(spark, str(tmp_path)).select(
            "ordinal", "column_name", "cardinality", "chosen"
        ),
        [
            (1, "i", 2, True),
            (2, "l,1", 3, False),
            (3, "d", 2, False),
            (4, "s.t", 3, False),
            (5, "i", 1, False),
        ],
    )


def test_partition_column_scoring_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert score_csv_partition_columns(spark, str(tmp_path)).count() == 0
