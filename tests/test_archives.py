"""Tests for ZIP archive extraction. All archives, including the corrupt ones, are synthetic."""

import io
import random
import zipfile

import pytest

from caselake.plans.bronze import build_bronze_from_archives
from caselake.records import RECORD_SCHEMA
from caselake.sources import unzip
from caselake.sources.archives import UnpackedArchives
from caselake.sources.table import Table
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    to_csv_text,
    get_parquet_file_mtimes,
    record,
    zip_bytes,
)

VALID_ROWS = [record(1), record(2), record(3), record(3), record(6), record(7)]


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "down loads"
    (download_dir / "_2022").mkdir(parents=True)
    members = {
        "data/": "",
        "data/revisión.CSV": "\ufeff"
        + to_csv_text([record(1)]).replace("\n", "\r\n")
        + "  \r\n"
        + csv_line(record(2)),
        "empty.csv": "",
        "cases.csv": to_csv_text([record(3)]),
        "cases.csv.bak": to_csv_text([record(99)]),
    }
    two_member_zip = zip_bytes(
        {"a.csv": to_csv_text([record(4)]), "b.csv": to_csv_text([record(55555)])},
        zipfile.ZIP_STORED,
    )
    contents = {
        "sound #1 ü.zip": zip_bytes(members),
        "again.zip": zip_bytes({"cases.csv": members["cases.csv"]}),
        "second_member_damaged.zip": two_member_zip.replace(b"55555", b"55556"),
        "cut_off.zip": two_member_zip[:400],
        "page.zip": b"<html>Not found</html>",
        "nothing.zip": b"",
        "_b.zip": zip_bytes({"b.csv": to_csv_text([record(6)])}),
        "_2022/bzip2.zip": zip_bytes(
            {"c.csv": to_csv_text([record(7)]), "note.txt": "x"}, zipfile.ZIP_BZIP2
        ),
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (download_dir / name).write_bytes(content)
    return download_dir


def _get_archive_names(archives_df) -> set[str]:
    return {row.archive.rpartition("/")[2] for row in archives_df.collect()}


@pytest.mark.parametrize(
    "bytes_per_piece", [1 << 20, 200], ids=["one task each", "several tasks each"]
)
def test_loads_rows_only_from_fully_extracted_archives(
    spark, tmp_path, downloads, monkeypatch, bytes_per_piece
):
    monkeypatch.setattr(unzip, "BYTES_PER_PIECE", bytes_per_piece)
    archives = UnpackedArchives(spark, str(tmp_path / "unpacked"))
    assert archives.unpack_new(str(downloads)) == 8
    assert_same_rows(archives.rows(RECORD_SCHEMA), VALID_ROWS)
    assert _get_archive_names(archives.unreadable.read()) == {
        "second_member_damaged.zip",
        "cut_off.zip",
        "page.zip",
        "nothing.zip",
    }


def test_rerun_extracts_only_new_or_modified_archives(lake, downloads):
    build_bronze_from_archives(lake, str(downloads))
    mtimes_before = get_parquet_file_mtimes(f"{lake.root}/unpacked/lines")
    archives = UnpackedArchives(lake.spark, f"{lake.root}/unpacked")
    assert archives.unpack_new(str(downloads)) == 0
    assert get_parquet_file_mtimes(f"{lake.root}/unpacked/lines") == mtimes_before

    (downloads / "cut_off.zip").write_bytes(
        zip_bytes({"a.csv": to_csv_text([record(4)]) + CSV_HEADER})
    )
    assert archives.unpack_new(str(downloads)) == 1
    assert "cut_off.zip" not in _get_archive_names(
        build_bronze_from_archives(lake, str(downloads))
    )
    assert_same_rows(lake.bronze().read(), map(record, (1, 2, 3, 4, 6, 7)))


def test_ignores_lines_from_interrupted_run(spark, tmp_path, downloads, monkeypatch):
    archives = UnpackedArchives(spark, str(tmp_path / "unpacked"))
    original_append = Table.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        archives.unpack_new(str(downloads))
    archives.unpack_new(str(downloads))
    assert_same_rows(archives.rows(RECORD_SCHEMA), VALID_ROWS)


def _read_archive_rows(content: bytes) -> list[dict]:
    return [
        row
        for batch in unzip.read_archive_lines("a", io.BytesIO(content))
        for row in batch.to_pylist()
    ]


def test_line_numbers_continue_across_batches(monkeypatch):
    monkeypatch.setattr(unzip, "CHARACTERS_PER_BATCH", 64)
    lines = _read_archive_rows(zip_bytes({"n.csv": "\n".join(map(str, range(1, 500)))}))
    assert [(line["line_no"], line["line_text"]) for line in lines] == [
        (n, str(n)) for n in range(1, 500)
    ]


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_corrupt_byte_never_raises_or_silently_alters_lines(compression):
    valid_zip = zip_bytes(
        {"ü.csv": to_csv_text([record(1)]), "notes.txt": "x"}, compression
    )
    rng = random.Random(1)
    original_lines = {line["line_text"] for line in _read_archive_rows(valid_zip)}
    for offset in list(range(len(valid_zip))) * 5:
        lines = _read_archive_rows(
            valid_zip[:offset] + bytes([rng.randrange(256)]) + valid_zip[offset + 1 :]
        )
        assert (
            any(line["error"] for line in lines)
            or {line["line_text"] for line in lines} <= original_lines
        )
