"""Bronze ingestion: typed records with empty and duplicate rows removed, partitioned by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.operators.cleaning import clean
from caselake.operators.combining import join_null_safe
from caselake.operators.validation import check_nulls_by_group
from caselake.plans.lake import Lake
from caselake.records import DELIVERY_COLUMNS
from caselake.runtime import record_job_config, temporary_table
from caselake.sources.archives import UnpackedArchives
from caselake.sources.csv_files import read_csv
from caselake.sources.csv_lines import CsvLines
from caselake.sources.table import Table, store


def write_bronze(lake: Lake, records_df: DataFrame, stamp: str | None = None) -> None:
    """Clean typed records and overwrite the bronze table with them."""
    with record_job_config(lake.spark):
        lake.bronze().overwrite(clean(records_df), stamp)


def build_bronze(lake: Lake, input_dir: str, stamp: str | None = None) -> None:
    """Overwrite bronze from a directory of CSV files with headers, unless its fingerprint already matches ``stamp``."""
    if not lake.bronze().is_built_from(stamp):
        records_df = read_csv(lake.spark, input_dir, lake.bronze_schema)
        with record_job_config(lake.spark), temporary_table(records_df) as parsed_df:
            write_bronze(lake, parsed_df, stamp)


def build_bronze_from_archives(lake: Lake, archive_dir: str) -> DataFrame:
    """Overwrite bronze from a directory of ZIP archives, and return the unreadable archives.

    Extracted data is kept under ``unpacked/`` in the lake, so a rerun extracts only new archives.
    """
    archives = UnpackedArchives(lake.spark, f"{lake.root}/unpacked")
    archives.unpack_new(archive_dir)
    with temporary_table(archives.rows(lake.bronze_schema)) as parsed_df:
        write_bronze(lake, parsed_df)
    return archives.unreadable.read()


def ingest_with_quarantine(
    lines: CsvLines, target_table: Table, quarantine_path: str
) -> DataFrame:
    """Write valid lines as typed rows and quarantine invalid lines verbatim, with their rejection reasons.

    Returns the quarantined lines.
    """
    is_valid = F.col("reason").isNull()
    # Parse each line once for both tables, keeping only the representation (typed or raw) that will be written.
    validated_df = lines.judged(target_table.schema).withColumns(
        {
            "cells": F.when(is_valid, F.col("cells")),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    with temporary_table(validated_df) as staged_df:
        target_table.overwrite(staged_df.filter(is_valid).select("cells.*"))
        return store(
            staged_df.filter(~is_valid).drop("cells"), quarantine_path, partition_by=()
        ).read()


def ingest_null_free_deliveries(lake: Lake, records_df: DataFrame) -> DataFrame:
    """Overwrite bronze with the deliveries (one per year and state) that contain no nulls after cleaning.

    Returns the validation result for every delivery, which is also written to ``admissions/`` in the lake.
    """
    with temporary_table(lake.bronze().check(records_df)) as staged_df, temporary_table(
        clean(staged_df)
    ) as cleaned_df:
        results_df = store(
            check_nulls_by_group(cleaned_df, DELIVERY_COLUMNS),
            f"{lake.root}/admissions",
            partition_by=(),
        ).read()
        passed_df = results_df.filter("passed").select(*DELIVERY_COLUMNS)
        lake.bronze().overwrite(
            join_null_safe(cleaned_df, passed_df, DELIVERY_COLUMNS, "semi")
        )
    return results_df
