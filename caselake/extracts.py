"""Loaders for the data directory that the named queries read.

A data directory contains Parquet extracts, each at ``<name>.parquet``. A lake root is also a valid data directory:
its bronze and silver tables replace the ``case_records`` and ``silver_cases`` extracts, and the codebook used to
build silver replaces ``codebook``.
"""

from pyspark.sql import DataFrame, SparkSession

from caselake import files
from caselake.operators.cleaning import clean
from caselake.operators.decoding import Codebook
from caselake.operators.validation import SchemaContract, read_contracts
from caselake.plans.lake import BRONZE, SILVER, Lake
from caselake.runtime import materialize
from caselake.sources.csv_lines import CsvLines


def _has_layer(spark: SparkSession, data_dir: str, layer: str) -> bool:
    return files.exists(spark, f"{data_dir}/{layer}")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records, which may include empty and duplicate rows."""
    if _has_layer(spark, data_dir, BRONZE):
        return Lake.open(spark, data_dir).load(BRONZE)
    return load(spark, data_dir, "case_records")


def load_bronze_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records as stored in bronze: deduplicated, with empty rows dropped."""
    records = case_records(spark, data_dir)
    return records if _has_layer(spark, data_dir, BRONZE) else clean(records)


def load_materialized_bronze_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_bronze_cases`, but materialized for jobs that scan the records more than once."""
    cases = load_bronze_cases(spark, data_dir)
    return cases if _has_layer(spark, data_dir, BRONZE) else materialize(cases)


def silver_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decoded records, including the ``split`` column."""
    if _has_layer(spark, data_dir, SILVER):
        return Lake.open(spark, data_dir).load_all_splits(SILVER)
    return load(spark, data_dir, "silver_cases")


def load_record_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the typed and decoded records, keyed by table name, with only the columns that would be persisted."""
    return {
        "case_records": case_records(spark, data_dir),
        "silver_cases": silver_cases(spark, data_dir).drop("split"),
    }


def csv_lines(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines(load(spark, data_dir, "csv_lines"))


def codebook(spark: SparkSession, data_dir: str) -> Codebook:
    return Lake(spark, data_dir).stored_codebook() or Codebook.from_table(
        load(spark, data_dir, "codebook")
    )


def schema_contracts(spark: SparkSession, data_dir: str) -> dict[str, SchemaContract]:
    return read_contracts(load(spark, data_dir, "schema_contracts"))
