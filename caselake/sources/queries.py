"""Named queries that read raw CSV lines, or write a table and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake import extracts
from caselake.records import RECORD_COLUMNS, RECORD_SCHEMA, STRATUM_COLUMNS, TRAINING
from caselake.runtime import new_scratch_path
from caselake.sources.inference import infer_types
from caselake.sources.table import store


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with different column layouts, matching columns by name."""
    return extracts.csv_lines(spark, data_dir).by_header(RECORD_SCHEMA)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of every column of the raw CSV files, and count its nulls."""
    lines = extracts.csv_lines(spark, data_dir)
    column_names = lines.first_header()
    return infer_types(lines.as_text(column_names), column_names)


def auto_partitioned_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the case records partitioned by an automatically selected column, and count the rows per partition."""
    table = store(
        extracts.case_records(spark, data_dir),
        target or new_scratch_path(spark, "records"),
    )
    if table.partition_by:
        (column_name,) = table.partition_by
        grouped = table.read().groupBy(column_name)
        value = F.col(column_name)
    else:
        column_name = None
        grouped = table.read().groupBy()
        value = F.lit(None)
    return grouped.agg(F.count("*").alias("row_count")).select(
        F.lit(column_name).cast("string").alias("partition_column"),
        value.cast("string").alias("partition_value"),
        "row_count",
    )


def silver_partition_read(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the training split partitioned by stratum, then read back female patients using partition pruning."""
    training = (
        extracts.silver_cases(spark, data_dir)
        .filter(F.col("split") == TRAINING)
        .select(*RECORD_COLUMNS)
    )
    table = store(
        training, target or new_scratch_path(spark, TRAINING), STRATUM_COLUMNS
    )
    return table.read().filter(F.col("gender") == "Female")
