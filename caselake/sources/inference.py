"""Schema inference for CSV files. Every cell is scanned, so a single value can widen a column's type.

Spark's built-in inference is more lenient: it treats padded numbers, 'NaN' and '10d' as doubles, and infers dates
and decimals, which a schema contract cannot declare. Tab-only lines are kept here, since they may be string values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.cells import (
    CELL_TYPES,
    STRING,
    canonicalize_cell,
    is_blank,
    infer_cell_type,
)
from caselake.operators.partitioning import DEFAULT_THRESHOLD, score_partition_columns
from caselake.operators.profiling import value_counts
from caselake.runtime import literal_table, materialize
from caselake.sources.csv_files import first_header, read_csv, build_string_schema


def infer_types(raw_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return ``ordinal``, ``column_name``, ``inferred_type`` and ``null_count`` for each column of raw strings."""
    column_stats = (
        raw_df.select(
            F.posexplode(F.array(*raw_df.columns).cast("array<string>")).alias(
                "place", "cell"
            )
        )
        .groupBy((F.col("place") + 1).alias("ordinal"))
        .agg(
            F.max(infer_cell_type(F.col("cell"))).alias("widest"),
            F.count_if(F.isnull("cell")).alias("nulls"),
        )
    )
    header = literal_table(
        raw_df.sparkSession,
        enumerate(column_names, start=1),
        "ordinal int, column_name string",
    )
    return header.join(column_stats, "ordinal", "left").select(
        "ordinal",
        "column_name",
        F.get(F.lit(list(CELL_TYPES)), F.coalesce("widest", F.lit(STRING))).alias(
            "inferred_type"
        ),
        F.coalesce("nulls", F.lit(0)).alias("null_count"),
    )


def compute_typed_value_counts(
    raw_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Compute ``value_counts`` for an all-string DataFrame as if it had been read with inferred types.

    Types are inferred from the distinct raw values, so the files are parsed once instead of twice.
    """
    raw_counts = materialize(value_counts(raw_df).drop("column_name"))
    column_types = raw_counts.groupBy("ordinal").agg(
        F.max(infer_cell_type(F.col("value"))).alias("widest")
    )
    # ``column_types`` has one row per column, so it is safe to broadcast.
    counts = (
        raw_counts.join(F.broadcast(column_types), "ordinal")
        .groupBy(
            "ordinal", canonicalize_cell(F.col("value"), F.col("widest")).alias("value")
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    return counts.withColumn(
        "column_name",
        F.get(F.lit(list(column_names)), F.col("ordinal") - 1).cast("string"),
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files using column names from the first file's header and types inferred from all cells."""
    column_names = first_header(spark, path)
    string_schema = build_string_schema(column_names)
    inferred_types = sorted(
        infer_types(
            read_csv(spark, path, string_schema, is_blank), column_names
        ).collect()
    )
    schema = StructType()
    for row in inferred_types:
        schema.add(string_schema.names[row.ordinal - 1], row.inferred_type)
    return read_csv(spark, path, schema, is_blank).toDF(*column_names)


def score_csv_partition_columns(
    spark: SparkSession,
    path: str,
    threshold: float = DEFAULT_THRESHOLD,
    max_partitions: int | None = None,
) -> DataFrame:
    """Score every column of schemaless CSV files as a candidate partition column; ``chosen`` marks the best."""
    column_names = first_header(spark, path)
    counts = compute_typed_value_counts(
        read_csv(spark, path, build_string_schema(column_names), is_blank), column_names
    )
    return score_partition_columns(counts, threshold, max_partitions)
