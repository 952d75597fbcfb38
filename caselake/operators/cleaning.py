"""Row cleaning and type conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caselake.functions.cells import to_number
from caselake.functions.rows import column
from caselake.operators.grouping import aggregate_records


def _is_empty_row(df: DataFrame) -> Column:
    return F.least(F.lit(True), *(F.isnull(column(name)) for name in df.columns))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. Partially null rows are kept."""
    return df.filter(~_is_empty_row(df))


def clean(df: DataFrame) -> DataFrame:
    """Deduplicate and drop all-null rows. ``df`` is scanned several times, so it should be cheap to read."""
    return drop_empty_rows(aggregate_records(df, df.columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Strings that are not plain numbers become null."""

    def cast_column(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return to_number(column(name)) if is_string else column(name).cast("double")

    return df.withColumns({name: cast_column(name) for name in columns})


def summarize_cleaning(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count, per group, the rows that :func:`clean` drops as empty, drops as duplicates, and keeps."""
    counts_df = aggregate_records(df, df.columns, _copies=F.count("*"))
    is_empty = _is_empty_row(df)
    return counts_df.groupBy(*group_columns).agg(
        F.sum("_copies").alias("raw_rows"),
        F.sum(F.when(is_empty, F.col("_copies")).otherwise(0)).alias("empty_rows"),
        F.sum(F.when(is_empty, 0).otherwise(F.col("_copies") - 1)).alias(
            "repeated_rows"
        ),
        F.count_if(~is_empty).alias("kept_rows"),
    )
