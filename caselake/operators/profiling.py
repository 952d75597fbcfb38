"""Multi-column profiling. Each column is scanned once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from caselake.functions.rows import column
from caselake.functions.statistics import size_stddev, coefficient_of_variation
from caselake.operators.combining import union_all


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    name: str = "column_name",
    **aggregations: Callable[[Column], Column],
) -> DataFrame:
    """Apply the same aggregations to every column, returning one row per group and column.

    Aggregates in wide format before unpivoting, so input rows are not multiplied.
    """

    def build_metrics_struct(column_name: str) -> Column:
        col = column(column_name)
        metrics = (
            agg_func(col).alias(field) for field, agg_func in aggregations.items()
        )
        return F.struct(F.lit(column_name).alias(name), *metrics)

    wide_df = df.groupBy(*by).agg(
        F.array(*map(build_metrics_struct, columns)).alias("_measures")
    )
    return wide_df.select(*by, F.inline("_measures"))


def _to_comparable_string(value: Column, data_type: DataType) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    if isinstance(data_type, FloatType | DoubleType):
        return (value + 0.0).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value)
    return value.cast("string")


def value_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows per column and value, including nulls, within each ``by`` group.

    Returns the ``by`` columns, ``ordinal`` (1-based), ``column_name``, ``value`` as a string and ``row_count``.
    ``weight`` names a column holding the number of rows that each input row represents. ``columns`` defaults
    to all columns except ``by`` and ``weight``.
    """
    passthrough_cols = [*by, *([weight] if weight else [])]
    if columns is not None or passthrough_cols:
        columns = (
            [name for name in df.columns if name not in passthrough_cols]
            if columns is None
            else columns
        )
        df = df.select(*map(column, [*columns, *passthrough_cols]))
    # Reference columns by position from here on, since raw headers may contain duplicate names.
    fields = dict(
        enumerate(df.schema.fields[: len(df.columns) - len(passthrough_cols)], start=1)
    )
    df = df.toDF(*(f"_{ordinal}" for ordinal in fields), *passthrough_cols)

    def count_values(exprs: dict[int, Column]) -> DataFrame:
        long_df = df.select(
            *passthrough_cols,
            F.posexplode(F.array(*exprs.values())).alias("_place", "_value"),
        )
        counts_df = long_df.groupBy(*by, "_place", "_value").agg(
            (F.sum(weight) if weight else F.count("*")).alias("row_count")
        )
        return counts_df.select(
            *by,
            F.get(F.lit(list(exprs)), "_place").alias("ordinal"),
            F.get(F.lit([fields[ordinal].name for ordinal in exprs]), "_place").alias(
                "column_name"
            ),
            F.col("_value").cast("string").alias("value"),
            "row_count",
        )

    # Group integer columns by their native values, which is far cheaper than casting every value to a string.
    integer_exprs, string_exprs = {}, {}
    for ordinal, field in fields.items():
        if isinstance(field.dataType, IntegralType):
            integer_exprs[ordinal] = F.col(f"_{ordinal}")
        else:
            string_exprs[ordinal] = _to_comparable_string(
                F.col(f"_{ordinal}"), field.dataType
            )
    return union_all(
        count_values(exprs) for exprs in (integer_exprs, string_exprs) if exprs
    )


def compute_skew_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute each column's cardinality and group size statistics from the output of :func:`value_counts`."""
    cardinality = F.count("row_count")
    total_rows = F.sum("row_count")
    return counts_df.groupBy("ordinal", "column_name").agg(
        cardinality.alias("cardinality"),
        (cardinality / total_rows).alias("cardinality_ratio"),
        (total_rows / cardinality).alias("mean_rows"),
        size_stddev("row_count").alias("stddev_rows"),
        F.max("row_count").alias("max_rows"),
        coefficient_of_variation("row_count").alias("cv"),
    )


def profile_skew(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's exact cardinality and skew, counting null as a distinct value."""
    return compute_skew_from_counts(value_counts(df, columns))


def compute_integer_bounds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the minimum and maximum of every integer column per group."""
    columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, IntegralType) and f.name not in by
    ]
    return aggregate_columns(
        df,
        columns,
        by,
        min_value=lambda col: F.min(col).cast("long"),
        max_value=lambda col: F.max(col).cast("long"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and total row count for every column."""
    total_rows = F.count("*")
    return aggregate_columns(
        df,
        df.columns,
        null_count=lambda col: total_rows - F.count(col),
        row_count=lambda _: total_rows,
    )
