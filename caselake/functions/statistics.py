"""Aggregate expressions and percentage formatting."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def to_exact_decimal(count: Column | str) -> Column:
    """Cast a row count to decimal so that multiplying two counts neither overflows nor loses precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def sum_over_group(count: Column | str, *group_cols: str) -> Column:
    """Sum ``count`` over a window partitioned by ``group_cols``. Intended for pre-aggregated DataFrames."""
    return F.sum(count).over(Window.partitionBy(*group_cols))


def sum_where(condition: Column, count: str = "row_count") -> Column:
    """Aggregate function: sum ``count`` over the rows matching ``condition``, or 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0))


def size_stddev(size_col: str) -> Column:
    """Aggregate function: sample standard deviation of an integer column, or 0 for a single value.

    Unlike ``stddev_samp``, it uses exact integer sums, so the same sizes give the same double in any row
    order. This lets rankings break ties deterministically rather than by floating-point error.
    """
    num_groups = F.count(size_col)
    total = F.sum(size_col)
    quotient = F.call_function("div", total, num_groups)
    remainder = total % num_groups
    sum_sq_about_quotient = F.sum(
        to_exact_decimal(size_col) * to_exact_decimal(size_col)
    ) - to_exact_decimal(quotient) * to_exact_decimal(total + remainder)
    sum_sq_about_mean = sum_sq_about_quotient.cast("double") - remainder * (
        remainder / num_groups
    )
    return F.when(
        num_groups > 1, F.sqrt(sum_sq_about_mean / (num_groups - 1))
    ).otherwise(0.0)


def coefficient_of_variation(size_col: str) -> Column:
    """Aggregate function: coefficient of variation of group sizes."""
    return size_stddev(size_col) / (F.sum(size_col) / F.count(size_col))


def percent_text(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage with two decimals and no percent sign, e.g. '0.07'."""
    return F.format_number(F.try_divide(count * 100, total), 2)
