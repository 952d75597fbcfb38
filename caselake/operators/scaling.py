"""Feature scaling. Statistics for all columns are computed in one aggregation, and input rows are never shuffled."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import column
from caselake.operators.combining import global_aggregates


def _scale(
    df: DataFrame,
    columns: Sequence[str],
    suffix: str,
    aggregations: dict[str, Callable[[Column], Column]],
    scale_func: Callable[[Column, Column], Column],
    fit_on: DataFrame | None,
    ignore: Collection[float],
) -> DataFrame:
    def cast_and_mask(name: str) -> Column:
        value = column(name).cast("double")
        return F.when(~value.isin(list(ignore)), value) if ignore else value

    def build_stats_struct(name: str) -> Column:
        return F.struct(
            *(
                agg_func(cast_and_mask(name)).alias(field)
                for field, agg_func in aggregations.items()
            )
        )

    fitted_stats = global_aggregates(
        df if fit_on is None else fit_on,
        columns=F.array(*map(build_stats_struct, columns)),
    )
    scaled_columns = {
        f"{name}_{suffix}": scale_func(
            cast_and_mask(name), F.col("_fitted.columns")[index]
        )
        for index, name in enumerate(columns)
    }
    return (
        df.withColumn("_fitted", fitted_stats)
        .withColumns(scaled_columns)
        .drop("_fitted")
    )


def normalize(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    ignore: Collection[float] = (),
) -> DataFrame:
    """Add ``<column>_normalized``, min-max scaled to [0, 1]. The result is null if min and max are equal.

    ``fit_on`` computes the bounds from another DataFrame, such as the training split. Values in ``ignore``,
    such as the code for unknown, are treated as null.
    """

    def min_max_scale(value: Column, stats: Column) -> Column:
        return F.try_divide(value - stats.lowest, stats.highest - stats.lowest)

    return _scale(
        df,
        columns,
        "normalized",
        {"lowest": F.min, "highest": F.max},
        min_max_scale,
        fit_on,
        ignore,
    )


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    ignore: Collection[float] = (),
) -> DataFrame:
    """Add ``<column>_standardized``, with mean 0 and sample standard deviation 1. Constant columns map to 0.

    ``fit_on`` and ``ignore`` work as in :func:`normalize`.
    """

    def compute_z_score(value: Column, stats: Column) -> Column:
        # Detect constant columns by min and max, since floating-point error can make their stddev nonzero.
        z_score = F.when(
            stats.lowest < stats.highest,
            F.try_divide(value - stats.mean, stats.deviation),
        )
        return z_score.when(value.isNotNull() & stats.mean.isNotNull(), 0.0)

    aggregations = {
        "lowest": F.min,
        "highest": F.max,
        "mean": F.avg,
        "deviation": F.stddev_samp,
    }
    return _scale(
        df, columns, "standardized", aggregations, compute_z_score, fit_on, ignore
    )
