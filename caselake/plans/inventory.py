"""Row counts and other metrics computed from a lake's stored tables, for validating the result of a job."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.statistics import sum_where, sum_over_group
from caselake.operators.combining import join_null_safe, union_all
from caselake.plans.datasets import DEMOGRAPHICS, GOLD_DATASETS
from caselake.plans.lake import BRONZE, GOLD, SILVER, Lake, UnknownTableError
from caselake.plans.maintenance import get_file_statistics
from caselake.records import (
    DELIVERY_COLUMNS,
    SPLITS,
    STRATUM_COLUMNS,
    TESTING,
    TRAINING,
    VALIDATION,
)
from caselake.runtime import literal_table, run_concurrently
from caselake.sources.table import Table


class TableName(NamedTuple):
    layer: str
    split: str | None = None
    dataset: str | None = None


GOLD_TABLES = [
    TableName(GOLD, split, dataset) for dataset, split in product(GOLD_DATASETS, SPLITS)
]
ALL_TABLES = [
    TableName(BRONZE),
    *(TableName(SILVER, split) for split in SPLITS),
    *GOLD_TABLES,
]


def _count_rows_and_cases(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.count_distinct("caseid").alias("case_count")
    )


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the ``row_count`` of all sixteen tables, and its total across a dataset's splits as ``dataset_rows``."""

    def count_table(name: TableName) -> DataFrame:
        return lake.load(*name).agg(
            F.lit(name.layer).alias("layer"),
            F.lit(name.dataset or "cases").alias("dataset"),
            F.lit(name.split or "all").alias("split"),
            F.count("*").alias("row_count"),
        )

    counts_df = union_all(run_concurrently(lake.spark, count_table, ALL_TABLES))
    return counts_df.withColumn(
        "dataset_rows", sum_over_group("row_count", "layer", "dataset")
    )


def count_layer_rows(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of bronze and of each silver split, including empty splits."""
    split_counts = [
        F.struct(F.lit(SILVER), F.lit(split), F.count_if(F.col("split") == split))
        for split in SPLITS
    ]
    bronze_count_df = bronze_df.agg(
        F.lit(BRONZE).alias("layer"),
        F.lit("all").alias("split"),
        F.count("*").alias("row_count"),
    )
    return bronze_count_df.union(
        silver_df.agg(F.array(*split_counts).alias("splits")).select(F.inline("splits"))
    )


def profile_gold_tables(lake: Lake) -> DataFrame:
    """Count the rows, distinct cases, columns and null values in each of the twelve gold tables."""

    def count_nulls_per_row(name: TableName) -> DataFrame:
        df = lake.load(*name)
        null_count = sum(F.isnull(column).cast("int") for column in df.columns)
        return df.select(
            F.lit(GOLD_TABLES.index(name)).alias("table_no"),
            "caseid",
            null_count.alias("nulls"),
        )

    null_counts_df = union_all(
        run_concurrently(lake.spark, count_nulls_per_row, GOLD_TABLES)
    )
    metrics_df = null_counts_df.groupBy("table_no").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("caseid").alias("case_count"),
        F.sum("nulls").alias("null_cells"),
    )
    metadata_df = literal_table(
        lake.spark,
        [
            (i, name, split, len(GOLD_DATASETS[name].columns))
            for i, (_, split, name) in enumerate(GOLD_TABLES)
        ],
        "table_no int, dataset string, split string, column_count int",
    )
    profile_df = metadata_df.join(metrics_df, "table_no", "left").fillna(0)
    return profile_df.select(
        "dataset", "split", "row_count", "case_count", "column_count", "null_cells"
    )


def describe_tables(lake: Lake, table_names: Sequence[TableName]) -> DataFrame:
    """Report whether the lake defines each requested table and, if so, its size. Requests are numbered from 1."""
    schema = "request_no int, loaded boolean, row_count bigint, case_count bigint, column_count int"

    def describe_table(request: tuple[int, TableName]) -> DataFrame:
        request_no, name = request
        try:
            df = lake.load(*name)
        except UnknownTableError:
            return literal_table(
                lake.spark, [(request_no, False, None, None, None)], schema
            )
        return _count_rows_and_cases(df).select(
            F.lit(request_no).alias("request_no"),
            F.lit(True).alias("loaded"),
            "*",
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(
        run_concurrently(lake.spark, describe_table, enumerate(table_names, start=1))
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Count the rows per state in bronze, silver and gold demographics. The three counts should match."""
    layer_dfs = {
        "bronze": lake.load(BRONZE).select("statefip", F.lit(None).alias("caseid")),
        "silver": lake.load_all_splits(SILVER).select("statefip", "caseid"),
        "demographics": lake.load_all_splits(GOLD, DEMOGRAPHICS).select(
            "statefip", F.lit(None).alias("caseid")
        ),
    }
    combined_df = union_all(
        df.withColumn("layer", F.lit(name)) for name, df in layer_dfs.items()
    )
    return combined_df.groupBy("statefip").agg(
        *(
            F.count_if(F.col("layer") == name).alias(f"{name}_rows")
            for name in layer_dfs
        ),
        F.count_distinct("caseid").alias("case_count"),
    )


def get_partition_sizes(table: Table) -> DataFrame:
    """Count the rows, distinct cases and data files in each partition."""
    file_counts_df = get_file_statistics(table).select(
        *table.partition_by, "file_count"
    )
    return join_null_safe(
        _count_rows_and_cases(table.read(), table.partition_by),
        file_counts_df,
        table.partition_by,
    )


def count_stratum_rows(lake: Lake) -> DataFrame:
    """Count the silver rows in each stratum, in total and per split."""
    count_columns = {
        TRAINING: "train_count",
        TESTING: "test_count",
        VALIDATION: "validation_count",
    }
    return (
        lake.load_all_splits(SILVER)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col("split") == split).alias(name)
                for split, name in count_columns.items()
            ),
        )
    )


def count_rows(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per group. Materialize it before a job to use as ``before_df`` in the summaries below."""
    return df.groupBy(*group_by).agg(F.count("*").alias("row_count"))


def _union_snapshots(**snapshots: DataFrame) -> DataFrame:
    """Union the snapshots, tagging each row with its snapshot's name in the ``moment`` column."""
    combined_df, *remaining_dfs = (
        df.withColumn("moment", F.lit(name)) for name, df in snapshots.items()
    )
    for other_df in remaining_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df


def summarize_delivery_changes(
    before_df: DataFrame, deliveries_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Report whether a load kept, added or replaced each state-year, with row counts before and after."""
    snapshot = F.col("moment")
    rows_before = sum_where(snapshot == "before")
    action = (
        F.when(~F.bool_or(snapshot == "delivered"), "kept")
        .when(rows_before > 0, "replaced")
        .otherwise("added")
    )
    return (
        _union_snapshots(
            before=before_df,
            delivered=deliveries_df,
            after=_count_rows_and_cases(bronze_df, DELIVERY_COLUMNS),
        )
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            action.alias("action"),
            rows_before.alias("rows_before"),
            sum_where(snapshot == "after").alias("rows_after"),
            sum_where(snapshot == "after", "case_count").alias("case_count"),
        )
    )


def summarize_silver_growth(before_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Report the previous silver row count and the number of rows added, per year and split."""

    def build_growth_struct(split: str) -> Column:
        before, after = (
            sum_where((F.col("split") == split) & (F.col("moment") == name))
            for name in ("before", "after")
        )
        return F.struct(
            F.lit(split).alias("split"),
            before.alias("rows_before"),
            (after - before).alias("rows_added"),
        )

    by_year = _union_snapshots(
        before=before_df, after=count_rows(silver_df, ["year", "split"])
    ).groupBy("year")
    growth_df = by_year.agg(
        F.array(*map(build_growth_struct, SPLITS)).alias("splits")
    ).select("year", F.inline("splits"))
    return growth_df.withColumn("year_rows_added", sum_over_group("rows_added", "year"))
