"""Validation of column names, data types and nullability against a schema contract."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.rows import column, concat_matching_names
from caselake.operators.profiling import count_nulls
from caselake.runtime import collect_config_rows, literal_table
from caselake.schemas import SUPPORTED_TYPES


class SchemaDifference(NamedTuple):
    column_name: str
    issue: str
    expected_type: str | None
    actual_type: str | None

    def __str__(self) -> str:
        if self.issue == "type":
            return f"{self.column_name} is {self.actual_type}, not {self.expected_type}"
        return f"{self.column_name} is {self.issue}"


class SchemaMismatchError(ValueError):
    """Raised when a table violates its schema contract.

    ``failure`` is the most severe issue found: missing, extra or type, in that order.
    """

    def __init__(self, differences: Sequence[SchemaDifference]):
        super().__init__(
            "The table breaks its schema contract: " + "; ".join(map(str, differences))
        )
        self.differences = list(differences)
        self.failure = differences[0].issue


@dataclass(frozen=True)
class SchemaContract:
    """The expected type name of every column, and the columns that are non-nullable."""

    types: Mapping[str, str]
    required: tuple[str, ...] = ()

    @classmethod
    def of(cls, schema: StructType) -> Self:
        types = {
            f.name: (
                f.dataType.typeName()
                if f.dataType.typeName() in SUPPORTED_TYPES
                else f.dataType.simpleString()
            )
            for f in schema
        }
        return cls(types, tuple(field.name for field in schema if not field.nullable))

    def schema(self) -> StructType:
        fields = [
            {"name": name, "type": dtype, "nullable": name not in self.required}
            for name, dtype in self.types.items()
        ]
        return StructType.fromJson({"fields": fields})

    def differences(self, schema: StructType) -> list[SchemaDifference]:
        """Return missing columns, extra columns and type mismatches, in that order.

        The comparison is case-sensitive and ignores column order and nullability.
        """
        actual_types = SchemaContract.of(schema).types
        columns_by_issue = {
            "missing": [name for name in self.types if name not in actual_types],
            "extra": [name for name in actual_types if name not in self.types],
            "type": [
                name
                for name, expected in self.types.items()
                if actual_types.get(name, expected) != expected
            ],
        }
        return [
            SchemaDifference(name, issue, self.types.get(name), actual_types.get(name))
            for issue, names in columns_by_issue.items()
            for name in names
        ]

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return ``df`` if its schema matches, otherwise raise :class:`SchemaMismatchError`. No data is read."""
        if differences := self.differences(df.schema):
            raise SchemaMismatchError(differences)
        return df


def read_contracts(contracts_df: DataFrame) -> dict[str, SchemaContract]:
    """Return contracts keyed by name, from a DataFrame with one row per contract and column."""
    rows_by_contract: dict[str, list] = {}
    for row in sorted(
        collect_config_rows(contracts_df, "table of schema contracts"),
        key=lambda r: r.ordinal,
    ):
        rows_by_contract.setdefault(row.contract_name, []).append(row)
    return {
        name: SchemaContract(
            {row.column_name: row.data_type for row in contract_rows},
            tuple(row.column_name for row in contract_rows if not row.is_nullable),
        )
        for name, contract_rows in rows_by_contract.items()
    }


def compare_schemas(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    contracts: Mapping[str, SchemaContract],
) -> DataFrame:
    """Compare every table schema against every contract, returning one row per difference."""
    difference_rows = [
        (table_name, contract_name, *difference)
        for table_name, schema in schemas.items()
        for contract_name, contract in contracts.items()
        for difference in contract.differences(schema)
    ]
    column_names = ("table_name", "contract_name", *SchemaDifference._fields)
    return literal_table(
        spark, difference_rows, ", ".join(f"{name} string" for name in column_names)
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(F.lit(False), *(column(name).isNull() for name in columns))


def require_no_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``df`` unchanged, or raise a ValueError listing the columns that contain nulls. Scans the data once."""
    selected_df = df if columns is None else df.select(*map(column, columns))
    violations = count_nulls(selected_df).filter(F.col("null_count") > 0).collect()
    if violations:
        raise ValueError(
            "Nulls in "
            + ", ".join(f"{row.column_name} ({row.null_count})" for row in violations)
        )
    return df


def check_nulls_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``row_count``, ``null_rows``, ``null_columns`` and ``passed`` (true if it has no nulls)."""
    total_rows = F.count("*")
    null_rows = F.count_if(_any_null(df.columns))
    return df.groupBy(*by).agg(
        total_rows.alias("row_count"),
        null_rows.alias("null_rows"),
        concat_matching_names(
            {name: F.count(column(name)) < total_rows for name in df.columns}, ","
        ).alias("null_columns"),
        (null_rows == 0).alias("passed"),
    )


def find_nullability_violations(
    df: DataFrame, contracts: Mapping[str, SchemaContract]
) -> DataFrame:
    """Find each contract's required columns that contain nulls, in a single scan of the data.

    File readers mark every column as nullable, so comparing schema nullability flags would be uninformative.
    """
    required_cols = {
        contract_name: [name for name in contract.required if name in df.columns]
        for contract_name, contract in contracts.items()
    }
    cols_to_check = [
        name
        for name in df.columns
        if any(name in names for names in required_cols.values())
    ]
    if not cols_to_check:
        schema_ddl = "contract_name string, column_name string, null_count bigint, contract_violating_rows bigint"
        return literal_table(df.sparkSession, [], schema_ddl)

    def summarize_contract(contract_name: str) -> Column:
        return F.struct(
            F.lit(contract_name).alias("contract_name"),
            F.lit(required_cols[contract_name]).alias("required"),
            F.count(F.when(_any_null(required_cols[contract_name]), 1)).alias(
                "contract_violating_rows"
            ),
        )

    null_counts = F.array(
        *(F.count("*") - F.count(column(name)) for name in cols_to_check)
    )
    counts_df = df.agg(
        F.map_from_arrays(F.lit(cols_to_check), null_counts).alias("nulls"),
        F.array(
            *(
                summarize_contract(name)
                for name, names in required_cols.items()
                if names
            )
        ).alias("contracts"),
    )
    exploded_df = counts_df.select("nulls", F.inline("contracts")).withColumn(
        "column_name", F.explode("required")
    )
    null_count = F.col("nulls")[F.col("column_name")]
    return exploded_df.filter(null_count > 0).select(
        "contract_name",
        "column_name",
        null_count.alias("null_count"),
        "contract_violating_rows",
    )
