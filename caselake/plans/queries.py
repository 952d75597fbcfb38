"""Named queries that load the extracts in a data directory into a lake, run one job on it and return the result.

``target`` is the output path for their tables. It defaults to a new directory under the shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from caselake import extracts, files
from caselake.operators.validation import SchemaContract, SchemaMismatchError
from caselake.plans import inventory
from caselake.plans.adhoc import load_packaged_sql, run_sql
from caselake.plans.bronze import (
    ingest_null_free_deliveries,
    ingest_with_quarantine,
    write_bronze,
)
from caselake.plans.datasets import (
    DEMOGRAPHICS,
    DIAGNOSIS,
    GOLD_DATASETS,
    OUTCOMES,
    SERVICES,
)
from caselake.plans.gold import build_gold, build_case_view, write_gold
from caselake.plans.inventory import TableName
from caselake.plans.lake import BRONZE, GOLD, SILVER, Lake, create_unpartitioned_lake
from caselake.plans.maintenance import (
    apply_revisions,
    build_case_versions,
    replace_deliveries,
    apply_revisions_to_lake,
)
from caselake.plans.silver import (
    append_release,
    build_silver,
    reconcile_silver,
    filter_split,
    write_silver,
)
from caselake.records import (
    DELIVERY_COLUMNS,
    RECORD_SCHEMA,
    SPLITS,
    STRATUM_COLUMNS,
    TESTING,
    TRAINING,
    VALIDATION,
)
from caselake.runtime import (
    literal_table,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from caselake.schemas import load_packaged_schema
from caselake.sources.csv_files import load_schema
from caselake.sources.table import Table, store


def _load_silver_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    cases_df = extracts.silver_cases(spark, data_dir)
    return {split: filter_split(cases_df, split) for split in SPLITS}


def _seed_bronze(lake: Lake, data_dir: str) -> Lake:
    write_bronze(lake, extracts.case_records(lake.spark, data_dir))
    return lake


def _seed_silver(lake: Lake, data_dir: str) -> Lake:
    write_silver(lake, extracts.silver_cases(lake.spark, data_dir))
    return lake


def _seed_table(lake: Lake, data_dir: str, name: TableName) -> Lake:
    """Populate only the named table."""
    table = lake.table(*name)
    if name.layer == BRONZE:
        return _seed_bronze(lake, data_dir)
    split_df = filter_split(
        extracts.silver_cases(lake.spark, data_dir), name.split or TRAINING
    )
    table.overwrite(
        GOLD_DATASETS[name.dataset].build(split_df) if name.layer == GOLD else split_df
    )
    return lake


def _seed_silver_from_bronze(lake: Lake, data_dir: str) -> Lake:
    build_silver(_seed_bronze(lake, data_dir), extracts.codebook(lake.spark, data_dir))
    return lake


def _load_gold_dataset(lake: Lake, dataset: str) -> DataFrame:
    return lake.load_all_splits(GOLD, dataset).select(
        "split", *GOLD_DATASETS[dataset].columns
    )


def csv_strict_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the CSV lines with strict validation, and return the quarantined lines with their rejection reasons."""
    target = target or new_scratch_path(spark, "strict")
    accepted_table = Table(spark, f"{target}/accepted", RECORD_SCHEMA)
    return ingest_with_quarantine(
        extracts.csv_lines(spark, data_dir), accepted_table, f"{target}/quarantine"
    ).drop("line_text")


def null_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only null-free state-years into bronze, and return the null check result for every state-year."""
    return ingest_null_free_deliveries(
        create_unpartitioned_lake(spark, target), extracts.case_records(spark, data_dir)
    )


def layer_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the typed and decoded records against the bronze and silver schema contracts, writing those that pass."""
    target = target or new_scratch_path(spark, "gated")
    contracts = extracts.schema_contracts(spark, data_dir)
    tables = extracts.load_record_tables(spark, data_dir)

    def validate_and_write(table_and_layer: tuple[str, str]) -> tuple:
        table_name, layer = table_and_layer
        try:
            validated_df = contracts.get(layer, SchemaContract({})).enforce(
                tables[table_name]
            )
        except SchemaMismatchError as error:
            return table_name, layer, False, error.failure, 0
        output_table = store(
            validated_df, f"{target}/{layer}/{table_name}", partition_by=()
        )
        return table_name, layer, True, None, output_table.read().count()

    results = run_concurrently(
        spark,
        validate_and_write,
        [(name, layer) for name in tables for layer in (BRONZE, SILVER)],
    )
    schema = "table_name string, contract_name string, passed boolean, failure string, written_rows bigint"
    return literal_table(spark, results, schema)


def bronze_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving cases and withdrawals into bronze, and return the updated table."""
    bronze = _seed_bronze(create_unpartitioned_lake(spark, target), data_dir).bronze()
    apply_revisions(bronze, extracts.load(spark, data_dir, "case_revisions"))
    return bronze.read()


def bronze_replace_resubmitted(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV delivery into existing bronze, and report which state-years were kept, added or replaced."""
    bronze = _seed_bronze(create_unpartitioned_lake(spark, target), data_dir).bronze()
    before_df = materialize(inventory.count_rows(bronze.read(), DELIVERY_COLUMNS))
    deliveries_df = replace_deliveries(
        bronze, extracts.csv_lines(spark, data_dir).by_position(bronze.schema)
    )
    return inventory.summarize_delivery_changes(before_df, deliveries_df, bronze.read())


def case_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the version history of all revised cases, and return each version's state, employment and housing."""
    versions_df = build_case_versions(extracts.load(spark, data_dir, "case_revisions"))
    history_df = store(
        versions_df, target or new_scratch_path(spark, "history"), partition_by=()
    ).read()
    version_columns = ["caseid", "version_no", "revision_id", "valid_from", "valid_to"]
    return history_df.select(
        *version_columns, "withdrawn", "statefip", "employ", "livarag"
    )


def silver_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode and split bronze into the three silver tables, and return their rows."""
    lake = _seed_silver_from_bronze(
        Lake(spark, target or new_scratch_path(spark, "lake")), data_dir
    )
    return lake.load_all_splits(SILVER)


def lake_build_configured(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    silver_schema: str | None = None,
) -> DataFrame:
    """Build silver partitioned by region and education with seven decoded columns, then gold; return demographics."""
    schema = (
        load_schema(spark, silver_schema)
        if silver_schema
        else load_packaged_schema("regional_silver_schema")
    )
    root = target or new_scratch_path(spark, "lake")
    decoded_columns = (*STRATUM_COLUMNS, "educ", "veteran")
    lake = Lake(
        spark,
        root,
        decoded=decoded_columns,
        strata=("region", "educ"),
        silver_schema=schema,
    )
    build_gold(_seed_silver_from_bronze(lake, data_dir))
    return _load_gold_dataset(lake, DEMOGRAPHICS)


def lake_apply_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the lake, propagate the revisions through all layers, and return the outcomes and labels."""
    lake = _seed_silver_from_bronze(
        Lake(spark, target or new_scratch_path(spark, "lake")), data_dir
    )
    build_gold(lake)
    apply_revisions_to_lake(
        lake,
        extracts.load(spark, data_dir, "case_revisions"),
        extracts.codebook(spark, data_dir),
    )
    return _load_gold_dataset(lake, OUTCOMES)


def bronze_silver_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build silver, merge the revisions into bronze only, and report the drift between the layers per stratum."""
    lake = _seed_silver_from_bronze(
        Lake(spark, target or new_scratch_path(spark, "lake")), data_dir
    )
    apply_revisions(lake.bronze(), extracts.load(spark, data_dir, "case_revisions"))
    return reconcile_silver(lake, extracts.codebook(spark, data_dir)).strata


def silver_append_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the new releases to silver, and count the rows added per year and split."""
    lake = _seed_silver(create_unpartitioned_lake(spark, target), data_dir)
    before_df = materialize(
        inventory.count_rows(lake.load_all_splits(SILVER), ["year", "split"])
    )
    append_release(
        lake, extracts.case_records(spark, data_dir), extracts.codebook(spark, data_dir)
    )
    return inventory.summarize_silver_growth(before_df, lake.load_all_splits(SILVER))


def gold_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the twelve gold tables from silver, and profile each one."""
    lake = _seed_silver(create_unpartitioned_lake(spark, target), data_dir)
    build_gold(lake)
    return inventory.profile_gold_tables(lake)


def _build_gold_dataset(
    spark: SparkSession, data_dir: str, target: str | None, dataset: str
) -> DataFrame:
    lake = create_unpartitioned_lake(spark, target)
    write_gold(lake, _load_silver_splits(spark, data_dir), [dataset])
    return _load_gold_dataset(lake, dataset)


def gold_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the patient demographics, with gender and veteran status encoded as 0 or 1."""
    return _build_gold_dataset(spark, data_dir, target, DEMOGRAPHICS)


def gold_diagnosis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the diagnoses and disorder flags."""
    return _build_gold_dataset(spark, data_dir, target, DIAGNOSIS)


def gold_services(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the service codes with their row-wise sum."""
    return _build_gold_dataset(spark, data_dir, target, SERVICES)


def gold_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the outcomes and labels, with age min-max normalized within each split."""
    return _build_gold_dataset(spark, data_dir, target, OUTCOMES)


def gold_case_view(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the four gold datasets, and join them on case ID and split."""
    lake = create_unpartitioned_lake(spark, target)
    write_gold(lake, _load_silver_splits(spark, data_dir))
    return build_case_view(lake)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze and in each silver split."""
    return inventory.count_layer_rows(
        extracts.load_bronze_cases(spark, data_dir),
        extracts.silver_cases(spark, data_dir),
    )


def layer_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all three layers and load tables by name, demonstrating the defaults and the rejection of unknown names."""
    lake = _seed_silver(
        _seed_bronze(create_unpartitioned_lake(spark, target), data_dir), data_dir
    )
    build_gold(lake)
    table_names = [
        TableName(BRONZE),
        TableName(SILVER),
        TableName(SILVER, TESTING),
        TableName(GOLD, dataset=SERVICES),
        TableName(GOLD, VALIDATION, DEMOGRAPHICS),
        TableName("platinum"),
        TableName(GOLD, dataset="aggregated_services"),
    ]
    return inventory.describe_tables(lake, table_names)


def sql_service_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the packaged SQL report of service counts and unique patients on the silver training split."""
    lake = _seed_table(
        create_unpartitioned_lake(spark, target), data_dir, TableName(SILVER, TRAINING)
    )
    return run_sql(lake, load_packaged_sql("service_counts"), SILVER, TRAINING)


def adhoc_layer_sql(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sql_file: str | None = None,
    layer: str = SILVER,
    split: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Write the selected table and run a SQL file against it. Defaults to minors per state in the training split."""
    statement = (
        files.read_text(spark, sql_file)
        if sql_file
        else load_packaged_sql("minors_by_state")
    )
    name = TableName(layer, split, dataset)
    return run_sql(
        _seed_table(create_unpartitioned_lake(spark, target), data_dir, name),
        statement,
        *name,
    )
