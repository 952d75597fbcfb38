"""Table maintenance jobs. Each job rewrites only the affected files and loses no rows if interrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import row_hash
from caselake.operators.cleaning import clean
from caselake.operators.combining import join_null_safe
from caselake.operators.decoding import Codebook
from caselake.operators.key_set import KeySet
from caselake.operators.revisions import get_latest_changes, build_version_history
from caselake.operators.sampling import DEFAULT_SPLIT, SplitRule
from caselake.plans.gold import refresh_gold
from caselake.plans.lake import Lake
from caselake.plans.silver import transform_to_silver, filter_split
from caselake.records import DELIVERY_COLUMNS, RECORD_COLUMNS, SPLITS
from caselake.runtime import (
    materialize,
    run_concurrently,
    record_job_config,
    temporary_table,
)
from caselake.sources.table import FILE, Table

# A case's revisions are applied in event-time order, regardless of arrival time.
REVISION_ORDER = ("changed_at", "revision_id")

MAX_ROWS_PER_FILE = 1_000_000


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    return get_latest_changes(
        revisions_df.drop("received_at"), "caseid", REVISION_ORDER
    )


def build_case_versions(revisions_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each case, with all record columns and each version's validity period."""
    changes_df = revisions_df.fillna({"withdrawn": False})
    return build_version_history(
        changes_df, "caseid", REVISION_ORDER, ["withdrawn", *RECORD_COLUMNS]
    )


def get_active_cases(table: Table, latest_df: DataFrame) -> DataFrame:
    """Return the revisions that are not withdrawals, projected to and validated against the table's schema."""
    return table.check(
        latest_df.filter(~F.col("withdrawn").eqNullSafe(True)).select(
            *table.schema.names
        )
    )


def merge_cases(table: Table, latest_df: DataFrame) -> None:
    """Upsert the materialized ``latest_df``, replacing all existing rows of each case and deleting withdrawn cases."""
    table.replace_matching(
        latest_df.select("caseid"), get_active_cases(table, latest_df)
    )


def apply_revisions(table: Table, revisions_df: DataFrame) -> None:
    """Merge corrections, late-arriving cases and withdrawals. The latest revision per case wins, even across runs.

    Applied revisions are logged in the table's directory until the table is next overwritten. The log is
    written after the merge, so an interrupted run must be rerun.
    """
    latest_df = get_latest_revisions(revisions_df)
    sort_key = F.struct(*REVISION_ORDER)
    revision_log = Table(
        table.spark,
        f"{table.path}/_applied/revisions",
        latest_df.select("caseid", *REVISION_ORDER).schema,
    )
    if revision_log.is_complete():
        applied_df = (
            revision_log.read().groupBy("caseid").agg(F.max(sort_key).alias("_applied"))
        )
        latest_df = latest_df.join(applied_df, "caseid", "left").filter(
            F.isnull("_applied") | (sort_key > F.col("_applied"))
        )
    with (
        record_job_config(table.spark),
        temporary_table(latest_df.drop("_applied"), table.spark) as pending_df,
    ):
        merge_cases(table, pending_df)
        if not pending_df.isEmpty():
            revision_log.append(pending_df.select(*revision_log.schema.names))


def apply_revisions_to_lake(
    lake: Lake,
    revisions_df: DataFrame,
    codebook: Codebook,
    rule: SplitRule = DEFAULT_SPLIT,
) -> None:
    """Propagate revisions through bronze, silver and gold. Silver must be partitioned.

    An existing case stays in a split that already contained it, and a new case is assigned by ``rule``. Silver
    reads the revised cases from bronze and rewrites only those that differ, so the job is idempotent and
    rerunning it completes an interrupted run.
    """
    for split in SPLITS:
        lake.silver(split).check(
            transform_to_silver(
                lake.bronze().read(), codebook, rule, lake.decoded
            ).drop("split")
        )
    apply_revisions(lake.bronze(), revisions_df)
    with record_job_config(lake.spark):
        _apply_revisions_to_silver(
            lake,
            KeySet(materialize(revisions_df.select("caseid").dropna().distinct())),
            codebook,
            rule,
        )
    refresh_gold(lake)


def _apply_revisions_to_silver(
    lake: Lake, revised_keys: KeySet, codebook: Codebook, rule: SplitRule
) -> None:
    existing_df = materialize(revised_keys.matching(lake.load_all_splits()))
    case_splits_df = existing_df.groupBy("caseid").agg(F.min("split").alias("_home"))
    expected_df = transform_to_silver(
        revised_keys.matching(lake.bronze().read()), codebook, rule, lake.decoded
    )
    expected_df = materialize(
        expected_df.join(case_splits_df, "caseid", "left")
        .withColumn("split", F.coalesce("_home", "split"))
        .drop("_home")
    )
    signed_df = expected_df.withColumn("_sign", F.lit(1)).unionByName(
        existing_df.withColumn("_sign", F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(*expected_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    changed_keys_df = materialize(diff_df.select("caseid", "split").distinct())
    upserts_df = materialize(
        expected_df.join(changed_keys_df, ["caseid", "split"], "semi")
    )

    def update_split(split: str) -> None:
        lake.silver(split).replace_matching(
            filter_split(changed_keys_df, split), filter_split(upserts_df, split)
        )

    run_concurrently(lake.spark, update_split, SPLITS)


def replace_deliveries(table: Table, records_df: DataFrame) -> DataFrame:
    """Overwrite every state-year present in the typed records, and return those state-years.

    Records with a null year or state belong to no delivery and are dropped.
    """
    with (
        temporary_table(
            table.check(records_df).dropna(subset=DELIVERY_COLUMNS)
        ) as parsed_df,
        temporary_table(clean(parsed_df)) as cleaned_df,
    ):
        deliveries_df = materialize(cleaned_df.select(*DELIVERY_COLUMNS).distinct())
        table.replace_matching(deliveries_df, cleaned_df)
    return deliveries_df


def get_file_statistics(table: Table) -> DataFrame:
    """Return each partition's ``row_count``, ``file_count`` and maximum rows per file (``largest_file``)."""
    rows_per_file_df = (
        table.read()
        .groupBy(*table.partition_by, F.input_file_name().alias("file"))
        .count()
    )
    return rows_per_file_df.groupBy(*table.partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file"),
    )


def compact(table: Table, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> int:
    """Compact partitions whose files are oversized or under half full on average, and return how many were rewritten.

    A partition that needs k files is salted into k buckets by row hash, so a large state is written in parallel.
    Regardless of skew, this produces at most 2k - 1 files, so the result meets the half-full threshold.
    """
    (partition_col,) = table.partition_by
    fractional_file_count = F.col("row_count") / max_rows_per_file
    needs_compaction = (F.col("file_count") > F.ceil(2 * fractional_file_count)) | (
        F.col("largest_file") > max_rows_per_file
    )
    files_df = table.read_with_files().select(partition_col, FILE).distinct()
    target_counts_df = (
        get_file_statistics(table)
        .filter(needs_compaction)
        .select(partition_col, F.ceil(fractional_file_count).alias("_files"))
    )
    with temporary_table(target_counts_df) as targets_df:
        num_partitions, num_tasks = targets_df.agg(
            F.count("*"), F.sum("_files")
        ).first()

        def repartition_with_salt(df: DataFrame) -> DataFrame:
            salt = F.pmod(row_hash(df.columns), "_files")
            return (
                join_null_safe(df, targets_df, [partition_col])
                .repartition(num_tasks, partition_col, salt)
                .drop("_files")
            )

        table.rewrite_files(
            join_null_safe(files_df, targets_df, [partition_col]),
            lambda df: df,
            repartition_with_salt,
            max_rows_per_file,
        )
    return num_partitions
