"""Bronze-to-silver transformation: decode selected columns to labels and assign each row to one of three splits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.operators.balance import SplitComparison, reconcile_splits
from caselake.operators.cleaning import clean, drop_empty_rows
from caselake.operators.combining import (
    except_distinct,
    except_keeping_duplicates,
    prune_to_candidate_matches,
)
from caselake.operators.decoding import Codebook, decode
from caselake.operators.sampling import DEFAULT_SPLIT, SplitRule, assign_splits
from caselake.operators.validation import SchemaContract, SchemaMismatchError
from caselake.plans.lake import Lake
from caselake.records import DELIVERY_COLUMNS, SPLITS, STRATUM_COLUMNS, TRAINING
from caselake.runtime import (
    materialize,
    run_concurrently,
    record_job_config,
    temporary_table,
)
from caselake.sources.table import overwrite_tables, store


class SplitValidationError(ValueError):
    """Raised when one or more splits do not match the silver schema. ``faults`` maps each to its mismatch error."""

    def __init__(self, errors: Mapping[str, SchemaMismatchError]):
        super().__init__(
            " ".join(f"{split}: {error}." for split, error in errors.items())
        )
        self.faults = dict(errors)


def transform_to_silver(
    bronze: DataFrame,
    codebook: Codebook,
    rule: SplitRule = DEFAULT_SPLIT,
    decode_cols: Sequence[str] = STRATUM_COLUMNS,
) -> DataFrame:
    """Decode bronze rows and add a ``split`` column. The transformation is row-wise, so it needs no shuffle."""
    return assign_splits(decode(bronze, codebook, decode_cols), rule)


def filter_split(cases: DataFrame, split: str) -> DataFrame:
    return cases.filter(F.col("split") == split).drop("split")


def write_silver(lake: Lake, cases: DataFrame, stamp: str | None = None) -> None:
    """Overwrite the silver tables not already built from ``stamp`` in one pass. ``cases`` needs a ``split`` column."""
    if missing_cols := [
        name
        for name in (*lake.strata, *lake.silver_layout)
        if name not in cases.columns
    ]:
        raise ValueError(
            f"Silver has no column {missing_cols[0]!r} to form strata or folders by"
        )
    if stale_tables := {
        split: lake.silver(split)
        for split in SPLITS
        if not lake.silver(split).is_built_from(stamp)
    }:
        output_df = (
            cases
            if len(stale_tables) == len(SPLITS)
            else cases.filter(F.col("split").isin(list(stale_tables)))
        )
        with record_job_config(lake.spark):
            overwrite_tables(stale_tables, output_df, "split", stamp)


def build_silver(
    lake: Lake,
    codebook: Codebook,
    rule: SplitRule = DEFAULT_SPLIT,
    stamp: str | None = None,
) -> None:
    """Overwrite the three silver tables from one scan of the stored bronze table."""
    write_silver(
        lake,
        transform_to_silver(lake.bronze().read(), codebook, rule, lake.decoded),
        stamp,
    )
    lake.save_settings(codebook, rule)


def publish_splits(
    lake: Lake, training: DataFrame, testing: DataFrame, validation: DataFrame
) -> None:
    """Validate three pre-split DataFrames and overwrite the silver tables with them.

    Raises :class:`SplitValidationError` before writing anything if any schema does not match. The inputs must
    not read from the silver tables they replace.
    """
    split_dfs = dict(zip(SPLITS, (training, testing, validation)))
    contract = SchemaContract.of(lake.silver_schema)
    schema_diffs = {
        split: contract.differences(df.schema) for split, df in split_dfs.items()
    }
    if errors := {
        split: SchemaMismatchError(diff) for split, diff in schema_diffs.items() if diff
    }:
        raise SplitValidationError(errors)
    run_concurrently(
        lake.spark, lambda split: lake.silver(split).overwrite(split_dfs[split]), SPLITS
    )
    lake.save_settings(lake.stored_codebook(), lake.stored_rule())


def reconcile_silver(lake: Lake, codebook: Codebook) -> SplitComparison:
    """Reconcile silver against bronze per stratum without modifying either. Empty labels are treated as null.

    The row totals are also written to ``reconciliation/`` in the lake.
    """
    normalized_labels = {
        name: F.nullif(F.col(name), F.lit("")) for name in lake.decoded
    }
    bronze = decode(lake.bronze().read(), codebook, lake.decoded).withColumns(
        normalized_labels
    )
    comparison = reconcile_splits(
        bronze, lake.load_all_splits().withColumns(normalized_labels), lake.strata
    )
    store(comparison.totals, f"{lake.root}/reconciliation", partition_by=())
    return comparison


def append_to_splits(
    lake: Lake, decoded_df: DataFrame, rule: SplitRule = DEFAULT_SPLIT
) -> None:
    """Append each decoded row to its split. The input is staged before any append, so it may read from silver."""
    assigned_df = assign_splits(lake.silver(TRAINING).check(decoded_df), rule)
    with temporary_table(assigned_df, partition_by=["split"]) as staged_df:
        run_concurrently(
            lake.spark,
            lambda split: lake.silver(split).append(filter_split(staged_df, split)),
            SPLITS,
        )


def append_release(
    lake: Lake, records: DataFrame, codebook: Codebook, rule: SplitRule = DEFAULT_SPLIT
) -> None:
    """Clean and decode typed records, and append those not already in silver. Existing files are not rewritten.

    Idempotent: a rerun, including after a partial failure, appends only the rows that are still missing.
    """

    def decode_and_conform(df: DataFrame) -> DataFrame:
        table = lake.silver(TRAINING)
        return table.as_stored(table.check(decode(df, codebook, lake.decoded)))

    candidates = prune_to_candidate_matches(
        lake.load_all_splits().drop("split"),
        decode_and_conform(records),
        DELIVERY_COLUMNS,
    )
    with temporary_table(candidates) as existing_df:
        if any(codebook.ambiguous_codes(name) for name in lake.decoded):
            # Distinct records can decode to identical rows, so deduplicate before decoding. This costs an extra shuffle.
            new_df = except_keeping_duplicates(
                decode_and_conform(materialize(clean(records))), existing_df
            )
        else:
            new_df = except_distinct(
                decode_and_conform(drop_empty_rows(records)), existing_df
            )
        append_to_splits(lake, new_df, rule)
