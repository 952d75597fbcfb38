"""Streaming ingestion into the bronze and silver layers.

Duplicates may arrive years apart, so no watermark can bound the deduplication state. Instead of keeping a
second copy of the lake in the state store, each micro-batch is deduplicated against the stored rows for the
same US state and year. This also makes replays idempotent and lets a stream continue a batch-built table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.functions.rows import isin_null_safe
from caselake.operators.cleaning import drop_empty_rows
from caselake.operators.combining import (
    except_distinct,
    prune_to_candidate_matches,
    union_all,
)
from caselake.operators.decoding import Codebook, decode
from caselake.operators.sampling import DEFAULT_SPLIT, SplitRule
from caselake.plans.lake import Lake
from caselake.plans.silver import append_to_splits
from caselake.records import DELIVERY_COLUMNS, SPLITS, TRAINING
from caselake.runtime import cached, temporary_table
from caselake.sources.table import Table
from caselake.streaming.runner import StreamSettings, start


def _append_new_rows(table: Table, df: DataFrame) -> None:
    table.finish_pending()
    with temporary_table(
        prune_to_candidate_matches(table.read_or_empty(), df, DELIVERY_COLUMNS)
    ) as existing_df:
        table.append(except_distinct(df, existing_df))


def ingest_bronze(
    lake: Lake, records_df: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append a stream of typed records to bronze, dropping empty rows and duplicates."""
    bronze = lake.bronze()

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as df:
            _append_new_rows(bronze, df)

    return start(drop_empty_rows(bronze.check(records_df)), process_batch, settings)


def ingest_silver(
    lake: Lake,
    records_df: DataFrame,
    codebook: Codebook,
    settings: StreamSettings,
    rule: SplitRule = DEFAULT_SPLIT,
) -> StreamingQuery:
    """Decode a stream of typed records and append them to their silver splits, dropping empty rows and duplicates."""
    training_table = lake.silver(TRAINING)
    # Fail fast on an invalid schema or codebook, rather than in the first micro-batch.
    training_table.check(decode(records_df, codebook, lake.decoded))

    # Codes that share a label are indistinguishable once decoded. Rows with such codes are tracked undecoded
    # in a side table, and silver must hold one row for each of them.
    ambiguous_filters = [
        isin_null_safe(name, codes)
        for name in lake.decoded
        if (codes := codebook.ambiguous_codes(name))
    ]
    ambiguous_table = Table(
        lake.spark, f"{settings.checkpoint}/lookalikes", lake.bronze_schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as df:
            if ambiguous_filters:
                _append_new_rows(
                    ambiguous_table, df.filter(reduce(or_, ambiguous_filters))
                )
                df = df.unionByName(ambiguous_table.read()).distinct()
            decoded_df = training_table.as_stored(
                training_table.check(decode(df, codebook, lake.decoded))
            )
            silver_df = union_all(
                lake.silver(split).read_or_empty() for split in SPLITS
            )
            with temporary_table(
                prune_to_candidate_matches(silver_df, decoded_df, DELIVERY_COLUMNS)
            ) as existing_df:
                append_to_splits(
                    lake,
                    (
                        decoded_df.exceptAll(existing_df)
                        if ambiguous_filters
                        else except_distinct(decoded_df, existing_df)
                    ),
                    rule,
                )

    return start(drop_empty_rows(records_df), process_batch, settings)
