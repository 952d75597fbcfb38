"""Streaming jobs for case revisions, which may arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from caselake.plans.maintenance import (
    get_latest_revisions,
    merge_cases,
    get_active_cases,
)
from caselake.records import RECORD_SCHEMA
from caselake.runtime import temporary_table
from caselake.sources.table import Table, store
from caselake.streaming.runner import StreamSettings, deduplicate_stream, start_stateful

LATE_THRESHOLD_HOURS = 24


def current_cases(spark: SparkSession, path: str) -> Table:
    """Return the table that holds each case's current record and its revision ID."""
    schema = StructType([StructField("revision_id", LongType()), *RECORD_SCHEMA])
    return Table(spark, path, schema, ("statefip",), ("caseid",))


def track_current_cases(
    revisions: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Keep :func:`current_cases` up to date: each micro-batch upserts revised cases and deletes withdrawn ones.

    The state store holds each case's latest revision, including withdrawals, so a late-arriving older revision
    cannot overwrite a newer record or restore a deleted one.
    """
    table = current_cases(revisions.sparkSession, path)

    def merge_batch(batch_df: DataFrame) -> None:
        # Adaptive query execution is disabled in the stream's session, so move the batch to the table's session.
        with temporary_table(batch_df, table.spark) as latest_df:
            if table.is_complete():
                merge_cases(table, latest_df)
            else:
                table.overwrite(get_active_cases(table, latest_df))

    return start_stateful(
        get_latest_revisions(revisions), merge_batch, settings, "update"
    )


def track_daily_revisions(
    revisions: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain a report of total, withdrawal and late revision counts per change date and US state."""
    facts_df = revisions.filter(F.col("changed_at").isNotNull()).select(
        "revision_id",
        F.col("changed_at").cast("date").alias("change_date"),
        "statefip",
        "withdrawn",
        (
            F.col("received_at") - F.col("changed_at")
            > F.make_dt_interval(hours=F.lit(LATE_THRESHOLD_HOURS))
        ).alias("late"),
    )
    report_df = (
        deduplicate_stream(facts_df)
        .groupBy("change_date", "statefip")
        .agg(
            F.count("*").alias("revision_count"),
            F.count_if("withdrawn").alias("withdrawn_count"),
            F.count_if("late").alias("late_count"),
        )
    )
    return start_stateful(
        report_df,
        lambda batch_df: store(batch_df, path, partition_by=()),
        settings,
        "complete",
    )
