"""Streaming report of service entries and unique patients, updated as silver rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caselake.sources.table import store
from caselake.streaming.runner import StreamSettings, deduplicate_stream, start_stateful

_GROUP_COLUMNS = ("split", "year", "statefip")


def track_service_counts(
    cases: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain SPH and CMP service entry counts and exact patient counts per split, year and US state.

    Streaming aggregations do not support distinct counts. All rows therefore feed the entry counts, while a
    second branch, which keeps only case IDs in state, deduplicates them so each patient counts once per group.
    """
    services_df = cases.select(*_GROUP_COLUMNS, "sphservice", "cmpservice")
    unique_patients_df = deduplicate_stream(
        cases.select(*_GROUP_COLUMNS, "caseid").filter(F.col("caseid").isNotNull())
    )
    report_df = (
        services_df.unionByName(unique_patients_df, allowMissingColumns=True)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.count("sphservice").alias("sph_total_services"),
            F.count("cmpservice").alias("cmp_total_services"),
            F.count("caseid").alias("unique_patients"),
        )
    )
    return start_stateful(
        report_df,
        lambda batch_df: store(batch_df, path, partition_by=()),
        settings,
        "complete",
    )
