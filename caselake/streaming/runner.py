"""Helpers for reading a directory as a stream and starting ``foreachBatch`` queries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caselake.runtime import session_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State that never expires would outgrow the heap, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query settings. ``state_partitions`` is fixed when the query first starts, so size it for the
    expected state. It defaults to the session's number of shuffle partitions."""

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. ``path`` may be a partitioned table, such as bronze."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.names)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how far apart the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task, so rows are deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query. ``handle_batch`` must be idempotent, since the last micro-batch may be replayed."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _batch_id: handle_batch(batch_df))
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame], None],
    settings: StreamSettings,
    output_mode: str,
) -> StreamingQuery:
    """Like :func:`start`, for a stateful query. Uses RocksDB unless the session configures a state store."""
    spark = stream_df.sparkSession
    overrides = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session config when it starts, so the overrides can be reverted immediately.
    with session_settings(spark, overrides):
        return start(stream_df, handle_batch, settings, output_mode)
