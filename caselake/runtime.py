"""Spark session setup, shared scratch storage, and helpers for materializing, collecting and running jobs."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caselake.files import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
CODEGEN_FIELDS_SETTING = "spark.sql.codegen.maxFields"

RECORD_JOB_SETTINGS = {
    # With all 40 record columns, whole-stage codegen emits methods that the JVM JIT-compiles late or not at all.
    CODEGEN_FIELDS_SETTING: "32",
    # Records expand to about 40x their Parquet size, so the default 128 MB input partition means sorting 5 GB.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Lowered along with maxPartitionBytes so that each task still reads a few dozen small files.
    "spark.sql.files.openCostInBytes": "256k",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Local inputs are small, and Spark's cluster-sized defaults would process them on a single core.
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Parallel partition discovery and per-file checksums are unnecessary on a local disk.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns ``chmod`` for every local file. vfork is the cheapest launch mechanism.
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI disabled. Without ``master``, sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("caselake").config("spark.ui.enabled", False)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if spark.conf.get(CODEGEN_FIELDS_SETTING, None) is None:
        spark.conf.set(
            CODEGEN_FIELDS_SETTING, RECORD_JOB_SETTINGS[CODEGEN_FIELDS_SETTING]
        )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def record_job_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune Spark for wide, highly compressed records within a ``with`` block. Existing settings take precedence."""
    missing_settings = {
        key: value
        for key, value in RECORD_JOB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caselake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output that has no explicit target path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back. The files are deleted at application exit.

    The result survives executor loss. It also has size statistics, so Spark broadcasts it only when it is
    below the broadcast threshold, and otherwise uses a shuffle join with adaptive skew handling.
    """
    spark = rows.sparkSession
    temp_dir = ManagedFolder(spark, get_shared_dir(spark), "rows")
    materialized = _write_and_reload(rows, spark, temp_dir.path)
    temp_dir.remove_at_exit()
    return materialized


@contextmanager
def temporary_table(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block. The result is read with ``spark`` if given."""
    spark = spark or rows.sparkSession
    temp_dir = ManagedFolder(spark, get_shared_dir(spark), "rows")
    try:
        yield _write_and_reload(rows, spark, temp_dir.path, partition_by)
    finally:
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return None if the row count exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None


def collect_config_rows(
    rows: DataFrame, table_label: str, limit: int = 100_000
) -> list[Row]:
    """Collect a configuration table, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = collect_if_small(rows, limit)
    if collected is None:
        raise ValueError(
            f"The {table_label} has more than {limit} rows; is it the right table?"
        )
    return collected


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 12,
) -> list[Result]:
    """Run one Spark job per item in a thread pool. The first error is raised after all jobs have finished."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
