"""Intermediate tables checkpointed to the shared directory. They truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from caselake.files import ManagedFolder
from caselake.runtime import session_settings, get_shared_dir

WRITE_SETTINGS = {
    # A checkpointed plan's shuffle files are never read again, so Spark can delete them as soon as the write ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, Spark does not split a skewed join partition if the next step groups or joins on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Small row groups keep tables of long texts splittable and limit writer memory usage.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def _write_and_reload(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _create_work_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, get_shared_dir(spark), "corpus")


def keep(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that a lazy result depends on. Its files are retained until the application exits."""
    folder = _create_work_folder(df.sparkSession)
    checkpointed = _write_and_reload(df, folder)
    folder.remove_at_exit()
    return checkpointed


class Workspace:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        folder = _create_work_folder(df.sparkSession)
        checkpointed = _write_and_reload(df, folder)
        self._folders[checkpointed] = folder
        return checkpointed

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables that no downstream step reads."""
        for table in tables:
            self._folders.pop(table).remove()
