"""Incremental extraction of zipped CSV files into a table of lines. Each archive is extracted once.

Only paths are sent to executors. Tasks list directories and stream archives of any size through PyArrow
file systems, so executors need credentials for the download directory in their environment.
"""

import time
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from caselake import files
from caselake.functions.cells import is_white_space
from caselake.operators.combining import union_all
from caselake.runtime import literal_table, materialize, temporary_table
from caselake.sources import unzip
from caselake.sources.csv_files import parse_line
from caselake.sources.table import Table

cloudpickle.register_pickle_by_value(unzip)

_ARCHIVE_KEY_COLUMNS = ["archive", "length", "modified"]
_MANIFEST_SCHEMA = (
    "archive string, length bigint, modified bigint, run string, error string"
)


class UnpackedArchives:
    """The contents of all extracted archives, stored under one directory.

    - ``lines/`` holds the lines of their CSV members, tagged with the ID of the run that extracted them.
    - ``receipts/`` is the manifest, with one row per archive processed by a run. Only lines from an archive's
      latest manifest entry are read, so interrupted runs and partially extracted archives contribute no rows.
    - ``unreadable/`` lists the archives that could not be fully extracted, with their errors.

    An archive is identified by its path, size and modification time. A re-downloaded archive is extracted
    again, and deleting an archive after extraction does not remove its lines.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._tasks = spark.sparkContext.defaultParallelism
        self._lines = Table(
            spark,
            f"{base_dir}/lines",
            from_arrow_schema(unzip.LINES).add("run", "string"),
        )
        self._receipts = Table(
            spark, f"{base_dir}/receipts", StructType.fromDDL(_MANIFEST_SCHEMA)
        )
        self.unreadable = Table(
            spark,
            f"{base_dir}/unreadable",
            StructType.fromDDL("archive string, error string"),
        )

    def unpack_new(self, archive_dir: str) -> int:
        """Extract the archives in ``archive_dir`` that are not yet in the manifest, and return their count."""
        new_archives = self._list(archive_dir).join(
            self._receipts.read_or_empty(), _ARCHIVE_KEY_COLUMNS, "anti"
        )
        with temporary_table(new_archives) as pending:
            archive_count, total_bytes = pending.agg(
                F.count("*"), F.sum("length")
            ).first()
            if archive_count:
                run_id = f"{time.time_ns()}-{uuid4().hex}"
                num_partitions = max(self._tasks, total_bytes // unzip.BYTES_PER_PIECE)
                splits = pending.repartition(self._tasks).mapInArrow(
                    unzip.list_pieces, from_arrow_schema(unzip.PIECES)
                )
                lines = splits.repartition(num_partitions).mapInArrow(
                    unzip.unpack, from_arrow_schema(unzip.LINES)
                )
                self._lines.append(lines.withColumn("run", F.lit(run_id)))
                self._receipts.append(self._receipts_of(run_id, pending))
        self.unreadable.overwrite(
            self._latest_receipts()
            .where(F.isnotnull("error"))
            .select("archive", "error")
        )
        return archive_count

    def rows(self, schema: StructType) -> DataFrame:
        """Return one typed row per data line of every readable archive, skipping each member's header line."""
        readable = materialize(
            self._latest_receipts().where(F.isnull("error")).select("archive", "run")
        )
        lines = self._lines.read_or_empty().where(
            (F.col("line_no") > 1) & ~is_white_space(F.col("line_text"))
        )
        return lines.join(readable, ["archive", "run"], "semi").select(
            parse_line(F.col("line_text"), schema)
        )

    def _list(self, archive_dir: str) -> DataFrame:
        """List all files breadth-first. Empty files are included so that failed downloads are reported."""
        root = files.get_qualified_uri(self._spark, archive_dir).rstrip("/")
        directories = literal_table(self._spark, [(root,)], "archive string")
        listings = []
        while not directories.isEmpty():
            listings.append(
                materialize(
                    directories.mapInArrow(
                        unzip.list_folders, from_arrow_schema(unzip.ENTRIES)
                    )
                )
            )
            directories = listings[-1].where("is_folder").repartition(self._tasks)
        return union_all(listings).where("NOT is_folder").drop("is_folder")

    def _receipts_of(self, run_id: str, pending: DataFrame) -> DataFrame:
        failures = self._lines.read_or_empty().where(
            (F.col("run") == run_id) & F.isnotnull("error")
        )
        archive_errors = failures.groupBy("archive").agg(F.min("error").alias("error"))
        error = F.when(F.col("length") == 0, "The file is empty").otherwise(
            F.col("error")
        )
        return pending.join(archive_errors, "archive", "left").withColumns(
            {"run": F.lit(run_id), "error": error}
        )

    def _latest_receipts(self) -> DataFrame:
        latest = (
            self._receipts.read_or_empty()
            .groupBy("archive")
            .agg(F.max(F.struct("run", "error")).alias("receipt"))
        )
        return latest.select("archive", "receipt.*")
