"""A table stored as plain Snappy Parquet in one directory, with a declared schema enforced on every write.

A table supports one writer at a time. Its state is tracked in three marker files, which Spark's readers ignore:

- ``_SUCCESS``: Spark's own commit marker;
- ``_STAMP``: identifies the inputs the table was built from, and is cleared by any other change;
- ``_PENDING``: the manifest of a file rewrite that has started but not finished.

Data files are removed only when a Spark writer overwrites their directory; this module never deletes them directly.
"""

import json
import logging
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from caselake import files
from caselake.functions.rows import column, row_hash
from caselake.operators.combining import join_null_safe, union_all
from caselake.operators.key_set import KeySet
from caselake.operators.partitioning import DEFAULT_THRESHOLD, choose_partition_column
from caselake.operators.validation import SchemaContract
from caselake.runtime import literal_table, run_concurrently, temporary_table

logger = logging.getLogger(__name__)

# A table is fragmented if it has more than MANY_FILES files and their average size is below SMALL_FILE_BYTES.
MANY_FILES = 100
SMALL_FILE_BYTES = 256 << 10

# From this rewrite size up, clearing a partition in a separate job is cheaper than writing its rows twice.
LARGE_REWRITE_BYTES = 256 << 10

FILE = "_file"
SUCCESS_MARK_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last overwrite did not finish."""


@dataclass(frozen=True)
class Table:
    """A Parquet table whose files are sorted by ``sort_by``, so filters on those columns can skip most of them."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def is_complete(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def stamp(self) -> str:
        """Return the build stamp of the last write, or an empty string if the table has changed since."""
        return self._read_marker("_STAMP") if self.is_complete() else ""

    def is_built_from(self, stamp: str | None) -> bool:
        return bool(stamp) and self.stamp() == stamp

    def read(self) -> DataFrame:
        """Read all rows with the declared column order and types. Raises if the table is missing or incomplete."""
        self._require_complete()
        stored_df = self._scan(self.path)
        if not (manifest := self._pending()):
            return stored_df
        file_col, dir_col = _relative_path_columns(manifest["layout"])
        unaffected_df = stored_df.filter(
            ~dir_col.isin(manifest["folders"]) | file_col.isin(manifest["spared"])
        )
        staged_paths = [
            f"{self.path}/{manifest['staged']}/{subdir}"
            for subdir in ("rows", "spared")
        ]
        return union_all(
            [
                unaffected_df,
                *(
                    self._scan(path)
                    for path in staged_paths
                    if files.exists(self.spark, path)
                ),
            ]
        )

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table path does not exist."""
        return (
            self.read()
            if files.exists(self.spark, self.path)
            else literal_table(self.spark, [], self.schema)
        )

    def is_fragmented(self) -> bool:
        """Return whether the table has so many small files that opening them dominates the cost of a scan."""
        file_count, total_bytes = files.count_files_and_bytes(self.spark, self.path)
        return file_count > MANY_FILES and total_bytes < file_count * SMALL_FILE_BYTES

    def stored_layout(self) -> tuple[str, ...]:
        """Return the partition columns of the stored data, or the declared ones if there is no data."""
        directory, layout = self.path, []
        while (
            entry := next(files.list_visible_entries(self.spark, directory), None)
        ) and "=" in entry:
            layout.append(unquote(entry.partition("=")[0]))
            directory = f"{directory}/{entry}"
        return tuple(layout) if entry else self.partition_by

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Convert empty strings in partition columns to null, since partition paths cannot distinguish the two."""
        string_cols = [
            name
            for name in self.stored_layout()
            if isinstance(self.schema[name].dataType, StringType)
        ]
        return rows.withColumns(
            {name: F.nullif(column(name), F.lit("")) for name in string_cols}
        )

    def check(self, rows: DataFrame) -> DataFrame:
        """Return the rows in the declared column order. Raises SchemaMismatch if column names or types differ."""
        return (
            SchemaContract.of(self.schema)
            .enforce(rows)
            .select(*map(column, self.schema.names))
        )

    def overwrite(self, rows: DataFrame, stamp: str | None = None) -> None:
        """Overwrite the table. ``stamp`` identifies the inputs for :meth:`is_built_from`."""
        writer = _gathering_writer(self.check(rows), self.partition_by, self.sort_by)
        logger.info("Writing %s", self.path)
        self._clear_marker("_STAMP")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        self._set_stamp(stamp)

    def append(self, rows: DataFrame, stamp: str | None = None) -> None:
        """Append rows using the stored partitioning, leaving existing files as is. Creates the table if missing."""
        writer = _gathering_writer(self.check(rows), self.stored_layout(), self.sort_by)
        logger.info("Appending to %s", self.path)
        if not files.exists(self.spark, self.path):
            self._write_marker("_SUCCESS", "")
        self._require_complete()
        self.finish_pending()
        self._clear_marker("_STAMP")
        writer.mode("append").parquet(self.path)
        self._set_stamp(stamp)

    def begin_overwrite(self) -> None:
        """Truncate the table. It stays incomplete until :meth:`finish_overwrite` is called."""
        logger.info("Writing %s", self.path)
        self._clear_marker("_STAMP")
        writer = _create_writer(
            literal_table(self.spark, [], self.schema), self.partition_by
        ).mode("overwrite")
        writer.options(
            partitionOverwriteMode="static", **{SUCCESS_MARK_OPTION: False}
        ).parquet(self.path)

    def finish_overwrite(self, stamp: str | None = None) -> None:
        self._write_marker("_SUCCESS", "")
        self._set_stamp(stamp)

    def replace_matching(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match ``keys`` and insert ``rows``, whose keys must all be in ``keys``.

        Only files with matching rows are rewritten; other partitions are appended to. The append runs first, so
        a failure between the two steps loses no data, and rerunning the same call completes the replacement.
        """
        layout, stored_df = self._layout_and_files()
        rows = self.as_stored(self.check(rows))
        key_set = KeySet(keys)
        with temporary_table(
            key_set.matching(stored_df).select(FILE, *layout).distinct()
        ) as matched_files_df:
            if not (
                append_df := join_null_safe(rows, matched_files_df, layout, "anti")
            ).isEmpty():
                self.append(append_df)
            rewrite_df = join_null_safe(rows, matched_files_df, layout, "semi")
            self.rewrite_files(
                matched_files_df,
                lambda old_df: key_set.others(old_df).unionByName(rewrite_df),
            )

    def read_with_files(self) -> DataFrame:
        """Read a partitioned table, adding each row's table-relative file path as the ``FILE`` column."""
        return self._layout_and_files()[1]

    def rewrite_files(
        self,
        files_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        max_rows_per_file: int = 0,
    ) -> None:
        """Rewrite the files in the ``FILE`` column of ``files_df`` with ``transform``, within their partitions.

        The new rows are fully staged inside the table directory before any existing file is touched. If the job
        fails after that, :meth:`read` serves them from staging and the next write publishes them. Other files in
        these partitions are neither read nor written; they are moved to staging during the overwrite, then restored.
        ``arrange`` controls how rows are distributed across tasks, and therefore files. Without it, large partition
        rewrites are staged as final files and moved in with the restored ones. Only file names are collected.
        """
        layout, stored_df = self._layout_and_files()
        if not (
            replaced_files := {
                name for (name,) in files_df.select(FILE).distinct().collect()
            }
        ):
            return
        logger.info("Rewriting %d files of %s", len(replaced_files), self.path)
        partition_dirs = sorted({name.rpartition("/")[0] for name in replaced_files})
        dir_col = _relative_path_columns(layout)[1]
        staging = files.ManagedFolder(self.spark, self.path, "_staged")
        old_df = stored_df.filter(F.col(FILE).isin(list(replaced_files))).drop(FILE)
        new_df = self.as_stored(self.check(transform(old_df)))

        first_rows_df = stored_df.filter(
            (F.col("_metadata.row_index") == 0) & dir_col.isin(partition_dirs)
        )
        file_sizes_df = first_rows_df.groupBy(FILE, *layout).agg(
            F.max("_metadata.file_size").alias("_bytes")
        )
        with temporary_table(file_sizes_df) as existing_files_df:
            large_partitions = (
                _find_large_partitions(
                    existing_files_df.join(files_df.select(FILE), FILE, "semi"), layout
                )
                if not arrange
                else []
            )
            is_large = row_hash(layout).isin(large_partitions)
            _create_writer(new_df.filter(~is_large), ()).parquet(f"{staging.path}/rows")
            staged_partitions_df = (
                self._scan(f"{staging.path}/rows").select(*layout).distinct()
            )
            if unexpected_partitions := join_null_safe(
                staged_partitions_df, existing_files_df, layout, "anti"
            ).head(5):
                staging.remove()
                raise ValueError(
                    f"The new rows fall into partitions that are not being rewritten: {unexpected_partitions}"
                )
            retained_files = sorted(
                {name for (name,) in existing_files_df.select(FILE).collect()}
                - replaced_files
            )
            unmatched_files = (
                join_null_safe(existing_files_df, staged_partitions_df, layout, "anti")
                .select(FILE)
                .collect()
            )
        dirs_to_clear = sorted({name.rpartition("/")[0] for (name,) in unmatched_files})
        if large_partitions:
            retained_files += self._write_files(
                new_df.filter(is_large),
                layout,
                f"{staging.path}/spared",
                max_rows_per_file,
            )

        manifest = {
            "staged": staging.name,
            "layout": layout,
            "folders": partition_dirs,
            "spared": retained_files,
            "emptied": dirs_to_clear,
        }
        self._clear_marker("_STAMP")
        self._write_marker("_PENDING", json.dumps(manifest))
        self._publish(manifest, arrange, max_rows_per_file)
        staging.remove()

    def finish_pending(self) -> None:
        """Complete an interrupted file rewrite, if there is one."""
        if manifest := self._pending():
            logger.warning(
                "Finishing an interrupted rewrite; %s/%s can go afterwards",
                self.path,
                manifest["staged"],
            )
            self._publish(manifest)

    def _publish(
        self,
        manifest: dict,
        arrange: Callable | None = None,
        max_rows_per_file: int = 0,
    ) -> None:
        """Publish a staged rewrite. Every step is idempotent; the marker is cleared once all files are restored."""
        staging_path = f"{self.path}/{manifest['staged']}"
        layout = manifest["layout"]
        staged_df = self._scan(f"{staging_path}/rows")
        self._move_files(manifest["spared"], self.path, f"{staging_path}/spared")
        writer = _gathering_writer(staged_df, layout, self.sort_by, arrange).mode(
            "overwrite"
        )
        writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows_per_file
        ).parquet(self.path)

        # A dynamic overwrite skips partitions that get no rows, so clear those explicitly.
        def clear_partition(partition_dir: str) -> None:
            _create_writer(empty_df, ()).mode("overwrite").parquet(
                f"{self.path}/{unquote(partition_dir)}"
            )

        empty_df = literal_table(self.spark, [], staged_df.drop(*layout).schema)
        run_concurrently(self.spark, clear_partition, manifest["emptied"])
        self._move_files(manifest["spared"], f"{staging_path}/spared", self.path)
        self._clear_marker("_PENDING")

    def _write_files(
        self, rows: DataFrame, layout: Sequence[str], path: str, max_rows_per_file: int
    ) -> list[str]:
        """Write rows to ``path`` with the table's partitioning and sort order, and return the relative file paths."""
        _gathering_writer(rows, layout, self.sort_by).option(
            "maxRecordsPerFile", max_rows_per_file
        ).parquet(path)
        return [
            "/".join(uri.split("/")[-len(layout) - 1 :])
            for uri in self._scan(path).inputFiles()
        ]

    def _move_files(self, names: Sequence[str], source: str, target: str) -> None:
        def move_if_exists(name: str) -> None:
            if files.exists(self.spark, f"{source}/{name}"):
                files.move(self.spark, f"{source}/{name}", f"{target}/{name}")

        run_concurrently(self.spark, move_if_exists, map(unquote, names))

    def _layout_and_files(self) -> tuple[tuple[str, ...], DataFrame]:
        self.finish_pending()
        if not (layout := self.stored_layout()):
            raise ValueError(
                f"{self.path} is not partitioned, so it can only be overwritten as a whole"
            )
        return layout, self.read().withColumn(FILE, _relative_path_columns(layout)[0])

    def _set_stamp(self, stamp: str | None) -> None:
        if stamp:
            self._write_marker("_STAMP", stamp)

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTableError(f"{self.path} is missing or only partly written")

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .select(*map(column, self.schema.names))
        )

    def _pending(self) -> dict | None:
        # A truncated marker is safe to ignore: no data file is touched until the marker is fully written.
        try:
            return json.loads(self._read_marker("_PENDING"))
        except json.JSONDecodeError:
            return None

    def _read_marker(self, name: str) -> str:
        marker_path = f"{self.path}/{name}"
        return (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else ""
        )

    def _write_marker(self, name: str, text: str) -> None:
        files.write_text(self.spark, f"{self.path}/{name}", text)

    def _clear_marker(self, name: str) -> None:
        if self._read_marker(name):
            self._write_marker(name, "")


def _relative_path_columns(layout: Sequence[str]) -> tuple[Column, Column]:
    """Return a row's file and directory as percent-encoded, table-relative paths. Filters on them prune files."""
    file_col = F.substring_index("_metadata.file_path", "/", -len(layout) - 1)
    return file_col, F.substring_index(file_col, "/", len(layout))


def _find_large_partitions(
    file_sizes_df: DataFrame, layout: Sequence[str]
) -> list[int]:
    """Return the hashes of the partitions that are too large to write twice, based on their files' ``_bytes``."""
    totals_df = file_sizes_df.groupBy(row_hash(layout).alias("_hash")).agg(
        F.sum("_bytes").alias("_bytes")
    )
    return [
        partition["_hash"]
        for partition in totals_df.filter(
            F.col("_bytes") >= LARGE_REWRITE_BYTES
        ).collect()
    ]


def _gathering_writer(
    rows: DataFrame,
    layout: Sequence[str],
    sort_by: Sequence[str],
    arrange: Callable | None = None,
) -> DataFrameWriter:
    """Return a writer that rebalances by partition, so small partitions get one file and large ones many tasks."""
    if arrange:
        rows = arrange(rows)
    elif layout:
        rows = rows.hint("rebalance", *map(column, layout))
    if sort_cols := [
        name for name in sort_by if name in rows.columns and name not in layout
    ]:
        # Spark sorts by partition values, with empty strings as null. Any other sort prefix would be discarded.
        normalized_cols = {
            name: F.nullif(column(name), F.lit(""))
            for name in layout
            if dict(rows.dtypes)[name] == "string"
        }
        rows = rows.withColumns(normalized_cols).sortWithinPartitions(
            *map(column, [*layout, *sort_cols])
        )
    return _create_writer(rows, layout)


def _create_writer(rows: DataFrame, layout: Sequence[str]) -> DataFrameWriter:
    options = {
        "compression": "snappy",
        SUCCESS_MARK_OPTION: True,
        # With the default attempt ID, a commit would also publish the leftover output of a killed write.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    return rows.write.options(**options).partitionBy(*layout)


def overwrite_tables(
    tables: Mapping[str, Table], rows: DataFrame, by: str, stamp: str | None = None
) -> None:
    """Overwrite tables with the same schema and partitioning in a single pass. Column ``by`` holds the name of
    each row's target table, which must not need escaping in a path.

    The rows are staged once, inside the last table, and their directories are then moved into place. That table is
    marked complete last, so after a failure, overwriting it again also cleans up the leftover staging data.
    """
    *_, last_table = tables.values()
    for table in tables.values():
        table.check(rows.drop(by))
    run_concurrently(
        last_table.spark, lambda table: table.begin_overwrite(), tables.values()
    )
    rows = rows.select(*map(column, [*last_table.schema.names, by]))
    staging = files.ManagedFolder(last_table.spark, last_table.path, "_staged")
    try:
        _gathering_writer(
            rows, (by, *last_table.partition_by), last_table.sort_by
        ).parquet(staging.path)
        for name, table in tables.items():
            for entry in list(
                files.list_visible_entries(
                    last_table.spark, source_dir := f"{staging.path}/{by}={name}"
                )
            ):
                files.move(
                    last_table.spark, f"{source_dir}/{entry}", f"{table.path}/{entry}"
                )
    finally:
        staging.remove()
    for table in tables.values():
        table.finish_overwrite(stamp)


def store(
    rows: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    max_folders: int | None = None,
) -> Table:
    """Overwrite ``path`` with any DataFrame, partitioned by a column or list of columns (empty for none).

    If ``partition_by`` is omitted, a partition column is chosen subject to ``threshold`` and ``max_folders``.
    If no column qualifies, the table is written unpartitioned.
    """
    if partition_by is None:
        partition_by = choose_partition_column(rows, threshold, max_folders) or ()
    layout = (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)
    table = Table(rows.sparkSession, path, rows.schema, layout)
    table.overwrite(rows)
    return table
