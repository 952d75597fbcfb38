"""Readers for CSV files with a header row, mapping cells to columns by position. Large files are split across tasks.

Files are read as text and parsed line by line. Spark's built-in CSV reader would treat the first record as the
header when a file starts with a blank line, and would fail the whole job on a single line with too many cells.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caselake import files
from caselake.functions.cells import truncate_cells, parse_header, is_white_space
from caselake.schemas import parse_schema

CSV_OPTIONS = {
    # Quotes inside a quoted cell are escaped by doubling.
    "escape": '"',
    # A malformed cell becomes null without affecting the rest of the row.
    "mode": "PERMISSIVE",
}


def load_schema(spark: SparkSession, path: str) -> StructType:
    return parse_schema(files.read_text(spark, path))


def parse_line(line: Column, schema: StructType, **options: str) -> Column:
    """Return an expression that expands a CSV line into typed columns, mapped by position.

    The parser receives at most one extra cell, which is enough to detect a line with too many cells.
    """
    options = {**CSV_OPTIONS, "maxColumns": str(len(schema) + 2), **options}
    # A generator stops the optimizer from inlining the parse into later filters and repeating it for every column.
    return F.inline(
        F.array(
            F.from_csv(
                truncate_cells(line, len(schema) + 1),
                schema.toNullable().toDDL(),
                options,
            )
        )
    )


def _parse_records(
    text_df: DataFrame, schema: StructType, should_skip: Callable[[Column], Column]
) -> DataFrame:
    """Parse a text scan into typed rows, dropping the first line of each file.

    No SQL expression exposes a line's position in its file, so headers are dropped in one Arrow pass in scan order.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_marker = 0
        for batch in filter(len, batches):
            markers = batch["opening"].to_numpy()
            yield batch.select(["value"]).filter(
                (markers == 0) | (markers == np.append(prev_marker, markers[:-1]))
            )
            prev_marker = markers[-1]

    # An odd (so nonzero) hash of the file path for lines in a file's first block, and 0 for all later blocks.
    file_marker = F.when(
        F.col("_metadata.file_block_start") == 0,
        F.xxhash64("_metadata.file_path").bitwiseOR(1),
    )
    lines = text_df.select(
        "value", file_marker.otherwise(0).alias("opening")
    ).mapInArrow(drop_headers, "value string")
    return lines.filter(~should_skip(F.col("value"))).select(
        parse_line(F.col("value"), schema)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    should_skip: Callable[[Column], Column] = is_white_space,
) -> DataFrame:
    """Read CSV files, dropping headers and ``should_skip`` matches. Lines are padded or truncated to fit the schema."""
    return _parse_records(
        spark.read.text(path, recursiveFileLookup=True), schema, should_skip
    )


def read_csv_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of :func:`read_csv` that reads files as they arrive."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_records(
        reader.text(path, recursiveFileLookup=True), schema, is_white_space
    )


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build an all-string schema with positional column names, since header names may be empty or duplicated."""
    return StructType(
        [
            StructField(f"_{index}", StringType())
            for index in range(max(len(column_names), 1))
        ]
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file`` (a URI), ``length`` and ``modified`` for each non-empty file under a path, without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("file"),
        "length",
        F.unix_millis("modificationTime").alias("modified"),
    )


def first_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header of the first file in path order, or an empty list if there are no files."""
    first_file = list_files(spark, path).agg(F.min("file")).first()[0]
    if first_file is None:
        return []
    lines = spark.read.text(path, recursiveFileLookup=True)
    first_block = lines.filter(
        (F.col("_metadata.file_path") == first_file)
        & (F.col("_metadata.file_block_start") == 0)
    )
    header = first_block.select(parse_header(F.col("value"))).first()
    return header[0] if header else []
