"""CSV files represented as a table of lines, for readers that need each line's source file and line number.

The table has the columns ``file_id``, ``line_no`` and ``line_text``; each file's lowest-numbered line is its header.
Lines are parsed without being grouped by file, so one very large file scales as well as many small ones.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caselake.functions.cells import parse_header, is_blank, split_cells
from caselake.functions.rows import column
from caselake.runtime import materialize
from caselake.sources.csv_files import parse_line, build_string_schema

_LINE_KEY_COLUMNS = ["file_id", "line_no"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into a table of lines, using each file's URI as its ``file_id``."""
    block_keys = ["file_id", "_block"]
    # Generated IDs are consecutive within a file block. Materialize them, since a second scan may assign different IDs.
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy("file_id").orderBy("_block")
    )
    offsets = materialize(
        block_stats.select(
            *block_keys, (cumulative_count - F.col("_last")).alias("_shift")
        )
    )
    return lines.join(offsets, block_keys).select(
        "file_id", (F.col("_serial") + F.col("_shift")).alias("line_no"), "line_text"
    )


class CsvLines:
    """Parses headers and records from a table of CSV lines."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def _header_positions(self) -> DataFrame:
        return materialize(
            self._lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
        )

    def headers(self) -> DataFrame:
        """Return each ``file_id`` with the column ``names`` from its header."""
        # The upper bound lets the scan skip row groups that contain no header.
        candidates = self._lines.filter(
            F.col("line_no") <= self._header_positions.agg(F.max("line_no")).scalar()
        )
        headers = candidates.join(self._header_positions, _LINE_KEY_COLUMNS, "semi")
        return headers.select(
            "file_id", parse_header(F.col("line_text")).alias("names")
        )

    def first_header(self) -> list[str]:
        """Return the header of the file with the lowest ``file_id``, or an empty list if there are no files."""
        header = self.headers().orderBy("file_id").first()
        return header.names if header else []

    def data_lines(self) -> DataFrame:
        """Return all lines except headers and blank lines."""
        return self._lines.filter(~is_blank(F.col("line_text"))).join(
            self._header_positions, _LINE_KEY_COLUMNS, "anti"
        )

    def by_position(self, schema: StructType) -> DataFrame:
        """Parse each data line into a typed row, mapping columns by position and ignoring the header."""
        return self.data_lines().select(parse_line(F.col("line_text"), schema))

    def as_text(self, column_names: Sequence[str]) -> DataFrame:
        return self.by_position(build_string_schema(column_names))

    def by_header(self, schema: StructType) -> DataFrame:
        """Parse each data line into a typed row with its ``file_id``, mapping columns by header name.

        Matching is case-insensitive and ignores surrounding spaces. For duplicate names the first occurrence
        is used, and columns missing from the header are null.
        """
        header_names = F.transform("names", lambda name: F.lower(F.trim(name)))
        expected_names = F.lit([name.lower() for name in schema.names])
        indices = F.transform(
            expected_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        )
        # Files already in schema order get a null index array, so their lines are not split and reordered.
        layouts = self.headers().select(
            "file_id",
            F.nullif(indices, F.lit(list(range(len(schema))))).alias("_places"),
        )

        # As in ``parse_line``, a generator keeps the line from being split again for every column.
        cells = F.explode(
            F.array(F.when(F.isnotnull("_places"), split_cells(F.col("line_text"))))
        )
        lines = (
            self.data_lines()
            .join(materialize(layouts), "file_id")
            .withColumn("_cells", cells)
        )
        reordered = F.array_join(
            F.transform("_places", lambda index: F.get("_cells", index)), ",", ""
        )
        return lines.select(
            "file_id", parse_line(F.coalesce(reordered, "line_text"), schema)
        )

    def judged(self, schema: StructType) -> DataFrame:
        """Validate each data line against the schema, returning its typed cells, the failure ``reason`` (null if
        valid) and the first ``bad_column``. The reason is the first of these that applies:

        - 'header': the file's header does not match the schema's column names in order, ignoring case;
        - 'cell_count': the number of cells differs from the number of columns in the schema;
        - 'bad_cell': a non-empty cell cannot be parsed as its column's type.
        """
        expected_names = F.lit([name.lower() for name in schema.names])
        header_checks = self.headers().select(
            "file_id",
            (F.transform("names", lambda name: F.lower(name)) == expected_names).alias(
                "_header_fits"
            ),
        )
        schema_with_corrupt_record = StructType(
            [*schema.fields, StructField("_damaged", StringType())]
        )
        parsed = (
            self.data_lines()
            .join(materialize(header_checks), "file_id")
            .select(
                "*",
                parse_line(
                    F.col("line_text"),
                    schema_with_corrupt_record,
                    columnNameOfCorruptRecord="_damaged",
                ),
            )
            .withColumn("_cells", split_cells(F.col("_damaged")))
        )
        reason = (
            F.when(~F.col("_header_fits"), "header")
            .when(F.array_size("_cells") != len(schema), "cell_count")
            .when(F.col("_damaged").isNotNull(), "bad_cell")
        )
        invalid_columns = (
            F.when(column(name).isNull() & ~F.get("_cells", index).isin("", '""'), name)
            for index, name in enumerate(schema.names)
        )
        return parsed.select(
            *_LINE_KEY_COLUMNS,
            "line_text",
            reason.alias("reason"),
            F.when(reason == "bad_cell", F.coalesce(*invalid_columns)).alias(
                "bad_column"
            ),
            F.struct(*map(column, schema.names)).alias("cells"),
        )
