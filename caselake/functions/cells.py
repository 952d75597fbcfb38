"""Column expressions for splitting raw CSV lines into cells and inferring cell types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match one cell and its trailing comma. Possessive quantifiers keep matching linear on long free-text cells.
_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL_PATTERN = f"({_QUOTED_CELL_PATTERN}|[^,]*+),"
_ENCLOSING_QUOTES_PATTERN = r'(?s)\A"(.*)"\z'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_ANY_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest: each type can hold every cell that fits an earlier one.
CELL_TYPES = ("integer", "long", "double", "string")
INTEGER, LONG, DOUBLE, STRING = range(len(CELL_TYPES))


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_white_space(line: Column) -> Column:
    """Return true if the line contains only spaces, tabs and other control characters."""
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"[^\x00-\x20]")


def split_cells(line: Column) -> Column:
    """Split a line into raw cells, preserving quotes and trailing empty cells."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def truncate_cells(line: Column, max_cells: int) -> Column:
    """Truncate a line to ``max_cells`` cells. Malformed quotes are escaped so that no parser finds extra cells."""

    def quote_if_malformed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            cell.contains('"') & ~cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), quoted
        ).otherwise(cell)

    escaped_line = F.array_join(
        F.transform(F.slice(split_cells(line), 1, max_cells), quote_if_malformed), ","
    )
    return F.when(line.contains('"'), escaped_line).otherwise(
        F.substring_index(line, ",", max_cells)
    )


def unquote(cell: Column) -> Column:
    inner = F.replace(
        F.regexp_extract(cell, _ENCLOSING_QUOTES_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(_ENCLOSING_QUOTES_PATTERN), inner).otherwise(cell)


def parse_header(line: Column) -> Column:
    """Split a header line into column names, stripping the byte order mark and enclosing quotes."""
    return F.transform(split_cells(F.regexp_replace(line, "\\A\ufeff", "")), unquote)


def to_number(cell: Column) -> Column:
    """Parse manually entered text as a double, returning null if it is not a plain decimal number.

    A sign and surrounding spaces are allowed. A plain cast would also accept 'NaN', 'Infinity', '1e1' and '10d'.
    """
    return F.when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell.try_cast("double"))


def infer_cell_type(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that fits the cell, or null for a null cell."""
    integral_type = (
        F.when(F.octet_length(cell) < 10, INTEGER)
        .when(cell.try_cast("long").between(-(1 << 31), (1 << 31) - 1), INTEGER)
        .when(cell.try_cast("long").isNotNull(), LONG)
        .otherwise(DOUBLE)
    )
    return (
        F.when(cell.rlike(_INTEGER_PATTERN), integral_type)
        .when(cell.rlike(_ANY_NUMBER_PATTERN), DOUBLE)
        .when(cell.isNotNull(), STRING)
    )


def canonicalize_cell(cell: Column, cell_type: Column) -> Column:
    """Normalize cells that are equal as ``cell_type``, such as '06', '+6' and '6', to the same string."""
    return (
        F.when(cell_type <= LONG, cell.try_cast("long").cast("string"))
        .when(cell_type == DOUBLE, (cell.try_cast("double") + 0.0).cast("string"))
        .otherwise(cell)
    )
