"""Reference DuckDB SQL for this package's queries, plus SQL fragments shared with other packages.

The tests run these statements against views named after the extracts and compare the results with Spark's.
"""

from collections.abc import Callable, Iterable

from caselake.records import RECORD_COLUMNS, RECORD_SCHEMA, STRATUM_COLUMNS


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name and join the results. ``{c}`` is the name and ``{n}`` its 1-based ordinal."""
    return separator.join(
        template.format(c=name, n=ordinal)
        for ordinal, name in enumerate(names, start=1)
    )


def render_union_all(template: str, names: Iterable[str]) -> str:
    return "(" + render_each(template, names, " UNION ALL ") + ")"


def clean_records_sql(relation: str) -> str:
    return f"(SELECT DISTINCT * FROM {relation} WHERE coalesce({RECORD_COLUMNS_SQL}) IS NOT NULL)"


def typed_columns_sql(cell_sql: Callable[[int, str], str]) -> str:
    """Build a select list that casts each of the 40 record columns from the expression ``cell_sql(ordinal, name)``."""
    return ", ".join(
        f"TRY_CAST(regexp_extract({cell_sql(ordinal, field.name)}, '^[+-]?[0-9]+$') AS {field.dataType.simpleString()})"
        f" AS {field.name}"
        for ordinal, field in enumerate(RECORD_SCHEMA, start=1)
    )


def partition_advice_sql(value_counts_sql: str) -> str:
    """Build the query that scores candidate partition columns, given the row count ``n`` per column and value."""
    return f"""
    SELECT ordinal, column_name, cardinality, eligible, cv,
        if(eligible, 0.5 * cardinality + 0.5 / (1 + cv), NULL) AS score,
        eligible AND row_number() OVER (ORDER BY eligible DESC, cardinality DESC, squares, ordinal) = 1 AS chosen
    FROM (
        SELECT ordinal, column_name, count(*) AS cardinality, 2 * count(*) <= sum(n) AS eligible,
            coalesce(stddev_samp(n), 0) / avg(n) AS cv, sum(n * n) AS squares
        FROM {value_counts_sql} GROUP BY ordinal, column_name
    )"""


RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
STRATUM_COLUMNS_SQL = ", ".join(STRATUM_COLUMNS)
BRONZE_SQL = clean_records_sql("case_records")
PARSE_NUMBER_TEMPLATE = (
    "TRY_CAST(regexp_extract(trim({c}, ' '), '^[+-]?[0-9]+([.][0-9]+)?$') AS DOUBLE)"
)

PARSED_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(
            if(is_header, regexp_replace(line_text, '^' || chr(65279), ''), line_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(regexp_full_match(cell, '".*"'), replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM csv_lines)
)"""
HEADER_LINES = f"(SELECT file_id, cells AS names FROM {PARSED_LINES} WHERE is_header)"
DATA_LINES = (
    f"(SELECT * FROM {PARSED_LINES} WHERE NOT is_header AND trim(line_text, ' ') <> '')"
)
CSV_ROWS = f"""(
    WITH typed AS MATERIALIZED (SELECT {typed_columns_sql(lambda ordinal, _: f"cells[{ordinal}]")} FROM {DATA_LINES})
    FROM typed
)"""

CSV_COLUMNS = f"""(
    SELECT generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name
    FROM (SELECT names FROM {HEADER_LINES} ORDER BY file_id LIMIT 1)
)"""
CSV_CELLS = f"(SELECT ordinal, nullif(cells[ordinal], '') AS cell FROM {CSV_COLUMNS}, {DATA_LINES})"

CSV_SCAN_BY_HEADER = f"""
SELECT file_id, {typed_columns_sql(lambda _, name: f"cells[list_position(lowered, '{name}')]")}
FROM {DATA_LINES}
JOIN (SELECT file_id, list_transform(names, lambda name: lower(trim(name, ' '))) AS lowered FROM {HEADER_LINES})
USING (file_id)
"""

CSV_SCHEMA_INFERENCE = f"""
SELECT ordinal, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count(cell) = count(TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS INT)) THEN 'integer'
        WHEN count(cell) = count(TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'long'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(found.ordinal) - count(cell) AS null_count
FROM {CSV_COLUMNS} LEFT JOIN {CSV_CELLS} found USING (ordinal)
GROUP BY ordinal, column_name
"""

RECORD_VALUE_COUNTS = render_union_all(
    "SELECT {n} AS ordinal, '{c}' AS column_name, {c}::TEXT AS value, count(*) AS n FROM case_records GROUP BY {c}",
    RECORD_COLUMNS,
)
RECORD_PARTITION_ADVICE = partition_advice_sql(RECORD_VALUE_COUNTS)

AUTO_PARTITIONED_WRITE = f"""
WITH best AS (SELECT column_name FROM ({RECORD_PARTITION_ADVICE}) WHERE chosen)
SELECT column_name AS partition_column, value AS partition_value, n AS row_count
FROM {RECORD_VALUE_COUNTS} JOIN best USING (column_name)
UNION ALL
SELECT NULL, NULL, (SELECT count(*) FROM case_records) WHERE NOT EXISTS (FROM best)
"""

SILVER_PARTITION_READ = f"""
SELECT * EXCLUDE (split) REPLACE ({render_each("nullif({c}, '') AS {c}", STRATUM_COLUMNS)})
FROM silver_cases WHERE split = 'training' AND silver_cases.gender = 'Female'
"""
