"""Reference DuckDB SQL that defines the expected results of this package's queries in tests."""

from caselake.records import HEALTH_DAY_COLUMNS, RECORD_COLUMNS, SPLITS, STRATUM_COLUMNS
from caselake.sources.expected_sql import (
    BRONZE_SQL,
    PARSE_NUMBER_TEMPLATE,
    RECORD_COLUMNS_SQL,
    RECORD_PARTITION_ADVICE,
    STRATUM_COLUMNS_SQL,
    render_each,
    render_union_all,
)

_CODED_COLUMNS = RECORD_COLUMNS[:-1]
_LABEL_SQL_TEMPLATE = "coalesce((SELECT label FROM codebook WHERE column_name = '{c}' AND code = r.{c}), r.{c}::TEXT) AS {c}"

DEDUPE_ROWS = f"SELECT * FROM {BRONZE_SQL}"

GROUP_PROPORTIONS = f"""
SELECT {STRATUM_COLUMNS_SQL}, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_proportion
FROM (SELECT {render_each(_LABEL_SQL_TEMPLATE, STRATUM_COLUMNS)} FROM {BRONZE_SQL} r) GROUP BY {STRATUM_COLUMNS_SQL}
"""

PARTITION_ADVISOR = RECORD_PARTITION_ADVICE

CLEANING_REPORT = f"""
SELECT year, statefip, raw_rows, empty_rows, raw_rows - empty_rows - kept_rows AS repeated_rows, kept_rows
FROM (
    SELECT year, statefip, count(*) AS raw_rows, count(*) - count(coalesce({RECORD_COLUMNS_SQL})) AS empty_rows,
        count(DISTINCT case_records) FILTER (coalesce({RECORD_COLUMNS_SQL}) IS NOT NULL) AS kept_rows
    FROM case_records GROUP BY year, statefip
)
"""

CAST_FLOAT = f"SELECT caseid, {render_each(PARSE_NUMBER_TEMPLATE + ' AS {c}', HEALTH_DAY_COLUMNS)} FROM health_days"

_MINMAX_TEMPLATE = "({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0) AS {c}_normalized"
MINMAX_SCALE = (
    f"SELECT *, {render_each(_MINMAX_TEMPLATE, HEALTH_DAY_COLUMNS)} FROM ({CAST_FLOAT})"
)

_ZSCORE_TEMPLATE = """
    if(min({c}) OVER () = max({c}) OVER (), {c} - {c}, ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER ())
    AS {c}_standardized"""
ZSCORE_SCALE = (
    f"SELECT *, {render_each(_ZSCORE_TEMPLATE, HEALTH_DAY_COLUMNS)} FROM ({CAST_FLOAT})"
)

COLUMN_BOUNDS = render_union_all(
    """SELECT split, '{c}' AS column_name, min({c})::BIGINT AS min_value, max({c})::BIGINT AS max_value
    FROM silver_cases GROUP BY split""",
    [name for name in RECORD_COLUMNS if name not in STRATUM_COLUMNS],
)

_GROUP_SIZES_TEMPLATE = (
    "SELECT '{c}' AS column_name, count(*) AS n FROM silver_cases GROUP BY {c}"
)
COLUMN_SKEW = f"""
SELECT column_name, count(*) AS cardinality, count(*) / sum(n) AS cardinality_ratio, avg(n) AS mean_rows,
    coalesce(stddev_samp(n), 0) AS stddev_rows, max(n) AS max_rows, stddev_rows / mean_rows AS cv
FROM {render_union_all(_GROUP_SIZES_TEMPLATE, [*RECORD_COLUMNS, "split"])} GROUP BY column_name
"""

_NULL_COUNTS_TEMPLATE = "SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS row_count FROM bronze"
NULL_PROFILE = f"WITH bronze AS {BRONZE_SQL} FROM {render_union_all(_NULL_COUNTS_TEMPLATE, RECORD_COLUMNS)}"

SCHEMA_DIFF = """
WITH actual AS (
    SELECT table_name, contract_name, column_name,
        CASE column_type WHEN 'BIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END
            AS actual_type
    FROM (
        SELECT 'case_records' AS table_name, * FROM (DESCRIBE case_records)
        UNION ALL
        SELECT 'silver_cases', * FROM (DESCRIBE silver_cases) WHERE column_name <> 'split'
    ), (SELECT DISTINCT contract_name FROM schema_contracts)
),
expected AS (
    SELECT table_name, contract_name, column_name, data_type AS expected_type
    FROM schema_contracts, (VALUES ('case_records'), ('silver_cases')) AS tables(table_name)
)
SELECT table_name, contract_name, column_name,
    CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra' ELSE 'type' END
        AS issue,
    expected_type, actual_type
FROM actual FULL JOIN expected USING (table_name, contract_name, column_name)
WHERE expected_type IS DISTINCT FROM actual_type
"""

NULLABILITY_CHECK = f"""
WITH bronze AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {BRONZE_SQL}),
breaches AS (
    SELECT contract_name, column_name, row_no
    FROM {render_union_all("SELECT row_no, '{c}' AS column_name FROM bronze WHERE {c} IS NULL", RECORD_COLUMNS)}
    JOIN schema_contracts USING (column_name) WHERE NOT is_nullable
)
SELECT contract_name, column_name, count(*) AS null_count,
    (SELECT count(DISTINCT row_no) FROM breaches WHERE contract_name = b.contract_name)
        AS contract_violating_rows
FROM breaches b GROUP BY contract_name, column_name
"""

CASEID_CONFLICTS = f"""
SELECT caseid, count(*) AS version_count,
    concat_ws(',', {render_each("if(count(DISTINCT [{c}]) > 1, '{c}', NULL)", _CODED_COLUMNS)}) AS differing_columns
FROM (FROM {BRONZE_SQL} WHERE caseid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY caseid) > 1) GROUP BY caseid
"""

STRATA_FRACTIONS = f"""
SELECT {STRATUM_COLUMNS_SQL}, concat_ws('_', {STRATUM_COLUMNS_SQL}) AS stratum_key, count(*) AS row_count,
    0.8::DOUBLE AS train_fraction, 0.1::DOUBLE AS validation_fraction
FROM silver_cases GROUP BY {STRATUM_COLUMNS_SQL}
"""

EXCEPT_ROWS = f"""
SELECT {RECORD_COLUMNS_SQL} FROM silver_cases EXCEPT SELECT {RECORD_COLUMNS_SQL} FROM silver_cases WHERE split = 'training'
"""

_STRATUM_COUNTS = f"""(
    SELECT {STRATUM_COLUMNS_SQL}, count(*) AS original_count,
        nullif(count(*) FILTER (split = 'training'), 0) AS train_count,
        nullif(count(*) FILTER (split = 'testing'), 0) AS test_count,
        nullif(count(*) FILTER (split = 'validation'), 0) AS validation_count
    FROM silver_cases GROUP BY {STRATUM_COLUMNS_SQL}
)"""
_PERCENT_TEMPLATE = "{c}_count, printf('%.2f', {c}_count * 100 / sum({c}_count) OVER ()) AS {c}_proportion"
_PROPORTION_TEMPLATE = "{c}_count, {c}_count / sum({c}_count) OVER () AS {c}_proportion"

SPLIT_BALANCE = f"SELECT {STRATUM_COLUMNS_SQL}, {render_each(_PERCENT_TEMPLATE, ['train', 'test', 'validation'])} FROM {_STRATUM_COUNTS}"

LARGEST_STRATA = f"""
SELECT row_number() OVER (
    ORDER BY train_count DESC NULLS LAST, {render_each("{c} NULLS FIRST", STRATUM_COLUMNS)})::INT AS place, *
FROM ({SPLIT_BALANCE}) QUALIFY place <= 20
"""

SOURCE_VS_SPLIT_BALANCE = f"""
SELECT {STRATUM_COLUMNS_SQL}, {render_each(_PROPORTION_TEMPLATE, ["original", "train", "test"])} FROM {_STRATUM_COUNTS}
"""

SPLIT_BALANCE_BY_COLUMN = f"""
WITH cells AS {render_union_all("SELECT split AS side, '{c}' AS name, {c}::TEXT AS value FROM silver_cases", _CODED_COLUMNS)},
wanted AS (
    FROM (VALUES ('testing'), ('validation')) AS splits(split),
        (VALUES {render_each("('{c}')", _CODED_COLUMNS)}) AS names(column_name)
),
counts AS (
    SELECT split, column_name, count(*) FILTER (side = split) AS own, count(*) FILTER (side <> split) AS train
    FROM wanted JOIN cells ON name = column_name AND side IN (split, 'training')
    GROUP BY split, column_name, value
),
gaps AS (
    SELECT split, column_name, own,
        abs(own / nullif(sum(own) OVER w, 0) - train / nullif(sum(train) OVER w, 0)) AS gap
    FROM counts WINDOW w AS (PARTITION BY split, column_name)
)
SELECT split, column_name, count(own) AS value_count, max(gap) AS max_gap, sum(gap) / 2 AS distance
FROM wanted LEFT JOIN gaps USING (split, column_name) GROUP BY split, column_name
"""

SPLIT_OVERLAP_AUDIT = f"""
SELECT caseid, {render_each("count(*) FILTER (split = '{c}') AS {c}_rows", SPLITS)},
    count(DISTINCT ({RECORD_COLUMNS_SQL}, split)) > count(DISTINCT ({RECORD_COLUMNS_SQL})) AS same_record
FROM silver_cases WHERE caseid IS NOT NULL GROUP BY caseid HAVING count(DISTINCT split) > 1
"""

PARTITION_LAYOUT_COMPARISON = f"""
SELECT layout, split, count(*) AS folder_count, min(n) AS min_rows, median(n) AS median_rows,
    max(n) AS max_rows, coalesce(stddev_samp(n), 0) / avg(n) AS cv
FROM (
    SELECT 'state' AS layout, split, count(*) AS n FROM silver_cases GROUP BY split, statefip
    UNION ALL SELECT 'strata', split, count(*) FROM silver_cases GROUP BY split, {STRATUM_COLUMNS_SQL}
    UNION ALL SELECT 'yearly', split, count(*) FROM silver_cases
        GROUP BY split, year, gender, race, age, statefip
) GROUP BY layout, split
"""


def _layout_step_sql(step: int) -> str:
    return f"""
    pick_{step} AS MATERIALIZED (
        SELECT {step} AS step_no, ordinal, count(*) AS folder_count, stddev_samp(n) / avg(n) AS cv
        FROM (
            SELECT ordinal, count(*) AS n FROM rows_{step - 1}, candidates
            GROUP BY ordinal, folder, cells[ordinal]
        )
        GROUP BY ordinal
        HAVING count(*) > (SELECT count(DISTINCT folder) FROM rows_{step - 1})
            AND count(*) <= least(3150, sum(n) / 2)
        ORDER BY count(*) DESC, sum(n * n), ordinal LIMIT 1
    ),
    rows_{step} AS MATERIALIZED (
        SELECT cells, list_append(folder, cells[ordinal]) AS folder FROM rows_{step - 1}, pick_{step}
    )"""


PARTITION_LAYOUT_SEARCH = f"""
WITH candidates(ordinal, column_name) AS (VALUES {render_each("({n}, '{c}')", RECORD_COLUMNS)}),
rows_0 AS (SELECT [{render_each("{c}::TEXT", RECORD_COLUMNS)}] AS cells, []::TEXT[] AS folder FROM silver_cases),
{",".join(map(_layout_step_sql, range(1, 6)))}
SELECT step_no, column_name, folder_count, cv, 0.5 * folder_count + 0.5 / (1 + cv) AS score
FROM {render_union_all("FROM pick_{c}", "12345")} JOIN candidates USING (ordinal)
"""
