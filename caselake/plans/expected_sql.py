"""DuckDB reference queries that the tests use as expected results for this package's queries."""

from caselake.operators.expected_sql import SCHEMA_DIFF
from caselake.plans.datasets import GOLD_FLAGS
from caselake.records import RECORD_COLUMNS, SPLITS
from caselake.sources.expected_sql import (
    BRONZE_SQL,
    CSV_ROWS,
    DATA_LINES,
    HEADER_LINES,
    RECORD_COLUMNS_SQL,
    clean_records_sql,
    render_each,
    typed_columns_sql,
)

SPLIT_NAMES_SQL = "(VALUES " + render_each("('{c}')", SPLITS) + ") AS splits(split)"

CSV_STRICT_QUARANTINE = f"""
WITH parsed AS (SELECT file_id, line_no, cells, {typed_columns_sql(lambda n, _: f"cells[{n}]")} FROM {DATA_LINES}),
judged AS (
    SELECT file_id, line_no,
        coalesce({render_each("if(cells[{n}] <> '' AND {c} IS NULL, '{c}', NULL)", RECORD_COLUMNS)}) AS first_bad,
        CASE WHEN list_transform(names, lambda name: lower(name)) <> [{render_each("'{c}'", RECORD_COLUMNS)}]
                THEN 'header'
            WHEN len(cells) <> 40 THEN 'cell_count'
            WHEN first_bad IS NOT NULL THEN 'bad_cell' END AS reason
    FROM parsed JOIN {HEADER_LINES} USING (file_id)
)
SELECT file_id, line_no, reason, if(reason = 'bad_cell', first_bad, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL
"""

NULL_GATE = f"""
SELECT year, statefip, count(*) AS row_count,
    count(*) FILTER ({render_each("{c} IS NULL", RECORD_COLUMNS, " OR ")}) AS null_rows,
    concat_ws(',', {render_each("if(bool_or({c} IS NULL), '{c}', NULL)", RECORD_COLUMNS)}) AS null_columns,
    null_rows = 0 AS passed
FROM {BRONZE_SQL} GROUP BY year, statefip
"""

LAYER_GATE = f"""
WITH attempts AS (
    SELECT *, contract_name IN (SELECT contract_name FROM schema_contracts) AS declared
    FROM (
        SELECT 'case_records' AS table_name, count(*) AS n FROM case_records
        UNION ALL SELECT 'silver_cases', count(*) FROM silver_cases
    ), (VALUES ('bronze'), ('silver')) AS layers(contract_name)
)
SELECT table_name, contract_name, declared AND count(issue) = 0 AS passed,
    if(declared, arg_min(issue, list_position(['missing', 'extra', 'type'], issue)), 'extra') AS failure,
    if(passed, n, 0) AS written_rows
FROM attempts LEFT JOIN ({SCHEMA_DIFF}) USING (table_name, contract_name)
GROUP BY table_name, contract_name, declared, n
"""

CURRENT_CASES = f"""
SELECT revision_id, {RECORD_COLUMNS_SQL} FROM case_revisions WHERE caseid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY changed_at DESC NULLS LAST, revision_id DESC) = 1
    AND withdrawn IS NOT TRUE
"""

BRONZE_UPSERT = f"""
SELECT * FROM {BRONZE_SQL} ANTI JOIN case_revisions USING (caseid)
UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM ({CURRENT_CASES})
"""

BRONZE_REPLACE_RESUBMITTED = f"""
WITH counts AS (
    SELECT year, statefip, count(*) FILTER (NOT sent) AS old_rows, count(*) FILTER (sent) AS new_rows,
        count(DISTINCT caseid) FILTER (NOT sent) AS old_cases, count(DISTINCT caseid) FILTER (sent) AS new_cases
    FROM (
        SELECT *, false AS sent FROM {BRONZE_SQL}
        UNION ALL SELECT *, true FROM {clean_records_sql(CSV_ROWS)} WHERE year IS NOT NULL AND statefip IS NOT NULL
    ) GROUP BY year, statefip
)
SELECT year, statefip,
    CASE WHEN new_rows = 0 THEN 'kept' WHEN old_rows = 0 THEN 'added' ELSE 'replaced' END AS action,
    old_rows AS rows_before, if(new_rows = 0, old_rows, new_rows) AS rows_after,
    if(new_rows = 0, old_cases, new_cases) AS case_count
FROM counts
"""

CASE_HISTORY = f"""
WITH revisions AS (
    SELECT DISTINCT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM case_revisions
    WHERE caseid IS NOT NULL AND changed_at IS NOT NULL
),
openings AS (
    FROM revisions
    QUALIFY [withdrawn::INT, {RECORD_COLUMNS_SQL}] IS DISTINCT FROM
        lag([withdrawn::INT, {RECORD_COLUMNS_SQL}]) OVER (PARTITION BY caseid ORDER BY changed_at, revision_id)
)
SELECT caseid, (row_number() OVER w)::INT AS version_no, revision_id, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, withdrawn, statefip, employ, livarag
FROM openings WINDOW w AS (PARTITION BY caseid ORDER BY changed_at, revision_id)
"""

GOLD_DEMOGRAPHICS = """
SELECT split, caseid, age, if(gender = 'Female', 0, 1) AS gender, race, ethnic, marstat, educ,
    if(veteran = 2, 0, 1) AS veteran, statefip, region, division
FROM silver_cases
"""

GOLD_DIAGNOSIS = f"SELECT split, caseid, mh1, mh2, mh3, nummhs, {', '.join(GOLD_FLAGS)} FROM silver_cases"

GOLD_SERVICES = """
SELECT split, caseid, cmpservice, ijsservice, opiservice, rtcservice, sphservice,
    TRY_CAST(cmpservice::BIGINT + ijsservice + opiservice + rtcservice + sphservice AS INT) AS total_services
FROM silver_cases
"""

GOLD_OUTCOMES = """
SELECT split, caseid, employ, livarag, detnlf, smised, veteran, age,
    (age::BIGINT - min(age) OVER w) / nullif((max(age) OVER w)::BIGINT - min(age) OVER w, 0) AS age_normalized
FROM silver_cases WINDOW w AS (PARTITION BY split)
"""

_GOLD_DATASET_SPECS = {
    "patient_demographics": (GOLD_DEMOGRAPHICS, 11),
    "mental_health_diagnosis": (GOLD_DIAGNOSIS, 17),
    "service_utilization": (GOLD_SERVICES, 7),
    "outcome_and_label": (GOLD_OUTCOMES, 8),
}

GOLD_BUILD = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, split, count(nulls) AS row_count, count(DISTINCT caseid) AS case_count,
        {column_count} AS column_count, coalesce(sum(nulls), 0)::BIGINT AS null_cells
    FROM {SPLIT_NAMES_SQL} LEFT JOIN (
        SELECT split, caseid, {column_count} - list_count([*COLUMNS(* EXCLUDE (split))]) AS nulls
        FROM (SELECT COLUMNS(*)::TEXT FROM ({query}))
    ) USING (split) GROUP BY split"""
    for dataset, (query, column_count) in _GOLD_DATASET_SPECS.items()
)

GOLD_CASE_VIEW = f"""
FROM (SELECT split, caseid FROM silver_cases GROUP BY split, caseid HAVING count(caseid) = 1)
JOIN ({GOLD_DEMOGRAPHICS}) USING (split, caseid)
JOIN ({GOLD_DIAGNOSIS}) USING (split, caseid)
JOIN ({GOLD_SERVICES}) USING (split, caseid)
JOIN (SELECT * EXCLUDE (age) RENAME (veteran AS veteran_code) FROM ({GOLD_OUTCOMES})) USING (split, caseid)
"""

LAYER_COUNTS = f"""
SELECT 'bronze' AS layer, 'all' AS split, count(*) AS row_count FROM {BRONZE_SQL}
UNION ALL
SELECT 'silver', split, count(silver_cases.split) FROM {SPLIT_NAMES_SQL} LEFT JOIN silver_cases USING (split)
GROUP BY split
"""

LAYER_LOAD = f"""
SELECT 1 AS request_no, true AS loaded, count(*) AS row_count, count(DISTINCT caseid) AS case_count,
    40 AS column_count
FROM {BRONZE_SQL}
UNION ALL
SELECT request_no, true, count(silver_cases.split), count(DISTINCT caseid), width
FROM (VALUES (2, 'training', 40), (3, 'testing', 40), (4, 'training', 7), (5, 'validation', 11))
    AS requests(request_no, split, width)
LEFT JOIN silver_cases USING (split) GROUP BY request_no, width
UNION ALL
VALUES (6, false, NULL, NULL, NULL), (7, false, NULL, NULL, NULL)
"""

SQL_SERVICE_COUNTS = """
SELECT year, statefip, 'SPHSERVICE' AS sph_service_type, count(sphservice) AS sph_total_services,
    'CMPSERVICE' AS cmp_service_type, count(cmpservice) AS cmp_total_services,
    count(DISTINCT caseid) AS unique_patients
FROM silver_cases WHERE split = 'training' GROUP BY year, statefip
"""

ADHOC_LAYER_SQL = """
SELECT statefip, count(*) AS row_count, count(DISTINCT caseid) AS case_count,
    avg((age <= 3)::INT) FILTER (age BETWEEN 1 AND 14) AS minor_share
FROM silver_cases WHERE split = 'training' GROUP BY statefip
"""
