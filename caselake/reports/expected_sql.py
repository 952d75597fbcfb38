"""Reference DuckDB SQL queries that the tests use to compute the expected output of this package's reports."""

from caselake.records import (
    DIAGNOSIS_COLUMNS,
    FLAG_COLUMNS,
    HEALTH_DAY_COLUMNS,
    RECORD_COLUMNS,
    SERVICE_COLUMNS,
)
from caselake.reports.association import FACTOR_COLUMNS, OUTCOME_COLUMNS
from caselake.reports.demographics import DEMOGRAPHIC_ATTRIBUTES, CUBE_COLUMNS
from caselake.reports.quality import REPORTED_FIELDS
from caselake.sources.expected_sql import (
    BRONZE_SQL,
    PARSE_NUMBER_TEMPLATE,
    render_each,
    render_union_all,
)

_CODE_COUNTS_TEMPLATE = "SELECT '{c}' AS column_name, TRY_CAST({c} AS INT) AS code, count(*) AS n FROM bronze GROUP BY 2"
CODE_FREQUENCIES = f"""
WITH bronze AS {BRONZE_SQL},
seen AS (FROM {render_union_all(_CODE_COUNTS_TEMPLATE, RECORD_COLUMNS)} SEMI JOIN codebook USING (column_name)),
book AS (FROM codebook WHERE column_name IN ({render_each("'{c}'", RECORD_COLUMNS)}))
SELECT coalesce(seen.column_name, book.column_name) AS column_name, coalesce(seen.code, book.code) AS code,
    coalesce(book.label, seen.code::TEXT) AS label, book.code IS NOT NULL AS listed,
    coalesce(n, 0) AS row_count, coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM bronze) AS share
FROM seen FULL JOIN book ON seen.column_name = book.column_name AND seen.code = book.code
"""

_MISSING_COUNTS_TEMPLATE = """
    SELECT year, statefip, '{c}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({c} = -9) AS unknown_rows, count(*) FILTER ({c} IS NULL) AS null_rows,
        (unknown_rows + null_rows) / row_count AS missing_share
    FROM bronze GROUP BY year, statefip"""
MISSING_RATES_BY_STATE = f"WITH bronze AS {BRONZE_SQL} FROM {render_union_all(_MISSING_COUNTS_TEMPLATE, REPORTED_FIELDS)}"

_FLAG_MISMATCH_TEMPLATE = "{c} <> (({n} IN (mh1, mh2, mh3)) IS TRUE)::INT"
RECORD_CONSISTENCY = f"""
WITH bronze AS {BRONZE_SQL},
usual AS (
    SELECT statefip, division AS usual_division, region AS usual_region FROM bronze
    WHERE division IS NOT NULL AND region IS NOT NULL GROUP BY statefip, division, region
    QUALIFY row_number() OVER (PARTITION BY statefip ORDER BY count(*) DESC, division, region) = 1
)
SELECT caseid, year, statefip,
    (nummhs <> {render_each("if({c} BETWEEN 1 AND 13, 1, 0)", DIAGNOSIS_COLUMNS, " + ")}) IS TRUE AS count_fault,
    ({render_each(_FLAG_MISMATCH_TEMPLATE, FLAG_COLUMNS, " OR ")}) IS TRUE AS flag_fault,
    statefip IS NOT NULL AND division IS NOT NULL AND region IS NOT NULL
        AND (division <> usual_division OR region <> usual_region) AS geography_fault
FROM bronze LEFT JOIN usual USING (statefip)
WHERE count_fault OR flag_fault OR geography_fault
"""

REIDENTIFICATION_RISK = """
SELECT year, statefip, sum(n)::BIGINT AS row_count, count(*) AS group_count,
    count(*) FILTER (n = 1) AS lone_rows, sum(if(n < 5, n, 0))::BIGINT AS rows_below_five,
    min(n) AS smallest_group
FROM (
    SELECT year, statefip, count(*) AS n FROM silver_cases
    GROUP BY year, statefip, age, gender, race, ethnic, marstat
) GROUP BY year, statefip
"""

DEMOGRAPHIC_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', {render_each("if(grouping({c}) = 0, '{c}', NULL)", CUBE_COLUMNS)}), ''), 'all')
        AS grouped_by,
    age, gender, race, ethnic, count(*) AS row_count, count(DISTINCT caseid) AS case_count
FROM silver_cases GROUP BY CUBE (age, gender, race, ethnic) HAVING count(*) > 0
"""

_YEARLY_SHARES_TEMPLATE = """
    SELECT '{c}' AS attribute, {c}::TEXT AS category, year, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM silver_cases WHERE year IS NOT NULL GROUP BY year, {c}"""
DEMOGRAPHIC_TRENDS = f"""
WITH shares AS {render_union_all(_YEARLY_SHARES_TEMPLATE, DEMOGRAPHIC_ATTRIBUTES)}
SELECT s.*, if(s.year::BIGINT - 1 IN (SELECT year FROM shares), coalesce(p.share, 0), NULL) AS previous_share
FROM shares s LEFT JOIN shares p
ON p.attribute = s.attribute AND p.category IS NOT DISTINCT FROM s.category AND p.year = s.year::BIGINT - 1
"""

_UNPIVOTED_FLAGS = render_union_all(
    "SELECT year, statefip, age, '{c}' AS flag, {c} AS code FROM silver_cases",
    FLAG_COLUMNS,
)

DIAGNOSIS_PREVALENCE = f"""
SELECT *, sum(flagged_rows) OVER nation / nullif(sum(known_rows) OVER nation, 0) AS national_prevalence,
    if(prevalence IS NULL, NULL, rank() OVER (nation ORDER BY prevalence DESC NULLS LAST))::INT AS state_rank
FROM (
    SELECT year, statefip, flag, count(*) FILTER (code IN (0, 1)) AS known_rows,
        count(*) FILTER (code = 1) AS flagged_rows, flagged_rows / nullif(known_rows, 0) AS prevalence
    FROM {_UNPIVOTED_FLAGS} WHERE year IS NOT NULL AND statefip IS NOT NULL GROUP BY year, statefip, flag
) WINDOW nation AS (PARTITION BY year, flag)
"""

AGE_ADJUSTED_PREVALENCE = f"""
SELECT statefip, flag, sum(n)::BIGINT AS row_count, sum(n * rate) / sum(n) AS crude_rate,
    sum(weight * rate) / sum(weight) AS adjusted_rate
FROM (
    SELECT statefip, flag, count(*) AS n, avg(if(code = 1, 1, 0)) AS rate,
        sum(count(*)) OVER (PARTITION BY flag, age) AS weight
    FROM {_UNPIVOTED_FLAGS} WHERE statefip IS NOT NULL AND age BETWEEN 1 AND 14 GROUP BY statefip, flag, age
) GROUP BY statefip, flag
"""

TOP_DIAGNOSES = """
SELECT statefip, age, row_number() OVER (band ORDER BY row_count DESC, mh1)::INT AS place, mh1,
    coalesce(codebook.label, mh1::TEXT) AS label, row_count, row_count / sum(row_count) OVER band AS share
FROM (SELECT statefip, age, mh1, count(*) AS row_count FROM silver_cases WHERE mh1 > 0 GROUP BY ALL)
LEFT JOIN codebook ON column_name = 'mh1' AND code = mh1
WINDOW band AS (PARTITION BY statefip, age) QUALIFY place <= 3
"""

_ANSWERS_TEMPLATE = (
    "SELECT caseid, '{c}' AS measure, "
    + PARSE_NUMBER_TEMPLATE
    + " AS answer FROM (SELECT DISTINCT * FROM health_days)"
)
HEALTH_DAYS_BY_DIAGNOSIS = f"""
SELECT mh1, measure, count(*) AS answer_count, avg(answer) AS mean_days, median(answer) AS median_days
FROM {render_union_all(_ANSWERS_TEMPLATE, HEALTH_DAY_COLUMNS)} JOIN (SELECT DISTINCT caseid, mh1 FROM silver_cases) USING (caseid)
WHERE answer BETWEEN 0 AND 30 GROUP BY mh1, measure
"""

_FLAG_NAMES = "(VALUES " + render_each("({n}, '{c}')", FLAG_COLUMNS) + ")"
COMORBIDITY_PAIRS = f"""
SELECT flag_a, flag_b, count(*) FILTER (has[a] = 1) AS a_rows, count(*) FILTER (has[b] = 1) AS b_rows,
    count(*) FILTER (has[a] + has[b] = 2) AS both_rows,
    count(has) * both_rows / nullif(a_rows * b_rows, 0) AS lift,
    nullif(corr(has[a], has[b]), 'NaN'::DOUBLE) AS phi
FROM {_FLAG_NAMES} AS earlier(a, flag_a) JOIN {_FLAG_NAMES} AS later(b, flag_b) ON a < b
LEFT JOIN (SELECT [{render_each("if({c} = 1, 1, 0)", FLAG_COLUMNS)}] AS has FROM silver_cases) ON true
GROUP BY flag_a, flag_b
"""

_NAME_IF_SET_TEMPLATE = "if({c} = 1, '{c}', NULL)"

COMORBIDITY_IMPACT = f"""
SELECT coalesce(nullif(concat_ws('+', {render_each(_NAME_IF_SET_TEMPLATE, FLAG_COLUMNS)}), ''), 'none') AS combination,
    count(*) AS row_count, avg((smised < 3)::INT) FILTER (smised IN (1, 2, 3)) AS serious_rate,
    avg((sphservice = 1)::INT) FILTER (sphservice IN (1, 2)) AS hospital_rate,
    avg((livarag = 1)::INT) FILTER (livarag IN (1, 2, 3)) AS homeless_rate
FROM silver_cases GROUP BY combination
"""

COMORBIDITY_RULES = f"""
WITH RECURSIVE baskets AS (
    SELECT [{render_each(_NAME_IF_SET_TEMPLATE, [*FLAG_COLUMNS, *SERVICE_COLUMNS])}] AS items, count(*) AS n
    FROM silver_cases GROUP BY items
),
subsets AS (
    SELECT items, n, []::TEXT[] AS chosen, 0 AS last_place FROM baskets
    UNION ALL
    SELECT items, n, list_append(chosen, flag), place
    FROM subsets JOIN {_FLAG_NAMES} AS flags(place, flag) ON place > last_place AND items[place] IS NOT NULL
),
holders AS (SELECT chosen, sum(n) AS holder_rows FROM subsets GROUP BY chosen),
rules AS (
    SELECT chosen, consequent, sum(n)::BIGINT AS rule_rows, rule_rows / holder_rows AS confidence
    FROM (SELECT chosen, n, unnest(items) AS consequent FROM subsets) JOIN holders USING (chosen)
    WHERE NOT list_contains(chosen, consequent) GROUP BY chosen, consequent, holder_rows
)
SELECT array_to_string(r.chosen, '+') AS antecedent, consequent, r.rule_rows, r.confidence,
    r.confidence / base.confidence AS lift
FROM rules r JOIN rules base USING (consequent)
WHERE len(base.chosen) = 0 AND len(r.chosen) > 0 AND 1000 * r.rule_rows >= (SELECT count(*) FROM silver_cases)
"""

_SERVICE_USER_COUNTS = render_each(
    "count(DISTINCT caseid) FILTER ({c}service = 1) AS {c}_cases",
    ["sph", "cmp", "opi", "rtc", "ijs"],
)
SERVICE_USE_ROLLUP = f"""
SELECT ['state', 'division', 'region', 'nation'][1 + bit_count(grouping(region, division, statefip))]
        AS geo_level,
    year, region, division, statefip, count(DISTINCT caseid) AS case_count, {_SERVICE_USER_COUNTS}
FROM silver_cases GROUP BY year, ROLLUP (region, division, statefip)
"""

SERVICE_MIX = f"""
SELECT statefip, coalesce(nullif(concat_ws('+', {render_each(_NAME_IF_SET_TEMPLATE, SERVICE_COLUMNS)}), ''), 'none') AS mix,
    {render_each("if({c} = 1, 1, 0)", SERVICE_COLUMNS, " + ")} AS services_used, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY statefip) AS share
FROM silver_cases GROUP BY statefip, mix, services_used
"""

EXPECTED_HOSPITAL_USE = """
SELECT year, statefip, count(*) AS row_count, count(*) FILTER (sphservice = 1) AS observed,
    sum(rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg((sphservice = 1)::INT) OVER (PARTITION BY year, age, gender, mh1) AS rate
    FROM silver_cases WHERE sphservice IN (1, 2)
) GROUP BY year, statefip
"""

_POSITIVE_OUTCOME_EXPRS = {
    "working": """CASE WHEN starts_with(employ, 'Working') THEN true
        WHEN employ IN ('Jobless', 'Outside the workforce') THEN false END""",
    "housed": "CASE WHEN livarag IN (2, 3) THEN true WHEN livarag = 1 THEN false END",
}

SERVICE_OUTCOME_ODDS = " UNION ALL ".join(
    f"""
    SELECT '{service}' AS service, '{outcome}' AS outcome, coalesce(sum(a + b), 0)::BIGINT AS served_rows,
        coalesce(sum(c + d), 0)::BIGINT AS unserved_rows, sum(a) / nullif(served_rows, 0) AS served_rate,
        sum(c) / nullif(unserved_rows, 0) AS unserved_rate,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
    FROM (
        SELECT count(*) FILTER ({service} = 1 AND good) AS a, count(*) FILTER ({service} = 1 AND NOT good) AS b,
            count(*) FILTER ({service} = 2 AND good) AS c, count(*) FILTER ({service} = 2 AND NOT good) AS d,
            count(*) AS n
        FROM (SELECT *, {outcome_expr} AS good FROM silver_cases) WHERE {service} IN (1, 2) AND good IS NOT NULL
        GROUP BY statefip, age, mh1
    )"""
    for service in SERVICE_COLUMNS
    for outcome, outcome_expr in _POSITIVE_OUTCOME_EXPRS.items()
)

OUTCOME_FACTOR_ASSOCIATION = " UNION ALL ".join(f"""(
    WITH cells AS (
        SELECT {outcome} AS r, {factor} AS c, count(*) AS observed FROM silver_cases
        WHERE {outcome} IS NOT NULL AND {factor} IS NOT NULL GROUP BY r, c
    ),
    grid AS (
        SELECT r, c, coalesce(observed, 0) AS o, r_rows * c_rows / (SELECT sum(observed) FROM cells) AS e
        FROM (SELECT r, sum(observed) AS r_rows FROM cells GROUP BY r)
        JOIN (SELECT c, sum(observed) AS c_rows FROM cells GROUP BY c) ON true
        LEFT JOIN cells USING (r, c)
    )
    SELECT '{outcome}' AS outcome, '{factor}' AS factor, n AS row_count,
        if(least(rs, cs) > 1, chi, NULL) AS chi_square,
        if(least(rs, cs) > 1, (rs - 1) * (cs - 1), NULL) AS degrees_of_freedom,
        sqrt(chi_square / (n * (least(rs, cs) - 1))) AS cramers_v
    FROM (
        SELECT coalesce(sum(o), 0)::BIGINT AS n, sum((o - e) ** 2 / e) AS chi, count(DISTINCT r) AS rs,
            count(DISTINCT c) AS cs
        FROM grid
    ))""" for outcome in OUTCOME_COLUMNS for factor in FACTOR_COLUMNS)
