"""Reference DuckDB SQL that the tests use to verify this package's only closed-form query."""

OUTCOME_SCORE_EVALUATION = """
WITH used AS (SELECT *, (smised < 3)::INT AS label FROM silver_cases WHERE smised IN (1, 2, 3)),
rates AS (
    SELECT mh1, age, (sum(label) + 1) / (count(*) + 2) AS rate FROM used WHERE split = 'training'
    GROUP BY mh1, age
),
scored AS (
    SELECT unnest(['all', 'gender', 'race']) AS attribute, unnest([NULL, gender, race]) AS category, label,
        coalesce(rate, 0.5) AS score
    FROM used LEFT JOIN rates
    ON used.mh1 IS NOT DISTINCT FROM rates.mh1 AND used.age IS NOT DISTINCT FROM rates.age
    WHERE split = 'testing'
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS middle_rank FROM scored
    WINDOW w AS (PARTITION BY attribute, category ORDER BY score)
)
SELECT attribute, category, count(*) AS row_count, sum(label)::BIGINT AS positives,
    (sum(label * middle_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (row_count - positives), 0) AS auc,
    avg((score - label) ** 2) AS brier
FROM ranked GROUP BY attribute, category
"""
