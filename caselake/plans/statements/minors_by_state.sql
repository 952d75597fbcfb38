-- Records and patients per state, with the share of minors (age bands 1 to 3) among those of known age.
-- Runs on bronze, on silver and on the gold demographics.
SELECT
    statefip,
    count(*) AS row_count,
    count(DISTINCT caseid) AS case_count,
    try_divide(count_if(age BETWEEN 1 AND 3), count_if(age BETWEEN 1 AND 14)) AS minor_share
FROM table
GROUP BY statefip
