-- Service entries and unique patients per year and state. An entry is any code, also "not served".
-- Counting per patient first folds all rows of a patient into one before they are shuffled.
WITH patients AS (
    SELECT year, statefip, caseid, count(sphservice) AS sph_entries, count(cmpservice) AS cmp_entries
    FROM table
    GROUP BY year, statefip, caseid
)
SELECT
    year,
    statefip,
    'SPHSERVICE' AS sph_service_type,
    sum(sph_entries) AS sph_total_services,
    'CMPSERVICE' AS cmp_service_type,
    sum(cmp_entries) AS cmp_total_services,
    count(caseid) AS unique_patients
FROM patients
GROUP BY year, statefip
