WITH delivered AS (
    SELECT population_id, source_description, incurred_from_month_id AS month_date_id,
           'claims' AS origin
    FROM claims
    UNION ALL
    SELECT population_id, claim_source_description, month_date_id, 'roster' FROM member_months
    UNION ALL
    SELECT population_id, source_description, month_date_id, 'kind ' || kind FROM utilization
), expected AS (
    SELECT *, strftime(
        unnest(generate_series(DATE '1999-02-01', DATE '2000-11-01', INTERVAL 1 MONTH)), '%Y%m%d'
    )::INT AS month_date_id
    FROM (SELECT DISTINCT population_id, source_description FROM delivered)
    WHERE population_id IS NOT NULL AND source_description IS NOT NULL
)
SELECT population_id, source_description, month_date_id,
       count(*) FILTER (origin = 'claims') AS claim_rows,
       count(*) FILTER (origin = 'roster') AS enrollment_rows,
       count(*) FILTER (origin = 'kind admission') AS admission_rows,
       count(*) FILTER (origin = 'kind encounter') AS encounter_rows,
       least(claim_rows, enrollment_rows, admission_rows, encounter_rows) > 0 AS is_complete
FROM expected
LEFT JOIN delivered USING (population_id, source_description, month_date_id)
GROUP BY population_id, source_description, month_date_id
